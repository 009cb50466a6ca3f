"""One CSV file of any size, read by many tasks, with its records numbered in the order of the file.

Quoted fields may hold line breaks, so whether a line begins a record depends on all quotes before it. Each run of lines
within a block of the file counts its quotes and record starts for both cases (it begins inside or outside a quoted
field). One row per run then tells which case holds and how many records came before.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.csvtext import BYTE_ORDER_MARK, bind_field, rescued_fields, split_fields
from tarmac.session import path_exists

RUN_BITS = 16
"""Runs have up to 2 to the power of this many lines, whatever the size of a block."""


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their ``record`` from 1; ``before`` and ``after`` tell whether a quoted field is open there."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    lines = lines.withColumn("run", F.shiftright("place", RUN_BITS))
    in_run = Window.partitionBy("block", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2

    def starts(opened: int) -> Column:
        return F.count_if(((F.col("quotes") - F.col("odd") + opened) % 2 == 0) & ~F.col("value").isin("", "\r")).over(in_run)

    # Written once: the blocks of a second scan could be cut elsewhere.
    counted = (
        lines.withColumn("odd", odd).withColumn("quotes", F.sum("odd").over(in_run))
        .withColumns({"starts_outside": starts(0), "starts_inside": starts(1)}).checkpoint(eager=True)
    )
    runs = counted.groupBy("block", "run").agg(F.max("quotes"), F.max("starts_outside"), F.max("starts_inside")).orderBy("block", "run").collect()
    offsets, opened, records = [], 0, 0
    for block, run, quotes, outside, inside in runs:
        offsets.append((block, run, opened, records))
        records += inside if opened else outside
        opened = (opened + quotes) % 2
    # One row per run of lines.
    known = F.broadcast(spark.createDataFrame(offsets, "block long, run long, opened int, records long"))
    return counted.join(known, ["block", "run"]).select(
        "value", "block", "place", ((F.col("quotes") - F.col("odd") + F.col("opened")) % 2 == 1).alias("before"),
        ((F.col("quotes") + F.col("opened")) % 2 == 1).alias("after"),
        (F.col("records") + F.when(F.col("opened") == 1, F.col("starts_inside")).otherwise(F.col("starts_outside"))).alias("record"),
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The file's records as text (``line``), numbered from 1 with the header (``record``).

    Empty lines between records don't count. Only records of several lines are shuffled. A quote that is never closed
    makes the rest of the file one record, as in any CSV reader.
    """
    lines = _numbered_lines(spark, path)
    whole = lines.where("NOT before AND NOT after").where(~F.col("value").isin("", "\r")).select("record", F.col("value").alias("line"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    joined = lines.where("before OR after").groupBy("record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("line"))
    return whole.unionByName(joined).withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def archive_rows(spark: SparkSession, path: str, source_file: str, columns: list[str], arrived: Column) -> DataFrame:
    """Bronze rows of one CSV file, fields bound to ``columns`` by its header; ``_line_no`` counts records, as a long."""
    records = csv_records(spark, path)
    first = records.where("record = 1").select(split_fields(F.regexp_replace("line", "^" + BYTE_ORDER_MARK, "")).alias("names")).first()
    header = F.array(*(F.lit(name) for name in (first["names"] if first else []))).cast("array<string>")
    rows = records.where("record > 1").withColumn("fields", split_fields(F.col("line")))
    fields = F.col("fields")
    return rows.select(
        *(bind_field(header, fields, c).alias(c) for c in columns),
        rescued_fields(header, fields, columns, F.lit(source_file)).alias("_rescued_data"),
        F.lit(source_file).alias("_source_file"), (F.col("record") - 1).alias("_line_no"), arrived.alias("_ingested_at"),
    )


def load_archive(spark: SparkSession, root: str, source_file: str, table: str, columns: list[str], arrived: Column) -> bool:
    """Append the file ``source_file`` under ``root`` to the bronze table in folder ``table``; False if it is there already."""
    folder = f"{table}/archive-{hashlib.sha256(source_file.encode()).hexdigest()[:16]}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return False
    archive_rows(spark, f"{root}/{source_file}", source_file, columns, arrived).write.mode("overwrite").parquet(folder)
    return True
