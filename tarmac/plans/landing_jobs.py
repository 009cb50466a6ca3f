"""Reports over landed CSV files (the landing table: file_id, feed, path, modified_at, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import run_folder
from tarmac.sources.bronze import FEED_KEYS, FEEDS, data_columns, read_bronze, read_table
from tarmac.sources.landing import first_file_headers, header_drift, line_problems, pin_schema
from tarmac.sources.warehouse import Warehouse


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def pin_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's columns from its first landed file, stored beside its checkpoint; reruns read them back."""
    root = run_folder(spark, "pin-schema")
    files = _landing(spark, tables_dir)
    pinned = []
    for feed in FEEDS:
        location = f"{root}/bronze/{feed}/_schema"
        source = first_file_headers(files.filter(F.col("feed") == feed))
        pin_schema(spark, location, source)
        # A rerun sees the stored schema, whatever files arrived since.
        pinned.append(pin_schema(spark, location, source))
    out = pinned[0]
    for df in pinned[1:]:
        out = out.unionByName(df)
    return out


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: missing, extra, reordered or case-changed columns against the feed's bronze schema."""
    schemas = {feed: data_columns(read_bronze(spark, tables_dir, feed)) for feed in FEEDS}
    return header_drift(_landing(spark, tables_dir), schemas)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged lines and lines without their feed's key, written to a quarantine table beside bronze."""
    wh = Warehouse(spark, run_folder(spark, "quarantine-lines"))
    wh.replace("quarantine_lines", line_problems(_landing(spark, tables_dir), FEED_KEYS))
    return wh.read("quarantine_lines")
