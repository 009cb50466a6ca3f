"""The four raw feeds and their append-only bronze tables.

A bronze table holds one row per CSV data line, every data field still text,
followed by four columns the load fills: ``_rescued_data``, ``_source_file``,
``_line_no`` and ``_ingested_at``. A replayed load can append a line twice, so
``(_source_file, _line_no)`` names a line and its copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed name -> natural key column.
FEED_KEYS = {
    "bookings": "booking_id",
    "flights": "flight_id",
    "passengers": "passenger_id",
    "airports": "airport_id",
}
FEEDS = list(FEED_KEYS)
DIMENSION_FEEDS = ["flights", "passengers", "airports"]

RESCUE_COLUMN = "_rescued_data"
LOAD_COLUMNS = [RESCUE_COLUMN, "_source_file", "_line_no", "_ingested_at"]
# Order of versions of a key: arrival stamp, then file, then line within it.
SEQUENCE = ["_ingested_at", "_source_file", "_line_no"]
LINE = ["_source_file", "_line_no"]
# What silver keeps of a row's origin.
LINEAGE = ["_ingested_at", *LINE]


def bronze_path(tables_dir: str, feed: str) -> str:
    return f"{tables_dir.rstrip('/')}/bronze_{feed}.parquet"


def read_bronze(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Batch scan of a bronze table stored under ``tables_dir``, with what each ingest appended in a folder of its own."""
    return spark.read.option("recursiveFileLookup", "true").parquet(bronze_path(tables_dir, feed))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def data_columns(df: DataFrame) -> list[str]:
    """The feed's own columns: everything before the load columns."""
    cols = df.columns
    return cols[: cols.index(RESCUE_COLUMN)] if RESCUE_COLUMN in cols else [c for c in cols if c not in LOAD_COLUMNS]


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per CSV line: copies appended by a replayed load count once.

    Copies are identical, so the first row of each line is the line; this is a
    grouped aggregation with a map-side partial step, never a global sort.
    """
    others = [c for c in df.columns if c not in LINE]
    return df.groupBy(*LINE).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)
