"""Cheap profiles for dashboards and planning: sketches where exact counts are not needed.

Distinct counts use HyperLogLog++ (``approx_count_distinct`` at 1% relative
standard error) and quantiles use Spark's mergeable quantile summaries
(``percentile_approx``); both aggregate partially on the map side, so their
cost is one pass over the data whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.silver import current_bookings
from tarmac.sources.bronze import FEEDS, data_columns, read_bronze

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HOT_SHARE = 0.01


def approx_distinct_passengers_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport: exact current bookings and an estimate of distinct passengers."""
    cur = current_bookings(read_bronze(spark, tables_dir, "bookings"), ["airport_id"], typed=False)
    return cur.groupBy("airport_id").agg(
        F.count("*").alias("bookings"),
        F.approx_count_distinct("passenger_id", DISTINCT_RSD).cast("double").alias("approx_passengers"),
    )


def approx_amount_quantiles_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport with priced bookings: how many, and estimated median and 95th percentile."""
    cur = current_bookings(read_bronze(spark, tables_dir, "bookings"), ["airport_id", "amount"]).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return cur.groupBy("airport_id").agg(F.count("*").alias("priced"), q.alias("q")).select(
        "airport_id", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: exact rows, NULLs, blank values and longest value; estimated distinct values.

    Rows are unpivoted to (column, value) so each group carries one sketch,
    instead of one very wide aggregate with a sketch per column.
    """
    frames = []
    for feed in FEEDS:
        bronze = read_bronze(spark, tables_dir, feed)
        cols = data_columns(bronze)
        pairs = bronze.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
        ).select("kv.column_name", "kv.value")
        frames.append(
            pairs.groupBy("column_name").agg(
                F.count("*").cast("bigint").alias("row_count"),
                F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
                F.count_if(F.trim("value") == "").cast("bigint").alias("empties"),
                F.max(F.length("value")).cast("int").alias("max_length"),
                F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("approx_distinct"),
            ).select(F.lit(feed).alias("feed"), "column_name", "row_count", "nulls", "empties", "max_length",
                     "approx_distinct")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_hot_key_detection(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Key values holding at least ``share`` of a bookings key column's non-NULL rows.

    Counts per value are grouped with map-side partial aggregation, so a value
    holding a third of the rows is pre-summed in every task before the
    shuffle; the column totals are one more aggregation.
    """
    bronze = read_bronze(spark, tables_dir, "bookings")
    columns = ["passenger_id", "flight_id", "airport_id"]
    long = bronze.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("kv")
    ).select("kv.column_name", "kv.value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    totals = long.groupBy("column_name").agg(F.count("*").alias("total"))
    # Three rows, one per column: a bounded broadcast.
    return (
        counts.join(F.broadcast(totals), "column_name")
        .filter(F.col("n") >= F.col("total") * F.lit(share))
        .select(
            "column_name",
            "value",
            F.col("n").cast("double").alias("approx_rows"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )
