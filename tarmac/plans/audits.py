"""Audits of the raw feeds: load quality, replayed lines, rescued fields, versions, lags.

Distinct counts are computed as nested group-bys (line, then file, then load
date) rather than ``COUNT(DISTINCT)``, so every level aggregates partially
before its shuffle and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.values import parse_amount, parse_date, utc_date
from tarmac.operators.latest import latest_per_key
from tarmac.operators.quality import rule_counts
from tarmac.operators.rescued import promote_fields
from tarmac.operators.silver import BOOKING_RULES, silver_bookings
from tarmac.session import run_folder
from tarmac.sources.bronze import (
    DIMENSION_FEEDS,
    FEED_KEYS,
    FEEDS,
    LINE,
    SEQUENCE,
    data_columns,
    distinct_lines,
    read_bronze,
)
from tarmac.sources.warehouse import Warehouse


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def quality_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC load date: rows, NULL keys, rescued rows, replayed rows, files."""
    frames = []
    for feed in FEEDS:
        key = FEED_KEYS[feed]
        per_line = (
            read_bronze(spark, tables_dir, feed)
            .groupBy(utc_date("_ingested_at").alias("load_date"), "_source_file", "_line_no")
            .agg(
                F.count("*").alias("copies"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
                F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued"),
            )
        )
        per_file = per_line.groupBy("load_date", "_source_file").agg(
            F.sum("copies").alias("rows"),
            F.sum("null_keys").alias("null_keys"),
            F.sum("rescued").alias("rescued"),
            F.sum(F.col("copies") - 1).alias("replayed"),
        )
        frames.append(
            per_file.groupBy("load_date").agg(
                F.sum("rows").cast("bigint").alias("row_count"),
                F.sum("null_keys").cast("bigint").alias("null_key_rows"),
                F.sum("rescued").cast("bigint").alias("rescued_rows"),
                F.sum("replayed").cast("bigint").alias("replayed_rows"),
                F.count("*").cast("bigint").alias("files"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return _union_all(frames)


def replayed_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file: lines present more than once and the surplus rows."""
    frames = []
    for feed in FEEDS:
        per_line = read_bronze(spark, tables_dir, feed).groupBy(*LINE).agg(F.count("*").alias("copies"))
        frames.append(
            per_line.filter(F.col("copies") > 1)
            .groupBy("_source_file")
            .agg(
                F.count("*").cast("bigint").alias("replayed_lines"),
                F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows"),
            )
            .select(F.lit(feed).alias("feed"), "_source_file", "replayed_lines", "extra_rows")
        )
    return _union_all(frames)


def bronze_dedup_replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite bronze bookings with every CSV line exactly once, at a new location."""
    wh = Warehouse(spark, run_folder(spark, "bronze-dedup"))
    wh.replace("bronze_bookings_clean", distinct_lines(read_bronze(spark, tables_dir, "bookings")))
    return wh.read("bronze_bookings_clean")


def rescued_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and rescued field name: rows, files, first arrival, three least values."""
    stats, samples = [], []
    for feed in FEEDS:
        fields = (
            read_bronze(spark, tables_dir, feed)
            .filter(F.col("_rescued_data").isNotNull())
            .select(
                "_source_file",
                "_ingested_at",
                F.explode(F.from_json("_rescued_data", "map<string,string>")).alias("field_name", "value"),
            )
            .filter(F.col("field_name") != "_file_path")
            .withColumn("feed", F.lit(feed))
        )
        stats.append(
            fields.groupBy("feed", "field_name", "_source_file")
            .agg(F.count("*").alias("n"), F.min("_ingested_at").alias("first_seen"))
            .groupBy("feed", "field_name")
            .agg(
                F.sum("n").cast("bigint").alias("row_count"),
                F.count("*").cast("bigint").alias("files"),
                F.min("first_seen").alias("first_seen"),
            )
        )
        # Three least distinct values per field: Catalyst turns the rank filter
        # into a group limit applied before the shuffle, so a busy field never
        # gathers all its values in one task.
        by_value = Window.partitionBy("feed", "field_name").orderBy("value")
        samples.append(
            fields.filter(F.col("value").isNotNull())
            .select("feed", "field_name", "value")
            .distinct()
            .withColumn("rank", F.row_number().over(by_value))
            .filter(F.col("rank") <= 3)
            .groupBy("feed", "field_name")
            .agg(F.array_sort(F.collect_list("value")).alias("sample_values"))
        )
    return (
        _union_all(stats)
        .join(_union_all(samples), ["feed", "field_name"], "left")
        .select(
            "feed",
            "field_name",
            "row_count",
            "files",
            "first_seen",
            F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
        )
    )


def duplicate_booking_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings sent more than once and which columns differ across their versions.

    "All equal, NULL counting as a value" is decided from min, max and a NULL
    count per column, so the check is one partial aggregation, not a distinct.
    """
    bronze = read_bronze(spark, tables_dir, "bookings")
    cols = [c for c in data_columns(bronze) if c != "booking_id"]
    versions = distinct_lines(bronze.filter(F.col("booking_id").isNotNull()))
    per_file = versions.groupBy("booking_id", "_source_file").agg(
        F.count("*").alias("n"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols],
        *[F.min(c).alias(f"{c}__min") for c in cols],
        *[F.max(c).alias(f"{c}__max") for c in cols],
    )
    per_booking = per_file.groupBy("booking_id").agg(
        F.sum("n").alias("versions"),
        F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[F.sum(f"{c}__nulls").alias(f"{c}__nulls") for c in cols],
        *[F.min(f"{c}__min").alias(f"{c}__min") for c in cols],
        *[F.max(f"{c}__max").alias(f"{c}__max") for c in cols],
    )

    def changed(c: str) -> Column:
        nulls, n = F.col(f"{c}__nulls"), F.col("versions")
        all_equal = ((nulls == 0) & (F.col(f"{c}__min") == F.col(f"{c}__max"))) | (nulls == n)
        return F.when(~all_equal, F.lit(c))

    return per_booking.filter(F.col("versions") >= 2).select(
        "booking_id",
        F.col("versions").cast("bigint").alias("versions"),
        "first_seen",
        "last_seen",
        (F.col("files") < F.col("versions")).alias("same_file"),
        F.filter(F.array(*[changed(c) for c in cols]), lambda x: x.isNotNull()).alias("changed_columns"),
    )


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load date: files, rows, files late against their path date, worst lag."""
    frames = []
    for feed in FEEDS:
        per_file = (
            read_bronze(spark, tables_dir, feed)
            .groupBy("_source_file")
            .agg(F.count("*").alias("rows"), F.min("_ingested_at").alias("stamp"))
            .select(
                "_source_file",
                "rows",
                utc_date("stamp").alias("load_date"),
                F.to_date(F.regexp_extract("_source_file", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)).alias("path_date"),
            )
            .withColumn("lag", F.datediff("load_date", "path_date"))
        )
        frames.append(
            per_file.groupBy("load_date").agg(
                F.count("*").cast("bigint").alias("files"),
                F.sum("rows").cast("bigint").alias("row_count"),
                F.count_if(F.col("lag") > 0).cast("bigint").alias("late_files"),
                F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).cast("int").alias("max_lag_days"),
            ).select(F.lit(feed).alias("feed"), "load_date", "files", "row_count", "late_files", "max_lag_days")
        )
    return _union_all(frames)


def dimension_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension feed and attribute: keys with a change, and changes between successive versions."""
    frames = []
    for feed in DIMENSION_FEEDS:
        key = FEED_KEYS[feed]
        bronze = read_bronze(spark, tables_dir, feed)
        cols = [c for c in data_columns(bronze) if c != key]
        versions = distinct_lines(bronze.filter(F.col(key).isNotNull()))
        w = Window.partitionBy(key).orderBy(*SEQUENCE)
        flagged = versions.select(
            key,
            *[
                (F.row_number().over(w) > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(w))
                for c in cols
            ],
        ).toDF(key, *cols)
        per_key = flagged.groupBy(key).agg(*[F.count_if(F.col(c)).alias(c) for c in cols])
        summary = per_key.agg(
            *[F.count_if(F.col(c) > 0).alias(f"{c}__keys") for c in cols],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}__changes") for c in cols],
        )
        stacked = ", ".join(f"'{c}', `{c}__keys`, `{c}__changes`" for c in cols)
        frames.append(
            summary.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, keys_changed, changes)").select(
                F.lit(feed).alias("feed"),
                "column_name",
                F.col("keys_changed").cast("bigint"),
                F.col("changes").cast("bigint"),
            )
        )
    return _union_all(frames)


def unparseable_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amount and date spellings that fail typing, with counts and first arrival."""
    checks = [("bookings", "amount", parse_amount), ("bookings", "booking_date", parse_date), ("flights", "flight_date", parse_date)]
    frames = []
    for feed, column, parser in checks:
        frames.append(
            read_bronze(spark, tables_dir, feed)
            .filter(F.col(column).isNotNull() & parser(column).isNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count("*").cast("bigint").alias("row_count"), F.min("_ingested_at").alias("first_seen"))
            .select(F.lit(feed).alias("feed"), F.lit(column).alias("column_name"), "raw_value", "row_count", "first_seen")
        )
    return _union_all(frames)


def rejection_reasons(lines: DataFrame) -> Column:
    """Reasons a bookings line is dropped or cannot be typed, in a fixed order."""
    reasons = [
        F.when(F.col("booking_id").isNull(), F.lit("null_booking_id")),
        F.when(F.col("passenger_id").isNull(), F.lit("null_passenger_id")),
        F.when(F.col("amount").isNotNull() & parse_amount("amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("booking_date").isNotNull() & parse_date("booking_date").isNull(), F.lit("bad_booking_date")),
    ]
    return F.filter(F.array(*reasons), lambda x: x.isNotNull())


def quarantine_rejected_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bronze booking line silver drops or cannot type to a quarantine table.

    Clean rows continue to the silver bookings table written beside it.
    """
    bronze = read_bronze(spark, tables_dir, "bookings")
    lines = distinct_lines(bronze).withColumn("reasons", rejection_reasons(bronze))
    quarantine = lines.filter(F.size("reasons") > 0).select(
        "_source_file",
        "_line_no",
        "booking_id",
        F.col("amount").alias("amount_raw"),
        F.col("booking_date").alias("booking_date_raw"),
        "reasons",
    )
    wh = Warehouse(spark, run_folder(spark, "quarantine"))
    wh.replace("quarantine_bookings", quarantine)
    wh.replace("silver_bookings", silver_bookings(bronze))
    return wh.read("quarantine_bookings")


def expect_or_drop_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per bookings rule and rows kept; the kept rows are written to silver."""
    bronze = read_bronze(spark, tables_dir, "bookings")
    wh = Warehouse(spark, run_folder(spark, "expect-or-drop"))
    wh.replace("silver_bookings", silver_bookings(bronze))
    return rule_counts(bronze, BOOKING_RULES)


def latest_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per non-NULL passenger_id by arrival stamp, then file, then line."""
    bronze = read_bronze(spark, tables_dir, "passengers")
    cols = [*data_columns(bronze), *SEQUENCE[1:], "_ingested_at"]
    rows = bronze.filter(F.col("passenger_id").isNotNull()).select(*cols)
    return latest_per_key(rows, ["passenger_id"], SEQUENCE).select(*cols)


def booking_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze booking row of a load date in exactly one class: replayed, dropped, superseded or in the fact.

    ``linked_rows`` are the fact rows whose flight, passenger and airport are all known.
    """
    rows = read_bronze(spark, tables_dir, "bookings").select("booking_id", "passenger_id", "flight_id", "airport_id", *SEQUENCE)
    lines = rows.groupBy(*LINE).agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in rows.columns if c not in LINE)
    ).withColumns({"load_date": utc_date("_ingested_at"), "kept": F.col("booking_id").isNotNull() & F.col("passenger_id").isNotNull()})
    per_date = lines.groupBy("load_date").agg(
        F.sum("copies").alias("row_count"), F.sum(F.col("copies") - 1).alias("replayed_rows"),
        F.count_if(~F.col("kept")).alias("dropped_rows"), F.count_if("kept").alias("kept_rows"),
    )
    fact = latest_per_key(lines.where("kept").select(*rows.columns, "load_date"), ["booking_id"], SEQUENCE)
    linked = F.lit(True)
    for feed in DIMENSION_FEEDS:
        key = FEED_KEYS[feed]
        known = read_bronze(spark, tables_dir, feed).where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"has_{feed}", F.lit(True))
        fact = fact.join(known, key, "left")
        linked = linked & F.col(f"has_{feed}").isNotNull()
    facts = fact.groupBy("load_date").agg(F.count("*").alias("fact_rows"), F.count_if(linked).alias("linked_rows"))
    joined = per_date.join(facts, "load_date", "left").na.fill(0, ["fact_rows", "linked_rows"])
    return joined.select(
        "load_date", "row_count", "replayed_rows", "dropped_rows",
        (F.col("kept_rows") - F.col("fact_rows")).alias("superseded_rows"), "fact_rows", "linked_rows",
    )


PROMOTED_FIELDS = ["promo_code", "agent_code", "loyalty_points"]


def promote_rescued_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookings table widened by fields that senders added, with their history; the old table stays until it is written."""
    wh = Warehouse(spark, run_folder(spark, "promote-fields"))
    wh.replace("bronze_bookings_wide", promote_fields(read_bronze(spark, tables_dir, "bookings"), PROMOTED_FIELDS))
    return wh.read("bronze_bookings_wide")
