"""Change selection, conditional upserts and fail-rule checks over the bronze tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import timestamp_at
from tarmac.operators.incremental import changed_since, high_water_mark
from tarmac.operators.latest import earliest_per_key, latest_per_key
from tarmac.operators.merge import merge_if_newer
from tarmac.operators.quality import ExpectationFailed, passes, rule_report
from tarmac.operators.silver import DIMENSION_RULES
from tarmac.plans.gold import RUN_2, GoldJob
from tarmac.session import run_folder
from tarmac.sources.bronze import DIMENSION_FEEDS, SEQUENCE, data_columns, read_bronze
from tarmac.sources.warehouse import Warehouse

CUT = "2025-04-01 00:00:00"


def changed_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings rows stamped strictly after the last mark before 2025-04-01."""
    bronze = read_bronze(spark, tables_dir, "bookings")
    mark = high_water_mark(bronze.filter(F.col("_ingested_at") < timestamp_at(CUT)), "_ingested_at")
    return changed_since(bronze, "_ingested_at", mark).select("booking_id", "_source_file", "_line_no", "_ingested_at")


def _merge_on(spark: SparkSession, tables_dir: str, keys: list[str], job: str) -> DataFrame:
    bronze = read_bronze(spark, tables_dir, "bookings")
    cols = data_columns(bronze) + ["_source_file", "_line_no", "_ingested_at"]
    rows = bronze.filter(F.lit(True) if not keys else F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.select(*cols)
    target = latest_per_key(rows.filter(F.col("_ingested_at") < timestamp_at(CUT)), keys, SEQUENCE)
    source = earliest_per_key(rows, keys, SEQUENCE)
    wh = Warehouse(spark, run_folder(spark, job))
    wh.create("bookings_current", target)
    merged = merge_if_newer(wh.read("bookings_current"), source, keys, "_ingested_at").table
    # Written to a new location; the table is repointed only after the write commits.
    wh.replace("bookings_current", merged)
    return wh.read("bookings_current")


def merge_if_newer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest bookings before 2025-04-01 upserted with each booking's first version, strictly newer only."""
    return _merge_on(spark, tables_dir, ["booking_id"], "merge-if-newer")


def merge_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same upsert keyed on (booking_id, passenger_id)."""
    return _merge_on(spark, tables_dir, ["booking_id", "passenger_id"], "merge-composite")


def check_dimension_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dimension fail rule: violations, first failing day, passed."""
    frames = []
    for feed in DIMENSION_FEEDS:
        name, rule = DIMENSION_RULES[feed]
        frames.append(
            rule_report(read_bronze(spark, tables_dir, feed), name, rule)
            .withColumn("feed", F.lit(feed))
            .withColumn("passed", F.col("violations") == 0)
            .select("rule", "feed", "violations", "first_failing_date", "passed")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def guard_dimension_loads(report: DataFrame) -> None:
    """Raise for the first broken rule, before any dimension load writes."""
    broken = report.filter(~F.col("passed")).orderBy("first_failing_date", "rule").first()
    if broken is not None:
        raise ExpectationFailed(broken["rule"], broken["violations"], broken["first_failing_date"])


def load_checked_dimensions(job: GoldJob, report: DataFrame, runs: list[str]) -> None:
    """Load all dimensions, or raise for a broken rule of ``report`` and write none."""
    guard_dimension_loads(report)
    for feed in DIMENSION_FEEDS:
        job.load_dimension(feed, runs)


def expect_or_fail_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail-rule report of a dimension load; a broken rule stops the load before it writes and is logged by name."""
    report = check_dimension_rules(spark, tables_dir).checkpoint(eager=True)
    try:
        load_checked_dimensions(GoldJob(spark, tables_dir, "checked-dimensions"), report, [RUN_2])
    except ExpectationFailed as failure:
        logging.getLogger(__name__).error("no dimension loaded: %s", failure)
    return report
