import os
import re

import pytest

from tarmac.plans import reports, silver_jobs
from tarmac.sources.bronze import FEEDS


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory):
    """The bronze tables stored as folders of several files, as Spark writes them."""
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for feed in FEEDS:
        spark.read.parquet(f"{source}/bronze_{feed}.parquet").repartition(3).write.parquet(f"{target}/bronze_{feed}.parquet")
    return source, target


@pytest.mark.parametrize("job", ["silver_bookings_refresh", "silver_flights_cdc", "stream_dedup_bookings", "stream_quality_counts"])
def test_streams_read_tables_of_one_or_many_files(spark, folder_tables, job):
    one, many = (sorted(map(repr, getattr(silver_jobs, job)(spark, tables).collect())) for tables in folder_tables)
    assert one == many and one


def test_a_refresh_without_news_writes_no_table(spark, folder_tables):
    pipeline = silver_jobs.SilverJob(spark, folder_tables[0], "unchanged")
    pipeline.refresh_dimension("airports", fail_on_null_key=False)
    files = pipeline.dimension("airports").inputFiles()
    again = spark.read.parquet(f"{folder_tables[0]}/bronze_airports.parquet")
    silver_jobs.KeyedFlow(pipeline.wh, "airports", "silver_airports", False).apply(again)
    assert pipeline.dimension("airports").inputFiles() == files


@pytest.mark.parametrize("report", ["daily_revenue_by_airport", "flight_load_factor", "passenger_booking_summary", "orphan_bookings"])
def test_reports_read_no_remarks(spark, folder_tables, report):
    plan = getattr(reports, report)(spark, folder_tables[0])._jdf.queryExecution().executedPlan().toString()
    assert "booking_id" in plan and "remarks" not in plan


def test_bookings_are_shuffled_for_passengers_before_they_take_other_columns(spark, folder_tables):
    joins = reports.silver_business_view(spark, folder_tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join Inner, \((\w+)#", joins) == ["airport_id", "flight_id", "passenger_id"]
