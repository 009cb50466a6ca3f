"""Pipelines that go on in the folder of an earlier run, repeated batches, and loads behind fail rules."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.quality import ExpectationFailed
from tarmac.plans.gold import GoldJob
from tarmac.plans.merges import check_dimension_rules, load_checked_dimensions
from tarmac.sources.bronze import DIMENSION_FEEDS
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.silver import BusinessViewMaintainer

RUN = "2025-07-01 00:00:00"


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def view(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    return BusinessViewMaintainer(wh, "view", f"{tmp_path}/bookings", {f: f"silver_{f}" for f in DIMENSION_FEEDS})


def _dimension(view, feed, keys):
    key = view.KEYS[feed]
    rows = view.wh.spark.createDataFrame([(k, RUN) for k in keys], f"{key} string, ingested_at_silver string")
    view.wh.replace(f"silver_{feed}", rows)
    view.on_dimension(feed, rows.select(key))


def _bookings(view, batch_id, *bookings):
    columns = "booking_id string, flight_id string, passenger_id string, airport_id string, ingested_at_silver string"
    view.on_bookings(view.wh.spark.createDataFrame([(*b, RUN) for b in bookings], columns), batch_id)


def _ids(view):
    return sorted(r.booking_id for r in view.wh.read("view").collect())


def test_a_repeated_batch_leaves_the_view_as_it_was(view):
    for feed in DIMENSION_FEEDS:
        _dimension(view, feed, ["1"])
    _bookings(view, 0, ("a", "1", "1", "1"), ("a", "1", "1", "1"), ("orphan", "9", "1", "1"))
    _bookings(view, 1, ("b", "1", "1", "1"))
    assert _ids(view) == ["a", "a", "b"]
    _bookings(view, 1, ("b", "1", "1", "1"))
    _dimension(view, "flights", ["1"])
    assert _ids(view) == ["a", "a", "b"]


def test_bookings_before_their_dimensions_appear_later(view):
    _bookings(view, 0, ("a", "1", "1", "1"), ("b", "2", "1", "1"))
    for feed in DIMENSION_FEEDS:
        _dimension(view, feed, ["1"])
    assert _ids(view) == ["a"]
    _dimension(view, "flights", ["1", "2"])
    assert _ids(view) == ["a", "b"]


@pytest.mark.parametrize("broken", [True, False])
def test_a_broken_key_rule_stops_all_dimension_loads(spark, data_dir, tmp_path, broken):
    for feed, key in BusinessViewMaintainer.KEYS.items():
        bronze = spark.read.parquet(f"{data_dir}/sf0.001/bronze_{feed}.parquet").filter(F.col(key).isNotNull())
        if broken and feed == "airports":
            bronze = bronze.unionByName(bronze.limit(1).withColumn(key, F.lit(None).cast("string")))
        bronze.write.parquet(f"{tmp_path}/bronze_{feed}.parquet")
    job, report = GoldJob(spark, str(tmp_path), "checked"), check_dimension_rules(spark, str(tmp_path))
    if broken:
        with pytest.raises(ExpectationFailed, match="valid_airport_id"):
            load_checked_dimensions(job, report, [RUN])
    else:
        load_checked_dimensions(job, report, [RUN])
    assert [job.read(t) is None for t in ("dimFlights", "dimPassengers", "dimAirports")] == [broken] * 3
