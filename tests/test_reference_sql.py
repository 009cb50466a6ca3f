"""Each job with reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from tarmac.plans import audits, gold, reports, silver_jobs
from tarmac.plans.sql import reference_sql

JOBS = {
    "daily_revenue_by_airport": reports.daily_revenue_by_airport,
    "flight_load_factor": reports.flight_load_factor,
    "latest_row_per_key": audits.latest_row_per_key,
    "replayed_file_rows": audits.replayed_file_rows,
    "expect_or_drop_bookings": audits.expect_or_drop_bookings,
    "gold_dim_flights_load": gold.gold_dim_flights_load,
    "silver_flights_cdc": silver_jobs.silver_flights_cdc,
    "silver_bookings_refresh": silver_jobs.silver_bookings_refresh,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(sf):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{sf}/{f}'")
    df = JOBS[name](spark, sf)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    ref = con.sql(reference_sql()[name])
    idx = [ref.columns.index(c) for c in df.columns]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in ref.fetchall()), key=repr)
    assert got == want
