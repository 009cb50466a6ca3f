"""Silver layer transforms: typed bookings, current dimension rows, the wide business view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import timestamp_at
from tarmac.operators.latest import latest_per_key
from tarmac.operators.quality import expect_or_drop
from tarmac.operators.transforms import BOOKING_TYPES, FLIGHT_TYPES, cast_columns, drop_columns, prefix_columns
from tarmac.sources.bronze import FEED_KEYS, LINE, LINEAGE, RESCUE_COLUMN, SEQUENCE, data_columns

# Bookings rows without these are dropped by silver.
BOOKING_RULES = {"rule1": "booking_id IS NOT NULL", "rule2": "passenger_id IS NOT NULL"}
# Fail rules of the keyed dimension flows.
DIMENSION_RULES = {
    "flights": ("valid_flight_id", "flight_id IS NOT NULL"),
    "passengers": ("valid_passenger_id", "passenger_id IS NOT NULL"),
    "airports": ("valid_airport_id", "airport_id IS NOT NULL"),
}
FEED_TYPES = {"bookings": BOOKING_TYPES, "flights": FLIGHT_TYPES, "passengers": {}, "airports": {}}

STAMP = "ingested_at_silver"
# Silver keeps the bronze line as lineage so later steps can order versions
# that share a stamp: (ingested_at_silver, _source_file, _line_no). Where the
# stamp is the run's time, the arrival time comes before the file.
SILVER_SEQUENCE = [STAMP, *LINE]
RUN_SEQUENCE = [STAMP, *LINEAGE]


def silver_rows(bronze: DataFrame, feed: str, now: str | None = None) -> DataFrame:
    """Typed feed rows with the silver stamp and lineage, rescue column dropped.

    The stamp is the arrival time, or ``now``, the time of the run that brings the rows into silver.
    """
    typed = cast_columns(bronze, FEED_TYPES[feed])
    cols = data_columns(bronze)
    stamp = F.col("_ingested_at") if now is None else timestamp_at(now)
    return drop_columns(typed, [RESCUE_COLUMN]).select(*cols, stamp.alias(STAMP), *(LINE if now is None else LINEAGE))


def silver_bookings(bronze: DataFrame, lineage: bool = False, now: str | None = None) -> DataFrame:
    """Bookings with both ids present, amount and date typed; repeats kept."""
    rows = silver_rows(expect_or_drop(bronze, BOOKING_RULES), "bookings", now)
    return rows if lineage else rows.drop(*LINEAGE)


def current_dimension(bronze: DataFrame, feed: str, lineage: bool = False) -> DataFrame:
    """Latest row per non-NULL key of a dimension feed (silver SCD type 1)."""
    key = FEED_KEYS[feed]
    latest = latest_per_key(bronze.filter(F.col(key).isNotNull()), [key], SEQUENCE)
    rows = silver_rows(latest, feed)
    return rows if lineage else rows.drop(*LINE)


def current_bookings(bronze: DataFrame, columns: Sequence[str] | None = None, typed: bool = True) -> DataFrame:
    """Latest row per booking among rows with both ids, by arrival, file, line.

    Name the ``columns`` a report uses: the whole row travels through the reduction, so Spark can't prune it there.
    """
    if columns is not None:
        bronze = bronze.select(*dict.fromkeys(["booking_id", "passenger_id", *columns, *SEQUENCE]))
    kept = expect_or_drop(bronze, BOOKING_RULES)
    latest = latest_per_key(kept, ["booking_id"], SEQUENCE)
    return cast_columns(latest, BOOKING_TYPES) if typed else latest


def business_view(bookings: DataFrame, flights: DataFrame, passengers: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner-join silver bookings to the current flights, passengers and airports.

    Bookings missing any dimension drop out; each table's silver stamp is
    renamed ``<entity>_ingested_at_silver``. Dimensions hold one row per key,
    so repeated bookings stay repeated and nothing multiplies.
    """
    b = prefix_columns(bookings.drop(*LINEAGE), "bookings", [STAMP])
    f = prefix_columns(flights.drop(*LINEAGE), "flights", [STAMP])
    p = prefix_columns(passengers.drop(*LINEAGE), "passengers", [STAMP])
    a = prefix_columns(airports.drop(*LINEAGE), "airports", [STAMP])
    # Passengers come first: they are too many to be sent to every task, and so only the bookings are shuffled for them.
    joined = b.join(p, "passenger_id").join(f, "flight_id").join(a, "airport_id")
    order = (
        b.columns
        + [c for c in f.columns if c != "flight_id"]
        + [c for c in p.columns if c != "passenger_id"]
        + [c for c in a.columns if c != "airport_id"]
    )
    return joined.select(*order)
