"""Business reports over the current bookings and the current dimension rows.

"Current bookings" are the latest version of each booking among rows that
carry both a booking id and a passenger id, ordered by arrival stamp, then
file, then line. Every report aggregates before it joins, so a hot airport or
flight is reduced by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.values import micros_of, parse_amount, parse_date, parse_whole_number, timestamp_at, utc_date
from tarmac.operators.dimensional import run_index
from tarmac.operators.history import value_at, value_timeline, versions
from tarmac.operators.latest import latest_per_key
from tarmac.operators.quality import expect_or_drop
from tarmac.operators.silver import BOOKING_RULES, business_view, current_bookings, current_dimension, silver_bookings
from tarmac.sources.bronze import LINE, SEQUENCE, data_columns, read_bronze

MONTH_CLOSES = [f"2025-{month:02d}-01 00:00:00" for month in range(2, 8)]


def daily_revenue_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue per airport and booking date; NULL is a group of its own."""
    cur = current_bookings(read_bronze(spark, tables_dir, "bookings"), ["airport_id", "booking_date", "amount"])
    return cur.groupBy("airport_id", "booking_date").agg(
        F.count("*").alias("bookings"),
        F.sum("amount").alias("revenue"),
    )


def revenue_by_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per booking month as known at each month-end close, with what changed since the close before.

    A booking is first reduced to the versions that stood at a close, at most one for each. A month that has lost all
    its bookings since the close before still gets its row; NULL is a month of its own.
    """
    closes = [micros_of(c) for c in MONTH_CLOSES]
    rows = expect_or_drop(read_bronze(spark, tables_dir, "bookings"), BOOKING_RULES).where(F.col("_ingested_at") < timestamp_at(closes[-1]))
    values = F.struct(F.trunc(parse_date("row.booking_date"), "month").alias("month"), parse_amount("row.amount").alias("amount"))
    versions_at = (
        rows.groupBy("booking_id", run_index("_ingested_at", closes).alias("close"))
        .agg(F.max_by(F.struct("booking_date", "amount"), F.struct(*SEQUENCE)).alias("row"))
        .select("booking_id", "close", values.alias("now"))
    )
    by_close = Window.partitionBy("booking_id").orderBy("close")
    last_close = F.lead("close", 1, len(closes) + 1).over(by_close) - 1
    stood = versions_at.select("close", "now", F.lag("now").over(by_close).alias("replaced"), last_close.alias("last")).select(
        "close", "now", "replaced", F.explode(F.sequence("close", "last")).alias("at")
    ).withColumn("before", F.when(F.col("at") == F.col("close"), F.col("replaced")).otherwise(F.col("now")))
    new, same_month = F.col("before").isNull(), F.col("before.month").eqNullSafe(F.col("now.month"))
    moved = ~new & ~same_month

    def entry(month: str, amount: Column, **flags: Column) -> Column:
        return F.struct(F.col(month).alias("booking_month"), amount.alias("amount"), *(flags[f].cast("int").alias(f) for f in flags))

    no = F.lit(False)
    repriced = ~new & same_month & ~F.col("before.amount").eqNullSafe(F.col("now.amount"))
    here = entry("now.month", F.col("now.amount"), bookings=F.lit(True), added=new, repriced=repriced, moved_in=moved, moved_out=no)
    left = entry("before.month", F.lit(None).cast("double"), bookings=no, added=no, repriced=no, moved_in=no, moved_out=F.lit(True))
    entries = stood.select("at", F.explode(F.when(moved, F.array(here, left)).otherwise(F.array(here))).alias("e")).select("at", "e.*")
    return entries.groupBy("at", "booking_month").agg(
        F.sum("bookings").alias("bookings"), F.sum("amount").alias("revenue"),
        *(F.sum(c).alias(c) for c in ("added", "repriced", "moved_in", "moved_out")),
    ).select(F.element_at(F.array(*(timestamp_at(c) for c in closes)), F.col("at")).alias("close_at"), "booking_month",
             "bookings", "revenue", "added", "repriced", "moved_in", "moved_out")


def booking_tier_when_booked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current booking with the loyalty tier its passenger held when it first arrived, and holds now."""
    bookings = read_bronze(spark, tables_dir, "bookings")
    passengers = read_bronze(spark, tables_dir, "passengers").where(F.col("passenger_id").isNotNull())
    columns = data_columns(passengers)
    observed = latest_per_key(passengers.select(*columns, *SEQUENCE), ["passenger_id", "_ingested_at"], LINE)
    history = versions(observed, ["passenger_id"], "_ingested_at", columns)
    # Only rows with a passenger can be current, but all tell when a booking was first known.
    order = F.when(F.col("passenger_id").isNotNull(), F.struct(*SEQUENCE))
    current = (
        bookings.where(F.col("booking_id").isNotNull()).groupBy("booking_id")
        .agg(F.max_by(F.struct("passenger_id", "amount"), order).alias("latest"), F.min("_ingested_at").alias("booked_at"))
        .where(F.col("latest").isNotNull())
        .select("booking_id", "latest.passenger_id", parse_amount("latest.amount").alias("amount"), "booked_at")
    )
    tiers = value_timeline(history, ["passenger_id"], "loyalty_tier", "tiers")
    return current.join(tiers, "passenger_id", "left").select(
        "booking_id", "passenger_id", "amount", "booked_at",
        value_at(F.col("tiers"), F.col("booked_at"), "loyalty_tier").alias("tier_when_booked"),
        F.try_element_at("tiers", F.lit(-1))["loyalty_tier"].alias("tier_now"),
    )


def flight_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings per known flight against its seat count."""
    per_flight = (
        current_bookings(read_bronze(spark, tables_dir, "bookings"), ["flight_id"], typed=False)
        .filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count("*").alias("bookings"))
    )
    flights = current_dimension(read_bronze(spark, tables_dir, "flights"), "flights").select(
        "flight_id", parse_whole_number("seats").alias("seats")
    )
    return per_flight.join(flights, "flight_id").select(
        "flight_id",
        "bookings",
        "seats",
        F.when(F.col("seats") > 0, F.col("bookings") / F.col("seats")).alias("load_factor"),
    )


def passenger_booking_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger: current bookings, spend, booking date range and loyalty tier."""
    per_passenger = (
        current_bookings(read_bronze(spark, tables_dir, "bookings"), ["booking_date", "amount"])
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("amount").alias("total_amount"),
            F.min("booking_date").alias("first_booking_date"),
            F.max("booking_date").alias("last_booking_date"),
        )
    )
    tiers = current_dimension(read_bronze(spark, tables_dir, "passengers"), "passengers").select(
        "passenger_id", "loyalty_tier"
    )
    return per_passenger.join(tiers, "passenger_id", "left").select(
        "passenger_id", "bookings", "total_amount", "first_booking_date", "last_booking_date", "loyalty_tier"
    )


def late_arriving_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings made more than 30 days before the booking first arrived.

    One grouped pass per booking: the first arrival over all its rows and the
    current version among rows with a passenger, with no self-join.
    """
    bronze = read_bronze(spark, tables_dir, "bookings").filter(F.col("booking_id").isNotNull())
    with_passenger = F.col("passenger_id").isNotNull()
    per_booking = bronze.groupBy("booking_id").agg(
        F.min("_ingested_at").alias("first_stamp"),
        F.max_by("booking_date", F.when(with_passenger, F.struct(*SEQUENCE))).alias("booking_date_raw"),
        F.count_if(with_passenger).alias("versions"),
    )
    return (
        per_booking.filter(F.col("versions") > 0)
        .select(
            "booking_id",
            parse_date("booking_date_raw").alias("booking_date"),
            utc_date("first_stamp").alias("first_arrival"),
        )
        .withColumn("lag_days", F.datediff("first_arrival", "booking_date"))
        .filter(F.col("lag_days") > 30)
    )


def _key_set(spark: SparkSession, tables_dir: str, feed: str, key: str, flag: str) -> DataFrame:
    return (
        read_bronze(spark, tables_dir, feed)
        .filter(F.col(key).isNotNull())
        .select(key)
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def orphan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings whose flight, passenger or airport is unknown to silver."""
    cur = current_bookings(read_bronze(spark, tables_dir, "bookings"), ["flight_id", "airport_id"], typed=False).select(
        "booking_id", "flight_id", "passenger_id", "airport_id"
    )
    joined = (
        cur.join(_key_set(spark, tables_dir, "flights", "flight_id", "_f"), "flight_id", "left")
        .join(_key_set(spark, tables_dir, "passengers", "passenger_id", "_p"), "passenger_id", "left")
        .join(_key_set(spark, tables_dir, "airports", "airport_id", "_a"), "airport_id", "left")
    )
    out = joined.select(
        "booking_id",
        "flight_id",
        "passenger_id",
        "airport_id",
        F.col("_f").isNull().alias("missing_flight"),
        F.col("_p").isNull().alias("missing_passenger"),
        F.col("_a").isNull().alias("missing_airport"),
    )
    return out.filter(F.col("missing_flight") | F.col("missing_passenger") | F.col("missing_airport"))


def silver_business_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide view: silver bookings inner-joined to the current dimensions."""
    return business_view(
        silver_bookings(read_bronze(spark, tables_dir, "bookings")),
        current_dimension(read_bronze(spark, tables_dir, "flights"), "flights"),
        current_dimension(read_bronze(spark, tables_dir, "passengers"), "passengers"),
        current_dimension(read_bronze(spark, tables_dir, "airports"), "airports"),
    )


def parse_booking_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed amount and date per bronze line, with whether each raw value parsed."""
    lines = (
        read_bronze(spark, tables_dir, "bookings")
        .groupBy("_source_file", "_line_no")
        .agg(F.first("booking_id").alias("booking_id"), F.first("amount").alias("a"), F.first("booking_date").alias("d"))
    )
    return lines.select(
        "_source_file",
        "_line_no",
        "booking_id",
        parse_amount("a").alias("amount"),
        parse_date("d").alias("booking_date"),
        (F.col("a").isNotNull() & parse_amount("a").isNotNull()).alias("amount_ok"),
        (F.col("d").isNotNull() & parse_date("d").isNotNull()).alias("date_ok"),
    )
