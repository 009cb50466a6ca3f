"""Gold jobs: dimension and fact loads over the silver layer, and audits of the star.

Silver rows here are derived from the bronze tables with Spark (typed, NULL
keys set aside, stamped with their arrival time), keeping every version so a
load run sees exactly the silver state of its own time.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.values import micros_of, parse_amount, timestamp_at, utc_date
from tarmac.operators.dimensional import (
    DimensionLookup,
    DimensionSpec,
    FactSpec,
    LoadReport,
    correct_fact,
    fact_changes,
    load_dimension,
    load_fact,
    loaded_versions,
    lookup_dimensions,
    named_members,
    run_index,
)
from tarmac.operators.incremental import DEFAULT_MARK, changed_since, high_water_mark
from tarmac.operators.keys import assign_surrogate_keys
from tarmac.operators.quality import expect_or_drop
from tarmac.operators.silver import BOOKING_RULES, STAMP, current_dimension, silver_bookings, silver_rows
from tarmac.session import run_folder
from tarmac.sources.bronze import DIMENSION_FEEDS, FEED_KEYS, LINE, read_bronze
from tarmac.sources.warehouse import Warehouse

DIMENSIONS = {
    "flights": DimensionSpec("dimFlights", ("flight_id",), "dimFlightKey"),
    "passengers": DimensionSpec("dimPassengers", ("passenger_id",), "dimPassengerKey"),
    "airports": DimensionSpec("dimAirports", ("airport_id",), "dimAirportKey"),
}
FACT = FactSpec(
    table="factBookings",
    keys=("booking_id",),
    columns=("booking_id", "amount", "booking_date", STAMP, "airport_id", "flight_id", "passenger_id"),
    lookups=(
        DimensionLookup("dimPassengers", "dimPassengerKey", (("passenger_id", "passenger_id"),)),
        DimensionLookup("dimFlights", "dimFlightKey", (("flight_id", "flight_id"),)),
        DimensionLookup("dimAirports", "dimAirportKey", (("airport_id", "airport_id"),)),
    ),
)
# The two scheduled runs of the gold job: a first load, then an incremental one.
RUN_1 = "2025-04-01 00:00:00"
RUN_2 = "2025-07-01 00:00:00"


def dimension_versions(bronze: DataFrame, feed: str) -> DataFrame:
    """Every silver version of a dimension feed: non-NULL keys, typed, stamped, with lineage."""
    key = FEED_KEYS[feed]
    return silver_rows(bronze.filter(F.col(key).isNotNull()), feed)


def booking_versions(bronze: DataFrame) -> DataFrame:
    """Silver bookings with lineage: every row with both ids, typed and stamped."""
    return silver_bookings(bronze, lineage=True)


class GoldJob:
    """Inputs and a warehouse for gold loads, in a new folder or in the ``folder`` of earlier loads."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, folder: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.wh = Warehouse(spark, folder or run_folder(spark, name))
        self._versions: dict[str, DataFrame] = {}

    def versions(self, feed: str) -> DataFrame:
        if feed not in self._versions:
            bronze = read_bronze(self.spark, self.tables_dir, feed)
            self._versions[feed] = booking_versions(bronze) if feed == "bookings" else dimension_versions(bronze, feed)
        return self._versions[feed]

    def load_dimension(self, feed: str, runs: list[str], since: str | None = None) -> LoadReport:
        return load_dimension(self.wh, DIMENSIONS[feed], self.versions(feed), runs, since)

    def load_fact(self, runs: list[str], since: str | None = None) -> LoadReport:
        return load_fact(self.wh, FACT, self.versions("bookings"), runs, since)

    def load_all(self, runs: list[str]) -> dict[str, LoadReport]:
        reports = {feed: self.load_dimension(feed, runs) for feed in DIMENSION_FEEDS}
        reports["bookings"] = self.load_fact(runs)
        return reports

    def read(self, table: str) -> DataFrame:
        return self.wh.read(table)


def _two_dimension_runs(spark: SparkSession, tables_dir: str, feed: str) -> GoldJob:
    job = GoldJob(spark, tables_dir, f"gold-dim-{feed}")
    for run in (RUN_1, RUN_2):
        job.load_dimension(feed, [run])
    return job


def gold_dim_flights_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights dimension after a first load (2025-04-01) and an incremental load (2025-07-01)."""
    return _two_dimension_runs(spark, tables_dir, "flights").read("dimFlights")


def gold_dim_passengers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers dimension after a first load and an incremental load."""
    return _two_dimension_runs(spark, tables_dir, "passengers").read("dimPassengers")


def gold_dim_airports_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports dimension after a first load and an incremental load."""
    return _two_dimension_runs(spark, tables_dir, "airports").read("dimAirports")


def gold_load_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold job's dimension step for all three dimensions, two runs each, summarised."""
    job = GoldJob(spark, tables_dir, "gold-dims")
    rows = []
    for feed in DIMENSION_FEEDS:
        job.load_dimension(feed, [RUN_1])
        second = job.load_dimension(feed, [RUN_2])
        spec = DIMENSIONS[feed]
        stats = job.read(spec.table).agg(F.count("*").alias("members"), F.max(spec.surrogate_key).alias("max_key")).first()
        rows.append((spec.table, stats["members"], stats["max_key"], second.inserted, second.updated))
    return spark.createDataFrame(
        rows, "dimension string, members bigint, max_key bigint, new_in_run_2 bigint, updated_in_run_2 bigint"
    )


def _two_full_runs(spark: SparkSession, tables_dir: str, name: str) -> GoldJob:
    job = GoldJob(spark, tables_dir, name)
    for run in (RUN_1, RUN_2):
        job.load_all([run])
    return job


def gold_fact_bookings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings fact after two runs, each loading the dimensions first."""
    return _two_full_runs(spark, tables_dir, "gold-fact").read("factBookings")


def gold_dim_backdated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights dimension rerun from 2025-03-01 instead of its mark; current rows stay."""
    job = _two_dimension_runs(spark, tables_dir, "flights")
    job.load_dimension("flights", ["2025-07-02 00:00:00"], since="2025-03-01 00:00:00")
    return job.read("dimFlights")


def gold_fact_backdated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings fact rerun from 2025-03-01; only strictly newer rows replace."""
    job = _two_full_runs(spark, tables_dir, "gold-fact-backdated")
    job.load_fact(["2025-07-02 00:00:00"], since="2025-03-01 00:00:00")
    return job.read("factBookings")


def empty_dimension_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports load into an existing, typed, empty table: behaves as a first load."""
    job = GoldJob(spark, tables_dir, "gold-empty-target")
    spec = DIMENSIONS["airports"]
    versions = job.versions("airports")
    attrs = [c for c in versions.columns if c not in spec.tie_break]
    typed = versions.select(
        *attrs,
        F.lit(None).cast("long").alias(spec.surrogate_key),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    job.wh.create_empty(spec.table, typed, spec.keys)
    job.load_dimension("airports", [RUN_2])
    return job.read(spec.table)


def load_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark, greatest surrogate key and row count of each gold table after the first run."""
    job = GoldJob(spark, tables_dir, "gold-bookmarks")
    job.load_all([RUN_1])
    specs = [(DIMENSIONS[f].table, DIMENSIONS[f].surrogate_key) for f in DIMENSION_FEEDS]
    specs += [(FACT.table, None), ("missing", "missing_key")]
    frames = []
    for table, sk in specs:
        df = job.wh.read(table)
        if df is None:
            frames.append(
                spark.range(1).select(
                    F.lit(table).alias("table_name"),
                    F.lit(DEFAULT_MARK).cast("timestamp").alias("mark"),
                    F.lit(0).cast("bigint").alias("max_key"),
                    F.lit(0).cast("bigint").alias("row_count"),
                )
            )
            continue
        frames.append(
            df.agg(
                F.coalesce(F.max(STAMP), F.lit(DEFAULT_MARK).cast("timestamp")).alias("mark"),
                (F.coalesce(F.max(sk), F.lit(0)) if sk else F.lit(None)).cast("bigint").alias("max_key"),
                F.count("*").cast("bigint").alias("row_count"),
            ).select(F.lit(table).alias("table_name"), "mark", "max_key", "row_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_new_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed silver flights after the first run, split into keyed and new members."""
    job = GoldJob(spark, tables_dir, "gold-split")
    job.load_dimension("flights", [RUN_1])
    target = job.read("dimFlights")
    mark = high_water_mark(target, STAMP)
    changed = changed_since(current_dimension(read_bronze(spark, tables_dir, "flights"), "flights"), STAMP, mark)
    looked_up = changed.select("flight_id").join(target.select("flight_id", "dimFlightKey", "created_at"), "flight_id", "left")
    return looked_up.select("flight_id", "dimFlightKey", "created_at", F.col("dimFlightKey").isNull().alias("is_new"))


def assign_surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights known before 2025-04-01 keyed 1..n, later ones keyed above, in flight_id order."""
    bronze = read_bronze(spark, tables_dir, "flights").filter(F.col("flight_id").isNotNull())
    first_seen = bronze.groupBy("flight_id").agg(F.min("_ingested_at").alias("first"))
    is_new = F.col("first") >= timestamp_at("2025-04-01 00:00:00")
    existing = assign_surrogate_keys(first_seen.filter(~is_new).select("flight_id"), ["flight_id"], "dim_key", 0)
    n = existing.count()
    new = assign_surrogate_keys(first_seen.filter(is_new).select("flight_id"), ["flight_id"], "dim_key", n)
    return existing.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def lookup_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver bookings row with the three dimension keys, NULL when unknown."""
    job = GoldJob(spark, tables_dir, "gold-lookup")
    for feed in DIMENSION_FEEDS:
        spec = DIMENSIONS[feed]
        key = FEED_KEYS[feed]
        members = read_bronze(spark, tables_dir, feed).filter(F.col(key).isNotNull()).select(key).distinct()
        keyed = assign_surrogate_keys(members, [key], spec.surrogate_key, 0)
        job.wh.create(spec.table, keyed.withColumn("created_at", F.lit(None).cast("timestamp")))
    facts = silver_bookings(read_bronze(spark, tables_dir, "bookings"))
    out = lookup_dimensions(facts, job.wh, FACT.lookups)
    return out.select("booking_id", "flight_id", "passenger_id", "airport_id", "dimFlightKey", "dimPassengerKey", "dimAirportKey")


def surrogate_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the star after two runs: unique dense keys, unique members, no dangling fact keys.

    Each measure is one aggregation whose single-row result is collected; the
    report itself is three rows.
    """
    job = _two_full_runs(spark, tables_dir, "gold-integrity")
    fact = job.read(FACT.table)
    rows = []
    for feed in DIMENSION_FEEDS:
        spec = DIMENSIONS[feed]
        dim = job.read(spec.table)
        key, sk = spec.keys[0], spec.surrogate_key
        stats = dim.agg(F.count("*").alias("members"), F.max(sk).alias("max_key"), F.min(sk).alias("min_key")).first()
        distinct_keys = dim.groupBy(sk).count().count()
        dup_naturals = dim.groupBy(key).count().filter("count > 1").count()
        fact_keys = fact.groupBy(sk).agg(F.count("*").alias("n"))
        dangling = (
            fact_keys.filter(F.col(sk).isNotNull()).join(dim.select(sk), sk, "left_anti").agg(F.sum("n").alias("n")).first()["n"]
        ) or 0
        nulls = fact_keys.filter(F.col(sk).isNull()).agg(F.sum("n").alias("n")).first()["n"] or 0
        members, max_key, min_key = stats["members"], stats["max_key"], stats["min_key"]
        dense = distinct_keys == members and (members == 0 or (min_key == 1 and max_key == members))
        rows.append((spec.table, members, distinct_keys, max_key, dup_naturals, dangling, nulls, dense))
    return spark.createDataFrame(
        rows,
        "dimension string, members bigint, distinct_keys bigint, max_key bigint, duplicate_natural_keys bigint, "
        "dangling_fact_keys bigint, null_fact_keys bigint, dense boolean",
    )


def _missing_keys(fact: DataFrame, job: GoldJob) -> DataFrame:
    """Fact rows with a NULL key, with the names of NULL keys whose member now exists."""
    out = fact
    for lk in FACT.lookups:
        fact_col, dim_col = lk.join_keys[0]
        members = job.read(lk.table).select(F.col(dim_col).alias(f"_m_{fact_col}"), F.lit(True).alias(f"_has_{fact_col}"))
        out = out.join(members, F.col(fact_col) == F.col(f"_m_{fact_col}"), "left").drop(f"_m_{fact_col}")
    null_keys = F.filter(F.array(*[F.when(F.col(lk.surrogate_key).isNull(), F.lit(lk.surrogate_key)) for lk in FACT.lookups]),
                         lambda x: x.isNotNull())
    resolvable = F.filter(
        F.array(*[
            F.when(F.col(lk.surrogate_key).isNull() & F.col(f"_has_{lk.join_keys[0][0]}").isNotNull(), F.lit(lk.surrogate_key))
            for lk in FACT.lookups
        ]),
        lambda x: x.isNotNull(),
    )
    return out.select("booking_id", null_keys.alias("null_keys"), resolvable.alias("resolvable")).filter(F.size("null_keys") > 0)


def fact_rows_missing_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows left with a NULL dimension key and which of those members have since arrived."""
    job = _two_full_runs(spark, tables_dir, "gold-missing-keys")
    return _missing_keys(job.read(FACT.table), job)


def repair_fact_keys(job: GoldJob) -> DataFrame:
    """Fill NULL fact keys from the dimensions by exact natural key; nothing else changes.

    Returns the repaired rows. Only parts of the fact that hold one are written anew.
    """
    fact = job.read(FACT.table)
    keys = [lk.surrogate_key for lk in FACT.lookups]
    out = fact.where(F.greatest(*(F.col(k).isNull() for k in keys))).withColumns({f"_before_{k}": F.col(k) for k in keys})
    for i, lk in enumerate(FACT.lookups):
        fact_col, dim_col = lk.join_keys[0]
        members = job.read(lk.table).select(F.col(dim_col).alias(f"_m{i}"), F.col(lk.surrogate_key).alias(f"_k{i}"))
        out = (
            out.join(members, (F.col(fact_col) == F.col(f"_m{i}")) & F.col(lk.surrogate_key).isNull(), "left")
            .withColumn(lk.surrogate_key, F.coalesce(F.col(lk.surrogate_key), F.col(f"_k{i}")))
            .drop(f"_m{i}", f"_k{i}")
        )
    filled = F.greatest(*(F.col(k).isNotNull() & F.col(f"_before_{k}").isNull() for k in keys))
    repaired = out.where(filled).select(*fact.columns).checkpoint(eager=True)
    job.wh.upsert(FACT.table, repaired, FACT.keys)
    return repaired


def repair_fact_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after two runs with late-arriving members' keys filled in place."""
    job = _two_full_runs(spark, tables_dir, "gold-repair")
    repair_fact_keys(job)
    return job.read(FACT.table)


def fact_reprocess_after_rule_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after two runs, with its amounts typed anew by a rule that reads decimal commas."""
    job = _two_full_runs(spark, tables_dir, "gold-reprocess")
    rows = expect_or_drop(read_bronze(spark, tables_dir, "bookings"), BOOKING_RULES)
    retyped = rows.select("booking_id", F.col("_ingested_at").alias(STAMP), *LINE, parse_amount("amount", decimal_comma=True).alias("amount"))
    job.wh.create("silver_bookings_retyped", retyped)
    correct_fact(job.wh, FACT, job.read("silver_bookings_retyped"), ["amount"])
    return job.read(FACT.table)


def daily_runs(first: date, last: date) -> list[str]:
    """Run times of a daily schedule: the midnight after each date."""
    days = (last - first).days + 1
    return [(first + timedelta(days=i + 1)).isoformat() + " 00:00:00" for i in range(days)]


SCHEDULE = daily_runs(date(2025, 1, 1), date(2025, 6, 30))


def replay_dimension_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers dimension after one scheduled load per day, caught up in one pass."""
    job = GoldJob(spark, tables_dir, "gold-replay-dims")
    job.load_dimension("passengers", SCHEDULE)
    return job.read("dimPassengers")


def replay_fact_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings fact after daily dimension-then-fact loads, caught up in one pass."""
    job = GoldJob(spark, tables_dir, "gold-replay-fact")
    job.load_all(SCHEDULE)
    return job.read(FACT.table)


def late_member_repairs(job: GoldJob, runs: list[str]) -> DataFrame:
    """Which members filled how many NULL fact keys at each of ``runs``, if keys are repaired after every run's loads.

    A booking's version stands in the fact from the run that loaded it until the run that loads the next one. A member
    that enters its dimension in between fills the version's key then. Versions are counted by natural key and runs
    before they meet the members, so a key that most bookings name is one row by then.
    """
    cutoffs = [micros_of(run) for run in runs]
    rows = job.versions("bookings").where(F.col(STAMP) < timestamp_at(cutoffs[-1])).withColumn("run", run_index(STAMP, cutoffs))
    facts = [lk.join_keys[0][0] for lk in FACT.lookups]
    loaded = rows.groupBy(*FACT.keys, "run").agg(F.max_by(F.struct(*facts), F.struct(STAMP, *LINE)).alias("row"))
    until = F.lead("run", 1, len(cutoffs) + 1).over(Window.partitionBy(*FACT.keys).orderBy("run"))
    stood = loaded.select("row.*", "run", until.alias("until"))
    reports = []
    for lookup in FACT.lookups:
        fact_col, dim_col = lookup.join_keys[0]
        counts = stood.groupBy(F.col(fact_col).alias("natural_key"), "run", "until").agg(F.count("*").alias("n"))
        entered = run_index("created_at", cutoffs, inclusive=True)
        members = job.read(lookup.table).select(
            F.col(dim_col).alias("natural_key"), F.col(lookup.surrogate_key).alias("surrogate_key"), "created_at", entered.alias("entered")
        )
        filled = counts.join(members, "natural_key").where("run < entered and entered < until")
        reports.append(
            filled.groupBy("created_at", "natural_key", "surrogate_key").agg(F.sum("n").alias("repaired_rows"))
            .select(F.date_sub(utc_date("created_at"), 1).alias("run_date"), F.lit(lookup.table).alias("dimension"),
                    "natural_key", "surrogate_key", "repaired_rows")
        )
    return reduce(DataFrame.unionByName, reports)


def fact_late_dimension_repair_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily loads with a repair of NULL fact keys after each, caught up in one pass: what each late member filled."""
    job = GoldJob(spark, tables_dir, "gold-late-members")
    job.load_all(SCHEDULE)
    report = late_member_repairs(job, SCHEDULE)
    repair_fact_keys(job)
    return report


def publish_fact_changes(job: GoldJob, runs: list[str], feed: str = "factBookings_changes") -> DataFrame:
    """Load dimensions and fact for ``runs``, adding what each run changed in the fact to the stored ``feed``.

    Changes are published before the fact takes them. If a load is cut off in between, its repetition finds the day in
    the feed and only completes the fact.
    """
    for dimension in DIMENSION_FEEDS:
        job.load_dimension(dimension, runs)
    changes = fact_changes(job.wh, FACT, job.versions("bookings"), runs)
    job.wh.append(feed, changes.withColumn("run_date", F.date_sub(utc_date("run_at"), 1)).drop("run_at"), "run_date")
    job.load_fact(runs)
    published = job.read(feed)
    return published.select("run_date", *(c for c in published.columns if c != "run_date"))


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily load changed in the bookings fact, for systems that apply changes instead of copying the table."""
    return publish_fact_changes(GoldJob(spark, tables_dir, "gold-change-feed"), SCHEDULE)


def load_with_inferred_members(job: GoldJob, runs: list[str]) -> None:
    """Load the star so that every fact finds its members: those still unknown get placeholders before the fact loads."""
    versions = loaded_versions(job.wh, FACT, job.versions("bookings"), runs).checkpoint()
    for lookup in FACT.lookups:
        feed = next(f for f, spec in DIMENSIONS.items() if spec.table == lookup.table)
        load_dimension(job.wh, DIMENSIONS[feed], job.versions(feed), runs, named=named_members(versions, lookup))
    job.load_fact(runs)


def inferred_members(job: GoldJob) -> DataFrame:
    """Every member of the three dimensions, whether it is still a placeholder, and how many facts name it."""
    fact, reports = job.read(FACT.table), []
    for lookup in FACT.lookups:
        fact_col, dim_col = lookup.join_keys[0]
        named = fact.groupBy(F.col(fact_col).alias("natural_key")).agg(F.count("*").alias("n"))
        members = job.read(lookup.table).select(
            F.lit(lookup.table).alias("dimension"), F.col(dim_col).alias("natural_key"), F.col(lookup.surrogate_key).alias("surrogate_key"),
            F.col(STAMP).isNull().alias("placeholder"), "created_at",
        )
        reports.append(members.join(named, "natural_key", "left").select(*members.columns, F.coalesce("n", F.lit(0)).cast("long").alias("fact_rows")))
    return reduce(DataFrame.unionByName, reports)


def gold_load_inferred_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members left by daily loads that put placeholders in for members which bookings name before they arrive."""
    job = GoldJob(spark, tables_dir, "gold-inferred")
    load_with_inferred_members(job, SCHEDULE)
    return inferred_members(job)
