"""Silver flows over bronze streams.

* Bookings: append-only. Rows without a booking or passenger id are dropped
  (counted per rule with ``observe``), amount and date are typed, and the rows
  are appended by the file sink, exactly once per micro-batch.
* Dimensions: keyed tables, one current row per key (SCD type 1). Each
  micro-batch is applied in ``foreachBatch``: the fail rule is probed first
  (its own action, so no optimizer rewrite can skip it); arrival days before the
  first violating day are merged (a row replaces the stored one only when its
  (stamp, file, line) is greater, so replays and out-of-order days change
  nothing); then the violation is raised and the stream stops with the table in
  its last good state. The table is replaced by repointing (see ``Warehouse``),
  so a replayed batch recomputes the same state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import utc_date
from tarmac.operators.latest import latest_per_key
from tarmac.operators.merge import merge_changes
from tarmac.operators.quality import ExpectationFailed, passes
from tarmac.operators.silver import BOOKING_RULES, DIMENSION_RULES, RUN_SEQUENCE, SILVER_SEQUENCE, silver_bookings, silver_rows
from tarmac.sources.bronze import FEED_KEYS, SEQUENCE
from tarmac.sources.warehouse import COMPRESSION, FEW_ROWS, Warehouse
from tarmac.streaming.progress import all_progress


def bronze_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Rows appended to a bronze Parquet folder as a stream; ``path`` may be a glob."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class FlowResult:
    table: str
    failed_rule: str | None = None
    first_failing_date: object = None
    metrics: dict | None = None


def refresh_silver_bookings(spark: SparkSession, bronze: DataFrame, table_path: str, checkpoint: str, now: str | None = None) -> FlowResult:
    """Append typed bookings with both ids to the silver table; counts violations per rule.

    Rows are stamped with their arrival time, or with ``now``, the time of this run.
    """
    observed = bronze.observe(
        "bookings_rules",
        *[F.count_if(~passes(rule)).alias(name) for name, rule in BOOKING_RULES.items()],
        F.count("*").alias("rows"),
    )
    query = (
        silver_bookings(observed, lineage=True, now=now)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("compression", COMPRESSION)
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    totals: dict[str, int] = {}
    for progress in all_progress(query):
        row = (progress.observedMetrics or {}).get("bookings_rules")
        for name, value in (row.asDict() if row is not None else {}).items():
            totals[name] = totals.get(name, 0) + int(value)
    return FlowResult("silver_bookings", metrics=totals)


def read_silver_bookings(spark: SparkSession, table_path: str) -> DataFrame | None:
    return _read_or_none(spark, table_path)


class KeyedFlow:
    """Applies micro-batches of a dimension feed to its keyed silver table."""

    def __init__(self, wh: Warehouse, feed: str, table: str, fail_on_null_key: bool = True, on_change=None, now: str | None = None):
        self.wh = wh
        self.feed = feed
        self.table = table
        self.key = FEED_KEYS[feed]
        self.rule_name, self.rule = DIMENSION_RULES[feed]
        self.fail_on_null_key = fail_on_null_key
        # Called with the keys of a batch after the table is replaced. A repeated batch changes nothing here, yet its
        # first attempt may have ended before the call, so all its keys are named each time.
        self.on_change = on_change
        self.now = now  # the stamp of this run's rows, instead of their arrival times

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge one batch; raise ``ExpectationFailed`` after applying the days before a violation."""
        bad_day = F.min(F.when(~passes(self.rule), utc_date("_ingested_at")))
        rows, first_bad = batch.agg(F.count("*"), bad_day if self.fail_on_null_key else F.lit(None)).first()
        good = batch.filter(F.col(self.key).isNotNull())
        if first_bad is not None:
            good = good.filter(utc_date("_ingested_at") < F.lit(first_bad))
        current = silver_rows(latest_per_key(good, [self.key], SEQUENCE), self.feed, self.now)
        target = self.wh.read(self.table)
        if target is None:
            self.wh.create(self.table, current, [self.key], rows=rows)
        else:
            sequence = SILVER_SEQUENCE if self.now is None else RUN_SEQUENCE
            changes = merge_changes(target, current, [self.key], sequence, few=rows <= FEW_ROWS).checkpoint(eager=True)
            self.wh.upsert(self.table, changes.drop("_action"), [self.key])
        if self.on_change is not None:
            self.on_change(self.feed, current.select(self.key))
        if first_bad is not None:
            raise ExpectationFailed(self.rule_name, first_failing_date=first_bad, detail=f"feed {self.feed}")

    def run(self, stream: DataFrame, checkpoint: str) -> FlowResult:
        """Process the available backlog and stop; a violation stops the flow, reported by rule."""
        query = (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as err:
            if self.rule_name in str(err):
                return FlowResult(self.table, failed_rule=self.rule_name)
            raise
        return FlowResult(self.table)


class CurrentBookingsFlow:
    """Keeps one current row per booking from the bronze bookings stream (latest version wins)."""

    def __init__(self, wh: Warehouse, table: str = "current_bookings"):
        self.wh = wh
        self.table = table

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        rows = silver_bookings(batch, lineage=True)
        latest = latest_per_key(rows, ["booking_id"], SILVER_SEQUENCE)
        target = self.wh.read(self.table)
        if target is None:
            self.wh.create(self.table, latest, ["booking_id"])
        else:
            few = batch.count() <= FEW_ROWS
            changes = merge_changes(target, latest, ["booking_id"], SILVER_SEQUENCE, few).checkpoint(eager=True)
            self.wh.upsert(self.table, changes.drop("_action"), ["booking_id"])

    def run(self, stream: DataFrame, checkpoint: str) -> FlowResult:
        query = (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return FlowResult(self.table)


def quality_counts(stream: DataFrame, feed: str) -> DataFrame:
    """Per-row quality flags of one bronze stream, in a shape shared by all feeds."""
    key = FEED_KEYS[feed]
    dropped = F.col(key).isNull()
    if feed == "bookings":
        dropped = ~(passes(BOOKING_RULES["rule1"]) & passes(BOOKING_RULES["rule2"]))
    return stream.select(
        F.lit(feed).alias("feed"),
        utc_date("_ingested_at").alias("arrival_date"),
        dropped.alias("dropped"),
        F.col("_rescued_data").isNotNull().alias("rescued"),
    )


def run_quality_counts(wh: Warehouse, streams: dict[str, DataFrame], checkpoint: str, table: str = "quality_counts") -> FlowResult:
    """Running counts per feed and arrival day; the full current counts are published after each batch.

    A stateful streaming aggregation: partial counts per micro-batch are folded
    into the state store (checkpointed), so late rows for an earlier day still
    count toward that day and a restart resumes the totals.
    """
    flags = None
    for feed, stream in streams.items():
        part = quality_counts(stream, feed)
        flags = part if flags is None else flags.unionByName(part)
    counts = flags.groupBy("feed", "arrival_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("dropped").alias("dropped_rows"),
        F.count_if("rescued").alias("rescued_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(table, batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return FlowResult(table)


class BusinessViewMaintainer:
    """Keeps the stored business view current as silver batches arrive.

    New bookings rows are joined to the current dimensions and added; when a
    dimension batch arrives, only the view rows for its keys are recomputed
    from silver bookings. Inner-join semantics are kept throughout, so the
    stored view always equals a full recomputation. Bookings and view rows carry
    their ``batch_id``, by which a repeated batch replaces what it stored before.
    """

    KEYS = {"flights": "flight_id", "passengers": "passenger_id", "airports": "airport_id"}

    def __init__(self, wh: Warehouse, view: str, bookings_path: str, dimension_tables: dict[str, str]):
        self.wh = wh
        self.view = view
        self.bookings_path = bookings_path
        self.dimension_tables = dimension_tables

    def _dims(self) -> dict[str, DataFrame] | None:
        dims = {feed: self.wh.read(table) for feed, table in self.dimension_tables.items()}
        return None if any(d is None for d in dims.values()) else dims

    def _join(self, bookings: DataFrame) -> DataFrame | None:
        from tarmac.operators.silver import business_view

        dims = self._dims()
        if dims is None:
            return None
        return business_view(bookings, dims["flights"], dims["passengers"], dims["airports"])

    def _store(self, rows: DataFrame, keep: DataFrame | None) -> None:
        self.wh.replace(self.view, rows if keep is None else keep.unionByName(rows))

    def on_bookings(self, new_rows: DataFrame, batch_id: int) -> None:
        new_rows.write.mode("overwrite").parquet(f"{self.bookings_path}/batch_id={batch_id}")
        of_batch = F.col("batch_id") == batch_id
        joined = self._join(read_silver_bookings(self.wh.spark, self.bookings_path).filter(of_batch))
        if joined is not None:
            current = self.wh.read(self.view)
            self._store(joined, None if current is None else current.filter(~of_batch))

    def on_dimension(self, feed: str, changed_keys: DataFrame) -> None:
        key = self.KEYS[feed]
        bookings = read_silver_bookings(self.wh.spark, self.bookings_path)
        if bookings is None:
            return
        affected = bookings.join(changed_keys, key, "left_semi")
        joined = self._join(affected)
        if joined is None:
            return
        current = self.wh.read(self.view)
        keep = None if current is None else current.join(changed_keys, key, "left_anti")
        self._store(joined, keep)
