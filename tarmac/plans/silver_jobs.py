"""Silver jobs: the streaming flows over the bronze tables, and the business view.

The bronze tables are read as streams; each flow keeps its own checkpoint, so
a rerun reads only rows appended since and a restart applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.silver import business_view
from tarmac.operators.silver import silver_bookings as silver_bookings_rows_of
from tarmac.session import run_folder
from tarmac.sources.bronze import DIMENSION_FEEDS, FEED_KEYS, LINEAGE, bronze_path, read_bronze
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.history import HistoryFlow
from tarmac.streaming.silver import (
    CurrentBookingsFlow,
    FlowResult,
    KeyedFlow,
    bronze_stream,
    read_silver_bookings,
    refresh_silver_bookings,
    run_quality_counts,
)

BUSINESS_VIEW = "silver_business_materialized"


class SilverJob:
    """Checkpoints, tables and flows of one silver pipeline.

    Each object starts from nothing in a new folder, unless ``folder`` names the one of an earlier run to go on with.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, folder: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = (folder or run_folder(spark, name)).rstrip("/")
        self.wh = Warehouse(spark, self.root)

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/checkpoints/{flow}"

    @property
    def bookings_path(self) -> str:
        return f"{self.root}/silver_bookings"

    def stream(self, feed: str, max_files: int | None = None) -> DataFrame:
        schema = read_bronze(self.spark, self.tables_dir, feed).schema
        # As a glob the path also stands for a table that is one file.
        path = bronze_path(self.tables_dir, feed)
        return bronze_stream(self.spark, f"{path[:-1]}[{path[-1]}]", schema, max_files)

    def refresh_bookings(self) -> FlowResult:
        return refresh_silver_bookings(self.spark, self.stream("bookings"), self.bookings_path, self.checkpoint("silver_bookings"))

    def refresh_dimension(self, feed: str, fail_on_null_key: bool = True, stream: DataFrame | None = None) -> FlowResult:
        flow = KeyedFlow(self.wh, feed, f"silver_{feed}", fail_on_null_key)
        return flow.run(stream if stream is not None else self.stream(feed), self.checkpoint(f"silver_{feed}"))

    def silver_bookings(self) -> DataFrame:
        return read_silver_bookings(self.spark, self.bookings_path)

    def dimension(self, feed: str) -> DataFrame:
        return self.wh.read(f"silver_{feed}")

    def materialize_view(self) -> None:
        """Store the full business view, replacing what an earlier refresh stored."""
        view = business_view(
            self.silver_bookings(), self.dimension("flights"), self.dimension("passengers"), self.dimension("airports")
        )
        self.wh.replace(BUSINESS_VIEW, view)

    def dimension_files(self) -> dict[str, list[str]]:
        """The files that each dimension's bronze table has now."""
        return {feed: read_bronze(self.spark, self.tables_dir, feed).inputFiles() for feed in DIMENSION_FEEDS}

    def refresh_view(self, dimension_files: dict[str, list[str]]) -> None:
        """Bring the stored business view up to date, joining only bookings that are new or name a changed member.

        ``dimension_files`` are from before the silver flows ran, so that silver has taken all of them. Files that the
        stored view was not made from tell what is new. Without any, the view stays as it is.
        """
        bookings = self.silver_bookings()
        files = {"bookings": bookings.inputFiles(), **dimension_files}
        origin = self.spark.createDataFrame([(feed, file) for feed in files for file in files[feed]], "feed string, file string").coalesce(1)
        dimensions = [self.dimension(feed) for feed in DIMENSION_FEEDS]
        stored = self.wh.origin(BUSINESS_VIEW)
        known = {(r["feed"], r["file"]) for r in stored.collect()} if stored is not None else set()
        if not known or known - {(feed, file) for feed in files for file in files[feed]}:  # nothing stored, or files were replaced
            self.wh.replace(BUSINESS_VIEW, business_view(bookings, *dimensions), origin)
            return
        new = {feed: [file for file in files[feed] if (feed, file) not in known] for feed in files}
        if not any(new.values()):
            return
        view = self.wh.read(BUSINESS_VIEW)
        kept, earlier, affected = view, self._files(bookings, [f for f in files["bookings"] if ("bookings", f) in known]), F.lit(False)
        for feed in DIMENSION_FEEDS:
            key = FEED_KEYS[feed]
            changed = self._files(read_bronze(self.spark, self.tables_dir, feed), new[feed]).select(key).dropna().distinct()
            kept = kept.join(changed, key, "left_anti")
            earlier = earlier.join(changed.withColumn(f"_{feed}", F.lit(True)), key, "left")
            affected |= F.col(f"_{feed}").isNotNull()
        joined = self._files(bookings, new["bookings"]).unionByName(earlier.where(affected).select(*bookings.columns))
        self.wh.replace(BUSINESS_VIEW, kept.unionByName(business_view(joined, *dimensions)).select(*view.columns), origin)

    def _files(self, table: DataFrame, files: list[str]) -> DataFrame:
        """The rows of ``table`` that are in ``files``."""
        return self.spark.read.schema(table.schema).parquet(*files) if files else table.limit(0)


def _without_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE)


def silver_bookings_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze bookings into the append-only silver table; a rerun appends nothing."""
    job = SilverJob(spark, tables_dir, "silver-bookings")
    job.refresh_bookings()
    job.refresh_bookings()
    return _without_lineage(job.silver_bookings())


def _dimension_cdc(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    job = SilverJob(spark, tables_dir, f"silver-{feed}")
    job.refresh_dimension(feed)
    return _without_lineage(job.dimension(feed))


def silver_flights_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed silver flights from the bronze stream; a NULL flight_id fails its day and stops the flow."""
    return _dimension_cdc(spark, tables_dir, "flights")


def silver_passengers_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed silver passengers from the bronze stream; a NULL passenger_id fails the flow."""
    return _dimension_cdc(spark, tables_dir, "passengers")


def silver_airports_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed silver airports from the bronze stream; a NULL airport_id fails the flow."""
    return _dimension_cdc(spark, tables_dir, "airports")


def silver_passengers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each passenger with its period, from the bronze stream; a restart applies nothing twice."""
    job = SilverJob(spark, tables_dir, "passengers-history")
    for _ in range(2):
        flow = HistoryFlow(job.wh, "passengers")
        flow.run(job.stream("passengers"), job.checkpoint(flow.table))
    return job.wh.read(flow.table)


def silver_refresh_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver refresh: every flow runs on its own, then the business view is stored."""
    job = SilverJob(spark, tables_dir, "silver-all")
    results = [job.refresh_bookings()] + [job.refresh_dimension(feed) for feed in DIMENSION_FEEDS]
    job.materialize_view()
    rows = [("silver_bookings", job.silver_bookings().count(), results[0].failed_rule)]
    for feed, result in zip(DIMENSION_FEEDS, results[1:]):
        rows.append((f"silver_{feed}", job.dimension(feed).count(), result.failed_rule))
    rows.append((BUSINESS_VIEW, job.wh.read(BUSINESS_VIEW).count(), None))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, failed_rule string")


def silver_business_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored business view after two refreshes; each refresh replaces the whole table."""
    job = SilverJob(spark, tables_dir, "silver-materialize")
    job.refresh_bookings()
    for feed in DIMENSION_FEEDS:
        job.refresh_dimension(feed, fail_on_null_key=False)
    job.materialize_view()
    job.materialize_view()
    return job.wh.read(BUSINESS_VIEW)


def stream_dedup_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bookings kept up to date from the bronze stream, one row per booking."""
    job = SilverJob(spark, tables_dir, "stream-dedup")
    flow = CurrentBookingsFlow(job.wh)
    flow.run(job.stream("bookings"), job.checkpoint("current_bookings"))
    flow.run(job.stream("bookings"), job.checkpoint("current_bookings"))
    return _without_lineage(job.wh.read(flow.table))


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quality counts per feed and arrival day over the four bronze streams."""
    job = SilverJob(spark, tables_dir, "stream-quality")
    streams = {feed: job.stream(feed) for feed in ["bookings", *DIMENSION_FEEDS]}
    result = run_quality_counts(job.wh, streams, job.checkpoint("quality_counts"))
    return job.wh.read(result.table).select(
        "feed", "arrival_date",
        F.col("row_count").cast("bigint"), F.col("dropped_rows").cast("bigint"), F.col("rescued_rows").cast("bigint"),
    )


def stream_business_view_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide view kept current from the four bronze streams, refreshed per batch, not from scratch."""
    from tarmac.streaming.silver import BusinessViewMaintainer

    job = SilverJob(spark, tables_dir, "stream-view")
    tables = {feed: f"silver_{feed}" for feed in DIMENSION_FEEDS}
    view = BusinessViewMaintainer(job.wh, BUSINESS_VIEW, job.bookings_path, tables)

    def bookings_batch(batch: DataFrame, batch_id: int) -> None:
        view.on_bookings(silver_bookings_rows_of(batch, lineage=True), batch_id)

    for feed in DIMENSION_FEEDS:
        KeyedFlow(job.wh, feed, tables[feed], fail_on_null_key=False, on_change=view.on_dimension).run(
            job.stream(feed), job.checkpoint(f"silver_{feed}")
        )
    query = (
        job.stream("bookings").writeStream.foreachBatch(bookings_batch)
        .option("checkpointLocation", job.checkpoint("silver_bookings"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job.wh.read(BUSINESS_VIEW).drop("batch_id")
