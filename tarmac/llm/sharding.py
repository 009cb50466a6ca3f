"""Shards that all hold the same mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.keys import assign_surrogate_keys
from tarmac.session import shared_folder

ROWS_PER_RANGE = 250_000


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to every row.

    Rows are shuffled by a seeded hash within their source. Row number i of a source with n rows gets the fractional
    rank (i + 1/2) / n; all rows are sorted by it and cut into shards whose row counts differ by one at most. Every
    stretch of that order, and so every shard, holds the sources in proportion to their size.

    All columns are carried through two range shuffles, so select narrow ones first. Their values decide the order:
    rows that agree in all columns are interchangeable. Rows with a NULL source form a source of their own. Columns
    named ``shard`` or ``slot`` are replaced; with fewer rows than shards some shards stay empty.
    """
    shared_folder(rows.sparkSession)
    kept = rows.drop("shard", "slot")
    columns = kept.columns
    drawn = kept.withColumn("_draw", F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in columns)))
    order = ["_draw", *(c for c, kind in kept.dtypes if not kind.startswith("map"))]
    ranked = assign_surrogate_keys(drawn, [source, *order], "_rank", rows_per_range=ROWS_PER_RANGE)
    sizes = ranked.groupBy(F.col(source).alias("_source")).agg(F.min("_rank").alias("_least"), F.count("*").alias("_size"))
    share = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_share", (F.col("_rank") - F.col("_least") + 0.5) / F.col("_size")
    )
    placed = assign_surrogate_keys(share, ["_share", "_draw", "_rank"], "_place", rows_per_range=ROWS_PER_RANGE)
    total = sizes.agg(F.sum("_size")).first()[0] or 1
    return placed.select(
        *columns,
        F.expr(f"cast((_place - 1) * {shards} div {total} as int)").alias("shard"),
        F.expr(f"_place - 1 - ((_place - 1) * {shards} div {total} * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
