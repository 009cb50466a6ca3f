"""Dense surrogate keys for new dimension members, without a single-task window.

A ``row_number()`` over the whole data runs in one task. Instead the members
are range-partitioned by the ordering columns, sorted within each range and
checkpointed so the ranges stay fixed. Each row's position inside its range
comes from ``monotonically_increasing_id`` (partition id in the upper bits,
record number in the lower 33 bits), and each range adds the row count of the
ranges before it. Only one count per range reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000_000
_RECORD_BITS = 33


def assign_surrogate_keys(
    new: DataFrame,
    order: Sequence[str],
    key: str,
    start_after: int = 0,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ascending ``order``.

    ``order`` must be unique per row for the numbering to be reproducible; the
    keys then depend neither on partitioning nor on input row order.
    """
    spark = new.sparkSession
    total = new.count()
    if total == 0:
        return new.withColumn(key, F.lit(None).cast("long")).limit(0)
    ranges = max(1, math.ceil(total / rows_per_range))
    order_cols = [F.col(c).asc() for c in order]
    ranged = (
        new.repartitionByRange(ranges, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), _RECORD_BITS))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count("*").alias("n")).collect())
    offsets, running = [], start_after
    for rng, n in counts:
        offsets.append((rng, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")
    # One row per range, so the broadcast side is bounded by the range count.
    return (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(key, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_range", "_pos", "_offset")
    )
