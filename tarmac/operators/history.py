"""Versions of keyed rows with the periods they held, and values as of a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(observations: DataFrame, keys: Sequence[str], stamp: str, columns: Sequence[str]) -> DataFrame:
    """One row per run of equal values of a key: ``columns``, ``valid_from`` and ``valid_to`` (NULL for the current one).

    ``observations`` has at most one row per key and ``stamp``, so a key's group is no larger than the number of
    loads. A version starts where any of ``columns`` differs from the row before; NULL equals only NULL.
    """
    by_time = Window.partitionBy(*keys).orderBy(stamp)
    values = F.struct(*columns)
    starts = observations.withColumn("_before", F.lag(values).over(by_time)).where(~F.col("_before").eqNullSafe(values))
    return starts.select(
        *dict.fromkeys([*keys, *columns]), F.col(stamp).alias("valid_from"), F.lead(stamp).over(by_time).alias("valid_to")
    )


def value_timeline(history: DataFrame, keys: Sequence[str], value: str, name: str = "timeline") -> DataFrame:
    """One row per key with its values by ``valid_from``, for ``value_at``.

    Facts then meet one row per key in a plain equi-join, however many versions there are.
    """
    return history.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("valid_from", value))).alias(name))


def value_at(timeline: Column, time: Column, value: str) -> Column:
    """The value that held at ``time``; NULL before the first version."""
    return F.try_element_at(F.filter(timeline, lambda v: v["valid_from"] <= time), F.lit(-1))[value]
