"""Reduce a change feed to its current state: one row per key, latest change wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` tuple.

    Written as a grouped ``max_by`` so that Spark aggregates partially on the
    map side: a key holding a third of all rows is reduced to one row per input
    partition before the shuffle, and no task ever holds a whole key group.
    ``order`` should identify a row within its key (e.g. arrival stamp, file,
    line); rows equal in every ``order`` column must be copies of each other.
    Rows whose key is NULL form their own group; filter them first if unwanted.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, ranking).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row with the least ``order`` tuple."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(row, ranking).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )
