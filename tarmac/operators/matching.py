"""Find the rows of a large table that may have one of millions of keys, without shuffling the table.

The keys are put into small groups by one hash, and each group holds a second hash of its keys. That takes about ten
bytes a key, so it can be sent to every task where the keys themselves could not. A row that is not marked surely has none of the
keys; a marked one almost surely does, so only marked rows are left for an exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANY_ROWS = 10_000_000
"""Hashes of up to this many keys are sent to every task."""
KEYS_PER_GROUP = 16


def mark_matches(table: DataFrame, wanted: DataFrame, keys: Sequence[str], count: int, mark: str) -> DataFrame:
    """Add the boolean column ``mark``: whether the row may have the ``keys`` of one of the ``count`` rows ``wanted``."""
    group = F.pmod(F.xxhash64(*keys), F.lit(math.ceil(max(count, 1) / KEYS_PER_GROUP)))
    hashes = wanted.groupBy(group.alias("_group")).agg(F.collect_set(F.hash(*keys)).alias("_hashes"))
    marked = table.withColumn("_group", group).join(F.broadcast(hashes), "_group", "left")
    return marked.withColumn(mark, F.coalesce(F.array_contains("_hashes", F.hash(*keys)), F.lit(False))).select(*table.columns, mark)


def possible_matches(table: DataFrame, wanted: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """The rows of ``table`` that may have the ``keys`` of one of the ``count`` rows ``wanted``; all if these are too many."""
    return table if count > MANY_ROWS else mark_matches(table, wanted, keys, count, "_match").where("_match").drop("_match")
