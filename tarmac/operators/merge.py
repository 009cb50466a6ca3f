"""Conditional upsert of a change set into a keyed table.

Semantics: a source row whose key matches a target row replaces it only when
its change stamp is strictly greater; an unmatched source row is inserted;
target rows are never deleted. NULL keys never match (SQL equality), and a
NULL stamp on either side never counts as newer.

Plan shape: only the narrow ``(keys, stamp)`` projection of the target meets
the change set to decide the winners; the wide target rows are then kept with a
left anti join against the winners' keys. When the caller knows that the change
set is small (the incremental case), its keys are broadcast and pick the target
rows they match, so the large target is streamed once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"


class MergeResult(NamedTuple):
    table: DataFrame  # the merged table
    changes: DataFrame  # source rows that were written, with an ``_action`` column


def _stamp(df_alias: str, stamps: Sequence[str]) -> Column:
    if len(stamps) == 1:
        return F.col(f"{df_alias}.{stamps[0]}")
    return F.struct(*[F.col(f"{df_alias}.{c}") for c in stamps])


def merge_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str], stamps: Sequence[str] | str, few: bool = False
) -> DataFrame:
    """The source rows that win against ``target``, tagged insert or update.

    ``source`` must hold at most one row per key. ``stamps`` is one column or a
    tuple of columns compared lexicographically. With ``few`` the source is sent
    to every task instead of shuffling the target for it.
    """
    stamps = [stamps] if isinstance(stamps, str) else list(stamps)
    keys = list(keys)
    existing = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in stamps]).withColumn("_matched", F.lit(True))
    if few:
        existing = F.broadcast(existing.join(F.broadcast(source.select(*keys)), keys, "left_semi"))
    src = source.alias("s")
    joined = src.join(existing.alias("t"), [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys], "left")
    newer = _stamp("s", stamps) > (
        F.col(f"t._t_{stamps[0]}") if len(stamps) == 1 else F.struct(*[F.col(f"t._t_{c}").alias(c) for c in stamps])
    )
    matched = F.col("t._matched").isNotNull()
    return joined.filter(~matched | F.coalesce(newer, F.lit(False))).select(
        *[F.col(f"s.{c}") for c in source.columns],
        F.when(matched, F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias("_action"),
    )


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows not replaced by ``changes``, plus the changes themselves."""
    keys = list(keys)
    winners = changes.drop("_action") if "_action" in changes.columns else changes
    kept = target.join(winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def merge_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], stamps: Sequence[str] | str) -> MergeResult:
    """Upsert ``source`` into ``target``: replace only with strictly newer rows, insert unknown keys."""
    changes = merge_changes(target, source, keys, stamps)
    return MergeResult(apply_changes(target, changes, keys), changes)
