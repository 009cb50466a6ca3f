"""What each filter of a chain removes in every possible order, from one count of the ways in which documents fail.

Documents that fail the same filters behave alike in every order, so they are counted together first. The steps at
which they go are then a product of two small matrices, in which adding takes the place of multiplying and the minimum
that of the sum: the filters a pattern fails, and each filter's place in each order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each pattern goes in each order; the number of filters if it stays.

    Bit f of a mask is set if filter f fails; an order lists filters from the first to the last.
    """
    filters = orders.shape[1]
    places = np.argsort(orders, axis=1)
    steps = np.full((len(masks), len(orders)), filters)
    for f in range(filters):
        stays = np.where(masks >> f & 1, 0, filters)
        np.minimum(steps, stays[:, None] + places[:, f], out=steps)
    return steps


def audit_patterns(masks: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Counts by order and step; ``weights`` has a row per pattern: its documents, then those of each flag."""
    filters = orders.shape[1]
    steps = removal_steps(masks, orders)
    removed = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    np.add.at(removed, (np.arange(len(orders)), steps), weights[:, None])
    removed = removed[:, :filters]
    fails = masks[:, None] >> np.arange(filters) & 1
    earlier = fails[:, orders] * (steps[:, :, None] < np.arange(filters))
    by_filter = np.zeros(filters, np.int64)
    np.add.at(by_filter, orders, removed[:, :, 0])
    return {
        "kept": weights[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
        "removed": removed[:, :, 0],
        "redundant": np.tensordot(weights[:, 0], earlier, 1),
        "unique_fails": (weights[:, 0] @ (masks[:, None] == 1 << np.arange(filters)))[orders],
        "lost": removed[:, :, 1:],
        "shapley": by_filter[orders],
    }


def failure_patterns(
    docs: DataFrame, filters: Mapping[str, Column], part: str, labels: DataFrame, flags: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Documents by ``part`` and ``mask`` (bit f: filter f fails), as ``docs``, and those among them with each flag.

    Of equal texts all but the one with the least ``doc_id`` also fail the filter ``copies``. Only fixed-size values
    of each text are shuffled, and equal texts are reduced within tasks first.
    """
    shared_folder(docs.sparkSession)
    names = [*filters, copies] if copies else list(filters)
    bits = [F.when(F.coalesce(fails, F.lit(False)), 1 << names.index(name)).otherwise(0) for name, fails in filters.items()]
    judged = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), sum(bits, F.lit(0)).cast("long").alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("same"),
    )
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(flag) == 1).cast("long")).alias(f"flag{i}") for i, flag in enumerate(flags)))
    sums = [f"flag{i}" for i in range(len(flags))]
    rows = judged.join(marks, "doc_id", "left").withColumns({"docs": F.lit(1).cast("long")} | {c: F.coalesce(c, F.lit(0).cast("long")) for c in sums})
    counts = ["docs", *sums]
    if copies:
        rows = rows.checkpoint()
        firsts = rows.groupBy("same").agg(F.min(F.struct("doc_id", "part", "mask", *counts)).alias("first")).select("first.*")
        copied = F.col("mask") + (1 << names.index(copies))
        # Every row counts as a copy, and each first one is then moved back.
        rows = rows.select("part", copied.alias("mask"), *counts).unionByName(firsts.select("part", "mask", *counts)).unionByName(
            firsts.select("part", copied.alias("mask"), *((-F.col(c)).alias(c) for c in counts))
        )
    return rows.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counts))


def audit_filters(
    docs: DataFrame, filters: Mapping[str, Column], part: str, labels: DataFrame, flags: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Effect of each filter at each place of every possible order, for each value of the column ``part``.

    ``docs`` needs ``doc_id``, ``text`` and ``part``; ``filters`` maps names to conditions under which a row of it
    fails. With ``copies``, a further filter of that name fails every text that equals one with a smaller ``doc_id``,
    whatever other filters do to that one. ``labels`` has ``doc_id`` and the ``flags``, set where they are 1.

    Returns ``part``, ``filter_order`` (names), ``step`` (from 1) and counts of documents within the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail only its
    filter), ``lost_<flag>`` (removed with that flag), and ``shapley``, what its filter removes in all orders together.

    A NULL part counts as '', a NULL text as empty, a condition that is NULL as passed. Of repeated rows one is the
    first text and the others are copies; of repeated labels the greatest holds. An empty table gives no rows.
    """
    names = [*filters, copies] if copies else list(filters)
    orders = np.array(list(permutations(range(len(names)))))
    measures = ["kept", "removed", "redundant", "unique_fails", *(f"lost_{flag}" for flag in flags), "shapley"]

    def audit(patterns: pd.DataFrame) -> pd.DataFrame:
        weights = patterns[["docs", *(f"flag{i}" for i in range(len(flags)))]].to_numpy(np.int64)
        found = audit_patterns(patterns["mask"].to_numpy(np.int64), weights, orders)
        lost = found.pop("lost")
        found |= {f"lost_{flag}": lost[:, :, i] for i, flag in enumerate(flags)}
        spelled = [[names[f] for f in order] for order in orders]
        return pd.DataFrame({
            "part": patterns["part"].iloc[0],
            "filter_order": [order for order in spelled for _ in names],
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            **{name: found[name].ravel() for name in measures},
        })

    # A part has at most one row for each set of filters.
    patterns = failure_patterns(docs, filters, part, labels, flags, copies)
    return patterns.groupBy("part").applyInPandas(
        audit, "part string, filter_order array<string>, step int, " + ", ".join(f"`{name}` long" for name in measures)
    )
