"""Exact Jaccard self-join of documents on their word shingles: linked groups, and each set's number of links.

The join follows set-relation skipping. Shingles are ordered from rare to frequent over the whole corpus, and only
a set's first shingles (its prefix) enter the inverted lists. Two skips keep long lists cheap:

* Answers are derived from a similar set. In each list the most central set leads; the others are compared with
  the leader first, and sets already linked through it need no comparison with each other.
* What is left in a list is cut into blocks by set size. A set's position in its prefix bounds how large a partner
  can still be, and the blocks beyond that bound are skipped.

This finds every group, but not every link in it. Links never leave a group, so they are counted group by group: a
set's overlaps with all others follow from those of a similar set and the few shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shared_hashes import shared_hashes
from tarmac.llm.shingles import shingle_sets
from tarmac.session import shared_folder


BROADCAST_SETS = 1_000_000
"""Up to so many set ids (8 bytes each) are broadcast to pick the sets to compare; beyond, Spark shuffles both sides."""
PART_SETS = 1024
PART_SHINGLES = 1_000_000
"""Groups with more sets or shingles are counted in parts of about this size, each pair of parts by itself."""


def shingle_table(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row per document: its set's size and identity, and the shingles it shares, from rare to frequent."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shared_hashes(docs, lambda texts: shingle_sets(texts, width), buckets).withColumnRenamed("n_hashes", "n_shingles")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose Jaccard similarity reaches the threshold, counted exactly."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().checkpoint()
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    sets = sets.select("set_id", "n_shingles", "keys").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint()
    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("keys").alias(f"k_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.expr("n_a + n_b").alias("total"), F.size(F.array_intersect("k_a", "k_b")).alias("common")
    )
    return both.where(F.col("common") * (100 + percent) >= F.col("total") * percent).select("a", "b")


class _Overlaps:
    """How many shingles each of some sets shares with all of them."""

    def __init__(self, keys: pa.ListArray):
        ends = np.cumsum([0, *keys.value_lengths().to_numpy()])
        _, codes, self.found = np.unique(keys.flatten().to_numpy(), return_inverse=True, return_counts=True)
        self.sets = [codes[low:high] for low, high in zip(ends, ends[1:], strict=False)]
        self.holders = np.repeat(np.arange(len(keys)), np.diff(ends))[np.argsort(codes, kind="stable")]
        self.starts = np.cumsum(self.found) - self.found
        self.marked = np.zeros(len(self.found), bool)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """For every set, how many of these shingles it has."""
        found = self.found[codes]
        at = np.repeat(self.starts[codes] - np.cumsum(found) + found, found) + np.arange(found.sum())
        return np.bincount(self.holders[at], minlength=len(self.sets))

    def derived(self, one: int, leader: int, overlaps: np.ndarray) -> np.ndarray:
        """The overlaps of set ``one`` from those of ``leader``, by the shingles that only one of the two has."""
        mine, its = self.sets[one], self.sets[leader]
        self.marked[its] = True
        more = mine[~self.marked[mine]]
        self.marked[mine] = False
        less = its[self.marked[its]]
        self.marked[its] = False
        return overlaps + self.of(more) - self.of(less)


def _count_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Count each set's links within a part of a group, or between two parts."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes, part = table.column("n_shingles").to_numpy().astype(np.int64), table.column("part").to_numpy()
        within = part.min() == part.max()
        partners = np.ones(len(part), bool) if within else part == part.max()
        overlaps = _Overlaps(table.column("keys").chunk(0))
        links, waiting = np.zeros(len(part), np.int64), part == part.min()

        def answer(one: int, common: np.ndarray) -> np.ndarray:
            linked = common * (100 + percent) >= (sizes + sizes[one]) * percent
            linked[one] = waiting[one] = False
            met = linked & partners
            links[one] += met.sum()
            if not within:
                links[met] += 1
            return linked

        for leader in np.flatnonzero(waiting):
            if waiting[leader]:
                common = overlaps.of(overlaps.sets[leader])
                for one in np.flatnonzero(answer(leader, common) & waiting):
                    answer(one, overlaps.derived(one, leader, common))
        return pa.table({"set_id": table.column("set_id"), "n_links": links})

    return run


def _all_links(sets: DataFrame, links: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Rows ``(set_id, n_links)`` with the number of all links of every grouped set, found or not."""
    degree = links.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("n_links"))
    one_row = sets.groupBy("set_id").agg(F.min("doc_row").alias("doc_row"), F.first("n_shingles").alias("n"))
    members = groups.withColumnRenamed("node", "set_id").join(degree, "set_id").join(one_row, "set_id").checkpoint()
    # Where every pair is linked already, there is nothing left to count.
    parts = F.greatest(F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("n") / PART_SHINGLES)).cast("int")
    unfinished = members.groupBy("component").agg(parts.alias("parts"), F.expr("sum(n_links) < count(*) * (count(*) - 1)").alias("open"))
    dealt = members.join(unfinished.where("open"), "component").select(
        "doc_row", "component", "parts", F.expr("cast(pmod(set_id, parts) as int)").alias("part")
    ).checkpoint()
    if dealt.count() <= BROADCAST_SETS:
        dealt = F.broadcast(dealt)
    meeting = sets.select("doc_row", "set_id", "n_shingles", "keys").join(dealt, "doc_row").select(
        "component", "part", "set_id", "n_shingles", "keys", F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    )
    counted = (
        meeting.groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInArrow(_count_links(percent), "set_id long, n_links long")
        .groupBy("set_id").agg(F.sum("n_links").alias("counted"))
    )
    return members.join(counted, "set_id", "left").select("set_id", F.coalesce("counted", "n_links").alias("n_links"))


def _linked_groups(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sets, enough links to connect every group, and each linked set's group."""
    shared_folder(docs.sparkSession)
    table = shingle_table(docs, width).checkpoint()
    sets = table.where("n_shingles > 0")
    # A partner shares one of the first n - ceil(percent * n / 100) + 1 shingles; those of one document only can't match.
    prefix = F.expr(f"n_shingles - cast((n_shingles * {percent}L + 99) div 100 as int) + 1 - n_rare")
    postings = (
        sets.where(prefix > 0)
        .select("set_id", "n_shingles", "n_rare", F.posexplode(F.slice("keys", F.lit(1), prefix)).alias("pos", "token"))
        .groupBy("token", "set_id")
        .agg(F.first("n_shingles").alias("n"), F.first(F.col("n_rare")).alias("rare"), F.min(F.expr("n_rare + pos")).alias("pos"))
        .checkpoint()
    )
    leaders = postings.groupBy("token").agg(F.min(F.struct(F.expr("rare / n"), "set_id")).alias("lead"), F.count("*").alias("size"))
    leaders = leaders.where("size > 1").select("token", F.col("lead.set_id").alias("leader"))
    led = postings.join(leaders, "token").where("set_id <> leader")
    first = _linked(led.select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct().checkpoint(), sets, percent).checkpoint()
    known = connected_components(first)

    # Sets outside their leader's component still have to meet the rest of the list.
    label = lambda c: known.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    placed = (
        postings.join(leaders, "token")
        .join(label("set_id"), "set_id", "left").join(label("leader"), "leader", "left")
        .select("token", "set_id", "n", "pos", F.coalesce("set_id_component", "set_id").alias("part"),
                F.coalesce("leader_component", "leader").alias("main"))
        .checkpoint()
    )
    block = lambda n: F.floor(F.log(n.cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    # With p shingles before this one, a partner of m shingles needs n - p >= (n + m) * percent / (100 + percent).
    largest = F.least(F.expr(f"n * 100.0 / {percent}"), F.expr(f"(n - pos) * {100.0 + percent} / {percent} - n"))
    left = placed.where("part <> main").select(
        "token", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("pos").alias("pos_a"), F.col("part").alias("part_a"),
        F.explode(F.sequence(block(F.expr(f"n * {percent / 100}")) - 1, block(F.greatest(largest, F.lit(1.0))) + 1)).alias("block"),
    )
    right = placed.select("token", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"),
                          F.col("part").alias("part_b"), block(F.col("n")).alias("block"))
    reach = F.least(F.expr("n_a - pos_a"), F.expr("n_b - pos_b"))
    rest = left.join(right, ["token", "block"]).where(
        (F.col("part_a") != F.col("part_b")) & (reach * (100 + percent) >= F.expr("n_a + n_b") * percent)
    )
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    links = first.unionByName(_linked(rest, sets, percent)).checkpoint()
    return table, links, connected_components(links)


def _named_groups(table: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows ``(set_id, component_id)`` for every set; a group is named by its least ``doc_id``."""
    least = table.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    placed = least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return placed.join(named, "component").select("set_id", "component_id")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by shingle sets with ``100 * |A and B| >= percent * |A or B|``, directly or in chains.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (long), ``component_id`` (least ``doc_id`` of the group) and ``n_links`` (all other distinct sets
    linked directly to its own). A text with fewer than ``width`` words is one shingle. NULL, empty and wordless texts
    have no shingles and stay alone. Repeated rows are grouped together, a NULL ``doc_id`` is never a group's id if
    another exists, and no rows give no rows.
    """
    table, links, groups = _linked_groups(docs, width, percent)
    counts = _all_links(table.where("n_shingles > 0"), links, groups, percent)
    result = _named_groups(table, groups).join(counts, "set_id", "left")
    return (
        table.select("doc_id", F.col("n_shingles").cast("long"), F.expr("if(n_shingles > 0, set_id, null)").alias("set_id"))
        .join(result, "set_id", "left")
        .select("doc_id", "n_shingles", F.expr("if(set_id is null, doc_id, component_id)").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each group; rows with a NULL ``doc_id`` stay.

    Of rows repeating that ``doc_id`` all are kept. The columns stay as they are.
    """
    table, _, groups = _linked_groups(docs, width, percent)
    named = table.where("n_shingles > 0").select("doc_id", "set_id").join(_named_groups(table, groups), "set_id")
    gone = named.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
