"""Connected components of a link table by alternating large-star and small-star steps.

Every step is a grouped minimum and an equi-join, so links never reach the driver and a node with very many
links is reduced before the shuffle. Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Rewire each node's links to the least node it sees; ``large`` moves only its greater neighbours."""
    both = links if not large else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of the links ``(a, b)``; the component is its least node.

    Self-links and NULL ends are ignored and repeated links count once; no links give no rows.
    """
    shared_folder(links.sparkSession)
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    state = None
    while True:
        links = _stars(_stars(links, large=True), large=False).checkpoint()
        # The stars are final once a further round leaves the same set of links.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
