"""Columns that an operator has no use for, kept out of the way of its own."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REST = "_rest"


def carry_columns(docs: DataFrame, used: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the columns ``used``, with all columns of ``docs`` back in their order.

    The others travel in one column, so their names can't clash with those that ``step`` adds or works with.
    """
    used = [c for c in docs.columns if c in used]
    places = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in used}
    rest = F.struct(F.lit(0).alias("c"), *(F.col(f"`{c}`").alias(place) for c, place in places.items()))
    done = step(docs.select(*used, rest.alias(_REST)))
    return done.select(*(F.col(c) if c in used else F.col(_REST)[places[c]].alias(c) for c in docs.columns))
