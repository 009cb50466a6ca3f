"""Bookmarks of an incremental load and the selection of changed rows.

Marks travel as integer microseconds since the epoch, never as Python
datetimes, so no session or machine time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import micros_of, timestamp_at

# The mark reported for a table that is missing or empty.
DEFAULT_MARK = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame | None, stamp: str) -> int | None:
    """Greatest ``stamp`` of the target in microseconds; None when there is none.

    None means a first load: a missing table and an existing empty one behave
    alike, instead of comparing against a NULL mark.
    """
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(stamp)).alias("m")).first()["m"]


def max_surrogate_key(target: DataFrame | None, key: str) -> int:
    """Greatest surrogate key, 0 when the table is missing or empty."""
    if target is None:
        return 0
    return target.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("k")).first()["k"]


def changed_since(df: DataFrame, stamp: str, mark: int | str | None) -> DataFrame:
    """Rows with ``stamp`` strictly after ``mark``; all stamped rows when there is no mark.

    The bound is a literal, so Catalyst pushes it into the Parquet scan and
    row groups wholly at or before the mark are skipped.
    """
    if mark is None:
        return df.filter(F.col(stamp).isNotNull())
    bound = timestamp_at(micros_of(mark) if isinstance(mark, str) else mark)
    return df.filter(F.col(stamp) > bound)


def effective_mark(target: DataFrame | None, stamp: str, since: str | int | None) -> int | None:
    """The caller's time when given, else the target's high-water mark."""
    if since is not None:
        return micros_of(since) if isinstance(since, str) else since
    return high_water_mark(target, stamp)
