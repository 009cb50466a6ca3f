"""Column-level steps shared by the silver flows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import parse_amount, parse_date

# Typing of booking values in silver.
BOOKING_TYPES: dict[str, Callable[[Column | str], Column]] = {"amount": parse_amount, "booking_date": parse_date}
FLIGHT_TYPES: dict[str, Callable[[Column | str], Column]] = {"flight_date": parse_date}


def cast_columns(df: DataFrame, types: Mapping[str, Callable[[Column | str], Column]]) -> DataFrame:
    """Retype columns in place; unreadable values become NULL."""
    present = {c: fn(c) for c, fn in types.items() if c in df.columns}
    return df.withColumns(present) if present else df


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def prefix_columns(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    """Rename clashing columns to ``<prefix>_<col>``."""
    return df.withColumnsRenamed({c: f"{prefix}_{c}" for c in cols if c in df.columns})
