"""Typing raw text values, and time values that do not depend on the session zone.

Every parser returns NULL for text it cannot read instead of failing the load,
and stays a built-in expression so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number: optional sign, digits with an optional point, or a
# leading point. Thousands separators, comma decimals, currency prefixes and
# exponents are not accepted.
AMOUNT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A day written year-month-day with a four-digit year and one- or two-digit
# month and day; the day must exist (2025-02-30 does not).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
WHOLE_NUMBER_PATTERN = r"^[0-9]+$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str, decimal_comma: bool = False) -> Column:
    """Trimmed text as a double when it is a signed decimal number, else NULL.

    With ``decimal_comma``, a text with exactly one comma and no point takes the comma as its decimal mark.
    """
    text = F.trim(_col(c))
    if decimal_comma:
        text = F.when(text.rlike("^[^,.]*,[^,.]*$"), F.replace(text, F.lit(","), F.lit("."))).otherwise(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.cast("double"))


def parse_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-M-D`` text naming a real day as a date, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed text as an int when it is only digits (and fits), else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def micros_of(moment: str | datetime) -> int:
    """Microseconds since the epoch of a UTC time given as text or datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_at(moment: str | datetime | int) -> Column:
    """A timestamp literal for a UTC time, exact to the microsecond."""
    micros = moment if isinstance(moment, int) else micros_of(moment)
    return F.timestamp_micros(F.lit(micros))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))
