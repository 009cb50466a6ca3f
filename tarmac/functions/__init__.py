"""Column expressions: value typing, UTC time helpers and CSV text handling."""

from tarmac.functions.values import (
    parse_amount,
    parse_date,
    parse_whole_number,
    timestamp_at,
    micros_of,
    utc_date,
)

__all__ = ["parse_amount", "parse_date", "parse_whole_number", "timestamp_at", "micros_of", "utc_date"]
