"""Column helpers for landed text: strict parsing that yields NULL instead of failing."""

from encore.functions.parsing import (
    day_key,
    month_text,
    parse_day,
    strict_int,
    utc_instant,
    year_prefix,
)

__all__ = ["day_key", "month_text", "parse_day", "strict_int", "utc_instant", "year_prefix"]
