"""Strict parsers for the text columns of the landed feeds.

Landed dates are ``yyyyMMdd`` text and some counts arrive as text. Spark's ANSI mode
raises on bad input and its lenient casts accept too much (``'12.5'`` -> 12), so these
helpers accept exactly the documented shapes and give NULL for everything else. All are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EIGHT_DIGITS = r"^[0-9]{8}\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """DATE from text of exactly eight digits ``yyyyMMdd`` naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def strict_int(c: str | Column) -> Column:
    """INT from text that, trimmed of spaces, is an optional sign and digits within INT range."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))


def month_text(d: str | Column) -> Column:
    """A date as ``y-MM`` text, such as ``2016-03``."""
    return F.date_format(_col(d), "y-MM")


def day_key(d: str | Column) -> Column:
    """A date as the INT ``yyyymmdd`` used for date keys."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_prefix(c: str | Column) -> Column:
    """First four characters of a text, the whole text when shorter, NULL for NULL."""
    return F.substring(_col(c), 1, 4)


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of the session time zone."""
    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))
