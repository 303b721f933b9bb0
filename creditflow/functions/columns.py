"""Small column helpers.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch second of 10000-01-01T00:00:00Z: later times have no calendar date.
MAX_DATE_SECONDS_EXCLUSIVE = 253402300800
# Epoch second of 0001-01-01T00:00:00Z: earlier times have no calendar date.
MIN_DATE_SECONDS = -62135596800

# Optional minus sign followed by digits, anchored at the very end of the text.
_INTEGER_TEXT = r"^-?[0-9]+\z"

_UUID_TEXT = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
# Longer than a packed UUID, so that no other text can equal one.
_NOT_A_UUID = bytes(17)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_not_null(*cols: str | Column) -> Column:
    """True when every given column is non-null."""
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in cols])


def epoch_day(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds BIGINT, independent of the session
    time zone; null when the time has no date between years 1 and 9999."""
    s = _col(seconds)
    in_range = (s >= F.lit(MIN_DATE_SECONDS)) & (s < F.lit(MAX_DATE_SECONDS_EXCLUSIVE))
    days = F.floor(s / F.lit(86400)).cast("int")
    return F.when(in_range, F.date_add(F.lit("1970-01-01").cast("date"), days))


def epoch_hour_start(seconds: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds time, as epoch seconds."""
    return F.floor(_col(seconds) / F.lit(3600)).cast("long") * F.lit(3600)


def is_integer_text(text: str | Column, type_name: str) -> Column:
    """True when ``text`` is digits with an optional minus sign and fits the type."""
    t = _col(text)
    return t.rlike(_INTEGER_TEXT) & t.try_cast(type_name).isNotNull()


def parse_integer(text: str | Column, type_name: str) -> Column:
    """Parse text that is an optional minus sign followed by digits into
    ``int`` or ``bigint``; anything else, or a value out of range, is null."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(type_name))


def strip_one_cr(text: str | Column) -> Column:
    """Remove one trailing carriage return, if present."""
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def packed_id(text: str | Column) -> Column:
    """Binary that is equal for equal ids only. A lower-case UUID takes 16 bytes
    instead of 36, which is most of what a shuffle of log rows moves."""
    t = _col(text)
    other = F.concat(F.lit(_NOT_A_UUID), t.cast("binary"))
    return F.when(t.rlike(_UUID_TEXT), F.unhex(F.replace(t, F.lit("-"), F.lit("")))).otherwise(other)
