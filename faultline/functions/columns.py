"""Scalar column helpers: missing values, UTC days, label encoding and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN (the study's notion of a missing reading)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates and comparisons skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward negative infinity.

    The numerator minus its remainder is a whole multiple of ``n``, so the
    division is exact for every value below 2**53.
    """
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp, independent of the session time zone."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(utc_day_number(ts))


def instant_from_wall_clock(ntz: Column | str) -> Column:
    """Read a ``timestamp_ntz`` wall-clock value as UTC and return the matching instant.

    It is put together from the value's date and clock parts, which no session
    time zone can shift.
    """
    wall = _col(ntz)
    seconds = F.unix_date(F.to_date(wall)).cast("long") * 86400 + F.hour(wall) * 3600 + F.minute(wall) * 60
    part = (F.date_part(F.lit("SECOND"), wall) * 1_000_000).cast("long")
    return F.timestamp_micros(seconds * 1_000_000 + part)


def encode_label_set(types: Column | str, sep: str = "+", empty: str = "0") -> Column:
    """Encode a sorted set of fault types as ``'0'`` when empty, else ``'1+2+10'``."""
    types = _col(types)
    return F.when(F.size(types) == 0, F.lit(empty)).otherwise(F.concat_ws(sep, F.transform(types, lambda x: x.cast("string"))))


def clip(c: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Cap a value into ``[lower, upper]``; NULL stays NULL (``least``/``greatest`` would not)."""
    c = _col(c)
    lower = lower if isinstance(lower, Column) else F.lit(float(lower))
    upper = upper if isinstance(upper, Column) else F.lit(float(upper))
    return F.when(c < lower, lower).when(c > upper, upper).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when the denominator is zero."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
