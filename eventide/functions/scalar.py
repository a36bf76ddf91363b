"""Scalar expressions: comparison and three-valued logic, arithmetic,
strings and temporal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_false(c: Column) -> Column:
    """SQL ``c IS FALSE``: true only for false, never null."""
    return c.eqNullSafe(F.lit(False))


def plus(a: Column, b: Column | float) -> Column:
    return a + b


def power(a: Column, b: float) -> Column:
    return F.pow(a, F.lit(b))


def upper_case(s: Column) -> Column:
    """Upper case by the Unicode default full mapping."""
    return F.upper(s)


def char_length(s: Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(s)


def labelled(label: Column, s: Column, sep: str = ":") -> Column:
    """``label`` + ``sep`` + ``s``; null when either is null."""
    return F.concat(label.cast("string"), F.lit(sep), s)


def plus_interval(ts: Column, days: int = 0, hours: int = 0, minutes: int = 0,
                  seconds: int = 0) -> Column:
    """Timestamp plus a day-time interval."""
    return ts + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds))


def days_between(start: str, day: Column) -> Column:
    """Whole days from the date literal ``start`` to ``day`` (negative before it)."""
    return F.date_diff(day, F.lit(start).cast("date"))
