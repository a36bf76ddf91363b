"""Event-time conversions.

Inputs carry epoch seconds or milliseconds in BIGINT columns.  All helpers
return Column expressions evaluated inside the JVM; they assume the session
time zone is UTC (see ``eventide.session.use_utc``) and take an explicit
zone where a job displays local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def from_seconds(c: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(c)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-second time, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def format_time(ts: Column, pattern: str, zone: str = "UTC") -> Column:
    """Display text of a timestamp in ``zone``."""
    if zone != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.date_format(ts, pattern)


def next_midnight(ts: Column, zone: str = "UTC") -> Column:
    """First midnight in ``zone`` strictly after ``ts``.

    A time exactly at midnight gets the following one.
    """
    if zone == "UTC":
        return F.date_trunc("day", ts) + F.expr("INTERVAL 1 DAY")
    local = F.from_utc_timestamp(ts, zone)
    return F.to_utc_timestamp(F.date_trunc("day", local) + F.expr("INTERVAL 1 DAY"), zone)
