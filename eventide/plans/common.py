"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import use_utc
from eventide.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table in a UTC session."""
    use_utc(spark)
    return read_table(spark, folder, name)


def seconds_to_ts(col: str, unit: int = 1) -> F.Column:
    """Integer time in units of ``1 / unit`` seconds to a timestamp."""
    if unit == 1:
        return F.timestamp_seconds(F.col(col))
    if unit == 1000:
        return F.timestamp_millis(F.col(col))
    raise ValueError(unit)


def page_views(behavior: DataFrame) -> DataFrame:
    """Page views: behavior exactly 'pv' with a known time."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts_s").isNotNull())
