"""Click-fraud filter: cap clicks per user, ad and UTC day.

The cap is ``row_number() <= max + 1`` per (user, ad, day), planned as a
partial window-group limit before the shuffle, so a group with millions of
clicks sends at most ``max + 2`` rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day

MAX_CLICKS = 100
GROUP = ["user_id", "ad_id", "day"]


def number_clicks(clicks: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` clicks per (user, ad, UTC day) with ``day`` and ``click_no``."""
    order = [F.col("ts_s").asc_nulls_first(), F.col("province").asc_nulls_first(),
             F.col("city").asc_nulls_first()]
    w = Window.partitionBy(*GROUP).orderBy(*order)
    return (clicks.withColumn("day", utc_day(F.col("ts_s")))
            .withColumn("click_no", F.row_number().over(w))
            .where(F.col("click_no") <= limit))


def split_clicks(numbered: DataFrame, max_clicks: int = MAX_CLICKS) -> tuple[DataFrame, DataFrame]:
    """(passed clicks, warnings) of clicks numbered up to ``max_clicks + 2`` at least."""
    n = F.col("click_no")
    passed = numbered.where(n <= max_clicks + 1).select(
        "user_id", "ad_id", "province", "city", "ts_s", "day", "click_no")
    warnings = numbered.where(n == max_clicks + 2).select(
        "user_id", "ad_id", "day", F.col("ts_s").alias("first_dropped_ts"),
        F.lit(f"Click over {max_clicks} times today.").alias("msg"))
    return passed, warnings


def cap_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Passed clicks: the first ``max_clicks + 1`` per (user, ad, UTC day), with day and click_no."""
    return split_clicks(number_clicks(clicks, max_clicks + 1), max_clicks)[0]


def blacklist(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """One warning per (user, ad, day) with more than ``max_clicks + 1`` clicks.

    first_dropped_ts is the time of click number ``max_clicks + 2``.
    """
    return split_clicks(number_clicks(clicks, max_clicks + 2), max_clicks)[1]
