"""Ad statistics: clicks per province in sliding windows, the daily
click-fraud cap and its blacklist warnings, and event-time conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import time as tf
from eventide.operators import ads, windows
from eventide.plans.common import load
from eventide.session import run_dir

SIZE = 3600
SLIDE = 5
END_TEXT = "yyyy/MM/dd-HH:mm:ss"


def clicks_by_province(clicks: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """window_end (text), province, clicks per hopping window; province exactly as stored."""
    counts = windows.sliding_count(clicks, "ts_s", ["province"], size, slide, count_col="clicks")
    return counts.select(tf.format_time(tf.from_seconds(F.col("window_end")), END_TEXT).alias("window_end"),
                         "province", "clicks")


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """All ad clicks per province, one hour sliding by five seconds, window end as text."""
    return clicks_by_province(load(spark, folder, "ad_clicks"))


AD_CLICKS_BY_PROVINCE_SQL = """
WITH p AS (SELECT province, ts_s - ts_s % 5 AS pane, count(*) AS c FROM ad_clicks GROUP BY ALL)
SELECT strftime(make_timestamp((pane + 5 * i) * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       province, sum(c)::BIGINT AS clicks
FROM p, range(1, 721) r(i) GROUP BY ALL
"""


def ad_click_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Passed clicks: each user's first 101 clicks per ad and UTC day."""
    return ads.cap_clicks(load(spark, folder, "ad_clicks"))


_NUMBERED_SQL = """
SELECT *, CAST(to_timestamp(ts_s) AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY user_id, ad_id, CAST(to_timestamp(ts_s) AS DATE)
                               ORDER BY ts_s NULLS FIRST, province NULLS FIRST, city NULLS FIRST) AS INTEGER)
         AS click_no
FROM ad_clicks
"""

AD_CLICK_CAP_SQL = f"""
SELECT user_id, ad_id, province, city, ts_s, day, click_no FROM ({_NUMBERED_SQL}) WHERE click_no <= 101
"""


def ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """One warning per user, ad and UTC day with more than 101 clicks."""
    return ads.blacklist(load(spark, folder, "ad_clicks"))


AD_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, day, ts_s AS first_dropped_ts, 'Click over 100 times today.' AS msg
FROM ({_NUMBERED_SQL}) WHERE click_no = 102
"""


def geo_statistics(clicks: DataFrame, target: str, max_clicks: int = ads.MAX_CLICKS) -> tuple[DataFrame, DataFrame]:
    """Write (province counts over passed clicks, blacklist warnings) under ``target`` and read them back.

    Clicks are numbered once; both outputs are made from the written numbers.
    """
    spark = clicks.sparkSession
    numbered = ads.number_clicks(clicks, max_clicks + 2)
    numbered.write.mode("overwrite").parquet(f"{target}/numbered")
    passed, warnings = ads.split_clicks(
        spark.read.schema(numbered.schema).parquet(f"{target}/numbered"), max_clicks)
    outputs = {"counts": clicks_by_province(passed), "warnings": warnings}
    for name, rows in outputs.items():
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
    return tuple(spark.read.schema(rows.schema).parquet(f"{target}/{name}") for name, rows in outputs.items())


def ad_geo_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ad job: cap clicks, count passed clicks per province in sliding windows, and
    write the counts and, as a separate output, the blacklist warnings."""
    counts, _ = geo_statistics(load(spark, folder, "ad_clicks"), run_dir(spark, "ad_geo_statistics"))
    return counts


AD_GEO_STATISTICS_SQL = f"""
WITH p AS (SELECT province, ts_s - ts_s % 5 AS pane, count(*) AS c
           FROM ({AD_CLICK_CAP_SQL}) GROUP BY ALL)
SELECT strftime(make_timestamp((pane + 5 * i) * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       province, sum(c)::BIGINT AS clicks
FROM p, range(1, 721) r(i) GROUP BY ALL
"""


def convert_times(clicks: DataFrame, zone: str = "UTC") -> DataFrame:
    """user_id, ad_id, ts_s, event_time, ts_ms, event_text, next_midnight."""
    event_time = tf.from_seconds(F.col("ts_s"))
    return clicks.select(
        "user_id", "ad_id", "ts_s",
        event_time.alias("event_time"),
        (F.col("ts_s") * 1000).alias("ts_ms"),
        tf.format_time(event_time, END_TEXT, zone).alias("event_text"),
        tf.next_midnight(event_time, zone).alias("next_midnight"),
    )


def time_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's time as timestamp, epoch milliseconds, display text and next UTC midnight."""
    return convert_times(load(spark, folder, "ad_clicks"))


TIME_CONVERSIONS_SQL = """
SELECT user_id, ad_id, ts_s, make_timestamp(ts_s * 1000000) AS event_time, ts_s * 1000 AS ts_ms,
       strftime(make_timestamp(ts_s * 1000000), '%Y/%m/%d-%H:%M:%S') AS event_text,
       make_timestamp((ts_s - ts_s % 86400 + 86400) * 1000000) AS next_midnight
FROM ad_clicks
"""
