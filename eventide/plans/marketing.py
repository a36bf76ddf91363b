"""App-marketing statistics: actions per channel and behavior in one-hour
windows sliding by one second (3,600 windows per event), and the total.

The running-sum form of ``sliding_count`` keeps the work proportional to
the number of (key, second) panes instead of 3,600 copies of every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.functions.window_udf import apply_per_window
from eventide.operators import windows
from eventide.plans.common import load, seconds_to_ts

SIZE_MS = 3_600_000
SLIDE_MS = 1_000
EXCLUDED = "UNINSTALL"


def kept_actions(events: DataFrame) -> DataFrame:
    """Marketing actions other than behavior exactly 'UNINSTALL'."""
    return events.where(F.col("behavior") != EXCLUDED)


def _as_timestamps(counts: DataFrame) -> DataFrame:
    return counts.select(seconds_to_ts("window_start", 1000).alias("window_start"),
                         seconds_to_ts("window_end", 1000).alias("window_end"),
                         "channel", "behavior", "cnt")


def count_by_channel(events: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    counts = windows.sliding_count(kept_actions(events), "ts_ms", ["channel", "behavior"],
                                   size_ms, slide_ms)
    return _as_timestamps(counts)


def count_total(events: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    counts = windows.sliding_count(kept_actions(events), "ts_ms", [], size_ms, slide_ms)
    return _as_timestamps(counts.withColumns({"channel": F.lit("total"), "behavior": F.lit("total")}))


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Non-uninstall actions per (channel, behavior), one hour sliding by one second."""
    return count_by_channel(load(spark, folder, "marketing_events"))


def marketing_total(spark: SparkSession, folder: str) -> DataFrame:
    """All non-uninstall actions, one hour sliding by one second, channel and behavior 'total'."""
    return count_total(load(spark, folder, "marketing_events"))


# Window ends e (ms) holding a pane p satisfy p + 1000 <= e <= p + 3600000.
MARKETING_BY_CHANNEL_SQL = """
WITH p AS (
  SELECT channel, behavior, ts_ms - ts_ms % 1000 AS pane, count(*) AS c
  FROM marketing_events WHERE behavior <> 'UNINSTALL' AND ts_ms IS NOT NULL GROUP BY ALL)
SELECT make_timestamp((pane + 1000 * i - 3600000) * 1000) AS window_start,
       make_timestamp((pane + 1000 * i) * 1000) AS window_end, channel, behavior, sum(c)::BIGINT AS cnt
FROM p, range(1, 3601) r(i) GROUP BY ALL
"""

MARKETING_TOTAL_SQL = """
WITH p AS (
  SELECT ts_ms - ts_ms % 1000 AS pane, count(*) AS c
  FROM marketing_events WHERE behavior <> 'UNINSTALL' AND ts_ms IS NOT NULL GROUP BY ALL)
SELECT make_timestamp((pane + 1000 * i - 3600000) * 1000) AS window_start,
       make_timestamp((pane + 1000 * i) * 1000) AS window_end, 'total' AS channel,
       'total' AS behavior, sum(c)::BIGINT AS cnt
FROM p, range(1, 3601) r(i) GROUP BY ALL
"""


def window_summary(key: tuple, start: int, end: int, frames):
    """A window function over a window's complete rows, frame by frame: counts, users and time span."""
    import pandas as pd

    count, users, first, last = 0, set(), [], []
    for rows in frames:
        count += len(rows)
        users.update(rows["user_id"].dropna().unique().tolist())
        first.append(int(rows["ts_ms"].min()))
        last.append(int(rows["ts_ms"].max()))
    channel, behavior = key
    yield pd.DataFrame([{
        "channel": channel, "behavior": behavior, "window_start": start, "window_end": end,
        "cnt": count, "users": len(users), "first_ms": min(first), "last_ms": max(last),
    }])


WINDOW_SUMMARY = StructType([
    StructField("channel", StringType()), StructField("behavior", StringType()),
    StructField("window_start", LongType()), StructField("window_end", LongType()),
    StructField("cnt", LongType()), StructField("users", LongType()),
    StructField("first_ms", LongType()), StructField("last_ms", LongType()),
])


def window_function_udf(spark: SparkSession, folder: str, size_ms: int = SIZE_MS) -> DataFrame:
    """A user function over each (channel, behavior) one-hour window's key, bounds and rows."""
    events = kept_actions(load(spark, folder, "marketing_events"))
    out = apply_per_window(events, ["channel", "behavior"], "ts_ms", size_ms, None,
                           window_summary, WINDOW_SUMMARY)
    return out.select("channel", "behavior",
                      seconds_to_ts("window_start", 1000).alias("window_start"),
                      seconds_to_ts("window_end", 1000).alias("window_end"),
                      "cnt", "users", seconds_to_ts("first_ms", 1000).alias("first_time"),
                      seconds_to_ts("last_ms", 1000).alias("last_time"))


APP_USERS_SQL = """
WITH m AS (SELECT *, max(ts_ms) OVER (PARTITION BY user_id) AS last_ms FROM marketing_events)
SELECT user_id, last_ms, min(channel) AS channel FROM m WHERE ts_ms = last_ms
GROUP BY ALL HAVING NOT coalesce(bool_or(behavior = 'UNINSTALL'), false)
"""
