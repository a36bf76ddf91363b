"""Login-failure detection: bursts, consecutive failures and the
fail-then-fail pattern, per user in event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.plans.common import load

LIMIT_S = 2
FAIL = "fail"


def login_fail_burst(spark: SparkSession, folder: str, limit: int = LIMIT_S) -> DataFrame:
    """One alert at the start of each burst of two or more failures within ``limit`` seconds."""
    return patterns.failure_bursts(load(spark, folder, "logins"), limit=limit)


LOGIN_FAIL_BURST_SQL = """
WITH f AS (SELECT user_id, ts_s, count(*) AS n FROM logins WHERE event_type = 'fail' GROUP BY ALL),
w AS (
  SELECT user_id, ts_s,
         sum(n) OVER (PARTITION BY user_id ORDER BY ts_s RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING) AS failures,
         sum(n) OVER (PARTITION BY user_id ORDER BY ts_s RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING) AS before
  FROM f)
SELECT user_id, ts_s, failures::BIGINT AS failures FROM w WHERE failures >= 2 AND before IS NULL
"""


def login_fail_consecutive(spark: SparkSession, folder: str, within: int = LIMIT_S) -> DataFrame:
    """A warning for each failure right after a failure less than ``within`` seconds earlier."""
    return patterns.consecutive_failures(load(spark, folder, "logins"), within=within)


_ORDERED_SQL = """
SELECT *, lag(event_type) OVER w AS prev_type, lag(ts_s) OVER w AS prev_ts
FROM logins
WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, event_type, ip NULLS FIRST)
"""

LOGIN_FAIL_CONSECUTIVE_SQL = f"""
SELECT user_id, prev_ts AS first_fail_ts, ts_s AS second_fail_ts, 'login fail in 2 seconds.' AS msg
FROM ({_ORDERED_SQL}) WHERE event_type = 'fail' AND prev_type = 'fail' AND ts_s - prev_ts < 2
"""


def fail_fail_steps() -> list[Column]:
    """The default pattern: a failure, then a failure."""
    return [F.col("event_type") == FAIL, F.col("event_type") == FAIL]


def match_pattern(logins: DataFrame, steps: Sequence[Column] | None = None,
                  within: int = LIMIT_S) -> DataFrame:
    """user_id, ip, event_type, ts_s, first_ts of each match's last event."""
    matches = patterns.adjacent_pattern(logins, steps or fail_fail_steps(), within)
    return matches.select("user_id", "ip", "event_type", "ts_s", "first_ts")


def login_fail_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of failure-then-failure within two seconds on adjacent rows; matches overlap."""
    return match_pattern(load(spark, folder, "logins"))


LOGIN_FAIL_PATTERN_SQL = f"""
SELECT user_id, ip, event_type, ts_s, prev_ts AS first_ts
FROM ({_ORDERED_SQL}) WHERE event_type = 'fail' AND prev_type = 'fail' AND ts_s - prev_ts < 2
"""


LOGIN_TAKEOVER_SQL = """
WITH l AS (SELECT *, lag(event_type) OVER w AS k2, lag(event_type, 2) OVER w AS k1, lag(ts_s, 2) OVER w AS t1
           FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, event_type, ip NULLS FIRST))
SELECT user_id, t1 AS first_fail_ts, ts_s AS success_ts, ip FROM l
WHERE k1 = 'fail' AND k2 = 'fail' AND event_type = 'success' AND ts_s - t1 < 10
"""
