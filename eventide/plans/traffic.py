"""Shop traffic: hot items and URLs, page views and visitors per hour.

Reads ``user_behavior`` (one user action on an item) and ``access_log``
(raw web-server lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, visitors, windows
from eventide.plans.common import load, page_views, seconds_to_ts
from eventide.session import run_dir
from eventide.sources.access_log import drop_static_assets, parse_access_log

HOUR = 3600
ITEM_SLIDE = 300
TOP_ITEMS = 3
URL_WINDOW = 600
URL_SLIDE = 5
TOP_URLS = 5
REPORT_TIME = "yyyy-MM-dd HH:mm:ss"


def item_view_counts(views: DataFrame, size: int = HOUR, slide: int = ITEM_SLIDE) -> DataFrame:
    """window_end (epoch s), item_id, views per hopping window."""
    return windows.sliding_count(views, "ts_s", ["item_id"], size, slide, count_col="views", rows=views.count())


def top_items(views: DataFrame, n: int | None = TOP_ITEMS, size: int = HOUR,
              slide: int = ITEM_SLIDE) -> DataFrame:
    """window_end, rank, item_id, views: the n most viewed items per window, ties by item_id."""
    counts = item_view_counts(views, size, slide)
    top = ranking.top_counts(counts, "window_end", "views", "item_id", n)
    return top.select(seconds_to_ts("window_end").alias("window_end"),
                      F.col("rank").cast("int").alias("rank"), "item_id", "views")


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 items by page views per one-hour window sliding by five minutes."""
    return top_items(page_views(load(spark, folder, "user_behavior")))


HOT_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, ts_s - ts_s % 300 + (CASE WHEN ts_s % 300 < 0 THEN -300 ELSE 0 END) AS pane
  FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL),
c AS (
  SELECT pane + 300 * i AS window_end, item_id, count(*) AS views
  FROM v, range(1, 13) r(i) GROUP BY 1, 2),
r AS (
  SELECT window_end, item_id, views,
         row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank
  FROM c)
SELECT make_timestamp(window_end * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, views
FROM r WHERE rank <= 3
"""


def _report_header(end):
    return F.concat(F.lit("window_end="), F.date_format(end, REPORT_TIME))


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """One printable report per window listing the top 3 items by page views."""
    top = hot_items(spark, folder)
    line = lambda: F.format_string("NO%d: item_id=%d views=%d", "rank", "item_id", "views")
    return ranking.ranking_report(top, "window_end", "rank", _report_header, line)


HOT_ITEMS_REPORT_SQL = f"""
WITH t AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO' || rank || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rank)
         AS report
FROM t GROUP BY window_end
"""


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed access-log requests (ip, user, ts, method, url)."""
    parsed, _ = parse_access_log(load(spark, folder, "access_log"))
    return parsed


def top_urls(reqs: DataFrame, n: int | None = TOP_URLS, size: int = URL_WINDOW,
             slide: int = URL_SLIDE) -> DataFrame:
    """window_end, rank, url, hits: the n most requested non-asset URLs per window."""
    hits = drop_static_assets(reqs).select("url", F.unix_seconds("ts").alias("t"))
    counts = windows.sliding_count(hits, "t", ["url"], size, slide, count_col="hits")
    top = ranking.top_n(counts, ["window_end"], [F.desc("hits"), F.asc("url")], n)
    return top.select(seconds_to_ts("window_end").alias("window_end"),
                      F.col("rank").cast("int").alias("rank"), "url", "hits")


def hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 non-asset URLs per ten-minute window sliding by five seconds."""
    return top_urls(requests(spark, folder))


ACCESS_LOG_SCAN_SQL = """
WITH t AS (
  SELECT string_split(line, ' ') AS tok FROM access_log),
p AS (
  SELECT tok[1] AS ip, tok[3] AS "user",
         CASE WHEN regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         tok[6] AS method, tok[7] AS url, len(tok) AS n
  FROM t)
SELECT ip, "user", ts, method, url FROM p WHERE n >= 7 AND ts IS NOT NULL
"""

FILTER_STATIC_ASSETS_SQL = f"""
SELECT * FROM ({ACCESS_LOG_SCAN_SQL}) WHERE NOT (suffix(url, '.css') OR suffix(url, '.js'))
"""

HOT_URLS_SQL = f"""
WITH v AS (
  SELECT url, epoch(ts)::BIGINT AS t FROM ({FILTER_STATIC_ASSETS_SQL})),
c AS (
  SELECT t - t % 5 + 5 * i AS window_end, url, count(*) AS hits
  FROM v, range(1, 121) r(i) GROUP BY 1, 2),
r AS (
  SELECT window_end, url, hits,
         row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, url) AS rank
  FROM c)
SELECT make_timestamp(window_end * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, hits
FROM r WHERE rank <= 5
"""


def hot_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """One printable report per window listing the top 5 non-asset URLs."""
    top = hot_urls(spark, folder)
    line = lambda: F.concat(F.lit("NO"), F.col("rank").cast("string"), F.lit(": url="),
                            F.col("url"), F.lit(" hits="), F.col("hits").cast("string"))
    return ranking.ranking_report(top, "window_end", "rank", _report_header, line)


HOT_URLS_REPORT_SQL = f"""
WITH t AS ({HOT_URLS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO' || rank || ': url=' || url || ' hits=' || hits, chr(10) ORDER BY rank)
         AS report
FROM t GROUP BY window_end
"""


def ingest_access_log(lines: DataFrame, target: str) -> DataFrame:
    """Write parsed requests to ``target/requests`` and unparsable lines to
    ``target/quarantine``; returns the requests table read back."""
    parsed, bad = parse_access_log(lines)
    parsed.write.mode("overwrite").parquet(f"{target}/requests")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return lines.sparkSession.read.parquet(f"{target}/requests")


def access_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw log lines into a requests table, setting unparsable lines aside."""
    return ingest_access_log(load(spark, folder, "access_log"), run_dir(spark, "access_log_scan"))


def filter_static_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests without stylesheet and script URLs."""
    return drop_static_assets(requests(spark, folder))


def behavior_sliding_count(spark: SparkSession, folder: str, key: str = "behavior",
                           size: int = HOUR, slide: int = ITEM_SLIDE) -> DataFrame:
    """Behaviour-log actions per ``key`` in hopping windows (default one hour by five minutes)."""
    ub = load(spark, folder, "user_behavior")
    counts = windows.sliding_count(ub, "ts_s", [key], size, slide)
    return counts.select(seconds_to_ts("window_start").alias("window_start"),
                         seconds_to_ts("window_end").alias("window_end"), key, "cnt")


SLIDING_COUNT_SQL = """
WITH v AS (SELECT behavior, ts_s - ts_s % 300 AS pane FROM user_behavior WHERE ts_s IS NOT NULL)
SELECT make_timestamp((pane + 300 * i - 3600) * 1000000) AS window_start,
       make_timestamp((pane + 300 * i) * 1000000) AS window_end, behavior, count(*) AS cnt
FROM v, range(1, 13) r(i) GROUP BY ALL
"""


def _hourly(df: DataFrame, size: int = HOUR) -> DataFrame:
    return df.select(seconds_to_ts("window_start").alias("window_start"),
                     F.timestamp_seconds(F.col("window_start") + F.lit(size)).alias("window_end"),
                     *[c for c in df.columns if c != "window_start"])


def page_views_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per one-hour tumbling window."""
    views = page_views(load(spark, folder, "user_behavior"))
    return _hourly(visitors.views_per_window(views, "ts_s", HOUR))


PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS views
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL
"""


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-view users per one-hour window."""
    views = page_views(load(spark, folder, "user_behavior"))
    return _hourly(visitors.visitors_per_window(views, "ts_s", "user_id", HOUR))


UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL
"""


def unique_visitors_bloom(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly visitors as set bits of a one-hash 2^29-bit filter."""
    views = page_views(load(spark, folder, "user_behavior"))
    return _hourly(visitors.bloom_visitors_per_window(views, "ts_s", "user_id", HOUR))


# Fold h = h * 61 + code over the decimal text of user_id, modulo 2^29.
BLOOM_POSITION_SQL = ("list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
                      "lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 61 + c) % 536870912, 0)")

UNIQUE_VISITORS_BLOOM_SQL = f"""
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT {BLOOM_POSITION_SQL}) AS visitors
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL
"""


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hourly distinct page-view users in fixed memory per window."""
    views = page_views(load(spark, folder, "user_behavior"))
    return _hourly(visitors.approx_visitors_per_window(views, "ts_s", "user_id", HOUR))


def running_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's visitor count at every second in which new visitors appear."""
    views = page_views(load(spark, folder, "user_behavior"))
    run = visitors.running_visitors(views, "ts_s", "user_id", HOUR)
    return run.select(seconds_to_ts("window_start").alias("window_start"),
                      seconds_to_ts("as_of").alias("as_of"), "visitors")


RUNNING_UNIQUE_VISITORS_SQL = """
WITH f AS (
  SELECT ts_s - ts_s % 3600 AS ws, user_id, min(ts_s) AS first_t
  FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL),
n AS (SELECT ws, first_t, count(*) AS k FROM f GROUP BY ALL)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp(first_t * 1000000) AS as_of,
       sum(k) OVER (PARTITION BY ws ORDER BY first_t) AS visitors
FROM n
"""


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page views, exact visitors and filter-based visitors side by side."""
    views = page_views(load(spark, folder, "user_behavior"))
    summary = visitors.traffic_summary(views, "ts_s", "user_id", HOUR)
    return summary.select(seconds_to_ts("window_start").alias("window_start"),
                          "views", "visitors", "visitors_bloom")


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start, count(*) AS views,
       count(DISTINCT user_id) AS visitors, count(DISTINCT {BLOOM_POSITION_SQL}) AS visitors_bloom
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL
"""


def hourly_traffic_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The hourly summary written as a table partitioned by UTC day, read back."""
    from eventide.sources import sinks
    summary = traffic_summary(spark, folder).withColumn("day", F.to_date("window_start"))
    target = target or run_dir(spark, "hourly_traffic_summary")
    sinks.write_partitioned(summary, target, "day")
    return spark.read.schema(summary.schema).parquet(target).select("window_start", "views", "visitors", "visitors_bloom")


TRAFFIC_BOARD_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY 1
"""
