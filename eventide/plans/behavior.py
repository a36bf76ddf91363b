"""Behaviour-log jobs: built-in aggregates per behavior, item ranking per
category, day-partitioned ingest with quarantine, and user aggregates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.udaf import MergeableAggregate, aggregate_windows
from eventide.operators.windows import pane_of

from eventide.functions.time import utc_day
from eventide.plans.common import load
from eventide.session import run_dir
from eventide.sources import sinks

FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def aggregates_per_behavior(ub: DataFrame) -> DataFrame:
    c = F.col("category_id").cast("bigint")
    return ub.groupBy("behavior").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(c).alias("n_category"),
        F.sum(c).alias("sum_category"),
        F.sum_distinct(c).alias("sum_distinct_category"),
        F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias("sum0_category"),
    )


def builtin_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, non-null count, sum, distinct sum and zero-default sum of category ids per behavior."""
    return aggregates_per_behavior(load(spark, folder, "user_behavior"))


BUILTIN_AGGREGATES_SQL = """
SELECT behavior, count(*) AS n_rows, count(category_id) AS n_category,
       sum(category_id)::BIGINT AS sum_category, sum(DISTINCT category_id)::BIGINT AS sum_distinct_category,
       coalesce(sum(category_id), 0)::BIGINT AS sum0_category
FROM user_behavior GROUP BY behavior
"""


def rank_in_category(ub: DataFrame) -> DataFrame:
    views = (ub.where((F.col("behavior") == "pv") & F.col("category_id").isNotNull())
             .groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views")))
    by_views = Window.partitionBy("category_id").orderBy(F.desc("views"))
    w = Window.partitionBy("category_id").orderBy(F.desc("views"), F.asc("item_id"))
    return views.select("category_id", "item_id", "views",
                        F.rank().over(by_views).cast("int").alias("rnk"),
                        F.row_number().over(w).cast("int").alias("row_num"))


def item_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Items ranked by page views within each category: rank with gaps and row number."""
    return rank_in_category(load(spark, folder, "user_behavior"))


ITEM_RANK_IN_CATEGORY_SQL = """
WITH v AS (SELECT category_id, item_id, count(*) AS views FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL)
SELECT category_id, item_id, views,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY views DESC) AS INTEGER) AS rnk,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY views DESC, item_id) AS INTEGER) AS row_num
FROM v
"""


def split_valid(ub: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``day``, invalid rows with ``reason`` = first null field)."""
    reason = F.lit(None).cast("string")
    for f in reversed(FIELDS):
        reason = F.when(F.col(f).isNull(), F.lit(f"{f} is null")).otherwise(reason)
    staged = ub.withColumn("reason", reason)
    valid = (staged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("day", utc_day(F.col("ts_s"))))
    return valid, staged.where(F.col("reason").isNotNull())


def ingest_behavior(ub: DataFrame, target: str) -> DataFrame:
    """Write valid rows to ``target/valid`` partitioned by day and invalid rows to
    ``target/quarantine``; a rerun replaces the days it covers.  Returns the valid
    table read back."""
    valid, invalid = split_valid(ub)
    sinks.write_partitioned(valid, f"{target}/valid", "day")
    invalid.write.mode("overwrite").parquet(f"{target}/quarantine")
    spark = ub.sparkSession
    return spark.read.schema(valid.schema).parquet(f"{target}/valid").select(*FIELDS, "day")


def user_behavior_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load behaviour records into a day-partitioned table, quarantining incomplete records."""
    return ingest_behavior(load(spark, folder, "user_behavior"), run_dir(spark, "user_behavior_ingest"))


USER_BEHAVIOR_INGEST_SQL = """
SELECT *, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior IS NOT NULL AND ts_s IS NOT NULL
"""


class ViewStats(MergeableAggregate):
    """Number of views and first and last view time per key: a mergeable aggregate."""

    accumulator = StructType([StructField("n", LongType()), StructField("lo", LongType()),
                              StructField("hi", LongType())])
    output = StructType([StructField("views", LongType()), StructField("first_view", LongType()),
                         StructField("last_view", LongType())])

    def create(self):
        return pd.DataFrame({"n": [0], "lo": [None], "hi": [None]})

    def add(self, rows, keys):
        return (rows.groupby(keys, dropna=False, sort=False)["ts_s"]
                .agg(n="size", lo="min", hi="max").reset_index())

    def merge(self, accs, keys):
        return (accs.groupby(keys, dropna=False, sort=False)
                .agg(n=("n", "sum"), lo=("lo", "min"), hi=("hi", "max")).reset_index())

    def result(self, accs, keys):
        return accs.rename(columns={"n": "views", "lo": "first_view", "hi": "last_view"})


def item_view_stats(ub: DataFrame, size: int = 3600, slide: int = 300) -> DataFrame:
    """item_id, window_end, views, first_view, last_view per hopping window, by a user aggregate.

    The user aggregate adds each view once, per item and five-minute pane,
    and its accumulators are merged into the windows.
    """
    views = ub.where((F.col("behavior") == "pv") & F.col("ts_s").isNotNull()).select("item_id", "ts_s")
    return aggregate_windows(views, ["item_id"], "ts_s", size, slide, ViewStats())


def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """A user-defined mergeable aggregate per item and one-hour window sliding by five minutes."""
    stats = item_view_stats(load(spark, folder, "user_behavior"))
    return stats.select("item_id", F.timestamp_seconds("window_end").alias("window_end"),
                        "views", F.timestamp_seconds("first_view").alias("first_view"),
                        F.timestamp_seconds("last_view").alias("last_view"))


def behavior_funnel(ub: DataFrame, size: int = 3600) -> DataFrame:
    """window_start, views, carts, favs, buys, buyers, view_to_buy per tumbling window.

    Behaviours compare exactly ('pv', 'cart', 'fav', 'buy'); rows with null
    time are left out.  ``buyers`` is distinct users with a 'buy';
    ``view_to_buy`` is buys / views (null without views).
    """
    t = ub.where(F.col("ts_s").isNotNull()).withColumn("window_start", pane_of(F.col("ts_s"), size))
    b = F.col("behavior")

    def n(value):
        return F.count(F.when(b == value, F.lit(1))).alias(value)

    out = t.groupBy("window_start").agg(
        n("pv"), n("cart"), n("fav"), n("buy"),
        F.count_distinct(F.when(b == "buy", F.col("user_id"))).alias("buyers"))
    return out.select(
        F.timestamp_seconds("window_start").alias("window_start"),
        F.col("pv").alias("views"), F.col("cart").alias("carts"), F.col("fav").alias("favs"),
        F.col("buy").alias("buys"), "buyers",
        F.when(F.col("pv") > 0, F.col("buy") / F.col("pv")).alias("view_to_buy"))


def hourly_behavior_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, favourites and purchases per UTC hour, distinct buyers and the buy ratio."""
    return behavior_funnel(load(spark, folder, "user_behavior"))


HOURLY_BEHAVIOR_FUNNEL_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END
         AS view_to_buy
FROM user_behavior WHERE ts_s IS NOT NULL GROUP BY ALL
"""


BUYER_FREQUENCY_SQL = """
SELECT purchases, count(*) AS users FROM (
    SELECT user_id, count(*) AS purchases FROM user_behavior WHERE behavior = 'buy' GROUP BY user_id)
GROUP BY purchases
"""

SHOPPING_PATH_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, behavior, ts_s FROM user_behavior WHERE ts_s IS NOT NULL),
     c AS (SELECT v.user_id, v.item_id, v.ts_s AS view_ts, min(c.ts_s) AS cart_ts
           FROM b v LEFT JOIN b c ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.behavior = 'cart'
                AND c.ts_s >= v.ts_s AND c.ts_s < v.ts_s + 86400
           WHERE v.behavior = 'pv' GROUP BY ALL)
SELECT c.user_id, c.item_id, view_ts, cart_ts, min(p.ts_s) AS buy_ts,
       CASE WHEN min(p.ts_s) IS NULL THEN 'timeout' ELSE 'complete' END AS status
FROM c LEFT JOIN b p ON p.user_id = c.user_id AND p.item_id = c.item_id AND p.behavior = 'buy'
     AND p.ts_s >= cart_ts AND p.ts_s < view_ts + 86400
GROUP BY ALL
"""
