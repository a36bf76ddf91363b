"""Reports for the shop's teams: daily figures, cohorts, landing pages and linked accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.ads import MAX_CLICKS
from eventide.operators.components import components
from eventide.operators.sessions import sessions
from eventide.plans.common import load
from eventide.plans.traffic import FILTER_STATIC_ASSETS_SQL
from eventide.schemas import TABLES
from eventide.scratch import Scratch
from eventide.session import run_dir
from eventide.sources.access_log import drop_static_assets, parse_access_log
from eventide.sources.sinks import write_partitioned

# ---------------------------------------------------------------- daily report

FIGURES = ["views", "visitors", "buyers", "orders", "paid_orders", "ad_clicks", "uninstalls"]


def daily_figures(behavior: DataFrame, order_events: DataFrame, clicks: DataFrame, marketing: DataFrame,
                  pay_limit: int = 900, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """``day`` and the shop's figures of that UTC day, 0 where there is nothing.

    Each source is reduced to one row per day on its own; the days are then added
    up.  An order counts on the day of its earliest creation, and as paid if a
    payment follows within ``pay_limit`` seconds.  Clicks of a user on an ad
    count up to the daily cap.
    """
    day, kind = utc_day(F.col("ts_s")).alias("day"), F.col("event_type")
    actions = behavior.where("ts_s IS NOT NULL").groupBy(day, "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("n"), F.max(F.coalesce(F.col("behavior") == "buy", F.lit(False))).alias("buys"))
    shop = actions.groupBy("day").agg(F.sum("n").alias("views"), F.count_if(F.col("n") > 0).alias("visitors"),
                                      F.count_if("buys").alias("buyers"))
    created = order_events.where((kind == "create") & F.col("ts_s").isNotNull()).groupBy("order_id").agg(F.min("ts_s").alias("at"))
    pays = order_events.where(kind == "pay").join(created, "order_id").where(
        (F.col("ts_s") >= F.col("at")) & (F.col("ts_s") < F.col("at") + pay_limit)).select("order_id", "at").distinct()
    of_order = utc_day(F.col("at")).alias("day")
    capped = (clicks.where("ts_s IS NOT NULL").groupBy(day, "user_id", "ad_id").count()
              .groupBy("day").agg(F.sum(F.least("count", F.lit(max_clicks + 1))).alias("ad_clicks")))
    left = (marketing.where((F.col("behavior") == "UNINSTALL") & F.col("ts_ms").isNotNull())
            .select(utc_day(F.floor(F.col("ts_ms") / 1000)).alias("day"), "user_id").distinct())
    parts = [shop, created.groupBy(of_order).agg(F.count("*").alias("orders")),
             pays.groupBy(of_order).agg(F.count("*").alias("paid_orders")), capped,
             left.groupBy("day").agg(F.count("*").alias("uninstalls"))]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("day").agg(
        *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in FIGURES])
    return days.where(F.greatest(*FIGURES) > 0)


def write_daily_report(figures: DataFrame, target: str) -> DataFrame:
    """Store the figures by day in ``target``; a rerun replaces the days it covers.  Returns the table."""
    write_partitioned(figures, target, "day")
    return figures.sparkSession.read.schema(figures.schema).parquet(target).select("day", *FIGURES)


def daily_shop_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's main figures per UTC day, from the behaviour log, orders, ad clicks and app actions."""
    figures = daily_figures(*[load(spark, folder, t) for t in ("user_behavior", "order_events", "ad_clicks", "marketing_events")])
    return write_daily_report(figures, run_dir(spark, "daily_shop_report"))


DAILY_SHOP_REPORT_SQL = """
WITH b AS (SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, * FROM user_behavior WHERE ts_s IS NOT NULL),
c AS (SELECT order_id, min(ts_s) AS made FROM order_events WHERE event_type = 'create' AND ts_s IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(make_timestamp(made * 1000000) AS DATE) AS day, EXISTS (
          SELECT 1 FROM order_events p WHERE p.order_id = c.order_id AND event_type = 'pay' AND ts_s >= made AND ts_s < made + 900) AS paid
      FROM c),
k AS (SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, least(count(*), 101) AS n
      FROM ad_clicks WHERE ts_s IS NOT NULL GROUP BY 1, user_id, ad_id),
u AS (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(DISTINCT user_id) AS n
      FROM marketing_events WHERE behavior = 'UNINSTALL' AND ts_ms IS NOT NULL GROUP BY 1),
a AS (SELECT day, count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
             count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers, 0 AS orders, 0 AS paid_orders, 0 AS ad_clicks, 0 AS uninstalls
      FROM b GROUP BY 1
      UNION ALL SELECT day, 0, 0, 0, count(*), count(*) FILTER (paid), 0, 0 FROM o GROUP BY 1
      UNION ALL SELECT day, 0, 0, 0, 0, 0, sum(n), 0 FROM k GROUP BY 1
      UNION ALL SELECT day, 0, 0, 0, 0, 0, 0, n FROM u)
SELECT day, sum(views)::BIGINT AS views, sum(visitors)::BIGINT AS visitors, sum(buyers)::BIGINT AS buyers,
       sum(orders)::BIGINT AS orders, sum(paid_orders)::BIGINT AS paid_orders, sum(ad_clicks)::BIGINT AS ad_clicks,
       sum(uninstalls)::BIGINT AS uninstalls
FROM a GROUP BY 1 HAVING sum(views + visitors + buyers + orders + paid_orders + ad_clicks + uninstalls) > 0
"""


# --------------------------------------------------------------------- cohorts

def cohorts(behavior: DataFrame) -> DataFrame:
    """cohort_day, days_later, cohort_users, active_users, retention of users grouped by their first day."""
    days = behavior.where("ts_s IS NOT NULL").select("user_id", utc_day(F.col("ts_s")).alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count("*").alias("active_users"))
    # One row per pair of days: few, and the cohort's own size is its first one.
    size = F.first("active_users").over(Window.partitionBy("cohort_day").orderBy("days_later"))
    return active.withColumn("cohort_users", size).select(
        "cohort_day", "days_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the users who first came on a day that came back on each later day."""
    return cohorts(load(spark, folder, "user_behavior"))


VISITOR_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day FROM user_behavior WHERE ts_s IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
s AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM f JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""


# --------------------------------------------------------------- landing pages

def landing_pages(lines: DataFrame, gap: int = 1800) -> DataFrame:
    """url, visits, pages, bounces, bounce_rate of the pages at which visits begin.

    A client is a user or, for anonymous requests, an address.  Visits end with
    more than ``gap`` seconds without a page; of pages in a visit's first second
    the smallest url is the landing page.
    """
    parsed, _ = parse_access_log(lines.distinct())
    anonymous = F.col("user") == "-"
    pages = drop_static_assets(parsed).select(
        anonymous.alias("anonymous"), F.when(anonymous, F.col("ip")).otherwise(F.col("user")).alias("client"),
        F.unix_seconds("ts").alias("start_ts"), "url")
    client = ["anonymous", "client"]
    visits = sessions(pages, client, "start_ts", gap, "pages")
    first = pages.groupBy(*client, "start_ts").agg(F.min("url").alias("url"))
    return (visits.join(first, [*client, "start_ts"]).groupBy("url")
            .agg(F.count("*").alias("visits"), F.sum("pages").alias("pages"), F.count_if(F.col("pages") == 1).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("visits")))


def landing_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing page, visits that began there and how many ended after one page."""
    return landing_pages(load(spark, folder, "access_log").select(*TABLES["access_log"].fieldNames()))


LANDING_PAGE_REPORT_SQL = f"""
WITH p AS (SELECT "user" = '-' AS anonymous, CASE WHEN "user" = '-' THEN ip ELSE "user" END AS client, epoch(ts)::BIGINT AS t, url
           FROM ({FILTER_STATIC_ASSETS_SQL.replace("FROM access_log", "FROM (SELECT DISTINCT line FROM access_log)")})),
g AS (SELECT *, coalesce(t - lag(t) OVER w > 1800, true) AS starts FROM p WINDOW w AS (PARTITION BY anonymous, client ORDER BY t, url)),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY anonymous, client ORDER BY t, url ROWS UNBOUNDED PRECEDING) AS no FROM g),
v AS (SELECT min_by(url, (t, url)) AS url, count(*) AS pages FROM n GROUP BY anonymous, client, no)
SELECT url, count(*) AS visits, sum(pages)::BIGINT AS pages, count(*) FILTER (pages = 1) AS bounces,
       count(*) FILTER (pages = 1) / count(*) AS bounce_rate
FROM v GROUP BY url
"""


# ------------------------------------------------------------- linked accounts

def accounts_by_address(logins: DataFrame, scratch: Scratch) -> DataFrame:
    """user_id, group_id, accounts: users linked by addresses they logged in from, directly or through others.

    Each address links its users to the smallest of them, so links grow with the
    logins, not with the pairs of users.
    """
    good = logins.where(F.col("event_type") == "success")
    used = good.where(F.col("ip") != "").select("ip", "user_id").distinct()
    links = used.join(used.groupBy("ip").agg(F.min("user_id").alias("b")), "ip").select(F.col("user_id").alias("a"), "b")
    found = components(links, scratch).withColumnRenamed("node", "user_id")
    grouped = good.select("user_id").distinct().join(found, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select(
        "user_id", "group_id", "accounts")


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that may belong to one person, since they log in from the same addresses."""
    return accounts_by_address(load(spark, folder, "logins"), Scratch(spark, "linked_accounts"))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT user_id, ip FROM logins WHERE event_type = 'success'),
l AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM s x JOIN s y ON x.ip = y.ip AND x.ip <> ''),
r AS (SELECT DISTINCT user_id AS a, user_id AS b FROM s UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM g
"""
