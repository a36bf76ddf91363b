"""Page views and visitors per tumbling window.

Exact visitors use a distinct count (Spark aggregates on (window, user)
first, so a busy window is spread over tasks).  The filter-based count
sets one bit per visitor in a 2^29-bit map and counts set bits; the map is
built per 32768-bit bucket with ``bitmap_construct_agg`` (mergeable, with
partial aggregation), so no task ever holds more than one bucket per
window.  The approximate count uses a HyperLogLog++ sketch of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import bloom_position
from eventide.operators.windows import pane_of

APPROX_RSD = 0.01


def _windowed(views: DataFrame, t: str, size: int) -> DataFrame:
    return views.where(F.col(t).isNotNull()).withColumn(
        "window_start", pane_of(F.col(t), size))


def views_per_window(views: DataFrame, t: str, size: int) -> DataFrame:
    """window_start, views: rows per tumbling window."""
    return _windowed(views, t, size).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("views"))


def visitors_per_window(views: DataFrame, t: str, user: str, size: int) -> DataFrame:
    """window_start, visitors: distinct users per tumbling window."""
    return _windowed(views, t, size).groupBy("window_start").agg(
        F.count_distinct(user).alias("visitors"))


def _bitmap_counts(df: DataFrame, position: str, group: list[str], out: str,
                   extra: dict | None = None) -> DataFrame:
    """Set bits of ``position`` per group, via one bitmap per 32768-bit bucket."""
    slot = F.col(position) + 1
    per_bucket = df.groupBy(*group, F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"),
        *[agg.alias(name) for name, agg in (extra or {}).items()])
    finals = [F.sum(F.bitmap_count("bits")).alias(out)]
    finals += [F.sum(name).alias(name) for name in (extra or {})]
    return per_bucket.groupBy(*group).agg(*finals)


def bloom_visitors_per_window(views: DataFrame, t: str, user: str, size: int) -> DataFrame:
    """window_start, visitors: set bits of the one-hash 2^29-bit filter per window."""
    df = _windowed(views, t, size).select(
        "window_start", bloom_position(F.col(user)).alias("pos"))
    return _bitmap_counts(df, "pos", ["window_start"], "visitors")


def approx_visitors_per_window(views: DataFrame, t: str, user: str, size: int,
                               rsd: float = APPROX_RSD) -> DataFrame:
    """window_start, visitors_estimate: HyperLogLog++ estimate per window."""
    return _windowed(views, t, size).groupBy("window_start").agg(
        F.approx_count_distinct(user, rsd).alias("visitors_estimate"))


def running_visitors(views: DataFrame, t: str, user: str, size: int) -> DataFrame:
    """window_start, as_of, visitors: the count as of every second with new visitors.

    A user's first sighting in a window is their smallest time there; the
    running sum of first sightings per window gives the growing count.  A
    window holds at most ``size`` distinct seconds, so a per-window sort is bounded.
    """
    firsts = (_windowed(views, t, size).groupBy("window_start", user)
              .agg(F.min(t).alias("first_t"))
              .groupBy("window_start", "first_t").agg(F.count(F.lit(1)).alias("new")))
    w = (Window.partitionBy("window_start").orderBy("first_t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return firsts.select("window_start", F.col("first_t").alias("as_of"),
                         F.sum("new").over(w).alias("visitors"))


def traffic_summary(views: DataFrame, t: str, user: str, size: int) -> DataFrame:
    """window_start, views, visitors, visitors_bloom in three partial aggregations.

    Views are summed per (window, user), those rows are counted per filter
    bucket while their bits are set, and the buckets are summed per window;
    no distinct aggregate or row copying is needed.
    """
    per_user = (_windowed(views, t, size).groupBy("window_start", user)
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("pos", bloom_position(F.col(user))))
    return _bitmap_counts(per_user, "pos", ["window_start"], "visitors_bloom",
                          extra={"views": F.sum("n"), "visitors": F.count(F.lit(1))})
