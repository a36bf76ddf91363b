"""Sessions of activity: spans of events no further apart than a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import pane_of

BLOCK = 86_400


def _join_spans(spans: DataFrame, keys: Sequence[str], gap: int, n_col: str) -> DataFrame:
    """Merge a key's disjoint spans that lie at most ``gap`` apart."""
    w = Window.partitionBy(*keys).orderBy("start_ts")
    starts = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(w) > gap, F.lit(True))
    return (spans.withColumn("_new", starts.cast("int"))
            .withColumn("_no", F.sum("_new").over(w))
            .groupBy(*keys, "_no")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum(n_col).alias(n_col))
            .drop("_no"))


def sessions(events: DataFrame, keys: Sequence[str], t: str, gap: int, n_col: str = "events") -> DataFrame:
    """Sessions per key: ``*keys, start_ts, end_ts, n_col``.

    A session ends where the next event is more than ``gap`` later.  Events
    are counted per second, joined within each day, and the few spans left
    per day are joined across days, so one busy key is sorted by many tasks.
    Rows without a time are left out.
    """
    seconds = (events.where(F.col(t).isNotNull())
               .groupBy(*keys, F.col(t).alias("start_ts")).agg(F.count(F.lit(1)).alias(n_col))
               .withColumn("end_ts", F.col("start_ts"))
               .withColumn("_block", pane_of(F.col("start_ts"), BLOCK)))
    return _join_spans(_join_spans(seconds, [*keys, "_block"], gap, n_col).drop("_block"), keys, gap, n_col)
