"""Tumbling and hopping (sliding) window counts.

Times are integers in one unit (seconds or milliseconds) chosen by the
caller; windows are ``[start, start + size)`` with starts on multiples of
``slide`` counted from the epoch, and empty windows give no rows.

Spark's ``window(ts, size, slide)`` copies every row ``size / slide`` times
before aggregating.  That is fine for a handful of windows per row but not
for the thousands of a one-hour window sliding by a second.  Here rows are
first counted per key and *pane* (``slide``-long tumbling bucket), which
the map-side partial aggregate shrinks to at most one row per key and pane
per task.  The panes are then turned into window counts in one of two ways:

* ``explode`` (few windows per pane): each pane is copied into the windows
  that contain it and summed per key and window.
* ``running`` (many windows per pane): each pane adds its count at its first
  window end and removes it after its last; a running sum over window ends
  gives every window's count, and each constant run is expanded into its
  window ends.  The running sum is partitioned by key *and* a coarse block
  of time (panes near a block edge are copied into the next block), so even
  a job without keys spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.spread import spread

BLOCK_WINDOWS = 4


def pane_of(t: Column, slide: int) -> Column:
    """Start of the ``slide``-long bucket holding integer time ``t``."""
    return t - F.pmod(t, F.lit(slide))


def tumbling_count(df: DataFrame, t: str, keys: Sequence[str], size: int,
                   count_col: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window; columns ``*keys, window_start, window_end, cnt``."""
    return (df.where(F.col(t).isNotNull())
            .groupBy(*keys, pane_of(F.col(t), size).alias("window_start"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .withColumn("window_end", F.col("window_start") + F.lit(size))
            .select(*keys, "window_start", "window_end", count_col))


def pane_counts(df: DataFrame, t: str, keys: Sequence[str], slide: int,
                weight: str | None = None, rows: int = 0) -> DataFrame:
    """Rows (or summed ``weight``) per key and pane: ``*keys, pane, c``."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    timed = df.where(F.col(t).isNotNull()).withColumn("pane", pane_of(F.col(t), slide))
    return (spread(timed.select(*keys, "pane", *([weight] if weight else [])), rows, *keys, "pane")
            .groupBy(*keys, "pane")
            .agg(measure.cast("bigint").alias("c")))


def _explode_panes(panes: DataFrame, keys: Sequence[str], size: int, slide: int) -> DataFrame:
    ends = F.sequence(F.col("pane") + F.lit(slide), F.col("pane") + F.lit(size), F.lit(slide))
    return (panes.select(*keys, F.explode(ends).alias("window_end"), "c")
            .groupBy(*keys, "window_end").agg(F.sum("c").alias("c")))


def _block_length(size: int, slide: int, block: int | None) -> int:
    length = block or BLOCK_WINDOWS * size
    length = max(length, size)
    return -(-length // slide) * slide


def _running_panes(panes: DataFrame, keys: Sequence[str], size: int, slide: int,
                   block: int | None, rows: int = 0) -> DataFrame:
    B = _block_length(size, slide, block)
    first_end = F.col("pane") + F.lit(slide)
    last_end = F.col("pane") + F.lit(size)
    blocks = F.sequence(F.floor(first_end / F.lit(B)), F.floor(last_end / F.lit(B)))
    per_block = panes.select(*keys, "pane", "c", F.explode(blocks).alias("b"))
    lo = F.col("b") * F.lit(B)
    hi = lo + F.lit(B)
    stop = F.col("pane") + F.lit(size + slide)
    changes = F.filter(
        F.array(
            F.struct(F.greatest(F.col("pane") + F.lit(slide), lo).alias("e"), F.col("c").alias("d")),
            F.struct(stop.alias("e"), (-F.col("c")).alias("d")),
        ),
        lambda x: x["e"] < hi,
    )
    deltas = spread(per_block.select(*keys, "b", F.inline(changes)), rows, *keys, "b")
    # A range frame sums all changes up to and including an end; of the rows
    # sharing an end only the last (whose successor has a later end) is kept,
    # so no separate aggregation (and shuffle) of the changes is needed.
    w = Window.partitionBy(*keys, "b").orderBy("e")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (deltas.select(*keys, "b", "e", F.sum("d").over(upto).alias("c"),
                          F.lead("e").over(w).alias("nxt"))
            .where(F.col("nxt").isNull() | (F.col("nxt") > F.col("e")))
            .where(F.col("c") > 0)
            .withColumn("next_e", F.coalesce(F.col("nxt"), (F.col("b") + 1) * F.lit(B))))
    ends = F.sequence(F.col("e"), F.col("next_e") - F.lit(slide), F.lit(slide))
    return runs.select(*keys, F.explode(ends).alias("window_end"), "c")


def sliding_count(df: DataFrame, t: str, keys: Sequence[str], size: int, slide: int,
                  count_col: str = "cnt", method: str = "running",
                  block: int | None = None, weight: str | None = None, rows: int = 0) -> DataFrame:
    """Rows per key and hopping window over integer time column ``t``.

    Returns ``*keys, window_start, window_end, <count_col>`` with integer
    bounds in the unit of ``t``; rows with null ``t`` are ignored and null
    keys form their own groups.  ``size`` must be a multiple of ``slide``.
    ``method`` is 'running' (sums over changes) or 'explode' (a copy for each
    window), with equal results.  ``block`` is the time span of a
    running-sum partition (default four window lengths).  ``weight`` sums a
    column instead of counting rows.  ``rows``, if known, is how many rows
    ``df`` has; large inputs are then dealt to more tasks.
    """
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("size must be a positive multiple of slide")
    keys = list(keys)
    panes = pane_counts(df, t, keys, slide, weight, rows)
    if method == "explode":
        counted = _explode_panes(panes, keys, size, slide)
    elif method == "running":
        counted = _running_panes(panes, keys, size, slide, block, rows)
    else:
        raise ValueError(f"unknown method {method!r}")
    return counted.select(
        *keys,
        (F.col("window_end") - F.lit(size)).alias("window_start"),
        "window_end",
        F.col("c").alias(count_col),
    )
