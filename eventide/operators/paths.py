"""Paths of rows that satisfy steps one after the other, with other rows in between."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follow_paths(rows: DataFrame, keys: Sequence[str], steps: Sequence[str], within: int, time_col: str = "ts_s") -> DataFrame:
    """``*keys, *steps``: one row per path, with the time of each step, null from the first one not reached.

    ``rows`` have ``steps``, a bit for each step that a row satisfies.  A path
    starts at each distinct time of the first step and goes on to the earliest row
    of the next step at the same time or later, each less than ``within`` after the start.
    """
    # From the latest row back, so that the smallest time seen is that of the step's next row.
    later = Window.partitionBy(*keys).orderBy(F.desc(time_col)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following: list[str] = []
    for i in range(len(steps) - 1, 0, -1):
        known = F.struct(F.col(time_col).alias(steps[i]), *(F.col(f"_next.{s}") for s in following))
        rows = rows.withColumn("_next", F.min(F.when(F.col("steps").bitwiseAND(1 << i) != 0, known)).over(later))
        following.insert(0, steps[i])
    start = F.col(time_col)
    times = [F.when(F.col(f"_next.{s}") - start < within, F.col(f"_next.{s}")).alias(s) for s in following]
    return rows.where(F.col("steps").bitwiseAND(1) != 0).select(*keys, start.alias(steps[0]), *times).distinct()
