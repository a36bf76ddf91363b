"""Top-n per group and printable ranking reports.

``top_n`` filters ``row_number() <= n``, which Spark plans as a partial
window-group limit before the shuffle and a final one after it, so every
task forwards at most ``n`` rows per group however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rank rows per ``group`` by ``order`` (1, 2, ... without gaps) and keep ranks <= n.

    ``order`` must be total for deterministic output; ``n=None`` ranks every row.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def top_counts(counts: DataFrame, group: str, count_col: str, key: str, n: int | None) -> DataFrame:
    """``top_n`` of ``counts`` (one row per ``group`` and ``key``) by falling count, then by ``key``.

    Keys are dealt to slots, and each group's n-th best slot gives a count that
    its n best keys reach at least.  Lower counts are left out before anything is
    sorted, so a task needs memory for few rows however many keys a group has.
    ``counts`` is computed twice; groups must be few enough to broadcast one row of each.
    """
    order = [F.desc(count_col), F.asc(key)]
    if n is None:
        return top_n(counts, [group], order, n)
    slot = F.pmod(F.xxhash64(key), F.lit(max(16, 4 * n))).alias("_slot")
    best = counts.groupBy(group, slot).agg(F.max(count_col).alias("_least"))
    least = top_n(best, [group], [F.desc("_least")], n, "_place").where(F.col("_place") == n).select(group, "_least")
    reached = counts.join(F.broadcast(least), group, "left").where(
        F.col("_least").isNull() | (F.col(count_col) >= F.col("_least"))).drop("_least")
    return top_n(reached, [group], order, n)


def ranking_report(ranked: DataFrame, group_col: str, rank_col: str,
                   header: Callable[[Column], Column],
                   line: Callable[[], Column], report_col: str = "report") -> DataFrame:
    """One text report per group: a header line, then one line per rank in order.

    ``header`` maps the group column to the first line; ``line`` builds a
    rank's line from the ranked row.  Lines are joined by a single newline.
    Each group holds at most ``n`` rows after ``top_n``, so collecting them
    per group is bounded.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line().alias("t"))))
    return (ranked.groupBy(group_col)
            .agg(items.alias("items"))
            .select(group_col,
                    F.array_join(F.concat(F.array(header(F.col(group_col))),
                                          F.transform("items", lambda x: x["t"])),
                                 "\n").alias(report_col)))
