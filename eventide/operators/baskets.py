"""Items that occur together in the same baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = 1_000


def companions(rows: DataFrame, basket: Sequence[str], item: str, n: int = 5, slice_size: int = SLICE) -> DataFrame:
    """The ``n`` items most often in a basket with each item: ``item, rank, other, baskets, share``.

    A basket is the set of items of one value of ``basket``.  ``share`` is the
    part of the item's baskets that also hold the other one; equal counts rank
    the smaller item first.  Each pair is made once per basket, and a basket of
    more than ``slice_size`` items is cut into slices, so that the pairs of a
    very large basket are made by many tasks and counted before any shuffle.
    """
    held = rows.select(*basket, F.col(item).alias("item")).distinct()
    slices = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*basket)) / slice_size)
    held = held.withColumn("_slices", slices)
    left = held.withColumn("_slice", F.pmod(F.xxhash64("item"), "_slices")).drop("_slices")
    right = held.select(*basket, F.col("item").alias("other"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slices") - 1)).alias("_slice"))
    once = (left.join(right, [*basket, "_slice"]).where(F.col("item") < F.col("other"))
            .groupBy("item", "other").agg(F.count(F.lit(1)).alias("baskets")))
    both = once.select(F.inline(F.array(
        F.struct("item", "other", "baskets"),
        F.struct(F.col("other").alias("item"), F.col("item").alias("other"), "baskets"))))
    w = Window.partitionBy("item").orderBy(F.desc("baskets"), F.asc("other"))
    best = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    totals = held.groupBy("item").agg(F.count(F.lit(1)).alias("_total"))
    return best.join(totals, "item").select("item", F.col("rank").cast("int").alias("rank"), "other", "baskets",
                                            (F.col("baskets") / F.col("_total")).alias("share"))
