"""Change streams of running counts: retract pairs and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20


def retract_changes(counts: DataFrame, key: str, n_col: str = "n",
                    chunk: int = CHUNK) -> DataFrame:
    """key, cnt, is_add: the retract stream that builds each key's final count.

    A key counted ``n`` times emits (true, 1), then for k = 2..n the pair
    (false, k - 1), (true, k).  The changes depend only on ``n``, so they are
    generated from the final counts.  A key's range is cut into chunks that
    are spread over tasks before expansion, so a hot key does not emit all
    its changes from one task.
    """
    chunks = (counts.select(key, n_col, F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(n_col) - 1) / F.lit(chunk)))).alias("ck"))
        .repartition(key, "ck"))
    lo = F.col("ck") * F.lit(chunk) + 1
    hi = F.least(F.col(n_col), (F.col("ck") + 1) * F.lit(chunk))
    adds = chunks.select(key, F.explode(F.sequence(lo, hi)).alias("cnt"), F.col(n_col))
    return adds.select(
        key,
        F.inline(F.filter(
            F.array(F.struct(F.col("cnt"), F.lit(True).alias("is_add")),
                    F.struct(F.col("cnt"), F.lit(False).alias("is_add"))),
            lambda x: x["is_add"] | (x["cnt"] < F.col(n_col)))),
    )


def replay(changes: DataFrame, key: str) -> DataFrame:
    """Final value per key after replaying a retract stream: the added count never retracted."""
    signed = F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))
    flag = F.when(F.col("is_add"), 1).otherwise(-1)
    return (changes.groupBy(key, "cnt").agg(F.sum(flag).alias("live"), F.sum(signed).alias("s"))
            .where(F.col("live") > 0).select(key, "cnt"))
