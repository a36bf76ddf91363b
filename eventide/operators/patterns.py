"""Event-sequence detection per user: failure bursts, consecutive failures
and a general adjacent-step pattern.

All three order a user's rows by event time with a tie-break, so results do
not depend on arrival order.  A user's rows are sorted apart in blocks of
time, each of which also sees the end of the block before, so that one busy
user is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import pane_of

BLOCK = 86_400


def failure_bursts(events: DataFrame, user: str = "user_id", t: str = "ts_s",
                   is_failure: Column | None = None, limit: int = 2) -> DataFrame:
    """user, t, failures: one alert at the first second of each burst.

    A second ``t`` holding a failure alerts when the user's failures in
    ``[t, t + limit]`` number at least two and the user has no failure in
    ``[t - limit, t)``.  Times are whole units; successes are ignored.
    """
    is_failure = F.col("event_type") == "fail" if is_failure is None else is_failure
    per_second = (events.where(is_failure).groupBy(user, t)
                  .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(user).orderBy(t)
    return (per_second.select(
        user, t,
        F.sum("n").over(w.rangeBetween(0, limit)).alias("failures"),
        F.sum("n").over(w.rangeBetween(-limit, -1)).alias("before"))
        .where((F.col("failures") >= 2) & F.col("before").isNull())
        .select(user, t, "failures"))


def _in_blocks(events: DataFrame, t: str, within: int) -> DataFrame:
    """Add ``_block`` and repeat the last ``within`` of each block in the next one.

    Repeated rows have ``_block`` after their own time; they are context for
    the rows that follow and give no match of their own.
    """
    size = max(BLOCK, within)
    block = pane_of(F.col(t), size)
    return events.withColumn("_block", F.explode(
        F.when(F.col(t) > block + size - within, F.array(block, block + size)).otherwise(F.array(block))))


def _order_cols(t: str, order: Sequence[str]) -> list[Column]:
    return [F.col(t).asc()] + [F.col(c).asc_nulls_first() for c in order]


def consecutive_failures(events: DataFrame, user: str = "user_id", t: str = "ts_s",
                         kind: str = "event_type", order: Sequence[str] = ("event_type", "ip"),
                         failure: str = "fail", within: int = 2,
                         msg: str = "login fail in 2 seconds.") -> DataFrame:
    """user, first_fail_ts, second_fail_ts, msg for each failure right after a failure.

    A user's rows are ordered by ``t`` then ``order`` (nulls first); a
    failure whose preceding row is a failure less than ``within`` earlier
    gives one warning.  Identical rows are adjacent, so ``m`` copies of a
    failure give ``m - 1`` warnings among themselves.
    """
    cols = [user, t] + [c for c in order if c not in (user, t)]
    distinct = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("m"))
    w = Window.partitionBy(user, "_block").orderBy(*_order_cols(t, cols[2:]))
    prev = _in_blocks(distinct, t, within).select(
        user, t, kind, "m", "_block",
        F.lag(kind).over(w).alias("prev_kind"),
        F.lag(t).over(w).alias("prev_t"),
    ).where((F.col(kind) == failure) & (F.col(t) >= F.col("_block")))
    with_prev = ((F.col("prev_kind") == failure)
                 & (F.col(t) - F.col("prev_t") < within)).cast("int")
    self_pairs = F.col("m") - 1 if within > 0 else F.lit(0)
    out = prev.select(
        user,
        F.concat(
            F.array_repeat(F.struct(F.col("prev_t").alias("a"), F.col(t).alias("b")),
                           F.coalesce(with_prev, F.lit(0))),
            F.array_repeat(F.struct(F.col(t).alias("a"), F.col(t).alias("b")),
                           self_pairs.cast("int")),
        ).alias("pairs"),
    ).select(user, F.explode("pairs").alias("p"))
    return out.select(user, F.col("p.a").alias("first_fail_ts"),
                      F.col("p.b").alias("second_fail_ts"), F.lit(msg).alias("msg"))


def adjacent_pattern(events: DataFrame, steps: Sequence[Column], within: int,
                     user: str = "user_id", t: str = "ts_s",
                     order: Sequence[str] = ("event_type", "ip")) -> DataFrame:
    """Matches of ``steps`` on adjacent rows of a user, spanning less than ``within``.

    ``steps`` are predicates over one row.  A match is ``len(steps)``
    consecutive rows (by ``t``, then ``order`` nulls first) where row i
    satisfies step i and the last row is less than ``within`` after the
    first.  Matches overlap.  Returns the input columns of the match's last
    row plus ``first_ts``, the first row's time.
    """
    k = len(steps)
    if k < 1:
        raise ValueError("a pattern needs at least one step")
    flags = {f"_s{i}": s for i, s in enumerate(steps)}
    w = Window.partitionBy(user, "_block").orderBy(*_order_cols(t, order))
    staged = _in_blocks(events, t, within).withColumns(flags)
    lagged = {f"_m{i}": F.lag(f"_s{i}", k - 1 - i).over(w) for i in range(k - 1)}
    lagged["first_ts"] = F.lag(t, k - 1).over(w) if k > 1 else F.col(t)
    staged = staged.withColumns(lagged)
    cond = F.col(f"_s{k - 1}")
    for i in range(k - 1):
        cond = cond & F.coalesce(F.col(f"_m{i}"), F.lit(False))
    cond = cond & (F.col(t) - F.col("first_ts") < within) & (F.col(t) >= F.col("_block"))
    return staged.where(cond).select(*events.columns, "first_ts")
