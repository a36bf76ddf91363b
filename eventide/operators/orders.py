"""Order lifecycle: paid in time or timed out.

``pay_status`` is a forward as-of join of each creation to the next
payment of the same order.  Repeated rows are collapsed first, creations
count as paid by a payment in the same second, and a running minimum over
the order's rows from the newest back gives each creation its next payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMIT_S = 900


def pay_status(events: DataFrame, limit: int = LIMIT_S, with_tx: bool = False) -> DataFrame:
    """order_id, create_ts, status, pay_ts [, tx_id] per distinct creation.

    The earliest 'pay' at or after the creation decides: 'success' when it is
    less than ``limit`` seconds later, else 'timeout' with a null pay_ts.
    Other event types are skipped; pays without a creation give no row.
    With ``with_tx`` the chosen pay's tx_id is added (several pays in that
    second: the smallest non-null tx_id).
    """
    creates = (events.where(F.col("event_type") == "create").where(F.col("ts_s").isNotNull())
               .select("order_id", "ts_s", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("tx_id"))
               .distinct())
    pays = (events.where(F.col("event_type") == "pay").where(F.col("ts_s").isNotNull())
            .groupBy("order_id", "ts_s").agg(F.min("tx_id").alias("tx_id"))
            .select("order_id", "ts_s", F.lit(1).alias("kind"), "tx_id"))
    # Newest first, pays before creations of the same second: the running
    # minimum over the rows so far is the next pay at or after each creation.
    w = (Window.partitionBy("order_id").orderBy(F.desc("ts_s"), F.desc("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_pay = F.min(F.when(F.col("kind") == 1, F.struct("ts_s", "tx_id"))).over(w)
    matched = (creates.unionByName(pays)
               .select("order_id", "ts_s", "kind", next_pay.alias("pay"))
               .where(F.col("kind") == 0))
    paid = F.col("pay.ts_s") - F.col("ts_s") < limit
    out = matched.select(
        "order_id",
        F.col("ts_s").alias("create_ts"),
        F.when(paid, F.lit("success")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("pay.ts_s")).alias("pay_ts"),
        F.when(paid, F.col("pay.tx_id")).alias("tx_id"),
    )
    return out if with_tx else out.drop("tx_id")


def timeout_alerts(events: DataFrame, limit: int = LIMIT_S, msg: str = "order timeout") -> DataFrame:
    """order_id, create_ts, msg for orders not paid by create_ts + limit (inclusive).

    create_ts is the earliest creation; any pay at or before the deadline,
    even before the creation, counts.  One aggregation per order, so the
    work is a partial aggregate and one shuffle however the orders are skewed.
    """
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts_s"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts_s"))).alias("first_pay"))
    late = F.col("first_pay").isNull() | (F.col("first_pay") > F.col("create_ts") + limit)
    return (per_order.where(F.col("create_ts").isNotNull() & late)
            .select("order_id", "create_ts", F.lit(msg).alias("msg")))


def receipt_audit(status: DataFrame, receipts: DataFrame, tolerance: int = LIMIT_S) -> DataFrame:
    """Add receipt_status to ``pay_status(..., with_tx=True)`` rows.

    Null on timeouts; 'matched' when a receipt with the pay's tx_id lies
    within ``tolerance`` seconds of pay_ts (inclusive), else 'missing'; an
    empty tx_id names no transaction.
    Receipts are reduced to distinct (tx_id, ts_s) before the join.
    """
    rc = (receipts.where(F.col("ts_s").isNotNull() & (F.col("tx_id") != ""))
          .select(F.col("tx_id").alias("r_tx"), F.col("ts_s").alias("r_ts")).distinct())
    near = ((F.col("tx_id") == F.col("r_tx"))
            & F.col("r_ts").between(F.col("pay_ts") - tolerance, F.col("pay_ts") + tolerance))
    rest = [c for c in status.columns if c not in ("order_id", "create_ts")]
    audited = (status.join(rc, near, "left").groupBy("order_id", "create_ts")
               .agg(*[F.first(c).alias(c) for c in rest], F.max("r_ts").alias("r_ts")))
    return audited.select(*status.columns, F.when(
        F.col("status") == "success",
        F.when(F.col("r_ts").isNotNull(), F.lit("matched")).otherwise(F.lit("missing"))).alias("receipt_status"))
