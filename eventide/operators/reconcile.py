"""Payments against provider receipts by transaction id.

Each side is first reduced to one row per tx_id (its latest event), so
the join is one-to-one: a full outer join on tx_id with the time tolerance
decided afterwards, and no key can fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE_S = 900


def latest_payments(order_events: DataFrame) -> DataFrame:
    """tx_id, order_id, pay_ts: per tx_id the 'pay' with the largest ts_s (ties: larger order_id)."""
    pays = order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                              & (F.col("tx_id") != "") & F.col("ts_s").isNotNull())
    best = F.max(F.struct("ts_s", "order_id"))
    return (pays.groupBy("tx_id").agg(best.alias("p"))
            .select("tx_id", F.col("p.order_id").alias("order_id"), F.col("p.ts_s").alias("pay_ts")))


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """tx_id, receipt_ts, pay_channel: per tx_id the latest receipt (ties: smallest channel)."""
    rc = receipts.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
                        & F.col("ts_s").isNotNull())
    best = F.min(F.struct((-F.col("ts_s")).alias("neg_ts"), F.col("pay_channel"), F.col("ts_s")))
    return (rc.groupBy("tx_id").agg(best.alias("r"))
            .select("tx_id", F.col("r.ts_s").alias("receipt_ts"),
                    F.col("r.pay_channel").alias("pay_channel")))


def reconcile(payments: DataFrame, receipts: DataFrame, before: int | None = TOLERANCE_S,
              after: int | None = TOLERANCE_S) -> DataFrame:
    """tx_id, status, order_id, pay_ts, receipt_ts, pay_channel.

    ``payments`` and ``receipts`` come from ``latest_payments`` and
    ``latest_receipts``.  A pair matches when receipt_ts lies in
    ``[pay_ts - before, pay_ts + after]``; ``None`` leaves a side unbounded.
    Unmatched sides give 'unmatched_pay' / 'unmatched_receipt' rows with the
    other side's fields null; a tx_id out of tolerance gives both.
    """
    joined = payments.join(receipts, "tx_id", "full")
    ok = F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull()
    if before is not None:
        ok = ok & (F.col("receipt_ts") >= F.col("pay_ts") - before)
    if after is not None:
        ok = ok & (F.col("receipt_ts") <= F.col("pay_ts") + after)
    null_long = F.lit(None).cast("bigint")
    null_str = F.lit(None).cast("string")
    rows = F.when(ok, F.array(F.struct(
        F.lit("matched").alias("status"), F.col("order_id"), F.col("pay_ts"),
        F.col("receipt_ts"), F.col("pay_channel")))).otherwise(F.filter(F.array(
            F.struct(F.lit("unmatched_pay").alias("status"), F.col("order_id"), F.col("pay_ts"),
                     null_long.alias("receipt_ts"), null_str.alias("pay_channel")),
            F.struct(F.lit("unmatched_receipt").alias("status"), null_long.alias("order_id"),
                     null_long.alias("pay_ts"), F.col("receipt_ts"), F.col("pay_channel")),
        ), lambda x: F.when(x["status"] == "unmatched_pay", F.col("pay_ts").isNotNull())
                      .otherwise(F.col("receipt_ts").isNotNull())))
    return joined.select("tx_id", F.inline(rows))
