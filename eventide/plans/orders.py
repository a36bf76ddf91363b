"""Orders and payments: paid-in-time status, timeout alerts, payment
reconciliation with provider receipts, the combined audit, input
validation and three-valued logic flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scalar import is_false
from eventide.operators import orders, reconcile
from eventide.plans.common import load
from eventide.session import run_dir
from eventide.sources import sinks


def order_pay_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per order creation: 'success' if paid within 15 minutes, else 'timeout'.

    Success and timeout rows are written to two outputs (``status=success``
    and ``status=timeout``); the result is read back from them.
    """
    target = run_dir(spark, "order_pay_status")
    result = orders.pay_status(load(spark, folder, "order_events"))
    split_by_status(result, target)
    return spark.read.schema(result.schema).parquet(target).select("order_id", "create_ts", "status", "pay_ts")


ORDER_PAY_STATUS_SQL = """
WITH c AS (SELECT DISTINCT order_id, ts_s AS create_ts FROM order_events WHERE event_type = 'create'),
m AS (
  SELECT c.order_id, c.create_ts,
         (SELECT min(p.ts_s) FROM order_events p
          WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts_s >= c.create_ts) AS next_pay
  FROM c)
SELECT order_id, create_ts,
       CASE WHEN next_pay - create_ts < 900 THEN 'success' ELSE 'timeout' END AS status,
       CASE WHEN next_pay - create_ts < 900 THEN next_pay END AS pay_ts
FROM m
"""


def split_by_status(status: DataFrame, target: str) -> None:
    """Write success and timeout rows to two outputs under ``target``."""
    sinks.write_split(status, "status", target)


def order_timeout_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no payment by 15 minutes after their earliest creation."""
    return orders.timeout_alerts(load(spark, folder, "order_events"))


ORDER_TIMEOUT_ALERT_SQL = """
WITH o AS (
  SELECT order_id, min(ts_s) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts_s) FILTER (WHERE event_type = 'pay') AS first_pay
  FROM order_events GROUP BY order_id)
SELECT order_id, create_ts, 'order timeout' AS msg FROM o
WHERE create_ts IS NOT NULL AND (first_pay IS NULL OR first_pay > create_ts + 900)
"""


def reconcile_tables(order_events: DataFrame, receipts: DataFrame, before: int | None = 900,
                     after: int | None = 900) -> DataFrame:
    return reconcile.reconcile(reconcile.latest_payments(order_events),
                               reconcile.latest_receipts(receipts), before, after)


def tx_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against receipts by tx_id within 15 minutes either way.

    Matched pairs, unmatched payments and unmatched receipts go to three
    outputs (one per status); the result is read back from them.
    """
    target = run_dir(spark, "tx_reconcile")
    result = reconcile_tables(load(spark, folder, "order_events"), load(spark, folder, "receipts"))
    sinks.write_split(result, "status", target)
    return spark.read.schema(result.schema).parquet(target).select(
        "tx_id", "status", "order_id", "pay_ts", "receipt_ts", "pay_channel")


TX_RECONCILE_SQL = """
WITH p AS (
  SELECT tx_id, arg_max(order_id, (ts_s, order_id)) AS order_id, max(ts_s) AS pay_ts
  FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND ts_s IS NOT NULL
  GROUP BY tx_id),
r AS (
  SELECT tx_id, max(ts_s) AS receipt_ts, arg_min(pay_channel, (-ts_s, pay_channel)) AS pay_channel
  FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> '' AND ts_s IS NOT NULL GROUP BY tx_id),
j AS (
  SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pay_ts, receipt_ts, pay_channel,
         pay_ts IS NOT NULL AND receipt_ts IS NOT NULL
           AND receipt_ts BETWEEN pay_ts - 900 AND pay_ts + 900 AS ok
  FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_ts, receipt_ts, pay_channel FROM j WHERE ok
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, pay_ts, NULL, NULL FROM j WHERE NOT ok AND pay_ts IS NOT NULL
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, receipt_ts, pay_channel FROM j
WHERE NOT ok AND receipt_ts IS NOT NULL
"""


def validate_order_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid order events, quarantine with ``rule``)."""
    rule = (F.when(F.col("ts_s").isNull(), F.lit("ts_s is null"))
            .when(~F.coalesce(F.col("event_type").isin("create", "pay"), F.lit(False)),
                  F.lit("event_type is not create or pay"))
            .when((F.col("event_type") == "pay") & F.coalesce(F.col("tx_id") == "", F.lit(True)),
                  F.lit("pay without tx_id")))
    staged = events.withColumn("rule", rule)
    return (staged.where(F.col("rule").isNull()).drop("rule"),
            staged.where(F.col("rule").isNotNull()))


def validate_receipts(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid receipts, quarantine with ``rule``)."""
    rule = (F.when(F.coalesce(F.col("tx_id") == "", F.lit(True)), F.lit("empty tx_id"))
            .when(F.col("ts_s").isNull(), F.lit("ts_s is null")))
    staged = receipts.withColumn("rule", rule)
    return (staged.where(F.col("rule").isNull()).drop("rule"),
            staged.where(F.col("rule").isNotNull()))


def ingest_payment_events(order_events: DataFrame, receipts: DataFrame, target: str) -> DataFrame:
    """Write valid order events, valid receipts and a shared quarantine under ``target``.

    Returns the valid order events as written.  The quarantine holds each
    bad row as JSON text with its source table and the rule it broke.
    """
    ok_events, bad_events = validate_order_events(order_events)
    ok_receipts, bad_receipts = validate_receipts(receipts)
    quarantine = (bad_events.select(F.lit("order_events").alias("source"),
                                    F.to_json(F.struct(*order_events.columns)).alias("row"), "rule")
                  .unionByName(bad_receipts.select(F.lit("receipts").alias("source"),
                                                   F.to_json(F.struct(*receipts.columns)).alias("row"),
                                                   "rule")))
    ok_events.write.mode("overwrite").parquet(f"{target}/order_events")
    ok_receipts.write.mode("overwrite").parquet(f"{target}/receipts")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    spark = order_events.sparkSession
    return spark.read.schema(order_events.schema).parquet(f"{target}/order_events")


def payment_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw order events and receipts; return the valid order events."""
    return ingest_payment_events(load(spark, folder, "order_events"), load(spark, folder, "receipts"),
                                 run_dir(spark, "payment_events_ingest"))


PAYMENT_EVENTS_INGEST_SQL = """
SELECT order_id, event_type, tx_id, ts_s FROM order_events
WHERE ts_s IS NOT NULL AND event_type IN ('create', 'pay')
  AND (event_type = 'create' OR coalesce(tx_id, '') <> '')
"""


def order_payment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation: pay status within 15 minutes and whether a receipt confirms the payment."""
    status = orders.pay_status(load(spark, folder, "order_events"), with_tx=True)
    return orders.receipt_audit(status, load(spark, folder, "receipts"))


ORDER_PAYMENT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT order_id, ts_s AS create_ts FROM order_events WHERE event_type = 'create'),
m AS (
  SELECT c.order_id, c.create_ts,
         (SELECT min(p.ts_s) FROM order_events p
          WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts_s >= c.create_ts) AS next_pay
  FROM c),
s AS (
  SELECT order_id, create_ts,
         CASE WHEN next_pay - create_ts < 900 THEN 'success' ELSE 'timeout' END AS status,
         CASE WHEN next_pay - create_ts < 900 THEN next_pay END AS pay_ts
  FROM m),
t AS (
  SELECT s.*, (SELECT min(p.tx_id) FROM order_events p WHERE p.order_id = s.order_id
               AND p.event_type = 'pay' AND p.ts_s = s.pay_ts) AS tx_id
  FROM s)
SELECT order_id, create_ts, status, pay_ts, tx_id,
       CASE WHEN status = 'timeout' THEN NULL
            WHEN EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = t.tx_id AND r.tx_id <> ''
                         AND r.ts_s BETWEEN t.pay_ts - 900 AND t.pay_ts + 900) THEN 'matched'
            ELSE 'missing' END AS receipt_status
FROM t
"""


def logic_flags(events: DataFrame) -> DataFrame:
    """order_id, event_type and comparison / three-valued logic flags."""
    is_pay = F.col("event_type") == "pay"
    tx_blank = F.col("tx_id") == ""
    return events.select(
        "order_id", "event_type",
        is_pay.alias("is_pay"),
        tx_blank.alias("tx_blank"),
        is_false(tx_blank).alias("tx_blank_is_false"),
        (is_pay | tx_blank).alias("pay_or_blank"),
        (~is_pay).alias("not_pay"),
    )


def scalar_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Per order event: comparison and three-valued logic flags about payment and tx_id."""
    return logic_flags(load(spark, folder, "order_events"))


SCALAR_LOGIC_SQL = """
SELECT order_id, event_type, event_type = 'pay' AS is_pay, tx_id = '' AS tx_blank,
       (tx_id = '') IS FALSE AS tx_blank_is_false, (event_type = 'pay') OR (tx_id = '') AS pay_or_blank,
       NOT (event_type = 'pay') AS not_pay
FROM order_events
"""


ORDER_STATUS_COUNTS_SQL = """
WITH o AS (SELECT order_id, min(ts_s) FILTER (event_type = 'create') AS t, bool_or(event_type = 'pay') AS paid
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY ALL)
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, CASE WHEN paid THEN 'paid' ELSE 'unpaid' END AS status,
       count(*) AS orders
FROM o WHERE t IS NOT NULL GROUP BY ALL
"""
