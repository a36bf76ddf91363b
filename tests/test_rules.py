"""Single rules of batch jobs on small hand-built rows."""

from __future__ import annotations

import pytest

from eventide.operators import orders as order_ops
from eventide.operators.text import filter_by
from eventide.plans import behavior, orders, traffic
from eventide.schemas import ACCESS_LOG, ORDER_EVENTS, RECEIPTS, SENSOR_RECORDS, USER_BEHAVIOR
from eventide.sources.sensors import parse_sensor_messages


def test_equal_views_share_a_rank(spark):
    rows = [(1, item, 7, "pv", 0) for item in (1, 1, 2, 3)]
    got = behavior.rank_in_category(spark.createDataFrame(rows, USER_BEHAVIOR)).collect()
    assert sorted((r.item_id, r.rnk, r.row_num) for r in got) == [(1, 1, 1), (2, 2, 2), (3, 2, 3)]


def test_an_empty_transaction_has_no_receipt(spark):
    events = spark.createDataFrame([(1, "create", None, 0), (1, "pay", "", 5)], ORDER_EVENTS)
    receipts = spark.createDataFrame([("", "card", 5)], RECEIPTS)
    got = order_ops.receipt_audit(order_ops.pay_status(events, with_tx=True), receipts).collect()
    assert [r.receipt_status for r in got] == ["missing"]


def test_python_predicates_see_text(spark):
    lines = spark.createDataFrame([("park",), ("spark",), (None,)], "line string")
    assert [r.line for r in filter_by(lines, lambda s: s[1:3] == "ar").collect()] == ["park"]
    assert [r.line for r in filter_by(lines, lines.line.startswith("s")).collect()] == ["spark"]


def test_a_line_break_after_a_number_is_malformed(spark):
    rows = [(0, i, None, b"sensor_1", v) for i, v in enumerate([b"sensor_1,5,20.0\n", b"sensor_1,5,20.0"])]
    good, bad = parse_sensor_messages(spark.createDataFrame(rows, SENSOR_RECORDS))
    assert good.count() == bad.count() == 1


@pytest.mark.parametrize("job, columns", [
    (orders.order_pay_status, ["order_id", "create_ts", "status", "pay_ts"]),
    (orders.tx_reconcile, ["tx_id", "status", "order_id", "pay_ts", "receipt_ts", "pay_channel"]),
    (traffic.hourly_traffic_summary, ["window_start", "views", "visitors", "visitors_bloom"]),
    (behavior.user_behavior_ingest, None)])
def test_written_outputs_of_empty_tables(spark, tmp_path, job, columns):
    for name, schema in (("user_behavior", USER_BEHAVIOR), ("order_events", ORDER_EVENTS), ("receipts", RECEIPTS),
                         ("access_log", ACCESS_LOG)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = job(spark, str(tmp_path))
    assert got.count() == 0 and (columns is None or got.columns == columns)
