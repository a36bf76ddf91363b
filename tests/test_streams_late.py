"""Streams lose no punctual rows and repeat no windows, whatever batch a row comes in."""

from __future__ import annotations

import tempfile

import pytest

from eventide.schemas import ORDER_EVENTS, RECEIPTS
from eventide.sources.tables import stream_table
from eventide.streaming import jobs


def _files(spark, folder, name, schema, batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_rows_of_one_second_in_four_batches_all_count(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    _files(spark, folder, "order_events", ORDER_EVENTS, [[(i, "create", None, 1000)] for i in range(4)])
    job = jobs.Job(spark, "late")
    out = jobs.order_timeout_job(job, stream_table(spark, folder, "order_events", 1))
    assert {r.order_id for r in out.collect()} == {0, 1, 2, 3}


def test_receipts_may_lag_behind_payments(spark):
    folder = tempfile.mkdtemp(prefix="lag-")
    _files(spark, folder, "order_events", ORDER_EVENTS, [[(i, "pay", f"t{i}", 1000 * i)] for i in range(1, 5)])
    _files(spark, folder, "receipts", RECEIPTS, [[(f"t{i}", "card", 1000 * i + 1)] for i in range(1, 5)])
    job = jobs.Job(spark, "lag")
    out = jobs.reconcile_job(job, stream_table(spark, folder, "order_events", 2), stream_table(spark, folder, "receipts", 1))
    assert sorted((r.tx_id, r.status) for r in out.collect()) == [(f"t{i}", "matched") for i in range(1, 5)]


def test_a_log_may_grow_between_calls_but_not_after_its_end(spark):
    folder, work = tempfile.mkdtemp(prefix="grow-"), tempfile.mkdtemp(prefix="work-")
    _files(spark, folder, "order_events", ORDER_EVENTS, [[(1, "create", None, 1000)]])
    assert jobs.order_timeout_stream(spark, folder, work).count() == 0
    _files(spark, folder, "order_events", ORDER_EVENTS, [[(2, "create", None, 1500), (3, "create", None, 9000)]])
    jobs.order_timeout_stream(spark, folder, work)
    job = jobs.Job(spark, "grow", work)
    out = jobs.order_timeout_job(job, stream_table(spark, folder, "order_events"))
    assert sorted(r.order_id for r in out.collect()) == [1, 2, 3]
    with pytest.raises(RuntimeError, match="has ended"):
        jobs.order_timeout_stream(spark, folder, work)


def test_each_hot_url_window_is_published_once(spark):
    folder = tempfile.mkdtemp(prefix="urls-")
    line = "10.0.0.{0} - - 04/03/2024:10:{1:02d}:{2:02d} +0000 GET /page{0}"
    for minute in range(6):
        rows = [(line.format(i, minute, 10 * i),) for i in range(6)]
        spark.createDataFrame(rows, "line string").coalesce(1).write.mode("append").parquet(f"{folder}/access_log.parquet")
    out = jobs.hot_urls_job(jobs.Job(spark, "urls"), stream_table(spark, folder, "access_log", 1)).collect()
    assert out and len({(r.window_end, r["rank"]) for r in out}) == len(out)
