"""Streaming jobs: one micro-batch equals the batch result; a stop and
restart from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.plans import ads, behavior, logins, marketing, orders, sensors, text, traffic
from eventide.schemas import TABLES
from eventide.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    (jobs.page_views_stream, traffic.PAGE_VIEWS_SQL),
    (jobs.unique_visitors_stream, traffic.UNIQUE_VISITORS_SQL),
    (jobs.hot_items_stream, traffic.HOT_ITEMS_SQL),
    (jobs.hot_urls_stream, traffic.HOT_URLS_SQL),
    (jobs.marketing_by_channel_stream, marketing.MARKETING_BY_CHANNEL_SQL),
    (jobs.ad_click_cap_stream, ads.AD_CLICK_CAP_SQL),
    (jobs.ad_geo_statistics_stream, ads.AD_GEO_STATISTICS_SQL),
    (jobs.login_fail_stream, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (jobs.login_fail_burst_stream, logins.LOGIN_FAIL_BURST_SQL),
    (jobs.order_pay_status_stream, orders.ORDER_PAY_STATUS_SQL),
    (jobs.order_timeout_stream, orders.ORDER_TIMEOUT_ALERT_SQL),
    (jobs.tx_reconcile_stream, orders.TX_RECONCILE_SQL),
    (jobs.late_row_window_count, text.LATE_ROW_WINDOW_COUNT_SQL),
    (jobs.sensor_filter_stream, sensors.SENSOR_SQL_FILTER_SQL),
    (jobs.sensor_count_upsert, sensors.SENSOR_COUNT_JDBC_SQL),
    (jobs.topic_word_count, text.WORD_COUNT_SQL),
    (jobs.app_users_table_stream, marketing.APP_USERS_SQL),
    (jobs.login_takeover_stream, logins.LOGIN_TAKEOVER_SQL),
    (jobs.order_status_counts_stream, orders.ORDER_STATUS_COUNTS_SQL),
    (jobs.sensor_silence_stream, sensors.SENSOR_SILENCE_SQL),
    (jobs.live_traffic_board_stream, traffic.TRAFFIC_BOARD_SQL),
    (jobs.buyer_frequency_stream, behavior.BUYER_FREQUENCY_SQL),
    (jobs.shopping_path_stream, behavior.SHOPPING_PATH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_batch_equals_batch(spark, job, sql):
    folder = f"{data_root()}/odd"
    assert_same(job(spark, folder).toPandas(), duck(folder).sql(sql).df())


def _split_by_time(spark, folder, table, time_col, parts=3):
    """Copy a table into ``parts`` files of disjoint time ranges, oldest first."""
    df = spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}.parquet").where(
        F.col(time_col).isNotNull())
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    step = (hi - lo) // parts + 1
    out = tempfile.mkdtemp(prefix="split-")
    files = []
    for i in range(parts):
        part = df.where((F.col(time_col) >= lo + i * step) & (F.col(time_col) < lo + (i + 1) * step))
        path = f"{out}/part{i}"
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _restart(spark, table, time_col, make_job, run):
    folder = f"{data_root()}/sf0.001"
    files = _split_by_time(spark, folder, table, time_col)
    live = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="work-")

    def source():
        return spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", 1).parquet(f"{live}/*")

    def publish(path, i):
        spark.read.parquet(path).write.parquet(f"{live}/p{i}")

    publish(files[0], 0)
    run(make_job(work), source(), False)
    for i, f in enumerate(files[1:], start=1):
        publish(f, i)
    return run(make_job(work), source(), True)


def test_page_views_restart(spark):
    folder = f"{data_root()}/sf0.001"
    out = _restart(spark, "user_behavior", "ts_s",
                   lambda w: jobs.Job(spark, "page_views_stream", w),
                   lambda job, src, fin: jobs.page_views_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(folder).sql(traffic.PAGE_VIEWS_SQL).df())


def test_hot_items_restart(spark):
    folder = f"{data_root()}/sf0.001"
    out = _restart(spark, "user_behavior", "ts_s",
                   lambda w: jobs.Job(spark, "hot_items_stream", w),
                   lambda job, src, fin: jobs.hot_items_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(folder).sql(traffic.HOT_ITEMS_SQL).df())


def test_login_fail_restart(spark):
    folder = f"{data_root()}/sf0.001"
    out = _restart(spark, "logins", "ts_s",
                   lambda w: jobs.Job(spark, "login_fail_stream", w),
                   lambda job, src, fin: jobs.login_fail_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(folder).sql(logins.LOGIN_FAIL_CONSECUTIVE_SQL).df())


def test_pay_status_restart(spark):
    folder = f"{data_root()}/sf0.001"
    out = _restart(spark, "order_events", "ts_s",
                   lambda w: jobs.Job(spark, "order_pay_status_stream", w),
                   lambda job, src, fin: jobs.pay_status_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(folder).sql(orders.ORDER_PAY_STATUS_SQL).df())


def test_marketing_restart(spark):
    folder = f"{data_root()}/sf0.001"
    out = _restart(spark, "marketing_events", "ts_ms",
                   lambda w: jobs.Job(spark, "marketing_by_channel_stream", w),
                   lambda job, src, fin: jobs.marketing_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(folder).sql(marketing.MARKETING_BY_CHANNEL_SQL).df())


def _disordered_files(spark, folder, table, time_col, parts=4, shift=1, ahead=2):
    """Files in arrival order with bounded disorder: the last ``shift`` seconds of each
    time range arrive with the next file, and the first ``ahead`` seconds of the next
    range arrive early with this one, so rows are at most shift + ahead seconds late."""
    df = spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}.parquet").where(
        F.col(time_col).isNotNull())
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    step = (hi - lo) // parts + 1
    bounds = [lo + i * step for i in range(parts + 1)]
    out = tempfile.mkdtemp(prefix="disorder-")
    files = []
    t = F.col(time_col)
    for i in range(parts):
        start = bounds[i] + (ahead if i > 0 else 0)
        end = bounds[i + 1] - shift if i < parts - 1 else bounds[i + 1]
        own = (t >= start) & (t < end)
        early = (t >= bounds[i + 1]) & (t < bounds[i + 1] + ahead) if i < parts - 1 else F.lit(False)
        late = (t >= bounds[i] - shift) & (t < bounds[i]) if i > 0 else F.lit(False)
        path = f"{out}/part{i}"
        df.where(own | early | late).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _run_in_batches(spark, table, files, run):
    live = tempfile.mkdtemp(prefix="live-")
    for i, f in enumerate(files):
        spark.read.parquet(f).write.parquet(f"{live}/p{i}")
    source = spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", 1).parquet(f"{live}/*")
    return run(source)


def test_login_fail_sorts_disordered_input(spark):
    folder = f"{data_root()}/sf0.001"
    files = _disordered_files(spark, folder, "logins", "ts_s")
    out = _run_in_batches(spark, "logins", files, lambda src: jobs.login_fail_job(
        jobs.Job(spark, "login_fail_stream"), src, delay_s=3))
    assert_same(out.toPandas(), duck(folder).sql(logins.LOGIN_FAIL_CONSECUTIVE_SQL).df())


def test_pay_status_sorts_disordered_input(spark):
    folder = f"{data_root()}/sf0.001"
    files = _disordered_files(spark, folder, "order_events", "ts_s")
    out = _run_in_batches(spark, "order_events", files, lambda src: jobs.pay_status_job(
        jobs.Job(spark, "order_pay_status_stream"), src, delay_s=3))
    assert_same(out.toPandas(), duck(folder).sql(orders.ORDER_PAY_STATUS_SQL).df())


def test_burst_sorts_disordered_input(spark):
    folder = f"{data_root()}/sf0.001"
    files = _disordered_files(spark, folder, "logins", "ts_s")
    out = _run_in_batches(spark, "logins", files, lambda src: jobs.login_burst_job(
        jobs.Job(spark, "login_fail_burst_stream"), src, delay_s=3))
    assert_same(out.toPandas(), duck(folder).sql(logins.LOGIN_FAIL_BURST_SQL).df())


def _stateless(job):
    """No micro-batch left rows in Spark's state store."""
    return not list(Path(job.work).glob("checkpoints/*/state"))


def test_geo_counts_restart_without_the_state_store(spark):
    runs = []
    out = _restart(spark, "ad_clicks", "ts_s", lambda w: runs.append(jobs.Job(spark, "ad_geo", w)) or runs[-1],
                   lambda job, src, fin: jobs.ad_geo_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(f"{data_root()}/sf0.001").sql(ads.AD_GEO_STATISTICS_SQL).df())
    assert _stateless(runs[-1])


def test_shopping_paths_restart_without_the_state_store(spark):
    runs = []
    out = _restart(spark, "user_behavior", "ts_s", lambda w: runs.append(jobs.Job(spark, "paths", w)) or runs[-1],
                   lambda job, src, fin: jobs.shopping_path_job(job, src, finish=fin))
    assert_same(out.toPandas(), duck(f"{data_root()}/sf0.001").sql(behavior.SHOPPING_PATH_SQL).df())
    assert _stateless(runs[-1])
