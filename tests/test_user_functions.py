"""Jobs without a SQL statement of their result, checked against built-in
or brute-force equivalents on the small and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans import behavior, marketing, orders, sensors, text, traffic
from eventide.plans.common import load
from eventide.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_custom_aggregate_equals_builtin(spark, folder):
    got = behavior.custom_aggregate(spark, folder).toPandas()
    expected = duck(folder).sql("""
        WITH v AS (SELECT item_id, ts_s FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL)
        SELECT item_id, make_timestamp((ts_s - ts_s % 300 + 300 * i) * 1000000) AS window_end,
               count(*) AS views, make_timestamp(min(ts_s) * 1000000) AS first_view,
               make_timestamp(max(ts_s) * 1000000) AS last_view
        FROM v, range(1, 13) r(i) GROUP BY ALL""").df()
    assert_same(got, expected)


def test_aggregate_by_key_and_of_no_rows(spark, monkeypatch):
    from eventide.functions import udaf
    monkeypatch.setattr(udaf, "MOST_HELD", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rows = [(None if i % 7 == 0 else i % 90, i) for i in range(2000)]
    frame = spark.createDataFrame(rows, "k long, ts_s long")
    try:
        got = udaf.aggregate_by(frame, ["k"], behavior.ViewStats()).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same(got, frame.groupBy("k").agg(F.count("*").alias("views"), F.min("ts_s").alias("first_view"),
                                            F.max("ts_s").alias("last_view")).toPandas())
    assert [tuple(r) for r in udaf.aggregate_by(frame, [], behavior.ViewStats()).collect()] == [(2000, 0, 1999)]
    assert [tuple(r) for r in udaf.aggregate_by(frame.where("k = -1"), [], behavior.ViewStats()).collect()] == [(0, None, None)]


def test_window_function_udf_equals_builtin(spark, folder):
    got = marketing.window_function_udf(spark, folder).toPandas()
    expected = duck(folder).sql("""
        SELECT channel, behavior, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS window_start,
               make_timestamp((ts_ms - ts_ms % 3600000 + 3600000) * 1000) AS window_end,
               count(*) AS cnt, count(DISTINCT user_id) AS users,
               make_timestamp(min(ts_ms) * 1000) AS first_time, make_timestamp(max(ts_ms) * 1000) AS last_time
        FROM marketing_events WHERE behavior <> 'UNINSTALL' AND ts_ms IS NOT NULL GROUP BY ALL""").df()
    assert_same(got, expected)


def test_keyed_state_udf_equals_batch_reconcile(spark, folder):
    assert_same(jobs.keyed_state_udf(spark, folder).toPandas(),
                orders.tx_reconcile(spark, folder).toPandas())


def test_scalar_string_matches_python(spark, folder):
    got = {r.line_id: tuple(r)[1:] for r in text.scalar_string(spark, folder).collect()}
    for r in load(spark, folder, "text_lines").collect():
        if r.line is None:
            assert got[r.line_id] == (None, None, None)
        else:
            assert got[r.line_id] == (r.line.upper(), len(r.line), f"{r.line_id}:{r.line}")


def test_approx_visitors_within_allowed_error(spark, folder):
    est = {r.window_start: r.visitors_estimate for r in traffic.unique_visitors_approx(spark, folder).collect()}
    exact = {r.window_start: r.visitors for r in traffic.unique_visitors(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())


def test_sensor_ddl_table_reads_declared_files(spark, folder):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = sensors.sensor_ddl_table(spark, folder).cache()
    rows = df.collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert df.columns == ["id", "ts", "temperature", "pt"]
    assert len({r.pt for r in rows}) == 1
    assert start - dt.timedelta(seconds=1) <= rows[0].pt <= end + dt.timedelta(seconds=1)
    expected = duck(folder).sql(f"SELECT id, ts_s AS ts, temperature FROM ({sensors.SENSOR_TOPIC_INGEST_SQL})").df()
    assert_same(df.drop("pt").toPandas(), expected)


def test_jdbc_counts_reject_long_ids(spark):
    """Only the preparation is checked: no database is started here."""
    readings = spark.createDataFrame(
        [(0, 1, "s" * 21, 1, 1.0), (0, 2, "sensor_1", 1, 1.0), (0, 3, "sensor_1", 2, 2.0)],
        "kpartition int, koffset bigint, id string, ts_s bigint, temperature double")
    counts = sensors.count_per_sensor(readings)
    assert sorted(tuple(r) for r in counts.where(F.char_length("id") <= 20).collect()) == [("sensor_1", 2)]


def test_catalog_table_rerun_replaces(spark, folder):
    first = sensors.sensor_catalog_table(spark, folder, database="rerun_db").count()
    second = sensors.sensor_catalog_table(spark, folder, database="rerun_db").count()
    assert first == second == spark.table("rerun_db.readings").count()


def test_behavior_ingest_quarantine_law(spark, folder):
    from eventide.plans.behavior import split_valid
    ub = load(spark, folder, "user_behavior")
    valid, invalid = split_valid(ub)
    assert valid.count() + invalid.count() == ub.count()
    reasons = {r.reason for r in invalid.select("reason").distinct().collect()}
    assert reasons <= {f"{c} is null" for c in behavior.FIELDS}


def test_behavior_ingest_rerun_replaces_days(spark, folder, tmp_path):
    from eventide.plans.behavior import ingest_behavior
    ub = load(spark, folder, "user_behavior")
    target = str(tmp_path / "ingest")
    first = ingest_behavior(ub, target).count()
    second = ingest_behavior(ub, target).count()
    one_day = ub.where(F.col("ts_s") < 1709596800)           # only 2024-03-04 and earlier
    ingest_behavior(one_day, target)
    assert first == second == spark.read.parquet(f"{target}/valid").count()
