"""Streams that keep stored tables or publish changes, user functions with
state, and jobs that run until stopped."""

from __future__ import annotations

import tempfile
import threading
import time
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.plans import behavior, marketing, orders, sensors, traffic
from eventide.schemas import TABLES
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import handlers, jobs
from eventide.streaming.keyed_table import KeyedTable
from tests.compare import assert_same
from tests.conftest import duck


def _in_parts(spark, folder, table, run, parts=3):
    """Run a job twice over a growing folder of ``parts`` files in no order of time; the second run resumes."""
    rows = read_table(spark, folder, table)
    live, work = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="work-")
    columns = [F.col(c) for c in rows.columns]
    out = None
    for upto in (1, parts):
        for i in range(0 if upto == 1 else 1, upto):
            rows.where(F.pmod(F.xxhash64(*columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{live}/p{i}")
        source = spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", 1).parquet(f"{live}/*")
        out = run(work, source)
    return out, work


def test_app_users_do_not_depend_on_micro_batches(spark, odd):
    out, _ = _in_parts(spark, odd, "marketing_events",
                       lambda work, src: jobs.app_users_job(jobs.Job(spark, "app_users", work), src))
    assert_same(out.toPandas(), duck(odd).sql(marketing.APP_USERS_SQL).df())


def test_order_changes_replay_to_the_counts(spark, odd):
    out, work = _in_parts(spark, odd, "order_events",
                          lambda work, src: jobs.order_counts_job(jobs.Job(spark, "order_counts", work), src))
    expected = duck(odd).sql(orders.ORDER_STATUS_COUNTS_SQL).df()
    assert_same(out.toPandas(), expected)
    changes = spark.read.parquet(f"{work}/counts/changes")
    assert changes.where(~F.col("is_add")).count() > 0
    left = (changes.groupBy("day", "status", "orders").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
            .where("n <> 0"))
    assert left.where("n <> 1").isEmpty()
    assert_same(left.select("day", "status", "orders").toPandas(), expected)


def test_upserted_counts_keep_one_row_per_key(spark, odd):
    out, _ = _in_parts(spark, odd, "sensor_records",
                       lambda work, src: jobs.sensor_upsert_job(jobs.Job(spark, "upserts", work), src))
    assert_same(out.toPandas(), duck(odd).sql(sensors.SENSOR_COUNT_JDBC_SQL).df())


def test_replayed_merge_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k string, n bigint", ["k"])
    add = table.merger(lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read().collect() == []
    for batch_id, key in [(0, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "b")]:
        add(spark.createDataFrame([(key, 1)], "k string, n bigint"), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1)]


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k bigint, n bigint", ["k"], buckets=8)
    write = table.merger(lambda old, new: table.upsert(old, new).where("n >= 0"))
    frame = lambda rows: spark.createDataFrame(rows, "k bigint, n bigint")
    write(frame([(k, 0) for k in range(50)] + [(None, 0)]), 0)
    first = set((tmp_path / "t" / "rows").glob("**/*.parquet"))
    write(frame([(7, 1), (None, 1)]), 1)
    write(frame([(7, -1)]), 2)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted([(k, 0) for k in range(50) if k != 7] + [(None, 1)], key=str)
    assert len(first & set((tmp_path / "t" / "rows").glob("**/*.parquet"))) >= len(first) - 2


def _replayed(spark, changes, columns):
    """Rows left after the changes, each once."""
    left = changes.groupBy(*columns).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n <> 0")
    assert left.where("n <> 1").isEmpty()
    return left.select(*columns).toPandas()


def test_buyer_frequency_changes_replay(spark, odd):
    out, work = _in_parts(spark, odd, "user_behavior",
                          lambda work, src: jobs.buyer_frequency_job(jobs.Job(spark, "buyers", work), src))
    expected = duck(odd).sql(behavior.BUYER_FREQUENCY_SQL).df()
    assert_same(out.toPandas(), expected)
    assert_same(_replayed(spark, spark.read.parquet(f"{work}/frequency/changes"), ["purchases", "users"]), expected)


def test_traffic_board_grows_with_the_log(spark, odd):
    out, _ = _in_parts(spark, odd, "user_behavior",
                       lambda work, src: jobs.traffic_board_job(jobs.Job(spark, "board", work), src, 10 ** 6))
    assert_same(out.toPandas(), duck(odd).sql(traffic.TRAFFIC_BOARD_SQL).df())


def test_paths_skip_other_rows_and_time_out(spark):
    """Two views of one item, a cart in the same second, another item between, a purchase at the limit."""
    rows = [(1, 5, "pv", 10), (1, 5, "cart", 10), (1, 6, "buy", 11), (1, 5, "pv", 50), (1, 5, "buy", 110), (1, 5, "cart", 120),
            (1, 5, "buy", 149), (1, 5, "buy", 150), (2, 5, "buy", 10), (2, 5, "pv", 20), (2, 5, "pv", 20)]
    folder = tempfile.mkdtemp(prefix="paths-")
    (spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts_s long")
     .selectExpr("user_id", "item_id", "cast(null as int) category_id", "behavior", "ts_s").write.parquet(f"{folder}/user_behavior.parquet"))
    out = jobs.shopping_path_job(jobs.Job(spark, "paths"), stream_table(spark, folder, "user_behavior"), limit=100)
    assert sorted(map(tuple, out.select("user_id", "view_ts", "cart_ts", "buy_ts", "status").collect())) == [
        (1, 10, 10, None, "timeout"), (1, 50, 120, 149, "complete"), (2, 20, None, None, "timeout")]


def test_user_function_with_state_and_timer(spark, sf0001):
    """Counts an order's events and gives them out once it has been quiet for an hour."""
    output = StructType([StructField("order_id", LongType()), StructField("events", LongType())])

    def quiet(key, rows, state, until):
        n, last = state or (0, 0)
        n, last = n + len(rows), max([last, *[r["ts_s"] for r in rows]])
        if until > last + 3600:
            return [{"order_id": key[0], "events": n}], None, None
        return [], [n, last], last + 3601

    handler = handlers.KeyedFunction(quiet, ["order_id", "ts_s"], ["ts_s"], output)
    out = jobs.keyed_state_job(jobs.Job(spark, "quiet"), [stream_table(spark, sf0001, "order_events")],
                               ["order_id"], handler)
    assert_same(out.toPandas(), duck(sf0001).sql(
        "SELECT order_id, count(*) AS events FROM order_events GROUP BY ALL").df())


def test_running_job_takes_up_new_rows(spark, sf0001):
    live = tempfile.mkdtemp(prefix="live-")
    rows = read_table(spark, sf0001, "sensor_records")
    job = jobs.Job(spark, "live", every="1 second")
    halves = F.pmod(F.col("koffset"), F.lit(2))
    rows.where(halves == 0).write.parquet(f"{live}/p0")
    source = spark.readStream.schema(TABLES["sensor_records"]).parquet(f"{live}/*")
    result = []
    runner = threading.Thread(target=lambda: result.append(jobs.sensor_upsert_job(job, source).toPandas()))
    runner.start()

    def wait_for(batches):
        end = time.time() + 60
        while time.time() < end and not (job.queries and (job.queries[0].lastProgress or {"batchId": -1})["batchId"]
                                         >= batches - 1):
            time.sleep(0.2)

    wait_for(1)
    rows.where(halves == 1).write.parquet(f"{live}/p1")
    wait_for(2)
    job.queries[0].processAllAvailable()
    job.queries[0].stop()
    runner.join(60)
    assert_same(result[0], duck(sf0001).sql(sensors.SENSOR_COUNT_JDBC_SQL).df())


def test_hot_user_is_split_over_blocks(spark):
    """Pairs across midnight are found once, and the rows repeated for them give no match of their own."""
    from eventide.operators.patterns import adjacent_pattern, consecutive_failures
    day = 86_400
    times = [day - 2, day - 1, day, 2 * day - 1, 2 * day + 1]
    events = spark.createDataFrame([(1, "a", "fail", t) for t in times],
                                   "user_id bigint, ip string, event_type string, ts_s bigint")
    expected = [(day - 2, day - 1), (day - 1, day)]
    got = consecutive_failures(events).collect()
    assert sorted((r.first_fail_ts, r.second_fail_ts) for r in got) == expected
    fail = F.col("event_type") == "fail"
    assert sorted((r.first_ts, r.ts_s) for r in adjacent_pattern(events, [fail, fail], 2).collect()) == expected


def test_replayed_clicks_count_once(spark):
    """The click cap's last commit is taken back, as after a crash; the counts do not change."""
    folder, work = tempfile.mkdtemp(prefix="clicks-"), tempfile.mkdtemp(prefix="work-")
    rows = [(i, 1, "North", "Town", 1_709_510_400 + 600 * i) for i in range(6)]
    spark.createDataFrame(rows, TABLES["ad_clicks"]).write.parquet(f"{folder}/ad_clicks.parquet")
    before = jobs.ad_geo_statistics_stream(spark, folder, work).toPandas()
    assert len(before)
    commits = Path(work) / "checkpoints" / "capped" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    assert_same(jobs.ad_geo_statistics_stream(spark, folder, work).toPandas(), before)


def test_capped_clicks_give_one_warning(spark):
    folder = tempfile.mkdtemp(prefix="clicks-")
    rows = [(1, 1, "North", "Town", 1_709_510_400 + i) for i in range(6)] + [(2, 1, "North", "Town", 1_709_510_400)]
    spark.createDataFrame(rows, TABLES["ad_clicks"]).write.parquet(f"{folder}/ad_clicks.parquet")
    job = jobs.Job(spark, "capped")
    passed = jobs.ad_click_cap_job(job, stream_table(spark, folder, "ad_clicks"), max_clicks=2)
    assert sorted((r.user_id, r.click_no) for r in passed.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert [(r.user_id, r.first_dropped_ts, r.msg) for r in jobs.ad_click_warnings(job).collect()] == [
        (1, 1_709_510_403, "Click over 2 times today.")]
