"""What jobs keep, sort and shuffle stays small however long their logs are."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.functions.udaf import aggregate_windows
from eventide.operators import ranking
from eventide.operators.windows import sliding_count
from eventide.plans.behavior import ViewStats
from eventide.schemas import TABLES
from eventide.sources.tables import stream_table
from eventide.streaming import jobs


class Calls:
    """Stands in for the entries, timers and clock of a bucket in Spark's store, and counts calls and writes."""

    def __init__(self, watermark_ms: int):
        self.held, self.timer, self.watermark, self.writes, self.calls = {}, None, watermark_ms, 0, 0

    def getMapState(self, name, keys, schema):
        return self

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.timer

    def update(self, value):
        self.timer, self.writes = value, self.writes + 1

    def getValue(self, key):
        self.calls += 1
        return self.held.get(key)

    def updateValue(self, key, value):
        self.held[key], self.writes = value, self.writes + 1

    def removeKey(self, key):
        del self.held[key]
        self.writes += 1

    def iterator(self):
        return iter(self.held.items())

    def registerTimer(self, due):
        self.writes += 1

    deleteTimer = registerTimer

    def clear(self):
        self.timer = None

    def getCurrentWatermarkInMs(self):
        return self.watermark

    def getExpiryTimeInMs(self):
        return self.timer[0]


def test_hot_items_state_holds_each_count_once(spark):
    """No step keeps its counts in the state store, and the stored ones are per item and five minutes."""
    folder = tempfile.mkdtemp(prefix="views-")
    rows = [(1, item, 1, "pv", 1_709_510_400 + 300 * i) for item in range(20) for i in range(5)]
    spark.createDataFrame(rows, TABLES["user_behavior"]).write.parquet(f"{folder}/user_behavior.parquet")
    most = []

    class Watched(jobs.Job):
        def batch_sink(self, df, name, fn=None, mode="append"):
            most.append(df._jdf.queryExecution().analyzed().toString().count("Aggregate ["))
            return super().batch_sink(df, name, fn, mode)

    out = jobs.hot_items_job(Watched(spark, "views"), stream_table(spark, folder, "user_behavior"))
    assert most == [0]
    assert out.count() == 3 * 16 and out.agg(F.max("views")).first()[0] == 5


def test_few_counts_are_sorted_for_a_ranking(spark):
    counts = spark.range(20_000).select((F.col("id") % 2).alias("g"), F.col("id").alias("k"), (F.col("id") % 5_000).alias("c"))
    got = ranking.top_counts(counts, "g", "c", "k", 3)
    assert sorted((r.g, r["rank"], r.k, r.c) for r in got.collect()) == [
        (0, 1, 4998, 4998), (0, 2, 9998, 4998), (0, 3, 14998, 4998), (1, 1, 4999, 4999), (1, 2, 9999, 4999), (1, 3, 14999, 4999)]
    assert "_least" in got._jdf.queryExecution().optimizedPlan().toString()


def test_user_aggregates_are_shuffled_before_they_are_copied(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    views = spark.range(400).select((F.col("id") % 3).alias("k"), (F.col("id") * 37 % 3000).alias("ts_s"))
    try:
        stats = aggregate_windows(views, ["k"], "ts_s", 600, 100, ViewStats())
        got = sorted(map(tuple, stats.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ends = F.explode(F.sequence(F.expr("ts_s - ts_s % 100 + 100"), F.expr("ts_s - ts_s % 100 + 600"), F.lit(100)))
    expected = views.select("k", "ts_s", ends.alias("e")).groupBy("k", "e").agg(F.count("*"), F.min("ts_s"), F.max("ts_s"))
    assert got == sorted(map(tuple, expected.collect()))
    assert "Generate" not in stats._jdf.queryExecution().optimizedPlan().toString()


def test_paths_still_open_when_the_log_ends_time_out(spark):
    folder = tempfile.mkdtemp(prefix="open-")
    rows = [(1, 5, 1, "pv", 1000), (2, 5, 1, "pv", 3000)]
    spark.createDataFrame(rows, TABLES["user_behavior"]).write.parquet(f"{folder}/user_behavior.parquet")
    out = jobs.shopping_path_job(jobs.Job(spark, "open"), stream_table(spark, folder, "user_behavior"))
    assert sorted((r.user_id, r.view_ts, r.status) for r in out.collect()) == [(1, 1000, "timeout"), (2, 3000, "timeout")]


def test_large_inputs_are_dealt_to_more_tasks(spark):
    """Windows give the same counts, in partitions that grow with the rows announced."""
    views = spark.range(3_000).select((F.col("id") % 7).alias("k"), (F.col("id") * 37 % 20_000).alias("t"))
    few, many = (sliding_count(views, "t", ["k"], 3600, 300, rows=n) for n in (3_000, 40_000_000))
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))
    assert many.rdd.getNumPartitions() == 40 > few.rdd.getNumPartitions()
