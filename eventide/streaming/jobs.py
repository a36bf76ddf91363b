"""Streaming jobs.  Each reads its tables as file streams, runs until the
input is consumed and returns its sink read back.  ``work`` is the job's
folder in the shared folder: checkpoints, control streams and sinks live
there.  Without ``work`` a run is a replay: it ends its input and closes all
windows.  With ``work`` the log is taken to grow: windows stay open, and the
next call with the same ``work`` goes on from the checkpoint without loss or
repeats.  With ``every``, a trigger interval such as ``"10 seconds"``, a job keeps
running and takes up rows as they arrive, until one of its queries is stopped.  Library functions take source frames so live topics or folders
can be passed instead of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eventide.functions.time import utc_day
from eventide.operators import ranking
from eventide.operators.ads import number_clicks
from eventide.operators.paths import follow_paths
from eventide.operators.reconcile import reconcile
from eventide.operators.windows import pane_of, sliding_count
from eventide.session import run_dir, use_utc
from eventide.sources.access_log import drop_static_assets, parse_access_log
from eventide.sources.sensors import parse_sensor_messages
from eventide.sources.tables import stream_table
from eventide.sources.topics import text_values
from eventide.streaming import handlers
from eventide.streaming.event_log import EventLog, Span
from eventide.streaming.keyed_table import ChangeStream, KeyedTable
from eventide.streaming.runner import (
    FAR_FUTURE_S, batch_writer, bounded, data_rows, drain, read_batches, read_split, split_batch_writer,
)
from eventide.streaming.keyed import OrderedHandler, ordered_process, rocksdb, sliding_counts

ET = "event_time"
PAY_STATUSES = ["success", "timeout"]
TX_STATUSES = ["matched", "unmatched_pay", "unmatched_receipt"]


class Job:
    """Paths of one streaming job's run."""

    def __init__(self, spark: SparkSession, name: str, work: str | None = None, every: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.work = work or run_dir(spark, name)
        self.every = every
        self.queries: list[StreamingQuery] = []

    def run(self, writers, controls=(), finish: bool = False, wait: bool = True,
            at: int = FAR_FUTURE_S) -> None:
        """Process the available input, or with ``every`` go on until a query is stopped or fails."""
        with rocksdb(self.spark):
            if self.every is None:
                drain(self.spark, writers, controls, finish, at)
                return
            self.queries += [make().trigger(processingTime=self.every).start() for make in writers]
        if not wait:
            return
        while all(q.isActive for q in self.queries):
            self.queries[0].awaitTermination(1)
        for query in self.queries:
            query.stop()
        for query in self.queries:
            if query.exception() is not None:
                raise query.exception()

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work}/checkpoints/{name}"

    def file_sink(self, df: DataFrame, name: str, fmt: str = "parquet", mode: str = "append"):
        return lambda: (df.writeStream.format(fmt).option("path", self.path(name))
                        .option("checkpointLocation", self.checkpoint(name)).outputMode(mode))

    def batch_sink(self, df: DataFrame, name: str, fn=None, mode: str = "append"):
        write = fn or batch_writer(self.path(name))
        return lambda: (df.writeStream.foreachBatch(write)
                        .option("checkpointLocation", self.checkpoint(name)).outputMode(mode))


def _watermarked(job: Job, stream: DataFrame, time_col: str, per_second: int, delay: str,
                 control: str = "control"):
    src, ctl = bounded(job.spark, stream, job.path(control), time_col, per_second)
    unit = F.timestamp_seconds if per_second == 1 else F.timestamp_millis
    # Spark drops rows at the watermark, too; a row exactly ``delay`` behind is not late.
    return src.withColumn(ET, unit(F.col(time_col))).withWatermark(ET, f"{delay} 1 millisecond"), ctl


# ---------------------------------------------------------------- traffic

def page_views_job(job: Job, behavior: DataFrame, delay_s: int = 0, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, behavior, "ts_s", 1, f"{delay_s} seconds")
    views = data_rows(src, ET, F.col("behavior") == "pv")
    counts = (views.groupBy(F.window(ET, "1 hour")).agg(F.count(F.lit(1)).alias("views"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "views"))
    job.run([job.file_sink(counts, "out")], [ctl], finish)
    return job.spark.read.parquet(job.path("out"))


def page_views_stream(spark: SparkSession, folder: str, work: str | None = None,
                      every: str | None = None) -> DataFrame:
    """Page views per hour from a growing behaviour log, one final row per closed hour."""
    job = Job(spark, "page_views_stream", work, every)
    return page_views_job(job, stream_table(spark, folder, "user_behavior"), finish=work is None)


def unique_visitors_job(job: Job, behavior: DataFrame, delay_s: int = 0, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, behavior, "ts_s", 1, f"{delay_s} seconds")
    views = data_rows(src, ET, F.col("behavior") == "pv")
    # Distinct (window, user) pairs leave the state store once their hour
    # closes; each closed hour arrives whole in one micro-batch.
    users = views.groupBy(F.window(ET, "1 hour"), "user_id").agg(F.count(F.lit(1)).alias("n"))

    def count_users(batch: DataFrame, batch_id: int) -> None:
        out = batch.groupBy("window").agg(F.count(F.lit(1)).alias("visitors")).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "visitors")
        out.write.mode("overwrite").parquet(f"{job.path('out')}/batch_id={batch_id}")

    job.run([job.batch_sink(users, "out", count_users)], [ctl], finish)
    return _read_out(job, ["window_start", "window_end", "visitors"],
                     "window_start timestamp, window_end timestamp, visitors bigint")


def _read_out(job: Job, columns: list[str], ddl: str, name: str = "out") -> DataFrame:
    return read_batches(job.spark, job.path(name), _ddl_schema(job.spark, ddl)).select(*columns)


def _ddl_schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def unique_visitors_stream(spark: SparkSession, folder: str, work: str | None = None,
                           every: str | None = None) -> DataFrame:
    """Exact hourly distinct page-view users from a growing behaviour log."""
    job = Job(spark, "unique_visitors_stream", work, every)
    return unique_visitors_job(job, stream_table(spark, folder, "user_behavior"), finish=work is None)


def hot_items_job(job: Job, behavior: DataFrame, delay_s: int = 0,
                  n: int = 3, finish: bool = True) -> DataFrame:
    """Top items per hour sliding by five minutes.

    Each micro-batch stores its views as counts per item and five minutes, and
    ranks the hours that it closes.
    """
    size, slide = 3600, 300
    src, ctl = bounded(job.spark, behavior.select("item_id", "behavior", "ts_s"), job.path("control"), "ts_s")
    # A count has the time of its first second, so it may be that much older than its last view.
    log = EventLog(job.spark, job.path("parts"), "ts_s", delay_s, size + slide)

    def count(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("behavior") == "pv").groupBy("item_id", pane_of(F.col("ts_s"), slide).alias("ts_s")).agg(
            F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        span = log.add(batch, batch_id, count)
        if span is None:
            return
        counts = sliding_count(span.rows, "ts_s", ["item_id"], size, slide, count_col="views", weight="n")
        top = ranking.top_counts(counts.where(span.closes(F.col("window_end"))), "window_end", "views", "item_id", n)
        (top.select(F.timestamp_seconds("window_end").alias("window_end"), F.col("rank").cast("int").alias("rank"), "item_id", "views")
         .write.mode("overwrite").parquet(f"{job.path('out')}/batch_id={batch_id}"))

    job.run([job.batch_sink(src, "out", publish)], [ctl], finish)
    return _read_out(job, ["window_end", "rank", "item_id", "views"],
                     "window_end timestamp, rank int, item_id bigint, views bigint")


def hot_items_stream(spark: SparkSession, folder: str, work: str | None = None,
                     every: str | None = None) -> DataFrame:
    """Top 3 items per one-hour window sliding by five minutes, each window published once closed."""
    job = Job(spark, "hot_items_stream", work, every)
    return hot_items_job(job, stream_table(spark, folder, "user_behavior"), finish=work is None)


def _rank_pane_batches(job: Job, key: str, count_col: str, n: int):
    def rank(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.timestamp_seconds("window_end").alias("window_end"), key,
                              F.col("cnt").alias(count_col))
        top = ranking.top_n(counts, ["window_end"], [F.desc(count_col), F.asc(key)], n)
        (top.select("window_end", F.col("rank").cast("int").alias("rank"), key, count_col)
         .write.mode("overwrite").parquet(f"{job.path('out')}/batch_id={batch_id}"))
    return rank


def hot_urls_job(job: Job, lines: DataFrame, delay_s: int = 1, n: int = 5,
                 finish: bool = True) -> DataFrame:
    """Top URLs per ten-minute window sliding by five seconds on a stream of log lines.

    Lines are counted per URL and five seconds first (not copied into 120
    windows); all URLs' counts for a window end are emitted in the batch where
    the watermark passes it and ranked there.
    """
    parsed, bad = parse_access_log(lines)
    hits = drop_static_assets(parsed).select("url", F.unix_seconds("ts").alias("t"))
    src, ctl = _watermarked(job, hits, "t", 1, f"{delay_s} seconds")
    counts = sliding_counts(data_rows(src, ET), ET, ["url"], 600, 5)
    job.run([job.batch_sink(counts, "out", _rank_pane_batches(job, "url", "hits", n)),
                      job.file_sink(bad, "quarantine")], [ctl], finish)
    return _read_out(job, ["window_end", "rank", "url", "hits"],
                     "window_end timestamp, rank int, url string, hits bigint")


def hot_urls_stream(spark: SparkSession, folder: str, work: str | None = None,
                    every: str | None = None) -> DataFrame:
    """Top 5 non-asset URLs per ten-minute window sliding by five seconds, from streamed log lines."""
    job = Job(spark, "hot_urls_stream", work, every)
    return hot_urls_job(job, stream_table(spark, folder, "access_log"), finish=work is None)


def traffic_board_job(job: Job, behavior: DataFrame, delay_s: int = 0) -> DataFrame:
    """window_start, views, visitors of each hour so far, stored after every micro-batch that changes them.

    Visitors are exact: an hour's user ids are bits in bitmaps of 32,768 ids, of
    which Spark keeps and publishes only the changed ones.
    """
    user = F.col("user_id")
    stream = behavior.withColumn(ET, F.timestamp_seconds("ts_s")).withWatermark(ET, f"{delay_s} seconds 1 millisecond")
    parts = (stream.where((F.col("behavior") == "pv") & F.col("ts_s").isNotNull())
             .groupBy(F.window(ET, "1 hour").alias("hour"), F.shiftright(user, 15).alias("part"))
             .agg(F.count(F.lit(1)).alias("views"), F.bitmap_construct_agg(F.pmod(user, F.lit(32768))).alias("users"))
             .select(F.col("hour.start").alias("window_start"), "part", "views", F.bitmap_count("users").alias("visitors")))
    # Parts of an hour share a bucket.
    held = KeyedTable(job.spark, job.path("parts"), parts.schema, ["window_start"])
    board = KeyedTable(job.spark, job.path("board"), "window_start timestamp, views bigint, visitors bigint", ["window_start"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        held.merge(batch, batch_id, lambda table, rows: held.upsert(table, rows, ["window_start", "part"]))
        hours = held.read(batch_id + 1).join(batch.select("window_start").distinct(), "window_start", "left_semi")
        board.merge(hours.groupBy("window_start").agg(F.sum("views").alias("views"), F.sum("visitors").alias("visitors")),
                    batch_id, board.upsert)

    job.run([job.batch_sink(parts, "board", lambda b, i: None if b.isEmpty() else publish(b, i), mode="update")])
    return board.read()


def live_traffic_board_stream(spark: SparkSession, folder: str, work: str | None = None,
                              every: str | None = None) -> DataFrame:
    """Live board of page views and distinct visitors per hour, whose numbers grow while the hour runs."""
    job = Job(spark, "live_traffic_board_stream", work, every)
    return traffic_board_job(job, stream_table(spark, folder, "user_behavior"))


def buyer_frequency_job(job: Job, behavior: DataFrame) -> DataFrame:
    """purchases, users: how many users have bought how often, published as retractions and additions.

    A stream of each buyer's purchases feeds a stream of users per number of
    purchases; the latter's changes lie in ``frequency/changes``.
    """
    buyers = ChangeStream(job.spark, job.path("buyers"), "user_id bigint, purchases bigint", ["user_id"])
    frequency = ChangeStream(job.spark, job.path("frequency"), "purchases bigint, users bigint", ["purchases"], "users > 0")
    totals = behavior.where(F.col("behavior") == "buy").groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            frequency.publish_counts(buyers.publish(batch, batch_id), "users", batch_id)

    job.run([job.batch_sink(totals, "buyers", publish, mode="update")])
    return frequency.read()


def buyer_frequency_stream(spark: SparkSession, folder: str, work: str | None = None,
                           every: str | None = None) -> DataFrame:
    """Live number of users who have bought once, twice and so on, as a change stream and its result."""
    job = Job(spark, "buyer_frequency_stream", work, every)
    return buyer_frequency_job(job, stream_table(spark, folder, "user_behavior"))


def shopping_steps() -> dict[str, Column]:
    """A view, then the cart, then a purchase."""
    return {name: F.col("behavior") == kind for name, kind in (("view_ts", "pv"), ("cart_ts", "cart"), ("buy_ts", "buy"))}


def shopping_path_job(job: Job, behavior: DataFrame, steps: dict[str, Column] | None = None, limit: int = 86_400,
                      delay_s: int = 0, finish: bool = True) -> DataFrame:
    """user_id, item_id, the time of each of ``steps``, and status of every path; a folder for each status."""
    steps = steps or shopping_steps()
    keys, t = ["user_id", "item_id"], F.col("ts_s")
    src, ctl = bounded(job.spark, behavior, job.path("control"), "ts_s")
    log = EventLog(job.spark, job.path("actions"), "ts_s", delay_s, limit)
    output = StructType([*(behavior.schema[k] for k in keys), *(StructField(n, LongType()) for n in steps),
                         StructField("status", StringType())])
    flagged = lambda rows: handlers.FollowedBy.prepare(rows.where(handlers.FollowedBy.any_step(steps)), steps).select(*keys, "ts_s", "steps")

    def publish(batch: DataFrame, batch_id: int) -> None:
        span = log.add(batch, batch_id, flagged)
        if span is None:
            return
        closed, first, last = span.rows.where(t < span.until), *(F.col(list(steps)[i]) for i in (0, -1))
        ended = span.closes(first + limit)
        if span.before is not None:
            # Only users' items with new rows or a path that is due can give a result.
            due = closed.where((t >= span.before) | span.closes(t + limit)).select(*keys).distinct()
            closed = closed.join(due, keys, "left_semi")
            decided = F.when(last.isNotNull(), last >= span.before).otherwise(ended)
        else:
            decided = last.isNotNull() | ended
        paths = follow_paths(closed, keys, list(steps), limit).where(decided)
        (paths.withColumn("status", F.when(last.isNotNull(), "complete").otherwise("timeout"))
         .write.mode("overwrite").partitionBy("status").parquet(f"{job.path('out')}/batch_id={batch_id}"))

    job.run([job.batch_sink(src, "out", publish)], [ctl], finish)
    job.spark.createDataFrame([], output).write.mode("append").partitionBy("status").parquet(f"{job.path('out')}/batch_id=-1")
    return job.spark.read.schema(output).parquet(job.path("out")).select(*output.fieldNames())


def shopping_path_stream(spark: SparkSession, folder: str, work: str | None = None,
                         every: str | None = None) -> DataFrame:
    """Each item view followed to cart and purchase within a day, other actions skipped; open paths time out."""
    job = Job(spark, "shopping_path_stream", work, every)
    return shopping_path_job(job, stream_table(spark, folder, "user_behavior"), finish=work is None).select(
        "user_id", "item_id", "view_ts", "cart_ts", "buy_ts", "status")


# -------------------------------------------------------------- marketing

def marketing_job(job: Job, events: DataFrame, delay_ms: int = 0, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, events, "ts_ms", 1000, f"{delay_ms} milliseconds")
    kept = data_rows(src, ET, F.col("behavior") != "UNINSTALL")
    counts = sliding_counts(kept, ET, ["channel", "behavior"], 3_600_000, 1_000, per_second=1000)
    job.run([job.file_sink(counts, "out")], [ctl], finish)
    out = job.spark.read.parquet(job.path("out"))
    return out.select(F.timestamp_millis("window_start").alias("window_start"),
                      F.timestamp_millis("window_end").alias("window_end"), "channel", "behavior", "cnt")


def marketing_by_channel_stream(spark: SparkSession, folder: str, work: str | None = None,
                                every: str | None = None) -> DataFrame:
    """Marketing actions per channel and behavior, one hour sliding by one second, from a stream."""
    job = Job(spark, "marketing_by_channel_stream", work, every)
    return marketing_job(job, stream_table(spark, folder, "marketing_events"), finish=work is None)


def app_users_job(job: Job, events: DataFrame) -> DataFrame:
    """user_id, last_ms, channel of users whose latest action is no uninstall.

    Users who left stay in the stored table, marked ``gone`` and without a
    channel, so that an older action that arrives late doesn't bring them back.
    """
    table = KeyedTable(job.spark, job.path("users"), "user_id bigint, last_ms bigint, gone boolean, channel string",
                       ["user_id"])

    def latest(users: DataFrame) -> DataFrame:
        # Per user and time first; the latest time then decides.
        times = users.groupBy("user_id", "last_ms").agg(F.max("gone").alias("gone"), F.min("channel").alias("channel"))
        last = times.groupBy("user_id").agg(F.max(F.struct("last_ms", "gone", "channel")).alias("last"))
        return last.select("user_id", "last.last_ms", "last.gone",
                           F.when(~F.col("last.gone"), F.col("last.channel")).alias("channel"))

    rows = events.select("user_id", F.col("ts_ms").alias("last_ms"),
                         F.coalesce(F.col("behavior") == "UNINSTALL", F.lit(False)).alias("gone"), "channel")
    merge = table.merger(lambda users, batch: latest(users.unionByName(batch)))
    job.run([job.batch_sink(rows, "users", merge)])
    return table.read().where(~F.col("gone")).drop("gone")


def app_users_table_stream(spark: SparkSession, folder: str, work: str | None = None,
                           every: str | None = None) -> DataFrame:
    """Stored table of current app users: actions insert or update a user, an uninstall deletes them."""
    job = Job(spark, "app_users_table_stream", work, every)
    return app_users_job(job, stream_table(spark, folder, "marketing_events"))


# -------------------------------------------------------------------- ads

CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts_s", "day", "click_no"]
WARNING_COLUMNS = ["user_id", "ad_id", "day", "first_dropped_ts", "msg"]


def _capped(job: Job, clicks: DataFrame, delay_s: int, max_clicks: int, follow=None):
    """A sink that stores passed clicks and warnings apart, and hands each closed span to ``follow``.

    A span's clicks are numbered together with the earlier ones of their day.
    """
    src, ctl = bounded(job.spark, clicks, job.path("control"), "ts_s")
    log = EventLog(job.spark, job.path("clicks"), "ts_s", delay_s, handlers.SECONDS_PER_DAY)
    t, no = F.col("ts_s"), F.col("click_no")

    def cap(batch: DataFrame, batch_id: int) -> None:
        span = log.add(batch, batch_id, lambda rows: rows)
        if span is None:
            return
        closed = span.rows.where(t < span.until)
        if span.before is not None:
            new = closed.where(t >= span.before).select("user_id", "ad_id").distinct()
            closed = closed.join(new, ["user_id", "ad_id"], "left_semi")
        numbered = number_clicks(closed, max_clicks + 2)
        if span.before is not None:
            numbered = numbered.where(t >= span.before)
        warned = no == max_clicks + 2
        decided = numbered.select(F.when(warned, "warning").otherwise("click").alias("kind"), *CLICK_COLUMNS,
                                  F.when(warned, f"Click over {max_clicks} times today.").alias("msg"))
        decided.write.mode("overwrite").partitionBy("kind").parquet(f"{job.path('capped')}/batch_id={batch_id}")
        if follow:
            follow(span, batch_id)

    return job.batch_sink(src, "capped", cap), ctl


def _capped_rows(job: Job, kind: str) -> DataFrame:
    schema = handlers.ClickCap.output
    job.spark.createDataFrame([], schema).write.mode("append").partitionBy("kind").parquet(f"{job.path('capped')}/batch_id=-1")
    return job.spark.read.schema(schema).parquet(job.path("capped")).where(F.col("kind") == kind)


def ad_click_warnings(job: Job) -> DataFrame:
    """The warnings of a job that capped clicks."""
    return _capped_rows(job, "warning").withColumnRenamed("ts_s", "first_dropped_ts").select(*WARNING_COLUMNS)


def ad_click_cap_job(job: Job, clicks: DataFrame, delay_s: int = 0,
                     max_clicks: int = 100, finish: bool = True) -> DataFrame:
    sink, ctl = _capped(job, clicks, delay_s, max_clicks)
    job.run([sink], [ctl], finish)
    return _capped_rows(job, "click").select(*CLICK_COLUMNS)


def ad_click_cap_stream(spark: SparkSession, folder: str, work: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Click-fraud cap on a click stream; warnings go to their own sink."""
    job = Job(spark, "ad_click_cap_stream", work, every)
    return ad_click_cap_job(job, stream_table(spark, folder, "ad_clicks"), finish=work is None)


def ad_geo_job(job: Job, clicks: DataFrame, delay_s: int = 0,
               max_clicks: int = 100, finish: bool = True) -> DataFrame:
    """Caps clicks and counts those passed per province in the windows that each micro-batch closes."""
    size, slide = 3600, 5

    def count(span: Span, batch_id: int) -> None:
        passed = _capped_rows(job, "click").where(F.col("ts_s") < span.until)
        if span.before is not None:
            passed = passed.where(F.col("ts_s") >= span.before - size - slide)
        counts = sliding_count(passed, "ts_s", ["province"], size, slide, count_col="clicks")
        (counts.where(span.closes(F.col("window_end")))
         .select(F.date_format(F.timestamp_seconds("window_end"), "yyyy/MM/dd-HH:mm:ss").alias("window_end"), "province", "clicks")
         .write.mode("overwrite").parquet(f"{job.path('out')}/batch_id={batch_id}"))

    sink, ctl = _capped(job, clicks, delay_s, max_clicks, count)
    job.run([sink], [ctl], finish)
    return _read_out(job, ["window_end", "province", "clicks"], "window_end string, province string, clicks bigint")


def ad_geo_statistics_stream(spark: SparkSession, folder: str, work: str | None = None,
                             every: str | None = None) -> DataFrame:
    """Whole ad job on a click stream: cap, province counts in sliding windows, warnings aside."""
    job = Job(spark, "ad_geo_statistics_stream", work, every)
    return ad_geo_job(job, stream_table(spark, folder, "ad_clicks"), finish=work is None)


# ----------------------------------------------------------------- logins

def login_fail_job(job: Job, logins: DataFrame, delay_s: int = 3,
                   within: int = 2, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, logins, "ts_s", 1, f"{delay_s} seconds")
    warnings = ordered_process(data_rows(src, ET), ["user_id"], handlers.ConsecutiveFailures(within))
    job.run([job.file_sink(warnings, "out")], [ctl], finish)
    return job.spark.read.parquet(job.path("out"))


def login_fail_stream(spark: SparkSession, folder: str, work: str | None = None,
                      every: str | None = None) -> DataFrame:
    """Consecutive failures under two seconds apart on a login stream with three seconds of disorder."""
    job = Job(spark, "login_fail_stream", work, every)
    return login_fail_job(job, stream_table(spark, folder, "logins"), finish=work is None)


def login_burst_job(job: Job, logins: DataFrame, delay_s: int = 3,
                    limit: int = 2, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, logins, "ts_s", 1, f"{delay_s} seconds")
    fails = data_rows(src, ET, F.col("event_type") == "fail")
    alerts = ordered_process(fails, ["user_id"], handlers.FailureBursts(limit))
    job.run([job.file_sink(alerts, "out")], [ctl], finish)
    return job.spark.read.parquet(job.path("out"))


def login_fail_burst_stream(spark: SparkSession, folder: str, work: str | None = None,
                            every: str | None = None) -> DataFrame:
    """Failure-burst alerts on a login stream with three seconds of disorder."""
    job = Job(spark, "login_fail_burst_stream", work, every)
    return login_burst_job(job, stream_table(spark, folder, "logins"), finish=work is None)


TAKEOVER = [lambda r: r["event_type"] == "fail", lambda r: r["event_type"] == "fail",
            lambda r: r["event_type"] == "success"]
TAKEOVER_ALERT = StructType([StructField("user_id", LongType()), StructField("first_fail_ts", LongType()),
                             StructField("success_ts", LongType()), StructField("ip", StringType())])


def login_steps_job(job: Job, logins: DataFrame, steps=TAKEOVER, within: int = 10, delay_s: int = 3,
                    finish: bool = True) -> DataFrame:
    """Alerts for adjacent logins of a user that satisfy ``steps`` one after the other within ``within`` seconds."""
    src, ctl = _watermarked(job, logins, "ts_s", 1, f"{delay_s} seconds")
    matches = ordered_process(data_rows(src, ET, F.col("ts_s").isNotNull()), ["user_id"], handlers.AdjacentSteps(
        steps, within, ["user_id", "ts_s", "event_type", "ip"], ["ts_s", "event_type", "ip"], TAKEOVER_ALERT,
        lambda rows: {"user_id": rows[-1]["user_id"], "first_fail_ts": rows[0]["ts_s"],
                      "success_ts": rows[-1]["ts_s"], "ip": rows[-1]["ip"]}))
    job.run([job.file_sink(matches, "out")], [ctl], finish)
    return job.spark.read.schema(TAKEOVER_ALERT).parquet(job.path("out"))


def login_takeover_stream(spark: SparkSession, folder: str, work: str | None = None,
                          every: str | None = None) -> DataFrame:
    """Alert when two failed logins in a row are directly followed by a success: a guessed password."""
    job = Job(spark, "login_takeover_stream", work, every)
    return login_steps_job(job, stream_table(spark, folder, "logins"), finish=work is None)


# ----------------------------------------------------------------- orders

def pay_status_job(job: Job, events: DataFrame, delay_s: int = 0,
                   limit: int = 900, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, events, "ts_s", 1, f"{delay_s} seconds")
    steps = {"create_ts": F.col("event_type") == "create", "pay_ts": F.col("event_type") == "pay"}
    rows = handlers.FollowedBy.prepare(data_rows(src, ET, handlers.FollowedBy.any_step(steps)), steps)
    decided = ordered_process(rows, ["order_id"], handlers.FollowedBy(
        [rows.schema["order_id"]], steps, limit, statuses=tuple(PAY_STATUSES)))
    route = split_batch_writer(job.path("out"), "status", PAY_STATUSES)
    job.run([job.batch_sink(decided, "out", route)], [ctl], finish)
    out = read_split(job.spark, job.path("out"), "status", PAY_STATUSES,
                     _ddl_schema(job.spark, "order_id bigint, create_ts bigint, pay_ts bigint"))
    return out.select("order_id", "create_ts", "status", "pay_ts")


def order_pay_status_stream(spark: SparkSession, folder: str, work: str | None = None,
                            every: str | None = None) -> DataFrame:
    """Paid-in-time or timed-out per creation on an order-event stream; outputs split by status."""
    job = Job(spark, "order_pay_status_stream", work, every)
    return pay_status_job(job, stream_table(spark, folder, "order_events"), finish=work is None)


def order_timeout_job(job: Job, events: DataFrame, delay_s: int = 0,
                      limit: int = 900, retention: int = 86_400, finish: bool = True) -> DataFrame:
    """Alerts; an order's state is kept ``retention`` seconds after its last event and the limit.

    An order created again later than that can alert again.
    """
    src, ctl = _watermarked(job, events, "ts_s", 1, f"{delay_s} seconds")
    rows = data_rows(src, ET, F.col("event_type").isin("create", "pay"))
    alerts = ordered_process(rows, ["order_id"], handlers.TimeoutAlert(limit, retention))
    job.run([job.file_sink(alerts, "out")], [ctl], finish)
    return job.spark.read.parquet(job.path("out"))


def order_timeout_stream(spark: SparkSession, folder: str, work: str | None = None,
                         every: str | None = None) -> DataFrame:
    """One alert per created order left unpaid 15 minutes after creation, on a stream."""
    job = Job(spark, "order_timeout_stream", work, every)
    return order_timeout_job(job, stream_table(spark, folder, "order_events"), finish=work is None)


def payment_side(order_events: DataFrame) -> DataFrame:
    """Pays as one side of a keyed input: tx_id, side, ts_s, order_id, pay_channel."""
    return (order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != "")
                               & F.col("ts_s").isNotNull())
            .select("tx_id", F.lit("pay").alias("side"), "ts_s", "order_id",
                    F.lit(None).cast("string").alias("pay_channel")))


def receipt_side(receipts: DataFrame) -> DataFrame:
    """Receipts as the other side, with the same columns."""
    return (receipts.where((F.col("tx_id") != "") & F.col("ts_s").isNotNull())
            .select("tx_id", F.lit("receipt").alias("side"), "ts_s",
                    F.lit(None).cast("bigint").alias("order_id"), "pay_channel"))


def reconcile_job(job: Job, order_events: DataFrame, receipts: DataFrame, delay_s: int = 0,
                  before: int = 900, after: int = 900, finish: bool = True) -> DataFrame:
    """Pairs and unmatched sides, each once both inputs' watermarks have passed the tolerance.

    Rows of a tx_id that could match form a session, which Spark keeps as the
    latest payment and receipt and closes after the tolerance.
    """
    # A row is late only by its own input's time, however far the other input is ahead.
    pays, pay_ctl = _watermarked(job, payment_side(order_events), "ts_s", 1, f"{delay_s} seconds", "control_pays")
    rcs, receipt_ctl = _watermarked(job, receipt_side(receipts), "ts_s", 1, f"{delay_s} seconds", "control_receipts")
    rows = data_rows(pays, ET).unionByName(data_rows(rcs, ET))
    is_pay = F.col("side") == "pay"
    gap = f"{max(before, after)} seconds 1 millisecond"
    sides = rows.groupBy("tx_id", F.session_window(ET, gap)).agg(
        F.max(F.when(is_pay, F.struct(F.col("ts_s").alias("pay_ts"), "order_id"))).alias("pay"),
        F.min(F.when(~is_pay, F.struct((-F.col("ts_s")).alias("falling"), "pay_channel"))).alias("receipt"))
    route = split_batch_writer(job.path("out"), "status", TX_STATUSES)

    def decide(batch: DataFrame, batch_id: int) -> None:
        # Sessions of one tx_id that close together count as one.
        latest = batch.groupBy("tx_id").agg(F.max("pay").alias("pay"), F.min("receipt").alias("receipt"))
        paid = latest.where("pay IS NOT NULL").select("tx_id", "pay.order_id", "pay.pay_ts")
        received = latest.where("receipt IS NOT NULL").select(
            "tx_id", (-F.col("receipt.falling")).alias("receipt_ts"), "receipt.pay_channel")
        route(reconcile(paid, received, before, after), batch_id)

    job.run([job.batch_sink(sides, "out", decide)], [pay_ctl, receipt_ctl], finish)
    out = read_split(job.spark, job.path("out"), "status", TX_STATUSES, _ddl_schema(
        job.spark, "tx_id string, order_id bigint, pay_ts bigint, receipt_ts bigint, pay_channel string"))
    return out.select("tx_id", "status", "order_id", "pay_ts", "receipt_ts", "pay_channel")


def tx_reconcile_stream(spark: SparkSession, folder: str, work: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Payments against receipts by tx_id within 15 minutes, on two streams; three outputs by status."""
    job = Job(spark, "tx_reconcile_stream", work, every)
    return reconcile_job(job, stream_table(spark, folder, "order_events"),
                         stream_table(spark, folder, "receipts"), finish=work is None)


def keyed_state_job(job: Job, inputs: list[DataFrame], keys: list[str], handler: OrderedHandler,
                    delay_s: int = 0, finish: bool = True) -> DataFrame:
    """Run ``handler`` with state and event-time timers per key over one or more inputs of like columns.

    ``handlers.KeyedFunction`` makes a handler of a plain function.  Each input
    has a watermark of its own on ``handler.time_col`` (whole seconds).
    """
    sources = [_watermarked(job, df, handler.time_col, 1, f"{delay_s} seconds", f"control_{i}")
               for i, df in enumerate(inputs)]
    rows = reduce(DataFrame.unionByName, [data_rows(src, ET) for src, _ in sources])
    out = ordered_process(rows, keys, handler)
    job.run([job.file_sink(out, "out")], [ctl for _, ctl in sources], finish)
    return job.spark.read.schema(handler.output).parquet(job.path("out"))


def keyed_state_udf(spark: SparkSession, folder: str, work: str | None = None,
                    every: str | None = None) -> DataFrame:
    """A user handler with per-key state and event-time timers over two keyed inputs.

    The handler (``handlers.ReceiptMatch``) keeps the latest pay and receipt
    of each tx_id and decides when its timer, set past the tolerance, fires.
    """
    job = Job(spark, "keyed_state_udf", work, every)
    inputs = [payment_side(stream_table(spark, folder, "order_events")),
              receipt_side(stream_table(spark, folder, "receipts"))]
    return keyed_state_job(job, inputs, ["tx_id"], handlers.ReceiptMatch(), finish=work is None)


def order_counts_job(job: Job, events: DataFrame) -> DataFrame:
    """Orders per creation day and payment status, published as retractions and additions.

    Each micro-batch changes the status of some orders; these changes move the
    numbers per day and status, whose own changes lie in ``counts/changes``.
    Returns the numbers left after all changes.
    """
    orders = ChangeStream(job.spark, job.path("orders"), "order_id bigint, create_ts bigint, paid boolean", ["order_id"])
    counts = ChangeStream(job.spark, job.path("counts"), "day date, status string, orders bigint", ["day", "status"], "orders > 0")
    kind = F.col("event_type")

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("order_id").agg(F.min(F.when(kind == "create", F.col("ts_s"))).alias("create_ts"),
                                             F.max(kind == "pay").alias("paid"))
        before = orders.table.read(batch_id)
        now = (before.join(seen, "order_id", "left_semi").unionByName(seen).groupBy("order_id")
               .agg(F.min("create_ts").alias("create_ts"), F.max("paid").alias("paid")))
        moved = orders.publish(now, batch_id).where(F.col("create_ts").isNotNull()).select(
            utc_day(F.col("create_ts")).alias("day"),
            F.when(F.col("paid"), F.lit("paid")).otherwise(F.lit("unpaid")).alias("status"), "is_add")
        counts.publish_counts(moved, "orders", batch_id)

    rows = events.where(kind.isin("create", "pay"))
    job.run([job.batch_sink(rows, "orders", lambda b, i: None if b.isEmpty() else publish(b, i))])
    return counts.read()


def order_status_counts_stream(spark: SparkSession, folder: str, work: str | None = None,
                               every: str | None = None) -> DataFrame:
    """Live number of paid and unpaid orders per creation day, as a change stream and its result."""
    job = Job(spark, "order_status_counts_stream", work, every)
    return order_counts_job(job, stream_table(spark, folder, "order_events"))


# ------------------------------------------------------------------- ticks

def late_rows_job(job: Job, ticks: DataFrame, delay_ms: int = 1000, finish: bool = True) -> DataFrame:
    src, ctl = _watermarked(job, ticks, "ts_ms", 1000, f"{delay_ms} milliseconds")
    counts = (data_rows(src, ET, F.col("ts_ms").isNotNull())
              .groupBy("key", F.window(ET, "2 seconds")).agg(F.count(F.lit(1)).alias("cnt"))
              .select("key", F.col("window.start").alias("window_start"), "cnt"))
    job.run([job.file_sink(counts, "out")], [ctl], finish)
    return job.spark.read.parquet(job.path("out"))


def late_row_window_count(spark: SparkSession, folder: str, work: str | None = None,
                          every: str | None = None) -> DataFrame:
    """Ticks per key in two-second windows, tolerating one second of disorder."""
    job = Job(spark, "late_row_window_count", work, every)
    return late_rows_job(job, stream_table(spark, folder, "ticks"), finish=work is None)


# ---------------------------------------------------------------- sensors

ID_TEMPERATURE = StructType([StructField("id", StringType()), StructField("temperature", DoubleType())])


def sensor_filter_job(job: Job, records: DataFrame, sensor: str = "sensor_1",
                      servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Valid readings of one sensor to a CSV folder (and a topic when given); bad messages aside."""
    from eventide.sources.topics import csv_messages

    readings, bad = parse_sensor_messages(records)
    picked = readings.where(F.col("id") == sensor).select("id", "temperature")
    writers = [job.file_sink(picked, "csv", fmt="csv"), job.file_sink(bad, "quarantine")]
    if servers and topic:
        messages = csv_messages(picked, key="id", fields=["id", "temperature"])
        writers.append(lambda: (messages.writeStream.format("kafka")
                                .option("kafka.bootstrap.servers", servers).option("topic", topic)
                                .option("checkpointLocation", job.checkpoint("topic"))))
    job.run(writers)
    return job.spark.read.schema(ID_TEMPERATURE).csv(job.path("csv"))


def sensor_filter_stream(spark: SparkSession, folder: str, work: str | None = None,
                         every: str | None = None) -> DataFrame:
    """One sensor's readings from the topic stream, delivered to a CSV folder (and a topic)."""
    job = Job(spark, "sensor_filter_stream", work, every)
    return sensor_filter_job(job, stream_table(spark, folder, "sensor_records"))


SILENCE = "id string, last_ts bigint"


def sensor_silence_job(job: Job, records: DataFrame, limit: int = 600, delay_s: int = 0) -> DataFrame:
    """id, last_ts: a sensor's last reading before more than ``limit`` seconds without one.

    A sensor's readings form a session that stays open for ``limit`` seconds;
    the alert is the session's end, as soon as readings of any sensor are later.
    """
    readings, _ = parse_sensor_messages(records)
    src, ctl = _watermarked(job, readings.select("id", "ts_s"), "ts_s", 1, f"{delay_s} seconds")
    active = data_rows(src, ET).groupBy("id", F.session_window(ET, f"{limit} seconds 1 millisecond").alias("s"))
    silent = active.agg(F.max("ts_s").alias("last_ts")).select("id", "last_ts")
    # An old marker starts the batch that publishes sessions already over, and ends none.
    job.run([job.file_sink(silent, "out")], [ctl], finish=True, at=0)
    return job.spark.read.schema(SILENCE).parquet(job.path("out"))


def sensor_silence_stream(spark: SparkSession, folder: str, work: str | None = None,
                          every: str | None = None) -> DataFrame:
    """Alert each time a sensor has sent no valid reading for more than ten minutes."""
    job = Job(spark, "sensor_silence_stream", work, every)
    return sensor_silence_job(job, stream_table(spark, folder, "sensor_records"))


def sensor_upsert_job(job: Job, records: DataFrame) -> DataFrame:
    readings, _ = parse_sensor_messages(records)
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    table = KeyedTable(job.spark, job.path("table"), counts.schema, ["id"])
    job.run([job.batch_sink(counts, "table", table.upserts(), mode="update")])
    return table.read()


def sensor_count_upsert(spark: SparkSession, folder: str, work: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Keyed table of reading counts per sensor, upserted from a stream each micro-batch."""
    job = Job(spark, "sensor_count_upsert", work, every)
    return sensor_upsert_job(job, stream_table(spark, folder, "sensor_records"))


def word_count_job(job: Job, lines: DataFrame) -> DataFrame:
    from eventide.operators.text import tokens

    words = lines.where(F.col("value").isNotNull()).select(F.explode(tokens(F.col("value"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    table = KeyedTable(job.spark, job.path("table"), counts.schema, ["word"])
    job.run([job.batch_sink(counts, "table", table.upserts(), mode="update")])
    return table.read()


def topic_word_count(spark: SparkSession, folder: str, work: str | None = None,
                     every: str | None = None) -> DataFrame:
    """Running word counts over text messages, changed words upserted per micro-batch."""
    job = Job(spark, "topic_word_count", work, every)
    # The lines play the part of UTF-8 message values, decoded as a topic's would be.
    messages = stream_table(spark, folder, "text_lines").select(F.col("line").cast("binary").alias("value"))
    return word_count_job(job, text_values(messages))
