"""The latest stretch of a stream in stored tables, for jobs that decide a span of event time at once.

Spark's state store writes each row by itself, which suits a trickle of rows.  A
``foreachBatch`` job that keeps its rows in Parquet instead decides whatever a
micro-batch closes with plain joins and windows, and the next one reads only as far
back as it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.streaming.runner import EOI


@dataclass
class Span:
    """Event time that a micro-batch closes: from ``before`` (None at the start) up to, not including, ``until``.

    ``rows`` are those stored so far that are not older than the log's ``reach`` before ``before``.
    """

    rows: DataFrame
    before: int | None
    until: int

    def closes(self, end):
        """Whether a stretch of time with this exclusive ``end`` is complete now and was not before."""
        return (end <= self.until) if self.before is None else (end > self.before) & (end <= self.until)


class EventLog:
    """Rows of a bounded stream under ``path``, a folder per micro-batch.

    ``time_col`` is in whole seconds.  Rows more than ``delay`` behind the latest
    row of earlier micro-batches are late and left out.  Rows are kept for
    ``reach`` seconds after their time has closed.  A replayed micro-batch
    overwrites its folder and closes the same span again.
    """

    def __init__(self, spark: SparkSession, path: str, time_col: str, delay: int, reach: int):
        self.spark, self.path, self.time_col, self.delay, self.reach = spark, path, time_col, delay, reach
        self._latest: dict[int, int] = {}
        spark.createDataFrame([], "until bigint").write.mode("append").parquet(f"{path}/clock/batch_id=-1")

    def add(self, batch: DataFrame, batch_id: int, prepare: Callable[[DataFrame], DataFrame]) -> Span | None:
        """Store ``prepare(rows)`` of a micro-batch; returns the span it closes, or None if time stands still.

        ``prepare`` may filter and count rows, but must keep ``time_col`` within ``reach``.
        """
        clock = self.spark.read.schema("until bigint, batch_id bigint").parquet(f"{self.path}/clock")
        before = clock.where(F.col("batch_id") < batch_id).agg(F.max("until")).first()[0]
        t = F.col(self.time_col)
        last, row = batch.agg(F.max(t), F.max(F.when(~F.col(EOI), t))).first()
        rows = batch.where(~F.col(EOI) & (t.isNotNull() if before is None else t >= before)).drop(EOI)
        stored = prepare(rows)
        stored.write.mode("overwrite").parquet(f"{self.path}/rows/batch_id={batch_id}")
        if last is None:
            return None
        until = last - self.delay if before is None else max(before, last - self.delay)
        self.spark.createDataFrame([(until,)], "until bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/clock/batch_id={batch_id}")
        if row is not None:
            self._latest[batch_id] = row
        if until == before:
            return None
        if before is not None:
            self._forget(before - self.reach, batch_id)
        kept = self.spark.read.schema(StructType([*stored.schema, StructField("batch_id", LongType())])).parquet(f"{self.path}/rows").where(
            F.col("batch_id") <= batch_id).drop("batch_id")
        if before is not None:
            kept = kept.where(t >= before - self.reach)
        return Span(kept, before, until)

    def _forget(self, start: int, batch_id: int) -> None:
        """Delete folders that this object wrote and whose rows are all before ``start``."""
        for old in [i for i, latest in self._latest.items() if latest < start and i < batch_id]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows/batch_id={old}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self._latest[old]
