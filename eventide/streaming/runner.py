"""Running streaming jobs over bounded inputs, exactly once.

A live job runs until stopped; a replay of files (or a test) must also
close the windows still open when the input ends, as a bounded source's
end does.  Each stream is therefore unioned with a *control* stream read
from the job's work folder.  When the data has been consumed, one marker
row with a far-future event time is written there: it moves the
watermark past every window and is filtered out (``_eoi``) before any
computation (it is sent twice, see ``drain``).  Queries are run with ``availableNow`` triggers and
checkpoints in the shared folder, so a rerun resumes where it stopped.
The marker ends a log for good: rows that follow would all be late, so going
on after it is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

# End-of-input marker time: 9999-12-31 23:59:59 UTC, after any real event.
FAR_FUTURE_S = 253_402_300_799
EOI = "_eoi"


@dataclass
class Control:
    """A control stream: folder, schema of the data stream, event-time column and unit."""

    folder: str
    schema: StructType
    time_col: str
    per_second: int = 1


def _with_flag(schema: StructType) -> StructType:
    fields = [StructField(f.name, f.dataType, True) for f in schema.fields]
    return StructType(fields + [StructField(EOI, BooleanType(), True)])


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def bounded(spark: SparkSession, stream: DataFrame, folder: str, time_col: str,
            per_second: int = 1) -> tuple[DataFrame, Control]:
    """``stream`` plus an ``_eoi`` flag, unioned with the control stream in ``folder``."""
    schema = stream.schema
    flagged = _with_flag(schema)
    if _exists(spark, folder) and not spark.read.schema(flagged).parquet(folder).where(
            F.col(EOI) & (F.col(time_col) >= FAR_FUTURE_S * per_second)).isEmpty():
        raise RuntimeError(f"the input recorded in {folder} has ended; start a new replay in a new work folder")
    spark.createDataFrame([], flagged).write.mode("append").parquet(folder)
    control = spark.readStream.schema(flagged).parquet(folder)
    data = stream.withColumn(EOI, F.lit(False))
    return data.unionByName(control), Control(folder, schema, time_col, per_second)


def end_input(spark: SparkSession, control: Control, at: int = FAR_FUTURE_S) -> None:
    """Append a marker row to a control stream.

    By default its time is past every event and ends the input.  With an old
    time (``at=0``) it only starts one more micro-batch, which publishes what
    the watermark has passed already.
    """
    row = {f.name: None for f in control.schema.fields}
    row[control.time_col] = at * control.per_second
    row[EOI] = True
    spark.createDataFrame([row], _with_flag(control.schema)).write.mode("append").parquet(control.folder)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop."""
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def drain(spark: SparkSession, writers: Sequence[Callable[[], DataStreamWriter]],
          controls: Sequence[Control], finish: bool = True, at: int = FAR_FUTURE_S) -> None:
    """Run queries over the available input, then end the input and run them to the end.

    The marker is sent twice: a micro-batch evicts state with the watermark
    of the previous batch, and ``availableNow`` runs no batch without new
    input, so the second marker's batch is the one that closes everything.
    With ``finish=False`` only the available input is processed, as a live
    job does before it is stopped; a later run resumes from the checkpoint.
    ``at`` is the marker's time, see ``end_input``.
    """
    for make in writers:
        run_available(make())
    if not finish:
        return
    for _ in range(2):
        for control in controls:
            end_input(spark, control, at)
        for make in writers:
            run_available(make())


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A batch that is replayed after a failure overwrites its own folder, so
    the output holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def split_batch_writer(path: str, column: str, values: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function routing rows to one output per value of ``column``.

    Output ``value`` lands in ``path/<column>=<value>/batch_id=N``; a replayed
    batch overwrites its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for value in values:
            (batch.where(F.col(column) == value).drop(column).write.mode("overwrite")
             .parquet(f"{path}/{column}={value}/batch_id={batch_id}"))
        batch.unpersist()
    return write


def read_split(spark: SparkSession, path: str, column: str, values: Sequence[str],
               schema: StructType) -> DataFrame:
    """Rows written by ``split_batch_writer``, with ``column`` restored."""
    for value in values:
        spark.createDataFrame([], schema).write.mode("append").parquet(
            f"{path}/{column}={value}/batch_id=-1")
    return spark.read.parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written by ``batch_writer`` (without the batch column)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/batch_id=-1")
    return spark.read.parquet(path).select(*schema.fieldNames())


def data_rows(stream: DataFrame, event_time: str, condition=None) -> DataFrame:
    """Rows of a bounded stream that are data (not the marker) and satisfy ``condition``.

    Apply after ``withWatermark``.  The test is one CASE expression that
    reads the event-time column, so the optimizer cannot push it below the
    watermark, which must see the marker to advance.
    """
    keep = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    return stream.where(F.when(F.col(EOI), F.col(event_time).isNull()).otherwise(keep))
