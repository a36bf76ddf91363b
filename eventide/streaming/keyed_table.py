"""Stored tables with one row per key, into which micro-batches are merged.

A table lies in hash buckets.  A merge reads and rewrites only the buckets that
hold keys of its micro-batch; a small list of which merge wrote each bucket last
makes the result visible at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal ``keys``, a null equal to a null."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedTable:
    """Rows placed by ``keys``, under ``path``.

    A replayed or broken-off micro-batch starts from the rows as they were
    before it, so it changes nothing twice.  ``buckets`` must stay the same
    for the life of a table; choose it so that a bucket suits one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str],
                 buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self.schema = spark.createDataFrame([], schema).schema
        self._written: set[int] = set()
        self._replaced: list[tuple[int, str]] = []

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str, start: str) -> list[str]:
        path, files = self._path(folder)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return [n.removeprefix(start) for n in names if n.startswith(start)]

    def _places(self, before: int | None) -> dict[str, int]:
        """Which merge wrote each bucket last, of those before micro-batch ``before``."""
        merges = [int(n) for n in self._names("merges", "merge=") if before is None or int(n) < before]
        if not merges:
            return {}
        [line] = self.spark.read.text(f"{self.path}/merges/merge={max(merges)}").collect()
        return json.loads(line.value)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _touched(self, rows: DataFrame) -> list[str]:
        return [str(r[0]) for r in rows.select(self._bucket()).distinct().collect()]

    def _read(self, places: dict[str, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/merge={m}/bucket={b}" for b, m in places.items()])

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before micro-batch ``before``, the latest one merged."""
        return self._read(self._places(before))

    def merge(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store ``merge(table, rows)`` in place of the buckets that hold keys of ``rows``.

        ``merge`` gets these buckets only, and must not move a row to another
        key.  A key for which it returns no row is deleted.
        """
        places = self._places(batch_id)
        touched = self._touched(rows)
        old = {b: places[b] for b in touched if b in places}
        target = f"rows/merge={batch_id}"
        (merge(self._read(old), rows).select(*self.schema.fieldNames(), self._bucket().alias("bucket"))
         .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("bucket").parquet(f"{self.path}/{target}"))
        places = {b: m for b, m in places.items() if b not in touched}
        places |= {b: batch_id for b in self._names(target, "bucket=")}
        (self.spark.createDataFrame([(json.dumps(places),)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.path}/merges/merge={batch_id}"))
        self._clean(batch_id, {b: m for b, m in old.items() if m != batch_id})

    def _clean(self, batch_id: int, old: dict[str, int]) -> None:
        """Delete buckets that this object wrote and that an earlier merge than the last replaced."""
        for replaced, name in [r for r in self._replaced if r[0] < batch_id]:
            path, files = self._path(name)
            files.delete(path, True)
            self._replaced.remove((replaced, name))
        self._replaced += [(batch_id, f"rows/merge={m}/bucket={b}") for b, m in old.items() if m in self._written]
        self._written.add(batch_id)

    def merger(self, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function storing ``merge(table, micro-batch)``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            if not batch.isEmpty():
                self.merge(batch, batch_id, merge)
        return write

    def upsert(self, table: DataFrame, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """``table`` with each of ``rows`` in place of the row with its ``keys`` (by default the table's)."""
        return table.join(rows, same_keys(table, rows, keys or self.keys), "left_anti").unionByName(rows.select(*table.columns))

    def upserts(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function in which a micro-batch's row takes the place of its key's."""
        return self.merger(self.upsert)


class ChangeStream:
    """The results of an updating query, published as changes to what was published last.

    Each micro-batch gives the new rows of the keys it touches.  Where a row
    differs from the key's last one, the old row is retracted and the new one
    added; rows for which ``present`` does not hold are only retracted.  The
    changes lie under ``path/changes``, a folder per micro-batch, with
    ``is_add`` false or true; within a key the retraction stands first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str],
                 present: str = "true"):
        self.spark, self.path, self.present = spark, path, present
        self.table = KeyedTable(spark, f"{path}/last", schema, keys)

    def publish(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Publish the new ``rows``, one for each changed key; returns the changes."""
        names, keys = self.table.schema.fieldNames(), self.table.keys
        rows = rows.select(*names)
        last = self.table.read(batch_id)
        old = last.join(rows, same_keys(last, rows, keys), "left_semi")
        both = old.withColumn("is_add", F.lit(False)).unionByName(rows.where(self.present).withColumn("is_add", F.lit(True)))
        # A row that stays as it was is on both sides.
        changes = both.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.max("is_add").alias("is_add")).where("n = 1").drop("n")
        target = f"{self.path}/changes/batch_id={batch_id}"
        changes.repartition(*keys).sortWithinPartitions(*keys, "is_add").write.mode("overwrite").parquet(target)
        published = self.spark.read.schema(changes.schema).parquet(target)
        if not published.isEmpty():
            self.table.merge(published, batch_id, self._apply)
        return published

    def _apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        gone = table.join(changes, same_keys(table, changes, self.table.keys), "left_anti")
        return gone.unionByName(changes.where("is_add").drop("is_add"))

    def publish_counts(self, changes: DataFrame, count: str, batch_id: int) -> DataFrame:
        """Publish how many rows each key has, from the changes of another stream that holds those rows.

        The key columns are taken from ``changes``; ``count`` is this stream's number column.
        """
        keys = self.table.keys
        moved = changes.groupBy(*keys).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias(count)).where(F.col(count) != 0)
        last = self.table.read(batch_id)
        known = last.join(moved, same_keys(last, moved, keys), "left_semi")
        return self.publish(known.unionByName(moved.select(*known.columns)).groupBy(*keys).agg(F.sum(count).alias(count)), batch_id)

    def read(self) -> DataFrame:
        """The rows left after all changes."""
        return self.table.read()
