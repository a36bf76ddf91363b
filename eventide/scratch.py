"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage, survives the loss of executors and is computed
once however often it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import run_dir


class Scratch:
    """Writes tables of one run under ``spark.checkpoint.dir`` and reads them back."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.tables = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as Parquet and return a reader of the stored rows."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._scratch_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``write`` of this object made and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(stored._scratch_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
