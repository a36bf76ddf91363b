"""Read the input tables with their declared schemas, in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table: every file that appears under its path.

    The path is written as a one-character glob so that it names the table
    whether it is stored as one file or as a folder of part files; Spark's
    file stream source only accepts folders or globs.
    """
    path = table_path(folder, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files as one row per line (column ``line``), for logs and documents."""
    return spark.read.text(path).withColumnRenamed("value", column)


def stream_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files appearing under ``path`` as a stream of lines."""
    return spark.readStream.text(path).withColumnRenamed("value", column)
