"""Enough tasks for large inputs, so that one task's memory stays the same however long a log is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """``df`` dealt by ``keys`` to a task per million ``rows``; small inputs are left to Spark."""
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
