"""Sensor messages (topic records with a CSV value) to typed readings.

A value is valid when, decoded as UTF-8, it splits at commas into exactly
three fields: a non-empty id, an integer epoch-second time and a finite
decimal temperature.  Nothing is trimmed, so padded fields (an id with
leading or trailing spaces included) are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_SHAPE = r"\A-?[0-9]+\z"
DECIMAL_SHAPE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_sensor_messages(records: DataFrame, value_col: str = "value",
                          partition_col: str = "kpartition",
                          offset_col: str = "koffset") -> tuple[DataFrame, DataFrame]:
    """Split topic records into (readings, quarantine).

    Readings: kpartition, koffset, id, ts_s, temperature.  Quarantine:
    kpartition, koffset, value (as text) and the reason it was set aside.
    Works on batch and streaming frames alike.
    """
    text = F.col(value_col).cast("string")
    fields = F.split(text, ",", -1)
    staged = records.select(
        F.col(partition_col).alias("kpartition"),
        F.col(offset_col).alias("koffset"),
        text.alias("value"),
        F.size(fields).alias("n_fields"),
        F.get(fields, 0).alias("id"),
        F.get(fields, 1).alias("ts_text"),
        F.get(fields, 2).alias("temp_text"),
    ).withColumns({
        "ts_s": F.when(F.col("ts_text").rlike(INTEGER_SHAPE),
                       F.col("ts_text").try_cast("bigint")),
        "temperature": F.when(F.col("temp_text").rlike(DECIMAL_SHAPE),
                              F.col("temp_text").try_cast("double")),
    })
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.col("n_fields") != 3, F.lit("not three fields"))
              .when(F.col("id") == "", F.lit("empty id"))
              .when(F.col("id") != F.trim(F.col("id")), F.lit("padded id"))
              .when(F.col("ts_s").isNull(), F.lit("bad ts_s"))
              .when(F.col("temperature").isNull() | ~_finite(F.col("temperature")),
                    F.lit("bad temperature")))
    staged = staged.withColumn("reason", reason)
    readings = staged.where(F.col("reason").isNull()).select(
        "kpartition", "koffset", "id", "ts_s", "temperature")
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "kpartition", "koffset", "value", "reason")
    return readings, quarantine
