"""Message topics: text and CSV messages in, CSV messages out.

Topic I/O uses Spark's Kafka source and sink (the ``kafka`` format, from
the spark-sql-kafka package on the cluster's classpath).  Messages are
frames with binary ``key`` and ``value`` columns, so the same parsing and
formatting code runs on a live topic, on a replayed dump of one, and in
tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               stream: bool = True) -> DataFrame:
    """Records of a topic: key, value (binary), topic, partition, offset, timestamp."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def text_values(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Message values decoded as UTF-8 text in column ``value``."""
    return records.select(F.col(value_col).cast("string").alias("value"))


def csv_messages(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """key, value (binary UTF-8): ``fields`` joined by commas, numbers as Spark's text form."""
    value = F.concat_ws(",", *[F.col(f).cast("string") for f in fields])
    return df.select(F.col(key).cast("string").cast("binary").alias("key"),
                     value.cast("binary").alias("value"))


def as_text(messages: DataFrame) -> DataFrame:
    """key, value decoded as UTF-8 strings."""
    return messages.select(F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write key/value messages to a topic (batch)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
