"""File, catalog and relational sinks.

Writers replace what an earlier run of the same job wrote (overwrite, or
dynamic partition overwrite for day-partitioned tables) so reruns are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_split(df: DataFrame, column: str, target: str, fmt: str = "parquet") -> None:
    """Route rows to one output per value of ``column`` (``target/<column>=<value>``)."""
    df.write.mode("overwrite").partitionBy(column).format(fmt).save(target)


def write_partitioned(df: DataFrame, target: str, by: str = "day") -> None:
    """Write a table partitioned by ``by``; a rerun replaces only the partitions it covers."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(target))


def write_csv(df: DataFrame, target: str) -> None:
    """Headerless CSV files, columns in the frame's order; a rerun replaces the folder."""
    df.write.mode("overwrite").option("header", False).csv(target)


def read_csv(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Headerless CSV files read with a declared schema, columns mapped by position."""
    return spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(source)


def save_catalog_table(df: DataFrame, database: str, table: str,
                       location: str | None = None) -> str:
    """Create ``database`` if missing and save ``df`` as a managed table, replacing an earlier one.

    ``location`` places a newly created database (and so its managed tables)
    in a chosen folder, such as the cluster's shared folder.
    """
    spark = df.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               column_types: str | None = None) -> None:
    """Replace the rows of a relational table, creating it if missing.

    ``truncate`` keeps an existing table's definition (and its NOT NULL
    constraints); Spark creates a missing table from the frame's schema, with
    ``column_types`` overriding column types.
    """
    writer = df.write.mode("overwrite").option("truncate", True)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
