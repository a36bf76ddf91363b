"""Sensor readings from a message topic: parsing with quarantine, windowed
counts, a registered SQL function, SQL over a named view, scalar
arithmetic, and the file, topic, catalog, DDL and change-stream outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventide.functions import scalar, time as tf
from eventide.functions.udf import register_hash_function
from eventide.operators import changelog, windows
from eventide.plans.common import load, seconds_to_ts
from eventide.session import run_dir
from eventide.sources import sinks, topics
from eventide.sources.sensors import parse_sensor_messages

WINDOW = 600
DEFAULT_SENSOR = "sensor_1"
READINGS_VIEW = "sensor_readings"
ID_TEMPERATURE = StructType([StructField("id", StringType()), StructField("temperature", DoubleType())])


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings (kpartition, koffset, id, ts_s, temperature) of the sensor topic."""
    valid, _ = parse_sensor_messages(load(spark, folder, "sensor_records"))
    return valid


def ingest_sensor_messages(records: DataFrame, target: str) -> DataFrame:
    """Write typed readings to ``target/readings`` and malformed messages (partition,
    offset, value and reason) to ``target/quarantine``; returns the readings read back."""
    valid, bad = parse_sensor_messages(records)
    valid.write.mode("overwrite").parquet(f"{target}/readings")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return records.sparkSession.read.parquet(f"{target}/readings")


def sensor_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor messages to typed readings; malformed messages are set aside with a reason."""
    return ingest_sensor_messages(load(spark, folder, "sensor_records"), run_dir(spark, "sensor_topic_ingest"))


# A value is valid when it has exactly three comma fields: non-empty id,
# integer seconds, finite decimal temperature; nothing is trimmed.
SENSOR_TOPIC_INGEST_SQL = """
WITH s AS (
  SELECT kpartition, koffset, string_split(decode(value), ',') AS f FROM sensor_records
  WHERE value IS NOT NULL),
t AS (
  SELECT kpartition, koffset, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_s,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS temperature, len(f) AS n
  FROM s)
SELECT kpartition, koffset, id, ts_s, temperature FROM t
WHERE n = 3 AND id <> '' AND id = trim(id) AND ts_s IS NOT NULL AND temperature IS NOT NULL AND isfinite(temperature)
"""


def sensor_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in ten-minute tumbling windows."""
    counts = windows.tumbling_count(readings(spark, folder), "ts_s", ["id"], WINDOW)
    return counts.select("id", seconds_to_ts("window_start").alias("window_start"),
                         seconds_to_ts("window_end").alias("window_end"), "cnt")


SENSOR_TUMBLING_COUNT_SQL = f"""
SELECT id, make_timestamp((ts_s - ts_s % 600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 600 + 600) * 1000000) AS window_end, count(*) AS cnt
FROM ({SENSOR_TOPIC_INGEST_SQL}) GROUP BY ALL
"""


def sensor_hash_udf(spark: SparkSession, folder: str, factor: int = 10,
                    name: str = "hash_code") -> DataFrame:
    """Call a registered hash function (factor fixed at registration) from SQL."""
    readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)
    register_hash_function(spark, name, factor)
    return spark.sql(f"SELECT id, {name}(id) AS hash FROM {READINGS_VIEW}")


def sensor_sql_filter(spark: SparkSession, folder: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """SQL over the named readings view with the sensor id bound as a parameter."""
    readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"SELECT id, temperature FROM {READINGS_VIEW} WHERE id = :sensor",
                     args={"sensor": sensor})


SENSOR_SQL_FILTER_SQL = f"""
SELECT id, temperature FROM ({SENSOR_TOPIC_INGEST_SQL}) WHERE id = 'sensor_1'
"""


def scalar_math(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature plus one and squared, per valid reading."""
    r = readings(spark, folder)
    t = F.col("temperature")
    return r.select("id", "temperature", scalar.plus(t, 1).alias("plus_one"),
                    scalar.power(t, 2).alias("squared"))


SCALAR_MATH_SQL = f"""
SELECT id, temperature, temperature + 1 AS plus_one, pow(temperature, 2) AS squared
FROM ({SENSOR_TOPIC_INGEST_SQL})
"""


def scalar_temporal(spark: SparkSession, folder: str, start: str = "2024-03-04") -> DataFrame:
    """Date, timestamp and interval arithmetic on each reading's event time."""
    r = readings(spark, folder)
    event_time = tf.from_seconds(F.col("ts_s"))
    day = tf.utc_day(F.col("ts_s"))
    return r.select("id", "ts_s", event_time.alias("event_time"), day.alias("event_date"),
                    scalar.plus_interval(event_time, days=1, minutes=10).alias("later"),
                    scalar.days_between(start, day).alias("days_from_start"))


SCALAR_TEMPORAL_SQL = f"""
SELECT id, ts_s, make_timestamp(ts_s * 1000000) AS event_time,
       CAST(make_timestamp(ts_s * 1000000) AS DATE) AS event_date,
       make_timestamp(ts_s * 1000000) + INTERVAL 1 DAY + INTERVAL 10 MINUTE AS later,
       CAST(date_diff('day', DATE '2024-03-04', CAST(make_timestamp(ts_s * 1000000) AS DATE)) AS INTEGER)
         AS days_from_start
FROM ({SENSOR_TOPIC_INGEST_SQL})
"""


def sensor_csv_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write id and temperature of every valid reading as headerless CSV; read the folder back."""
    target = target or run_dir(spark, "sensor_csv_sink")
    sinks.write_csv(readings(spark, folder).select("id", "temperature"), target)
    return sinks.read_csv(spark, target, ID_TEMPERATURE)


SENSOR_CSV_SINK_SQL = f"SELECT id, temperature FROM ({SENSOR_TOPIC_INGEST_SQL})"


def sensor_topic_csv_sink(spark: SparkSession, folder: str, servers: str | None = None,
                          topic: str | None = None) -> DataFrame:
    """Each valid reading as a topic message (key id, value 'id,temperature').

    With ``servers`` and ``topic`` the messages are published; the returned
    rows are the messages as UTF-8 text.
    """
    messages = topics.csv_messages(readings(spark, folder), key="id", fields=["id", "temperature"])
    if servers and topic:
        topics.publish(messages, servers, topic)
    return topics.as_text(messages)


SENSOR_TOPIC_CSV_SINK_SQL = f"""
SELECT id AS key, id || ',' || CAST(temperature AS VARCHAR) AS value FROM ({SENSOR_TOPIC_INGEST_SQL})
"""


def count_per_sensor(r: DataFrame) -> DataFrame:
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


JDBC_COLUMNS = "id VARCHAR(20), cnt BIGINT"


def store_counts_jdbc(r: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Write (id, cnt) per sensor to a relational table; returns rows rejected for id length.

    The table is created if missing with ``id varchar(20) not null, cnt bigint
    not null`` (Spark emits NOT NULL for non-nullable columns).  Ids longer
    than 20 characters are rejected rather than truncated.  A rerun replaces
    the rows, leaving one per id.
    """
    counts = count_per_sensor(r)
    ok = F.char_length("id") <= 20
    good = counts.where(ok)
    # coalesce makes both columns non-nullable, so a created table gets NOT NULL.
    good = good.select(F.coalesce("id", F.lit("")).alias("id"),
                       F.coalesce("cnt", F.lit(0)).alias("cnt"))
    sinks.write_jdbc(good, url, table, properties, JDBC_COLUMNS)
    return counts.where(~ok)


SENSOR_COUNT_JDBC_SQL = f"""
SELECT id, count(*) AS cnt FROM ({SENSOR_TOPIC_INGEST_SQL}) WHERE length(id) <= 20 GROUP BY id
"""


def sensor_count_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Retract change stream of running counts per sensor."""
    counts = readings(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return changelog.retract_changes(counts, "id").select("id", "cnt", "is_add")


SENSOR_COUNT_RETRACT_SQL = f"""
WITH c AS (SELECT id, count(*) AS n FROM ({SENSOR_TOPIC_INGEST_SQL}) GROUP BY id)
SELECT id, k AS cnt, true AS is_add FROM c, range(1, n + 1) r(k)
UNION ALL
SELECT id, k AS cnt, false AS is_add FROM c, range(1, n) r(k)
"""


def sensor_catalog_table(spark: SparkSession, folder: str, database: str = "sensors",
                         table: str = "readings") -> DataFrame:
    """Save valid readings as a managed catalog table and read it back by name."""
    location = f"{run_dir(spark, 'catalog')}/{database}.db"
    name = sinks.save_catalog_table(readings(spark, folder).select("id", "ts_s", "temperature"),
                                    database, table, location)
    return spark.table(name)


SENSOR_CATALOG_TABLE_SQL = f"SELECT id, ts_s, temperature FROM ({SENSOR_TOPIC_INGEST_SQL})"

SENSOR_DDL = """
CREATE TABLE {name} (id VARCHAR(20) NOT NULL, ts BIGINT, temperature DOUBLE)
USING csv OPTIONS (header 'false') LOCATION '{location}'
"""


def declare_sensor_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare a CSV file table by DDL and read it with a processing-time column ``pt``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(SENSOR_DDL.format(name=name, location=location))
    return spark.table(name).withColumn("pt", F.current_timestamp())


def sensor_ddl_table(spark: SparkSession, folder: str, name: str = "sensor_files") -> DataFrame:
    """Store valid readings as CSV files, declare a table over them by DDL, read it with ``pt``."""
    location = run_dir(spark, "sensor_ddl_table")
    sinks.write_csv(readings(spark, folder).select("id", "ts_s", "temperature"), location)
    return declare_sensor_table(spark, name, location)

# JVM string hash: h = 31 * h + code over the characters (BMP ids), wrapped
# to 32 bits, then times 10 and wrapped again to a signed 32-bit value.
SENSOR_HASH_UDF_SQL = f"""
WITH h AS (
  SELECT id, list_reduce(list_transform(string_split(id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                         lambda h, c: (h * 31 + c) % 4294967296, 0) AS h FROM ({SENSOR_TOPIC_INGEST_SQL})),
m AS (SELECT id, (h * 10) % 4294967296 AS u FROM h)
SELECT id, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS hash FROM m
"""


SENSOR_SILENCE_SQL = f"""
WITH r AS (SELECT DISTINCT id, ts_s FROM ({SENSOR_TOPIC_INGEST_SQL})),
n AS (SELECT id, ts_s, lead(ts_s) OVER (PARTITION BY id ORDER BY ts_s) AS next, max(ts_s) OVER () AS latest FROM r)
SELECT id, ts_s AS last_ts FROM n WHERE latest > ts_s + 600 AND coalesce(next > ts_s + 600, true)
"""
