"""Declared schemas of the input tables.

Schemas are fixed, never inferred: readers pass them to Spark so a file
with other columns or types fails fast instead of being guessed at.
"""

from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USER_BEHAVIOR = _schema(("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()),
                        ("ts_s", LongType()))
ACCESS_LOG = _schema(("line", StringType()))
MARKETING_EVENTS = _schema(("user_id", LongType()), ("behavior", StringType()),
                           ("channel", StringType()), ("ts_ms", LongType()))
AD_CLICKS = _schema(("user_id", LongType()), ("ad_id", LongType()),
                    ("province", StringType()), ("city", StringType()),
                    ("ts_s", LongType()))
LOGINS = _schema(("user_id", LongType()), ("ip", StringType()),
                 ("event_type", StringType()), ("ts_s", LongType()))
ORDER_EVENTS = _schema(("order_id", LongType()), ("event_type", StringType()),
                       ("tx_id", StringType()), ("ts_s", LongType()))
RECEIPTS = _schema(("tx_id", StringType()), ("pay_channel", StringType()),
                   ("ts_s", LongType()))
SENSOR_RECORDS = _schema(("kpartition", IntegerType()), ("koffset", LongType()),
                         ("kts", TimestampType()), ("key", BinaryType()),
                         ("value", BinaryType()))
TEXT_LINES = _schema(("line_id", LongType()), ("line", StringType()))
TICKS = _schema(("key", StringType()), ("ts_ms", LongType()))

# A parsed sensor reading: the three CSV fields of a message value.
SENSOR_READING = _schema(("id", StringType()), ("ts_s", LongType()),
                         ("temperature", DoubleType()))

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "logins": LOGINS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "sensor_records": SENSOR_RECORDS,
    "text_lines": TEXT_LINES,
    "ticks": TICKS,
}
