"""Text jobs over ``text_lines``: tokens, word counts, line filters and
string functions; and distinct tick times per key over ``ticks``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import scalar
from eventide.operators import text
from eventide.operators.windows import pane_of
from eventide.plans.common import load, seconds_to_ts

DEFAULT_NEEDLE = "spark"
TICK_WINDOW_MS = 2000


def word_count(spark: SparkSession, folder: str, keep_empty: bool = False) -> DataFrame:
    """Occurrences of each space-separated word over all lines."""
    return text.word_count(load(spark, folder, "text_lines"), keep_empty=keep_empty)


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_lines WHERE line IS NOT NULL)
WHERE w <> '' GROUP BY w
"""


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's running total after every occurrence, in (line_id, position) order."""
    return text.running_word_count(load(spark, folder, "text_lines"))


RUNNING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT line_id, unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> ''))
           AS word,
         unnest(range(1, 1 + len(list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]'),
                                                lambda x: x <> '')))) AS pos
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS total
FROM t
"""


def tokenize(spark: SparkSession, folder: str, separator: str = text.SPACE) -> DataFrame:
    """One row per kept token of each line with its 1-based position."""
    return text.tokenize(load(spark, folder, "text_lines"), separator=separator)


TOKENIZE_SQL = """
WITH t AS (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks
           FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""


def text_filter_contains(spark: SparkSession, folder: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines containing ``needle`` (case-sensitive)."""
    return text.filter_contains(load(spark, folder, "text_lines"), needle)


TEXT_FILTER_CONTAINS_SQL = "SELECT line_id, line FROM text_lines WHERE contains(line, 'spark')"


def contains_hadoop(line: str) -> bool:
    """The default user predicate: the line contains 'hadoop'."""
    return "hadoop" in line


def user_predicate_filter(spark: SparkSession, folder: str,
                          predicate: Callable[[str], bool] = contains_hadoop) -> DataFrame:
    """Lines for which a user-supplied Python predicate holds."""
    return text.filter_by(load(spark, folder, "text_lines"), predicate)


USER_PREDICATE_FILTER_SQL = "SELECT line_id, line FROM text_lines WHERE contains(line, 'hadoop')"


def scalar_string(spark: SparkSession, folder: str) -> DataFrame:
    """Upper case, length in code points and a labelled copy of each line."""
    lines = load(spark, folder, "text_lines")
    line = F.col("line")
    return lines.select("line_id", scalar.upper_case(line).alias("upper_line"),
                        scalar.char_length(line).alias("n_chars"),
                        scalar.labelled(F.col("line_id"), line).alias("labelled"))


def distinct_times(ticks: DataFrame, size_ms: int = TICK_WINDOW_MS) -> DataFrame:
    """key, window_start, window_end, ts_list: distinct times per key and tumbling window."""
    t = ticks.where(F.col("ts_ms").isNotNull()).withColumn("ws", pane_of(F.col("ts_ms"), size_ms))
    return (t.groupBy("key", "ws").agg(F.array_sort(F.collect_set("ts_ms")).alias("ts_list"))
            .select("key", seconds_to_ts("ws", 1000).alias("window_start"),
                    F.timestamp_millis(F.col("ws") + F.lit(size_ms)).alias("window_end"), "ts_list"))


def tumbling_collect_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tick timestamps per key in two-second tumbling windows."""
    return distinct_times(load(spark, folder, "ticks"))


TUMBLING_COLLECT_SET_SQL = """
SELECT key, make_timestamp((ts_ms - ts_ms % 2000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 2000 + 2000) * 1000) AS window_end,
       list_sort(list_distinct(list(ts_ms))) AS ts_list
FROM ticks WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

# Ticks per key and two-second window when the whole table arrives at once.
LATE_ROW_WINDOW_COUNT_SQL = """
SELECT key, make_timestamp((ts_ms - ts_ms % 2000) * 1000) AS window_start, count(*) AS cnt
FROM ticks WHERE ts_ms IS NOT NULL GROUP BY ALL
"""
