"""Text lines to tokens, word counts and line filters."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

SPACE = " "
# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
RUNNING_BLOCK_LINES = 1 << 16


def tokens(line: Column, separator: str = SPACE, keep_empty: bool = False) -> Column:
    """Array of tokens: ``line`` split at every single ``separator`` (a regex).

    Empty tokens are dropped unless ``keep_empty``, which keeps leading and
    inner empty tokens but, like the JVM's ``String.split``, not trailing ones.
    """
    if keep_empty:
        trimmed = F.regexp_replace(line, f"(?:{separator})+$", "")
        return F.split(trimmed, separator, -1)
    return F.filter(F.split(line, separator, -1), lambda x: x != "")


def tokenize(lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
             separator: str = SPACE, keep_empty: bool = False,
             token_col: str = "token") -> DataFrame:
    """line_id, pos (1-based among kept tokens), token; null lines give no rows."""
    return (lines.where(F.col(line_col).isNotNull())
            .select(id_col, F.posexplode(tokens(F.col(line_col), separator, keep_empty))
                    .alias("pos", token_col))
            .select(id_col, (F.col("pos") + 1).alias("pos"), token_col))


def word_count(lines: DataFrame, line_col: str = "line", separator: str = SPACE,
               keep_empty: bool = False) -> DataFrame:
    """word, cnt over all lines; partial aggregation before the shuffle."""
    words = (lines.where(F.col(line_col).isNotNull())
             .select(F.explode(tokens(F.col(line_col), separator, keep_empty)).alias("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
                       separator: str = WHITESPACE,
                       block_lines: int = RUNNING_BLOCK_LINES) -> DataFrame:
    """line_id, pos, word, total: each word's count so far, in (line_id, pos) order.

    A blocked prefix sum, so a very common word never lands in one task:
    occurrences are counted per (word, block of line ids), those counts are
    summed over earlier blocks per word, and the within-block running count
    is added, partitioned by (word, block).
    """
    toks = tokenize(lines, id_col, line_col, separator, token_col="word").withColumn(
        "blk", F.floor(F.col(id_col) / F.lit(block_lines)))
    per_block = toks.groupBy("word", "blk").agg(F.count(F.lit(1)).alias("n"))
    wb = (Window.partitionBy("word").orderBy("blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select("word", "blk", F.coalesce(F.sum("n").over(wb), F.lit(0)).alias("base"))
    w = (Window.partitionBy("word", "blk").orderBy(id_col, "pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (toks.join(offsets, ["word", "blk"])
            .select(id_col, "pos", "word", (F.col("base") + F.count(F.lit(1)).over(w)).alias("total")))


def filter_contains(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Lines containing ``needle``, case-sensitive; null lines never match."""
    return lines.where(F.col(line_col).contains(needle))


def filter_by(lines: DataFrame, predicate: Callable[[str], bool] | Column, line_col: str = "line") -> DataFrame:
    """Lines for which a user predicate holds; null lines are never passed to it.

    ``predicate`` is a Python function from text to bool, run as an Arrow-batched
    pandas UDF, or a finished condition on columns, which stays inside the JVM.
    A predicate returning null keeps nothing.
    """
    present = lines.where(F.col(line_col).isNotNull())
    cond = predicate if isinstance(predicate, Column) else _python_predicate(predicate)(F.col(line_col))
    return present.where(F.coalesce(cond, F.lit(False)))


def _python_predicate(fn: Callable[[str], bool]):
    from eventide.functions.udf import ship_by_value

    ship_by_value()

    @F.pandas_udf(BooleanType())
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: None if s is None else fn(s)).astype("boolean")
    return run
