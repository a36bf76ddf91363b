"""User functions over a whole window: key, bounds and the window's rows.

``apply_per_window`` assigns rows to windows with Spark expressions and
hands each (key, window) group to a pandas function, as a window process
function receives its complete row list.  The rows come as an iterator of
frames, so a window of any size passes through one task piece by piece; a
mergeable aggregate (``eventide.functions.udaf``) also spreads a window over
tasks when only a summary is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, Iterator, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.udf import ship_by_value
from eventide.operators.windows import pane_of

WindowFunction = Callable[[tuple, int, int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def apply_per_window(df: DataFrame, keys: Sequence[str], t: str, size: int, slide: int | None,
                     fn: WindowFunction, schema: StructType) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and non-empty window.

    ``t`` is an integer time column; windows are ``[start, start + size)``
    with starts every ``slide`` (default ``size``, tumbling).  ``rows`` is an
    iterator of pandas frames; ``fn`` yields frames with ``schema``'s columns.
    """
    ship_by_value()
    keys = list(keys)
    slide = slide or size
    starts = F.sequence(pane_of(F.col(t), slide) - F.lit(size - slide), pane_of(F.col(t), slide),
                        F.lit(slide))
    windowed = df.where(F.col(t).isNotNull()).withColumn("_ws", F.explode(starts))

    def run(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = int(key[-1])
        yield from fn(tuple(key[:-1]), start, start + size, (b.drop(columns=["_ws"]) for b in batches))

    return windowed.groupBy(*keys, "_ws").applyInPandas(run, schema)

