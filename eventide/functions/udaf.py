"""User-defined mergeable aggregates: create, add, merge, result.

An aggregate is a small class with an accumulator schema and vectorised
methods over pandas frames keyed by the grouping columns:

* ``create()``: the accumulator of an empty group (one row, no keys);
* ``add(rows, keys)``: accumulators per key for a chunk of rows;
* ``merge(accs, keys)``: combine accumulator rows that share a key;
* ``result(accs, keys)``: output columns per key.

It runs the way Spark runs its own aggregates: each task folds its rows into
accumulators, these are shuffled and sorted by key, and each key is merged and
given out as it ends.  A hot key costs a few accumulators per task, never its
whole row set in one place, no task holds more than a bounded number of
accumulators, and Python is called per chunk of rows, not per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions.udf import ship_by_value
from eventide.operators.windows import pane_of

# Accumulators that a task holds at most before it merges them or gives them out.
MOST_HELD = 100_000


class MergeableAggregate:
    """Base class: set the schemas and override the four methods."""

    accumulator: StructType
    output: StructType

    def create(self) -> pd.DataFrame:
        raise NotImplementedError

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError


def _partials(df: DataFrame, keys: list[str], agg: MergeableAggregate) -> DataFrame:
    """Accumulators per key from each task's rows; a task gives out what it holds when that is too much."""
    columns = keys + agg.accumulator.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            if batch.empty:
                continue
            held.append(agg.add(batch, keys))
            size += len(held[-1])
            if size >= MOST_HELD:
                held = [agg.merge(pd.concat(held), keys)]
                size = len(held[0])
                if size >= MOST_HELD // 2:
                    yield held[0][columns]
                    held, size = [], 0
        if held:
            yield agg.merge(pd.concat(held), keys)[columns]

    return df.mapInPandas(run, StructType([df.schema[k] for k in keys] + list(agg.accumulator.fields)))


def _of_key(frame: pd.DataFrame, key: pd.Series) -> pd.Series:
    """Which rows have the key, a null being equal to a null."""
    same = pd.Series(True, frame.index)
    for name, value in key.items():
        same &= frame[name].isna() if pd.isna(value) else frame[name] == value
    return same


def _merged(partials: DataFrame, keys: list[str], agg: MergeableAggregate, always: bool = False) -> DataFrame:
    """The aggregate's output per key; with ``always`` a group without rows has one, too (for one group)."""
    columns = keys + agg.output.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Keys come in order, so that only the last one of a batch can go on in the next.
        held = agg.create().assign(**dict.fromkeys(keys, 0)) if always else None
        for batch in batches:
            if batch.empty:
                continue
            merged = agg.merge(batch if held is None else pd.concat([held, batch]), keys)
            last = _of_key(merged, batch[keys].iloc[-1])
            if not last.all():
                yield agg.result(merged[~last], keys)[columns]
            held = merged[last]
        if held is not None:
            yield agg.result(held, keys)[columns]

    dealt = partials.coalesce(1) if always else partials.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(run, StructType([partials.schema[k] for k in keys] + list(agg.output.fields)))


def aggregate_by(df: DataFrame, keys: Sequence[str], agg: MergeableAggregate) -> DataFrame:
    """``keys`` plus the aggregate's output columns, one row per key; without keys one row, even of no rows."""
    ship_by_value()
    if keys:
        return _merged(_partials(df, list(keys), agg), list(keys), agg)
    return _merged(_partials(df.withColumn("_all", F.lit(0)), ["_all"], agg), ["_all"], agg, always=True).drop("_all")


def aggregate_windows(df: DataFrame, keys: Sequence[str], t: str, size: int, slide: int,
                      agg: MergeableAggregate) -> DataFrame:
    """``keys``, ``window_end`` and the aggregate's output per hopping window of integer time ``t``.

    Rows are added once, into accumulators per key and pane (a ``slide``-long
    bucket), and only these are shuffled.  A key's panes then come in order and are
    copied into the ``size / slide`` windows that contain them; a window is given
    out as soon as no later pane can belong to it.
    """
    ship_by_value()
    keys = list(keys)
    paned = df.where(F.col(t).isNotNull()).withColumn("_pane", pane_of(F.col(t), slide))
    partials = _partials(paned, [*keys, "_pane"], agg)
    by, columns = [*keys, "window_end"], [*keys, "window_end", *agg.output.fieldNames()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            copies = [batch.drop(columns="_pane").assign(window_end=batch["_pane"] + end)
                      for end in range(slide, size + slide, slide)]
            merged = agg.merge(pd.concat(copies if held is None else [held, *copies]), by)
            last = batch.iloc[-1:]
            going_on = _of_key(merged, last[keys].iloc[0]) & (merged["window_end"] > last["_pane"].iloc[0])
            if not going_on.all():
                yield agg.result(merged[~going_on], by)[columns]
            held = merged[going_on]
        if held is not None and len(held):
            yield agg.result(held, by)[columns]

    fields = [partials.schema[k] for k in keys] + [StructField("window_end", LongType()), *agg.output.fields]
    return partials.repartition(*keys).sortWithinPartitions(*keys, "_pane").mapInPandas(run, StructType(fields))
