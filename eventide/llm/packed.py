"""Shuffle many small numeric records as packed arrays.

Rows of a few numbers cost Spark more in row headers than in content.  Tasks
therefore deal records into buckets by hash and send each bucket's records of a
batch as one row of packed columns; the receiving task joins a bucket's
arrays.  The number of buckets follows the data, so a bucket stays small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PACKED = "bucket int, n int, columns array<binary>"


def text_bytes(docs: DataFrame) -> int:
    """Total size of the texts in UTF-8."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(records: float, size: int) -> int:
    """Buckets of about ``size`` records each."""
    return max(1, math.ceil(records / size))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, by its high bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def pack(bucket: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket present, its records in their given order."""
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    columns = [c[order] for c in columns]
    packed = [[c[a:b].tobytes() for c in columns] for a, b in zip(first, ends)]
    return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(ends - first, pa.int32()),
                                       pa.array(packed, pa.list_(pa.binary()))], names=["bucket", "n", "columns"])


def unpack(columns: Sequence[Sequence[bytes]], types: Sequence) -> list[np.ndarray]:
    """Columns of several packed rows, joined."""
    return [np.frombuffer(b"".join(c), t) for c, t in zip(zip(*columns), types)] or [np.zeros(0, t) for t in types]


def by_bucket(packed: DataFrame, types: Sequence, work: Callable[[int, list[np.ndarray]], pa.RecordBatch],
              schema: StructType | str) -> DataFrame:
    """Apply ``work`` to each bucket's number and joined columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for bucket, columns in zip(batch["bucket"].to_pylist(), batch["columns"].to_pylist()):
                if bucket != current and held:
                    yield work(current, unpack(held, types))
                    held = []
                current = bucket
                held.append(columns)
        if held:
            yield work(current, unpack(held, types))

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)
