"""Text columns as flat arrays: map a text column in Arrow batches, find words, hash them.

Words are found on UTF-8 bytes: all ASCII bytes are classified by a table,
and every byte of a non-ASCII character belongs to a word.  Hashes of words and
of word sequences come from prefix sums, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Rows per Arrow batch: Spark counts rows, not bytes, and a text may be long.
BATCH_ROWS = 2000
SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def map_text(df: DataFrame, make: Callable[[], Callable[..., Sequence[pa.Array]]],
             fields: Sequence[StructField], keep: Sequence[str], given: Sequence[Column] = ()) -> DataFrame:
    """Columns ``keep`` of ``df`` plus ``fields`` computed from its column ``text``.

    ``make`` runs once per task and returns a function from a batch's texts (and
    the values of ``given``) to one array per field.  A kept column with a
    field's name is replaced.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    new = [f.name for f in fields]
    keep = [k for k in keep if k not in new]
    source = df.select(*[F.col(f"`{k}`") for k in keep], F.col("text").alias("_text"),
                       *[c.alias(f"_given{i}") for i, c in enumerate(given)])
    schema = StructType([df.schema[k] for k in keep] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            made = work(*batch.columns[len(keep):])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=keep + new)

    return source.mapInArrow(run, schema)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, end row, bytes, row offsets in them.

    A null is an empty text.  A longer text is a run of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Words of several texts in order: row, byte range and hash of each; ``first[i]`` is row i's first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


class WordFinder:
    """Finds and hashes the words of texts; make one per task.

    ``word_bytes`` says which of the 256 byte values belong to words.  With
    ``fold``, A-Z hash like a-z.
    """

    def __init__(self, word_bytes: np.ndarray, fold: bool):
        self.word_bytes = word_bytes
        values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold:
            values[65:91] = values[97:123]
        self.values = values
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up), 1 << 16)
            self.up = np.full(n, _BASE)
            self.down = np.full(n, _INVERSE)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Weighted prefix sums, from which ``between`` takes hashes."""
        self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the summed values between each start and end."""
        return mix((sums[end] - sums[start]) * self.down[start])

    def ranges(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values between each start and end."""
        return self.between(self.sums(values), start, end)

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts whose bytes are ``raw`` and which begin at ``offsets``."""
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = self.word_bytes[raw]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(raw))]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        first = np.searchsorted(start, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        return Words(row, start, end, self.ranges(self.values[raw], start, end), first)

    def sequences(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash of each run of ``n`` consecutive values (ignoring row borders)."""
        if len(hashes) < n:
            return np.zeros(0, np.uint64)
        start = np.arange(len(hashes) - n + 1)
        return self.ranges(hashes, start, start + n)


def non_space_bytes() -> np.ndarray:
    """Words are runs of anything but the space and the characters 9 to 13."""
    table = np.ones(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = False
    return table


def alphanumeric_bytes() -> np.ndarray:
    """Words are runs of ASCII letters, digits and all non-ASCII characters."""
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table
