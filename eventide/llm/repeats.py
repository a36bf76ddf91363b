"""Remove passages that repeat earlier text, found by recompression.

Word sequences shrink in rounds: runs of one word get a name, then pairs whose
left part is in one half of the names and whose right part is in the other.
Names are hashes of what they stand for, so all tasks give equal passages the
same names, but for a few at the edges.  Each window of words is represented
by a stretch of names that depends on nothing outside the window.  Stretches
that occur once rule their windows out; the others' windows are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.llm.arrow_text import BATCH_ROWS, WordFinder, mix, non_space_bytes, slices
from eventide.llm.packed import PACKED, bucket_count, bucket_of, by_bucket, pack, text_bytes
from eventide.scratch import Scratch

WINDOW = 20
PAIR_ROUNDS = 2
# Records of one bucket, which one task holds at a time.
BUCKET = 1 << 20
RANGES = "doc_id long, first array<int>, size array<int>"


class Names:
    """Names of stretches of words; ``low`` and ``high`` bound the words that a name depends on."""

    def __init__(self, name: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.name, self.row, self.low, self.high = name, row, low, high

    def _with_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Dependence of each name on the names beside it; beyond a text's ends lies unknown text."""
        same = self.row[1:] == self.row[:-1]
        before = np.concatenate([[-1], np.where(same, self.low[:-1], -1)])
        after = np.concatenate([np.where(same, self.high[1:], 1 << 40), [1 << 40]])
        return before, after

    def name_runs(self) -> Names:
        """One name for each longest run of equal names."""
        before, after = self._with_neighbours()
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.row[1:] != self.row[:-1])
        start = np.flatnonzero(new)
        length = np.diff(start, append=len(new))
        return Names(np.where(length > 1, mix(self.name[start] + length.astype(np.uint64)), self.name[start]),
                     self.row[start], before[start], after[start + length - 1])

    def name_pairs(self, number: int) -> Names:
        """One name for each pair whose parts lie in the left and in the right half of the names."""
        left = mix(self.name ^ np.uint64(0xA5A5 + number)) & np.uint64(1) == 0
        before, after = self._with_neighbours()
        low, high = np.where(left, self.low, np.minimum(before, self.low)), np.where(left, np.maximum(after, self.high), self.high)
        joins = left[:-1] & ~left[1:] & (self.row[1:] == self.row[:-1])
        first = np.flatnonzero(joins)
        name = self.name.copy()
        name[first] = mix(self.name[first] * np.uint64(0x9E3779B97F4A7C15) + self.name[first + 1])
        low[first], high[first] = self.low[first], self.high[first + 1]
        keep = np.ones(len(name), bool)
        keep[first + 1] = False
        return Names(name[keep], self.row[keep], low[keep], high[keep])


def representatives(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each window of ``WINDOW`` words (by its first word) the hash that represents it.

    Among two neighbouring top names the window holds in full, with all that
    they depend on, the smallest hash counts; if there are none, the smallest
    of its pairs of words.  Both depend on the window's words alone.
    """
    count = len(words)
    if count < WINDOW:
        return np.zeros(0, np.uint64)
    place = np.arange(len(words))
    plain = Names(words, row, place, place + 1)
    top = plain.name_runs()
    for i in range(PAIR_ROUNDS):
        top = top.name_pairs(i)
    best = np.full(count, np.iinfo(np.uint64).max)
    for names in (top, plain):
        pairs = mix(names.name[:-1] * np.uint64(0xD6E8FEB86659FD93) + names.name[1:])
        low, high = np.minimum(names.low[:-1], names.low[1:]), np.maximum(names.high[:-1], names.high[1:])
        fits = (names.row[:-1] == names.row[1:]) & (high - low <= WINDOW) & (low >= 0)
        missing = best == np.iinfo(np.uint64).max
        if names is plain:
            fits &= np.convolve(missing, np.ones(WINDOW))[:len(fits)] > 0
        pairs, low, high = pairs[fits], low[fits], high[fits]
        for back in range(WINDOW - 1):
            start = low - back
            inside = (start >= 0) & (high <= start + WINDOW)
            pairs, low, high = pairs[inside], low[inside], high[inside]
            start = start[inside]
            if names is plain:
                open_ = missing[start]
                best[start[open_]] = np.minimum(best[start[open_]], pairs[open_])
            else:
                best[start] = np.minimum(best[start], pairs)
    return best[:max(0, count - WINDOW + 1)]


def _stretches(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows with one representative: its hash, first window, number, and whether one repeats inside."""
    best = representatives(words, row)
    whole = row[:len(best)] == row[WINDOW - 1:]
    new = np.ones(len(best), bool)
    new[1:] = (best[1:] != best[:-1]) | (row[1:len(best)] != row[:len(best) - 1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new & whole)
    size = np.diff(np.append(np.flatnonzero(new), len(best)))[whole[new]]
    # In periodic text one representative serves windows that equal each other.  Windows that do not
    # overlap share one only if it occurs in both, so long stretches are always compared whole.
    periodic = np.zeros(len(words), bool)
    for p in range(1, WINDOW):
        periodic[p:] |= words[p:] == words[:-p]
    sums = np.concatenate([[0], np.cumsum(periodic)])
    full = np.concatenate([[0], np.cumsum(sums[WINDOW:] - sums[:-WINDOW] == WINDOW)])
    known = size > WINDOW
    within = np.flatnonzero(~known & (full[start + size] > full[start]))
    for i in within:
        part = words[start[i]:start[i] + size[i] + WINDOW - 1]
        windows = np.lib.stride_tricks.sliding_window_view(part, WINDOW)
        known[i] = len(np.unique(windows, axis=0)) < len(windows)
    return best[start], start, size, known


def _ranges(_: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each document of a bucket with its ranges of windows."""
    doc, first, size = columns
    order = np.lexsort((first, doc))
    doc, first, size = doc[order], first[order], size[order]
    held, cut = np.unique(doc, return_index=True)
    ends = pa.array(np.append(cut, len(doc)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(held), *(pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (first, size))],
        names=["doc_id", "first", "size"])


def _by_document(packed: DataFrame, types: list, meet, buckets: int) -> DataFrame:
    """Ranges of windows that ``meet`` finds in buckets of equal passages, one row for each document."""
    def found(bucket: int, columns: list[np.ndarray]) -> pa.RecordBatch:
        doc, first, size = meet(*columns)
        return pack(bucket_of(mix(doc.view(np.uint64)), buckets), [doc, first.astype(np.int32), size.astype(np.int32)])

    return by_bucket(by_bucket(packed, types, found, PACKED), [np.int64, np.int32, np.int32], _ranges, RANGES)


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash (stable), and which places of it continue a group."""
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = hashes[order[1:]] == hashes[order[:-1]]
    return order, same


def shared_stretches(docs: DataFrame, buckets: int) -> DataFrame:
    """Ranges of windows whose representative occurs more than once in all ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(non_space_bytes(), fold=False)
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for begin, _, raw, offsets in slices(batch["text"]):
                words = finder.find(raw, offsets)
                name, start, size, known = _stretches(words.hash, words.row)
                row = words.row[start]
                parts.append((name, ids[begin + row], (start - words.first[row]).astype(np.int32),
                              size.astype(np.int32), known))
            name, doc, first, size, known = (np.concatenate(c) for c in zip(*parts))
            # Of stretches that share a name here, one stands for all elsewhere; none needs to be asked again.
            order, same = _repeated(name)
            known[order] |= same | np.append(same[1:], False)
            asked = np.ones(len(name), bool)
            asked[order] = ~same
            bucket = bucket_of(name, buckets)
            bucket[~asked] = mix(doc[~asked].view(np.uint64)) % np.uint64(buckets)
            yield pack(bucket, [np.where(asked, name, 0).astype(np.uint64), doc, first, size, known])

    def meet(name, doc, first, size, known) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, same = _repeated(name)
        shared = known.copy()
        shared[order] |= same | np.append(same[1:], False)
        return doc[shared], first[shared], size[shared]

    return _by_document(docs.mapInArrow(run, PACKED), [np.uint64, np.int64, np.int32, np.int32, bool], meet, buckets)


def later_windows(candidates: DataFrame, buckets: int) -> DataFrame:
    """Ranges of windows whose words also start earlier, of the windows in ``candidates``' ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(non_space_bytes(), fold=False)
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            firsts, sizes = batch["first"], batch["size"]
            for begin, end, raw, offsets in slices(batch["text"]):
                words = finder.find(raw, offsets)
                windows = finder.sequences(words.hash, WINDOW)
                first, size = (c.slice(begin, end - begin) for c in (firsts, sizes))
                row = np.repeat(np.arange(end - begin), first.value_lengths().to_numpy())
                first, size = first.flatten().to_numpy(), size.flatten().to_numpy()
                row = np.repeat(row, size)
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                parts.append((windows[words.first[row] + at], ids[begin + row], at.astype(np.int32)))
            name, doc, at = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((at, doc))
            name, doc, at = name[order], doc[order], at[order]
            order, same = _repeated(name)
            later = np.zeros(len(name), bool)
            later[order] = same
            bucket = bucket_of(name, buckets)
            bucket[later] = mix(doc[later].view(np.uint64)) % np.uint64(buckets)
            yield pack(bucket, [np.where(later, 0, name).astype(np.uint64), doc, at, later])

    def meet(name, doc, at, later) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((at, doc, name))
        repeat = np.zeros(len(name), bool)
        repeat[order[1:]] = name[order[1:]] == name[order[:-1]]
        doc, at = doc[repeat | later], at[repeat | later]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        new = np.ones(len(at), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
        start = np.flatnonzero(new)
        return doc[start], at[start], np.diff(start, append=len(at))

    return _by_document(candidates.mapInArrow(run, PACKED), [np.uint64, np.int64, np.int32, bool], meet, buckets)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that their ranges of windows cover; untouched texts stay as words, too."""
    for batch in batches:
        rows = []
        for text, first, size in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["first"].to_pylist(),
                                     batch["size"].to_pylist()):
            words = (text or b"").split()
            kept = words
            if first:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, np.array(first), 1)
                np.add.at(edges, np.array(first) + np.array(size) + WINDOW - 1, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every document, joined by one space.

    A word goes if a window of ``WINDOW`` words around it also starts earlier:
    in a document with a smaller doc_id, or before it in the same one.  Null
    texts have no words.  A row without a doc_id is kept whole and counts for no
    other; rows that share a doc_id must be copies, and count once.  Window
    equality is that of 64-bit hashes of their words.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id IS NOT NULL")
    buckets = bucket_count(text_bytes(docs) / 16, BUCKET)
    shared = scratch.write(shared_stretches(named, buckets))
    later = scratch.write(later_windows(named.join(shared, "doc_id"), buckets))
    schema = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])
    return docs.join(later, "doc_id", "left").mapInArrow(_cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Removal of repeated passages from the ``documents``, with a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
