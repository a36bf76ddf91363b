"""Find benchmark passages in training documents by winnowed word k-grams.

Of each window of ``WINDOW - K + 1`` consecutive k-gram hashes the smallest is
kept.  Equal runs of ``WINDOW`` words keep the same hash on both sides, so a join
of the kept hashes misses no shared run; the words around each meeting then
show which whole windows agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventide.llm.arrow_text import WordFinder, Words, alphanumeric_bytes, map_text, mix, slices
from eventide.scratch import Scratch

WINDOW = 10
K = 5
# Words before a k-gram that a window holding it can reach, and words compared from there.
BEFORE = WINDOW - K
CONTEXT = WINDOW + BEFORE
# Documents first test their hashes against a bitmap of this many slots (1 MiB),
# whatever the benchmark's size; a full bitmap only lets more rows into the join.
SLOTS = 1 << 23

_PRINT = StructType([StructField("h", LongType()), StructField("at", IntegerType()),
                     StructField("size", IntegerType()), StructField("words", ArrayType(LongType()))])
_FIELDS = [StructField("n_words", LongType()), StructField("prints", ArrayType(_PRINT))]


def _of_length(hashes: np.ndarray, size: int) -> np.ndarray:
    """Keep k-grams of windows of different sizes apart."""
    return mix(hashes ^ np.uint64(size))


def winnow(finder: WordFinder, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Kept k-grams of rows of at least ``WINDOW`` words: first word and hash."""
    grams = finder.sequences(words.hash, K)
    span = WINDOW - K + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(1) + np.arange(len(grams) - span + 1)
    least = least[words.row[:len(least)] == words.row[WINDOW - 1:]]
    kept = least[np.diff(least, prepend=-1) != 0]
    return kept, _of_length(grams[kept], WINDOW)


def _around(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the ``CONTEXT`` words around k-grams; 0 outside the row."""
    index = at[:, None] + np.arange(-BEFORE, WINDOW)
    inside = (index >= words.first[words.row[at]][:, None]) & (index < words.first[words.row[at] + 1][:, None])
    return np.where(inside, words.hash[np.clip(index, 0, len(words.hash) - 1)], np.uint64(0))


def _prints(words: Words, at: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, rows: int) -> pa.Array:
    """One list of fingerprints for each row; ``at`` ascends."""
    flat = pa.array(_around(words, at).view(np.int64).ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * CONTEXT), flat)
    items = pa.StructArray.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array((at - words.first[words.row[at]]).astype(np.int32)),
         pa.array(sizes.astype(np.int32)), lists], fields=pa.schema(
            [("h", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("words", pa.list_(pa.int64()))]))
    ends = np.searchsorted(words.row[at], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), items)


def item_fingerprints(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``h``, ``size`` and ``item_words`` of each fingerprint of the items.

    An item of fewer than ``WINDOW`` words is one window: all its words make its
    only fingerprint.  Items without words have none.
    """
    def make():
        finder = WordFinder(alphanumeric_bytes(), fold=True)

        def work(texts: pa.Array) -> list[pa.Array]:
            counts, prints = [], []
            for first, end, raw, offsets in slices(texts):
                words = finder.find(raw, offsets)
                at, hashes = winnow(finder, words)
                sizes = np.full(len(at), WINDOW)
                count = np.diff(words.first)
                for n in range(1, WINDOW):
                    whole = words.first[:-1][count == n]
                    at = np.concatenate([at, whole])
                    hashes = np.concatenate([hashes, _of_length(finder.sequences(words.hash, n)[whole], n)])
                    sizes = np.concatenate([sizes, np.full(len(whole), n)])
                order = np.argsort(at, kind="stable")
                counts.append(pa.array(count))
                prints.append(_prints(words, at[order], hashes[order], sizes[order], end - first))
            return [pa.concat_arrays(counts), pa.concat_arrays(prints)] if counts else [
                pa.array([], pa.int64()), pa.array([], _arrow_prints())]
        return work

    return (map_text(benchmark, make, _FIELDS, ["item_id"]).select("item_id", F.explode("prints").alias("p"))
            .select("item_id", "p.h", "p.size", F.col("p.words").alias("item_words")).distinct())


def _arrow_prints() -> pa.DataType:
    return pa.list_(pa.struct([("h", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                               ("words", pa.list_(pa.int64()))]))


def _slot_bitmap(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bitmap of the fingerprints' slots, and the sizes of the short items."""
    slot = F.pmod("h", F.lit(SLOTS))
    rows = (items.groupBy(F.expr(f"pmod(h, {SLOTS}) div 32768").alias("block"))
            .agg(F.bitmap_construct_agg(slot % 32768).alias("bits"),
                 F.collect_set("size").alias("sizes")).collect())
    bits = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for r in rows:
        bits[r.block] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel(), sorted({s for r in rows for s in r.sizes if s < WINDOW})


def document_fingerprints(docs: DataFrame, bitmap: np.ndarray, short: list[int], keep: str = "doc_id") -> DataFrame:
    """Column ``keep``, ``n_words`` and those fingerprints that may also be an item's."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def make():
        finder = WordFinder(alphanumeric_bytes(), fold=True)
        bits = shared.value

        def likely(hashes: np.ndarray) -> np.ndarray:
            slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
            return np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)

        def work(texts: pa.Array) -> list[pa.Array]:
            counts, prints = [pa.array([], pa.int64())], [pa.array([], _arrow_prints())]
            for first, end, raw, offsets in slices(texts):
                words = finder.find(raw, offsets)
                at, hashes = winnow(finder, words)
                found = likely(hashes)
                parts = [(at[found], hashes[found], WINDOW)]
                for n in short:
                    hashes = _of_length(finder.sequences(words.hash, n), n)
                    found = likely(hashes)
                    found = found[words.row[found] == words.row[found + n - 1]]
                    parts.append((found, hashes[found], n))
                at = np.concatenate([p[0] for p in parts])
                order = np.argsort(at, kind="stable")
                counts.append(pa.array(np.diff(words.first)))
                prints.append(_prints(words, at[order], np.concatenate([p[1] for p in parts])[order],
                                      np.concatenate([np.full(len(p[0]), p[2]) for p in parts])[order], end - first))
            return [pa.concat_arrays(counts), pa.concat_arrays(prints)]
        return work

    return map_text(docs, make, _FIELDS, [keep])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges of documents covered by windows that agree around a shared fingerprint."""
    for batch in batches:
        n = batch.num_rows
        mine, theirs = (c.flatten().to_numpy().reshape(n, CONTEXT) for c in (batch["words"], batch["item_words"]))
        same = (mine == theirs) & (theirs != 0)
        size, at = batch["size"].to_numpy(), batch["at"].to_numpy()
        run = np.lib.stride_tricks.sliding_window_view(same, WINDOW, axis=1).all(2) & (size == WINDOW)[:, None]
        begin = np.where(run.any(1), run.argmax(1), 0)
        end = np.where(run.any(1), BEFORE - run[:, ::-1].argmax(1) + WINDOW, 0)
        for k in range(1, WINDOW):
            whole = (size == k) & same[:, BEFORE:BEFORE + k].all(1)
            begin, end = np.where(whole, BEFORE, begin), np.where(whole, BEFORE + k, end)
        hit = np.flatnonzero(end)
        start = pa.array((at + begin - BEFORE)[hit].astype(np.int32))
        stop = pa.array((at + end - BEFORE)[hit].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch["row"].take(hit), batch["item_id"].take(hit), start, stop], names=["row", "item_id", "start", "end"])


def contamination(docs: DataFrame, benchmark: DataFrame, keep: str = "doc_id") -> DataFrame:
    """For every document, how many of its words lie in benchmark windows, and of which items.

    Columns ``keep``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as
    sorted strings) and ``contaminated``.  Words are letters and digits, A-Z
    folded.  Null texts have no words.  Rows are told apart by position, so
    repeated and null doc_ids keep their own results; items without an id are
    not searched for.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    items = scratch.write(item_fingerprints(benchmark.where("item_id IS NOT NULL")))
    bitmap, short = _slot_bitmap(items)
    scanned = scratch.write(document_fingerprints(docs, bitmap, short, keep)
                            .withColumn("row", F.monotonically_increasing_id()))
    meetings = (scanned.select("row", F.explode("prints").alias("p")).select("row", "p.*")
                .join(items, ["h", "size"]).select("row", "item_id", "at", "size", "words", "item_words"))
    schema = StructType([StructField("row", LongType()), items.schema["item_id"],
                         StructField("start", IntegerType()), StructField("end", IntegerType())])
    hits = meetings.mapInArrow(_extend, schema)
    covered = F.expr("""aggregate(array_sort(collect_set(struct(start, end))), struct(0 AS upto, 0L AS n),
        (s, x) -> struct(greatest(s.upto, x.end) AS upto,
                         s.n + greatest(0, x.end - greatest(s.upto, x.start)) AS n), s -> s.n)""")
    found = hits.groupBy("row").agg(covered.alias("n_hit"),
                                    F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (scanned.select("row", keep, "n_words").join(found, "row", "left")
            .select(keep, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of each of the ``documents``, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Filter stage: documents without any benchmark window stay, whatever their doc_id."""
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    return contamination(whole, benchmark, "whole").where("NOT contaminated").select("whole.*")
