"""Score texts with word n-gram counts held in a log-frequency Bloom filter.

Counts are rounded down to powers of two.  An n-gram with level q is entered
q times, once for each level up to its own, and a query probes level after
level until one is missing.  The filter grows with the corpus and holds every
n-gram.  Every task gets a copy of a small one; a large one stays in shards of
bounded size, to which the texts' distinct n-grams are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from eventide.llm.arrow_text import BATCH_ROWS, WordFinder, Words, map_text, mix, non_space_bytes, slices
from eventide.llm.packed import PACKED, bucket_count, bucket_of, by_bucket, pack, text_bytes
from eventide.llm.samples import in_fold
from eventide.scratch import Scratch

END = np.uint64(0x5EED0E0D0E0D5EED)
BEGIN = np.uint64(0x5EEDBE61BE615EED)
# Words of training text whose counts make one bucket.
BUCKET = 1 << 19
# Largest filter that every task holds and size of a larger one's shards, in bits (64 and 8 MiB).
MOST_BITS = 1 << 29
SHARD_BITS = 1 << 26
# Most bits for each entry (the size is a power of two, so at least half of them), and probes of each.
BITS_PER_ENTRY = 14
PROBES = 2
# Words whose exact counts every task holds; the others' are joined.
COMMON_WORDS = 1 << 19
# Text scored at once.
SCORED_BYTES = 1 << 19
PSEUDO_COUNT = 0.1
# Weight of the word's own probability beside the counts of pairs.
BACKING = 2.0
MOST_LEVELS = 48


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with one end after each text, hash of each with the token before it, first tokens."""
    rows = len(words.first) - 1
    first = words.first + np.arange(rows + 1)
    token = np.full(first[-1], END)
    token[np.arange(len(words.hash)) + words.row] = words.hash
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = BEGIN
    return token, before, first


def pair_hash(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and their total counts."""
    codes, distinct = pd.factorize(hashes)
    return distinct, np.bincount(codes, counts, len(distinct)).astype(np.int64)


def count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Exact counts of words (``n`` = 1) and pairs (``n`` = 2): packed hashes and counts for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(non_space_bytes(), fold=True)
        for batch in batches:
            parts = [tokens(finder.find(raw, offsets)) for _, _, raw, offsets in slices(batch["text"])]
            if not parts:
                continue
            token = np.concatenate([p[0] for p in parts])
            pairs = pair_hash(np.concatenate([p[1] for p in parts]), token)
            for kind, hashes in enumerate((token, pairs)):
                distinct, counts = _counted(hashes)
                # Pairs need no more than a filter does: 32 bits beside the bucket's.
                low = distinct if kind == 0 else distinct.astype(np.uint32)
                yield pack(2 * bucket_of(distinct, buckets) + kind, [low, counts.astype(np.uint32)])

    def merge(bucket: int, columns: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = columns[0], columns[1].view(np.uint32)
        distinct, total = _counted(hashes.view(np.uint32 if bucket % 2 else np.uint64), counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket // 2], pa.int32()), pa.array([bucket % 2 + 1], pa.int32()),
             pa.array([distinct.tobytes()], pa.binary()), pa.array([total.tobytes()], pa.binary())],
            names=["bucket", "n", "hashes", "counts"])

    return by_bucket(docs.select("text").mapInArrow(run, PACKED), [np.uint8, np.uint8], merge,
                     "bucket int, n int, hashes binary, counts binary")


def _levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of one, 2 from two on, 3 from four on, and so forth."""
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def _histogram(counted: DataFrame) -> np.ndarray:
    """Distinct n-grams and total count of each level: rows for words and pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, packed in zip(batch["n"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(packed, np.int64)
                level = _levels(counts)
                sizes = np.bincount(level, minlength=MOST_LEVELS)
                totals = np.bincount(level, counts, MOST_LEVELS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(MOST_LEVELS, n, np.int32)), pa.array(np.arange(MOST_LEVELS)),
                                                  pa.array(sizes), pa.array(totals)], names=["n", "level", "size", "total"])

    out = np.zeros((3, MOST_LEVELS, 2), np.int64)
    rows = counted.select("n", "counts").mapInArrow(run, "n int, level long, size long, total long")
    for r in rows.groupBy("n", "level").sum("size", "total").collect():
        out[r.n, r.level] = r[2], r[3]
    return out


@dataclass
class CountFilter:
    """Levels of n-grams in one bit array, cut into parts; ``bits`` begins with part ``first``."""

    bits: np.ndarray
    parts: int
    part_bits: int
    first: int = 0

    @staticmethod
    def places(key: np.ndarray, level: np.ndarray | int, probe: int, part_bits: int) -> np.ndarray:
        """Bit inside the bucket's part for a key, level and probe."""
        salt = np.atleast_1d(np.asarray(level, np.uint64)) * np.uint64(0xD1342543DE82EF95)
        salt += np.uint64(probe * 0x632BE59BD9B4E019 % (1 << 64))
        return (mix(key + salt) & np.uint64(part_bits - 1)).astype(np.int64)

    @staticmethod
    def key(hashes: np.ndarray, n: int) -> np.ndarray:
        """What the filter knows of an n-gram: the low half of its hash, and its length."""
        return (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(n << 32)

    def levels(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """The highest level found on the way up, 0 if none is."""
        part = (bucket_of(hashes, self.parts).astype(np.int64) - self.first) * self.part_bits
        key = self.key(hashes, n)
        level = np.zeros(len(hashes), np.int64)
        alive = np.arange(len(hashes))
        while len(alive):
            for probe in range(PROBES):
                at = part[alive] + self.places(key[alive], level[alive] + 1, probe, self.part_bits)
                alive = alive[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            level[alive] += 1
            alive = alive[level[alive] < MOST_LEVELS]
        return level

    def counts(self, hashes: np.ndarray, n: int) -> np.ndarray:
        return estimates(self.levels(hashes, n))


def estimates(level: np.ndarray) -> np.ndarray:
    """The middle of each level's counts."""
    return np.where(level > 1, 1.5 * 2.0 ** (level - 1.0) - 0.5, level)


def part_size(histogram: np.ndarray, parts: int) -> int:
    """Bits of each part of a filter that holds all levels of all words and pairs."""
    entries = int((histogram[:, :, 0] * np.arange(MOST_LEVELS)).sum())
    return 1 << int(np.log2(max(64, entries * BITS_PER_ENTRY / parts)))


def filter_parts(counted: DataFrame, part_bits: int) -> DataFrame:
    """``part`` and ``bits`` of the filter, one part for each bucket of n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, n, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                low = np.frombuffer(hashes, np.uint64 if n == 1 else np.uint32).astype(np.uint64)
                level, key = _levels(np.frombuffer(counts, np.int64)), CountFilter.key(low, n)
                bits = np.zeros(part_bits, bool)
                for q in range(1, int(level.max(initial=0)) + 1):
                    for probe in range(PROBES):
                        bits[CountFilter.places(key[level >= q], q, probe, part_bits)] = True
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()),
                                                  pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
                                                 names=["part", "bits"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["bits"].to_pylist()):
                held[part] = held.get(part, np.uint8(0)) | np.frombuffer(packed, np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array([b.tobytes() for b in held.values()], pa.binary())],
                                         names=["part", "bits"])

    made = counted.select("bucket", "n", "hashes", "counts").mapInArrow(run, "part int, bits binary")
    return made.repartition("part").mapInArrow(unite, "part int, bits binary")


def whole_filter(made: DataFrame, parts: int, part_bits: int) -> CountFilter:
    """The parts in one filter."""
    bits = np.zeros((parts, part_bits // 8), np.uint8)
    for r in made.collect():
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return CountFilter(bits.ravel(), parts, part_bits)


def _log_chances(rough: np.ndarray, pairs: np.ndarray, start: float, codes: np.ndarray, first: np.ndarray, scale: float) -> np.ndarray:
    """Log probability of each text from counts: ``rough`` of distinct words, ``pairs`` of each token with the one before."""
    own = ((rough + PSEUDO_COUNT) / scale)[codes]
    # A text's first token follows the start mark, which is as frequent as the end.
    follows = np.concatenate([[0.0], rough[codes[:-1]]])
    follows[first[:-1]] = start
    pairs = np.minimum(pairs, np.minimum(follows, rough[codes]))
    return np.add.reduceat(np.log10((pairs + BACKING * own) / (np.maximum(follows, pairs) + BACKING)), first[:-1])


_SENT = "shard int, n int, place long, data array<binary>"


def _sent(shard: int, n: int, place: int, *data: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([n], pa.int32()), pa.array([place], pa.int64()),
         pa.array([[d.tobytes() for d in data]], pa.list_(pa.binary()))], names=["shard", "n", "place", "data"])


def sharded_scores(texts: DataFrame, made: DataFrame, parts: int, part_bits: int, scale: float, scratch: Scratch) -> DataFrame:
    """``_row`` and ``score`` of each text, under a filter that stays in shards.

    Texts are taken in groups.  A group sends its distinct n-grams to their
    shards in the order of their hashes, which is also that of the shards, so
    the levels that come back line up with them.
    """
    width = max(1, SHARD_BITS // part_bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(non_space_bytes(), fold=True)
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = batch["_row"].to_numpy()
            for begin, end, raw, offsets in slices(batch["text"]):
                token, before, first = tokens(finder.find(raw, offsets))
                codes = []
                for n, hashes in ((1, token), (2, pair_hash(before, token))):
                    distinct, code = np.unique(hashes, return_inverse=True)
                    codes.append(code.astype(np.int32))
                    shard = bucket_of(distinct, parts) // width
                    held, cut = np.unique(shard, return_index=True)
                    for s, a, b in zip(held.tolist(), cut, np.append(cut[1:], len(shard))):
                        yield _sent(s, n, group, distinct[a:b])
                    if n == 1:
                        stop = np.array([np.searchsorted(distinct, END)])
                yield _sent(-1, 0, group, rows[begin:end], first, *codes, stop)
                group += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = None, np.zeros((width, part_bits // 8), np.uint8)
        for batch in batches:
            for shard, n, place, data in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    current = shard
                    bits[:] = 0
                if n == 0:
                    bits[place - shard * width] = np.frombuffer(data[0], np.uint8)
                else:
                    part = CountFilter(bits.ravel(), parts, part_bits, shard * width)
                    yield _sent(shard, n, place, part.levels(np.frombuffer(data[0], np.uint64), n).astype(np.uint8))

    def chances(group: list[list[bytes]], levels: dict[int, list[bytes]]) -> pa.RecordBatch:
        rows, first, codes, pair_codes, stop = (np.frombuffer(d, t) for d, t in zip(
            group, (np.int64, np.int64, np.int32, np.int32, np.int64)))
        rough, pairs = (estimates(np.frombuffer(b"".join(levels[n]), np.uint8).astype(np.int64)) for n in (1, 2))
        score = _log_chances(rough, pairs[pair_codes], rough[stop[0]], codes, first, scale)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(score)], names=["_row", "score"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, levels = None, {1: [], 2: []}
        for batch in batches:
            for n, data in zip(batch["n"].to_pylist(), batch["data"].to_pylist()):
                if n == 0:
                    if group:
                        yield chances(group, levels)
                    group, levels = data, {1: [], 2: []}
                else:
                    levels[n].append(data[0])
        if group:
            yield chances(group, levels)

    asked = scratch.write(texts.select("_row", "text").mapInArrow(ask, _SENT))
    shards = made.select((F.col("part") / width).cast("int").alias("shard"), F.lit(0).alias("n"),
                         F.col("part").cast("long").alias("place"), F.array("bits").alias("data"))
    answered = (shards.union(asked.where("n > 0")).repartition("shard").sortWithinPartitions("shard", "n")
                .mapInArrow(answer, _SENT))
    return (asked.where("n = 0").union(answered).repartition("place").sortWithinPartitions("place", "n", "shard")
            .mapInArrow(gather, "_row long, score double"))


def _words(counted: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` of each training word, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, counts in zip(batch["hashes"].to_pylist(), batch["counts"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(hashes, np.int64)),
                                                  pa.array(np.frombuffer(counts, np.int64))], names=["word", "count"])

    return counted.where("n = 1").select("hashes", "counts").mapInArrow(run, "word long, count long")


_RARE = ArrayType(StructType([StructField("word", LongType()), StructField("times", IntegerType())]))


def score_texts(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text of ``docs`` with a model of the texts in ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    holds), ``train_tokens``, ``base_score`` (log10 probability under exact word
    counts) and ``score`` (under the filter's pair and word counts).  Null texts
    are empty.  Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    scratch = Scratch(spark, "language_model")
    buckets = bucket_count(text_bytes(training) / 6, BUCKET)
    counted = scratch.write(count_ngrams(training, buckets))
    histogram = _histogram(counted)
    total, distinct = int(histogram[1, :, 1].sum()), int(histogram[1, :, 0].sum())
    scale = total + PSEUDO_COUNT * (distinct + 1)
    part_bits = part_size(histogram, buckets)
    made = filter_parts(counted, part_bits)
    sharded = buckets * part_bits > MOST_BITS
    filter_ = None if sharded else whole_filter(made, buckets, part_bits)
    common_from = next(q for q in range(MOST_LEVELS + 1) if histogram[1, q:, 0].sum() <= COMMON_WORDS)
    words = _words(counted)
    is_common = F.col("count") >= F.lit(2 ** (common_from - 1) if common_from else 0).cast("long")
    common = words.where(is_common).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast((filter_, common["word"].to_numpy().copy(), common["count"].to_numpy().copy()))

    def make():
        finder = WordFinder(non_space_bytes(), fold=True)
        counts, names, exact = shared.value
        log = lambda c: np.log10((c + PSEUDO_COUNT) / scale)

        def work(texts: pa.Array) -> list[pa.Array]:
            out = [[] for _ in range(5)]
            for _, _, raw, offsets in slices(texts, SCORED_BYTES):
                token, before, first = tokens(finder.find(raw, offsets))
                rows = len(first) - 1
                codes, unique = pd.factorize(token)
                at = np.minimum(np.searchsorted(names, unique.view(np.int64)), max(0, len(names) - 1))
                known = names[at] == unique.view(np.int64) if len(names) else np.zeros(len(unique), bool)
                base = np.where(known, log(exact[at]) if len(names) else 0.0, 0.0)[codes]
                model = np.zeros(rows) if counts is None else _log_chances(
                    counts.counts(unique, 1), counts.counts(pair_hash(before, token), 2), counts.counts(np.array([END]), 1)[0],
                    codes, first, scale)
                row = np.repeat(np.arange(rows), np.diff(first))
                rare = np.flatnonzero(~known[codes])
                place, times = np.unique(np.stack([row[rare], codes[rare]]), axis=1, return_counts=True) if len(rare) else (
                    np.zeros((2, 0), int), np.zeros(0, int))
                items = pa.StructArray.from_arrays([pa.array(unique.view(np.int64)[place[1]]), pa.array(times.astype(np.int32))],
                                                   names=["word", "times"])
                ends = np.searchsorted(place[0], np.arange(rows + 1)).astype(np.int32)
                for column, values in zip(out, (
                        np.diff(first), np.add.reduceat(known[codes].astype(np.int64), first[:-1]),
                        np.add.reduceat(base, first[:-1]), model)):
                    column.append(pa.array(values))
                out[4].append(pa.ListArray.from_arrays(pa.array(ends), items))
            return [pa.concat_arrays(c) if c else pa.array([], t) for c, t in zip(out, (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int32())]))))]
        return work

    fields = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()),
              StructField("score", DoubleType()), StructField("_rare", _RARE)]
    held = dict.fromkeys((*keep, "text")) if sharded else keep
    scored = scratch.write(map_text(docs, make, fields, tuple(held)).withColumn("_row", F.monotonically_increasing_id()))
    rest = (scored.select("_row", F.explode("_rare").alias("r")).select("_row", "r.*")
            .join(words.where(~is_common), "word", "left").groupBy("_row")
            .agg(F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("_known"),
                 F.sum(F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + F.lit(PSEUDO_COUNT)) / F.lit(scale))).alias("_base")))
    keep = [k for k in keep if k not in {f.name for f in fields}]
    if sharded:
        scored = scored.drop("score").join(sharded_scores(scored, made, buckets, part_bits, scale, scratch), "_row")
    return (scored.join(rest, "_row", "left")
            .select(*keep, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` under a model of those outside one fold in ten."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = in_fold("doc_id", 10, 0)
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
