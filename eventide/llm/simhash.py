"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit for each of 64 positions, set where over half of a
text's shingle hashes have it.  Fingerprints are cut into blocks; two that
differ in at most ``max_bits`` bits agree on all blocks but that many, so a join
on every choice of agreeing blocks finds all close pairs, and the Hamming
distance then verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from eventide.llm.arrow_text import map_text
from eventide.operators.components import components
from eventide.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 3
# Blocks on which a close pair must agree: three of about eleven bits each
# keep chance meetings rare up to billions of fingerprints.
AGREEING = 3
# Fingerprints of one bucket that are compared in one task; larger buckets are dealt out in tiles.
TILE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and each text's 64-bit ``fingerprint``; null texts and texts without words get zero."""
    def make():
        def work(texts: pa.Array) -> list[pa.Array]:
            values = [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
            return [pa.array(np.array(values, np.uint64).view(np.int64))]
        return work

    return map_text(docs, make, [StructField("fingerprint", LongType())], keep)


def _masks(max_bits: int) -> list[int]:
    """For each choice of agreeing blocks, the bits they cover."""
    edges = np.linspace(0, 64, max_bits + AGREEING + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, AGREEING)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` do.

    Grows each connected set from a seed: what is reached leaves the rest, so
    a dense set takes about one comparison for each member.
    """
    found = []
    rest, names = prints, ids
    while len(rest):
        front, who = rest[:1], names[:1]
        rest, names = rest[1:], names[1:]
        while len(front) and len(rest):
            owner = np.full(len(rest), -1)
            for i in range(0, len(front), 64):
                near = np.bitwise_count(front[i:i + 64, None] ^ rest[None]) <= max_bits
                owner = np.where((owner < 0) & near.any(0), near.argmax(0) + i, owner)
            hit = owner >= 0
            if hit.any():
                found.append((who[owner[hit]], names[hit]))
            front, who, rest, names = rest[hit], names[hit], rest[~hit], names[~hit]
    return found


_FOUND = "a long, b long, choice int, key long, part int"


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int, tile: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a sorted stream (choice, key, part, fingerprint, doc_id).

    Members of a bucket above ``tile`` come out unlinked with the number of
    their part, for the caller to deal out.  No part has more than ``tile``.
    """
    kept: list[np.ndarray] = []
    part, open_bucket = 0, None

    def out(a, b, bucket=None, number=0):
        n = len(a)
        choice, key = bucket if bucket else (-1, 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(np.full(n, choice, np.int32)),
             pa.array(np.full(n, key, np.int64)), pa.array(np.full(n, number, np.int32))],
            names=["a", "b", "choice", "key", "part"])

    def close(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        new = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1
        edges = np.concatenate([[0], new, [len(rows)]])
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        prints = rows[:, 3].view(np.uint64)
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        links = [(rows[near, 4], rows[near + 1, 4])]
        for i in np.flatnonzero(sizes > 2):
            links += close_links(prints[edges[i]:edges[i + 1]].copy(), rows[edges[i]:edges[i + 1], 4], max_bits)
        yield out(np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links]))

    for batch in batches:
        rows = np.stack([c.cast(pa.int64()).to_numpy(zero_copy_only=False) for c in batch.columns], 1)
        if not len(rows):
            continue
        kept.append(rows)
        if (rows[-1, :3] == kept[0][0, :3]).all() and sum(map(len, kept)) < tile:
            continue
        rows = np.concatenate(kept)
        if open_bucket:
            mine = int((rows[:, :3] == np.array(open_bucket)).all(1).sum())
            if mine < len(rows):
                for i in range(0, mine, tile):
                    end = min(i + tile, mine)
                    yield out(rows[i:end, 3], rows[i:end, 4], open_bucket[:2], part)
                    part += 1
                rows, open_bucket, part = rows[mine:], None, 0
        last = tuple(rows[-1, :3].tolist())
        cut = int(np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(1)).max(initial=-1)) + 1
        yield from close(rows[:cut])
        rows = rows[cut:]
        while len(rows) >= tile:
            open_bucket = last
            yield out(rows[:tile, 3], rows[:tile, 4], last[:2], part)
            rows, part = rows[tile:], part + 1
        kept = [rows] if len(rows) else []
    if kept:
        rows = np.concatenate(kept)
        if open_bucket == tuple(rows[0, :3].tolist()):
            yield out(rows[:, 3], rows[:, 4], open_bucket[:2], part)
        else:
            yield from close(rows)


def links(prints: DataFrame, scratch: Scratch, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints, each with one ``doc_id``.  Pairs
    already joined through others may have no link of their own.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                      for i, m in enumerate(_masks(max_bits))])
    order = ["choice", "key", "part", "fingerprint", "doc_id"]

    def compared(rows: DataFrame, limit: int) -> DataFrame:
        return (rows.repartition("choice", "key", "part").sortWithinPartitions(*order)
                .mapInArrow(lambda batches: _compare(batches, max_bits, limit), _FOUND))

    rows = prints.select("fingerprint", "doc_id", F.explode(masks).alias("x")).select(
        "x.choice", "x.key", F.lit(0).alias("part"), "fingerprint", "doc_id")
    found = scratch.write(compared(rows, tile))
    near = found.where("choice < 0").select("a", "b")
    large = found.where("choice >= 0")
    # A large bucket's parts are compared two by two, each pair of parts as a bucket of its own.
    parts = large.groupBy("choice", "key").agg((F.max("part") + 1).alias("parts"))
    if parts.isEmpty():
        return near
    tiles = (large.join(parts, ["choice", "key"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("choice", "key", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("part"),
                     F.col("a").alias("fingerprint"), F.col("b").alias("doc_id")))
    return near.union(scratch.write(compared(tiles, 2 * tile + 1)).where("choice < 0").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest doc_id that a document reaches.
    Texts without words share the fingerprint zero.  Rows without a doc_id
    join their fingerprint's component; it is null if no such row has an id.
    Different texts that share a doc_id are not linked by that.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")
    rows = scratch.write(fingerprints(docs, shingle_words, keep))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    # The nodes are fingerprints; only those with links are named after their component's smallest doc_id.
    nodes = classes.where("doc_id IS NOT NULL").select("fingerprint", F.col("fingerprint").alias("doc_id"))
    linked = components(links(nodes, scratch, max_bits), scratch)
    linked = linked.union(linked.select("component", "component").distinct())
    least = linked.join(classes, F.col("node") == F.col("fingerprint")).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = (classes.join(linked.join(least, "component").select("node", "component_id"), F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (rows.join(labels, "fingerprint")
            .select(*keep, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one(docs: DataFrame) -> DataFrame:
    """Filter stage: the document with the smallest doc_id of each component stays.

    Rows without a doc_id stay, since nothing tells them apart, and so do all
    that share a component's smallest doc_id.
    """
    same = F.xxhash64("text")
    found = near_duplicates(docs.select("doc_id", "text", same.alias("same")), keep=["doc_id", "same"])
    surplus = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("same").alias("_same"))
    return docs.join(surplus, (F.col("doc_id") == F.col("_id")) & (same == F.col("_same")), "left_anti").select(docs.columns)
