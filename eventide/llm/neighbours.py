"""Approximate nearest neighbours through shifted Hilbert curves.

Vectors are turned at random and cut into groups of coordinates.  Each group,
shifted by an offset of its own, orders all vectors along a Hilbert curve; Spark
range-partitions each order into blocks.  A query visits the blocks around its
own place on every curve, and what it meets is ranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.scratch import Scratch

GROUP = 8
BITS = 7
BLOCK = 2048
# Queries compared with a block at once, and the relative error of a rough distance.
ASKED, ROUNDING = 64, 1e-12
# Vectors on which the curves' ranges and the window are fitted, and queries among them.
SAMPLE, SAMPLE_QUERIES = 8192, 300
RECALL = 0.96
SHARES = (0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.14, 0.18, 0.22, 0.27, 0.33, 0.4, 0.5, 1.0)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells (one row each, ``bits`` bits a coordinate)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


@dataclass
class Curves:
    """Rotation, and each turned coordinate's range and shift."""

    turn: np.ndarray
    low: np.ndarray
    width: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 11) -> Curves:
        rng = np.random.default_rng(seed)
        d = vectors.shape[1]
        turn = np.linalg.qr(rng.normal(size=(d, d)))[0]
        turned = vectors @ turn
        low, high = np.quantile(turned, [0.002, 0.998], axis=0)
        return cls(turn, low, np.maximum(high - low, 1e-12), rng.uniform(0, 0.2, d))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One column of keys for each curve."""
        place = ((vectors @ self.turn - self.low) / self.width + self.shift) / 1.2
        cells = np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(cells[:, i:i + GROUP], BITS) for i in range(0, cells.shape[1], GROUP)], 1)

    def window(self, vectors: np.ndarray, k: int) -> float:
        """Smallest share of each curve to search on either side that finds ``RECALL`` of the sample's neighbours."""
        queries = np.arange(0, len(vectors), max(1, len(vectors) // SAMPLE_QUERIES))
        places = self.keys(vectors).argsort(0).argsort(0)
        squares = (vectors ** 2).sum(1)
        far = squares[queries, None] + squares - 2 * vectors[queries] @ vectors.T
        far[np.arange(len(queries)), queries] = np.inf
        near = np.argsort(far, 1)[:, :min(k, len(vectors) - 1)]
        steps = np.abs(places[near] - places[queries][:, None]).min(2)
        return next(s for s in SHARES if s == 1 or (steps <= s * len(vectors)).mean() >= RECALL)


def _nearest(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each visiting query's nearest vectors in a block; a block's own vectors come before its visitors."""
    block, ids, vectors = None, np.zeros(0, np.int64), np.zeros((0, 0))
    for batch in batches:
        blocks, visits, names = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "visit", "id"))
        rows = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
        cuts = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(visits) != 0)) + 1).tolist(), len(blocks)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if blocks[a] != block:
                block, ids, vectors = blocks[a], ids[:0], rows[:0]
            if not visits[a]:
                # A block where two curves meet holds some vectors twice.
                ids, first = np.unique(np.concatenate([ids, names[a:b]]), return_index=True)
                vectors = np.concatenate([vectors, rows[a:b]])[first]
                continue
            squares = (vectors ** 2).sum(1)
            for i in range(a, b, ASKED):
                asked, who = rows[i:min(b, i + ASKED)], names[i:min(b, i + ASKED)]
                rough = squares - 2 * asked @ vectors.T
                rough[who[:, None] == ids] = np.inf
                last = np.partition(rough, min(k, len(ids)) - 1, 1)[:, min(k, len(ids)) - 1]
                # Whatever may tie with the last one is ranked exactly.
                unsure = ROUNDING * (squares.max() + (asked ** 2).sum(1))
                query, near = np.nonzero((rough <= (last + unsure)[:, None]) & (rough < np.inf))
                exact = np.sqrt(((vectors[near] - asked[query]) ** 2).sum(1))
                order = np.lexsort((ids[near], exact, query))
                query = query[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((who[query[first]], ids[near[order[first]]], exact[order[first]]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[i] for f in found])) for i in range(3)],
                                             names=["query", "near", "score"])


def nearest(vectors: DataFrame, queries: F.Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest other rows of each row that ``queries`` selects.

    ``vectors`` has vec_id and embedding.  Nearness is Euclidean distance in
    double precision, ties go to the smaller vec_id.  Null and zero vectors,
    those with a null or non-finite component, without a vec_id or of another
    length than most take no part.  Equal vectors are searched for once, and
    repeated rows count once.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) "
        "AND exists(vector, x -> x <> 0)")
    length = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], empty)
    sound = sound.where(F.size("vector") == length.n)
    # At most k + 1 members of a group of equal vectors can be among anyone's nearest.
    order = Window.partitionBy("vector").orderBy("vec_id")
    groups = scratch.write(sound.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                           .groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_set("vec_id")).alias("ids")))
    asked = scratch.write(sound.where(queries).join(groups.select("vector", "id"), "vector").select("vec_id", "id").distinct())
    count = groups.count()
    sample = groups.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    sample = np.stack(sample.vector.to_numpy())
    curves = Curves.fit(sample)
    share = curves.window(sample, k)
    n_curves = math.ceil(length.n / GROUP)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1))
            for i in range(n_curves):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i, np.int32)), pa.array(keys[:, i]),
                                                  batch["id"], batch["vector"]], names=["curve", "key", "id", "vector"])

    placed = groups.select("id", "vector").mapInArrow(place, "curve int, key long, id long, vector array<double>")
    blocks = math.ceil(n_curves * count / BLOCK)
    placed = scratch.write(placed.repartitionByRange(blocks, "curve", "key", "id")
                           .select(F.spark_partition_id().alias("block"), "id", "vector"))
    last = placed.agg(F.max("block")).first()[0]
    reach = math.ceil(share * (last + 1) / n_curves)
    visitors = (placed.join(asked.select("id").distinct(), "id")
                .select(F.explode(F.sequence(F.greatest(F.lit(0), F.col("block") - reach),
                                             F.least(F.lit(last), F.col("block") + reach))).alias("block"), "id", "vector")
                .dropDuplicates(["block", "id"]))
    rows = placed.withColumn("visit", F.lit(False)).unionByName(visitors.withColumn("visit", F.lit(True)))
    met = (rows.repartition("block").sortWithinPartitions("block", "visit")
           .mapInArrow(lambda batches: _nearest(batches, k), "query long, near long, score double").distinct())
    best = Window.partitionBy("query").orderBy("score", "near")
    met = met.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).drop("n")
    own = asked.select("id").distinct().select(F.col("id").alias("query"), F.col("id").alias("near"), F.lit(0.0).alias("score"))
    members = (met.unionByName(own).join(groups.select(F.col("id").alias("near"), "ids"), "near")
               .select("query", "score", F.explode("ids").alias("other")))
    rank = Window.partitionBy("query_id").orderBy("score", "other")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(members, "query")
            .where("other <> query_id").groupBy("query_id", "other").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest ``embeddings`` of each row whose vec_id is divisible by 100."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
