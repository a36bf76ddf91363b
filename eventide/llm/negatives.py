"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Every anchor is scored against all rows in blocks.  A block passes on only what
can still be among an anchor's positives, and then only what can still be among
a positive's negatives.  These pairs are keys (anchor, falling score, id) that
Spark deals out by anchor and sorts; one pass over the sorted keys opens a
window at each positive and gives out the negatives that fall into it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.scratch import Scratch

# Rows of a block: as many as fit a task well, fewer where that leaves tasks without work.
MOST_ROWS, FEW_ROWS, TASKS = 65536, 2048, 64
SCORES_AT_ONCE = 1 << 22


class Block:
    """Rows of one block by id, and exact scores of anchors against them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.largest = float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.floats = vectors.astype(float)

    def scores(self, asked: np.ndarray) -> np.ndarray:
        """Inner products of each asked vector with all rows; doubles where these hold every sum exactly."""
        if self.largest * float(np.abs(asked).max(initial=0)) < 2 ** 53:
            return asked.astype(float) @ self.floats.T
        return asked @ self.vectors.T


def _best(scores: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Rows ``among`` all by falling score, ties by id."""
    return among[np.argsort(-scores[among], kind="stable")]


def _visit(rows: DataFrame, anchors: DataFrame, blocks: int,
           pick: Callable[[Block, int, int, np.ndarray, list[int]], np.ndarray]) -> DataFrame:
    """``anchor``, ``score``, ``id`` of the rows that ``pick`` takes for each anchor from each block.

    ``anchors`` has vec_id, label, vector and ``found``, the scores found so far.
    All copies of a vec_id lie in one block, where the first one counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            numbers, visits, ids, labels = (batch[c].to_numpy(zero_copy_only=False)
                                            for c in ("block", "visit", "vec_id", "label"))
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            cuts = [0, *(np.flatnonzero((np.diff(numbers) != 0) | (np.diff(visits) != 0)) + 1).tolist(), len(ids)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if numbers[a] != current:
                    current, held, block = numbers[a], [], None
                if not visits[a]:
                    held.append((ids[a:b], labels[a:b], vectors[a:b]))
                    continue
                if not held:
                    continue
                if block is None:
                    names, kinds, all_rows = (np.concatenate(c) for c in zip(*held))
                    first = np.unique(names, return_index=True)[1]
                    block = Block(names[first], kinds[first], all_rows[first])
                step = max(1, SCORES_AT_ONCE // len(block.ids))
                found = batch["found"].slice(a, b - a).to_pylist()
                for i in range(a, b, step):
                    for j, scores in enumerate(block.scores(vectors[i:min(b, i + step)]), i):
                        rows_taken = pick(block, ids[j], labels[j], scores, found[j - a])
                        out.append((np.full(len(rows_taken), ids[j]), scores[rows_taken].astype(np.int64), block.ids[rows_taken]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["anchor", "score", "id"])

    own = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("visit"), "vec_id", "label",
                      "vector", F.lit(None).cast("array<long>").alias("found"))
    visitors = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                              F.lit(True).alias("visit"), "vec_id", "label", "vector", "found")
    return (own.unionByName(visitors).repartition("block").sortWithinPartitions("block", "visit", "vec_id", "label", "vector")
            .mapInArrow(run, "anchor long, score long, id long"))


def _open_windows(batches: Iterator[pa.RecordBatch], share: tuple[int, int], most: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive from sorted keys; only the current anchor's open windows are held."""
    anchor, windows = None, []
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        out, keys = [], batch["key"]
        for who, falling, negative, other in zip(*(keys.field(i).to_pylist() for i in range(4))):
            if who != anchor:
                anchor, windows = who, []
            score = -falling
            if not negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < most and share[0] * w[1] <= share[1] * score]
            for window in windows:
                window[2] += 1
                out.append((who, window[0], window[2], other, window[1], score))
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """Hard negatives of each positive of the rows that ``anchors`` selects.

    ``vectors`` has vec_id, embedding and label (an integer).  Components are
    multiplied by ``scale`` and rounded down; a score is the inner product of
    two such vectors and must fit 64 bits.  An anchor's positives are the
    ``positives`` best other rows of its label; a positive's negatives the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``share`` (a fraction) of it.  Ties go to the smaller
    vec_id.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without vec_id, label or vector, with a null or non-finite component or
    of another length than most take no part.  Of rows with one vec_id the one
    with the smallest label, then vector, counts.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard_negatives")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND "
                          "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"),
        anchors.alias("asked"))
    length = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    sound = sound.where(F.size("vector") == length.n)
    blocks = max(math.ceil(length["count"] / MOST_ROWS), min(TASKS, math.ceil(length["count"] / FEW_ROWS)))
    asked = sound.where("asked").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*")

    def alike(block: Block, who: int, label: int, scores: np.ndarray, found: list[int]) -> np.ndarray:
        return _best(scores, np.flatnonzero((block.labels == label) & (block.ids != who)))[:positives]

    def near(block: Block, who: int, label: int, scores: np.ndarray, found: list[int]) -> np.ndarray:
        low = [-(-share[0] * p // share[1]) for p in found]
        order = _best(scores, np.flatnonzero((block.labels != label) & (scores >= min(low)) & (scores <= max(found))))
        falling = -scores[order]
        starts = np.searchsorted(falling, [-p for p in found])
        ends = np.minimum(np.searchsorted(falling, [-x for x in low], side="right"), starts + negatives)
        return order[sorted({i for a, b in zip(starts.tolist(), ends.tolist()) for i in range(a, b)})]

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    pairs = _visit(sound, asked.withColumn("found", F.lit(None).cast("array<long>")), blocks, alike)
    pairs = scratch.write(pairs.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"))
    found = pairs.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list("score").alias("found"))
    others = _visit(sound, asked.join(found, "vec_id"), blocks, near)
    keys = pairs.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True))).select(
        F.struct("anchor", (-F.col("score")).alias("falling"), "negative", "id").alias("key"))
    return keys.repartition("key.anchor").sortWithinPartitions("key").mapInArrow(
        lambda batches: _open_windows(batches, share, negatives),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
