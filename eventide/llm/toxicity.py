"""Toxicity scores from a small convolutional text classifier.

Each word is embedded as the sum of hashed vectors of the whole word and of
its first bytes, so related forms share a part.  Filters one to three words
wide slide over the text, each keeps its largest answer, and a logistic layer
weighs these.  The cut-off is calibrated for each language that the text
itself points to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField

from eventide.llm.arrow_text import WordFinder, alphanumeric_bytes, map_text, mix, slices
from eventide.llm.samples import in_fold, sample_by_label

BUCKETS = 1 << 16
# The whole word, and its first so many bytes.
PREFIXES = (None, 4, 6)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Labelled texts of each class to learn from, and the most words of one text.
PER_CLASS = 4000
LONGEST = 5000
# A longer text is learned from in stretches of so many words.
STRETCH = 100
CUT = 0.3
_GAP = max(WIDTHS)


def word_features(finder: WordFinder, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word (one column per kind) and the texts' first words."""
    words = finder.find(raw, offsets)
    columns = [words.hash]
    for n in PREFIXES[1:]:
        ends = np.minimum(words.end, words.start + n)
        columns.append(mix(finder.ranges(finder.values[raw], words.start, ends) + np.uint64(n)))
    return np.stack([(c & np.uint64(BUCKETS - 1)).astype(np.uint16) for c in columns], 1), words.first


def excerpt(features: np.ndarray) -> np.ndarray:
    """At most ``LONGEST`` words of a text, in stretches spread evenly from its start to its end."""
    if len(features) <= LONGEST:
        return features
    starts = np.linspace(0, len(features) - STRETCH, LONGEST // STRETCH).astype(np.int64)
    return features[(starts[:, None] + np.arange(STRETCH)).ravel()]


@dataclass
class ToxicityModel:
    """Weights of the classifier and of the language guess, and each language's cut-off."""

    embedding: np.ndarray  # kind, bucket, dimension
    filters: list[np.ndarray]  # for each width: width * dimension, filter
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    languages: np.ndarray  # bucket of the whole word, language
    cuts: np.ndarray

    def answers(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Largest answer of each filter in each text and where it lies, for words laid out with gaps."""
        counts = np.diff(first)
        begin = first[:-1] + _GAP * np.arange(len(counts))
        slots = np.arange(len(features)) + _GAP * np.repeat(np.arange(len(counts)), counts)
        laid = np.zeros((len(features) + _GAP * (len(counts) + 1), DIMENSIONS), np.float32)
        laid[slots] = sum(table[features[:, k]] for k, table in enumerate(self.embedding))
        cuts = np.stack([begin, begin + np.maximum(counts, 1)], 1).ravel()
        n = len(laid) - _GAP
        each = [np.hstack([laid[i:i + n] for i in range(w)]) @ f for w, f in zip(WIDTHS, self.filters)]
        answers = np.hstack(each)
        return np.maximum.reduceat(answers, cuts, 0)[::2] + self.bias, laid, cuts, answers

    def logits(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = np.maximum(0, self.answers(features, first)[0])
        return pooled @ self.out + self.out_bias

    def language(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language that most words of each text point to."""
        sums = np.zeros((len(first), self.languages.shape[1]))
        sums[1:] = 0
        total = np.vstack([np.zeros((1, sums.shape[1])), np.cumsum(self.languages[features[:, 0]], 0, dtype=np.float64)])
        return (total[first[1:]] - total[first[:-1]]).argmax(1)

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """0 to 1; ``CUT`` lies at the cut-off of the text's language.  Texts without words get 0."""
        z = self.logits(features, first) - self.cuts[self.language(features, first)] + np.log(CUT / (1 - CUT))
        return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)


def _batches(features: list[np.ndarray], order: np.ndarray, size: int):
    for i in range(0, len(order), size):
        chosen = order[i:i + size]
        yield chosen, np.concatenate([features[j] for j in chosen]), np.cumsum([0] + [len(features[j]) for j in chosen])


def _presence(features: list[np.ndarray], kind: int, weight: np.ndarray) -> np.ndarray:
    """Weighted number of texts that hold each bucket."""
    held = [np.unique(f[:, kind]) for f in features]
    return np.bincount(np.concatenate(held), np.repeat(weight, [len(h) for h in held]), BUCKETS)


def train(features: list[np.ndarray], toxic: np.ndarray, language: np.ndarray, prior: float,
          rounds: int = 8, rate: float = 0.01) -> ToxicityModel:
    """Fit on texts given as word features; one in four is kept for the cut-offs.

    The first dimension of the embedding starts as the log ratio of toxic to
    clean texts that hold a word, the others at random; back-propagation then
    moves all weights.  ``prior`` is the toxic share among all labelled texts.
    """
    rng = np.random.default_rng(7)
    keep = np.arange(len(features)) % 4 != 0 if len(features) >= 200 else np.ones(len(features), bool)
    learn = [f for f, k in zip(features, keep) if k]
    y = toxic[keep].astype(float)
    share = y.sum() / max(1, len(y) - y.sum())
    embedding = rng.normal(0, 0.05, (len(PREFIXES), BUCKETS, DIMENSIONS)).astype(np.float32)
    for k in range(len(PREFIXES)):
        ratio = np.log((_presence(learn, k, y) + 2) / (_presence(learn, k, 1 - y) * share + 2))
        embedding[k, :, 0] = np.clip(ratio, -1, 4)
    filters = [rng.normal(0, 0.1, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w, f in zip(WIDTHS, filters):
        f[::DIMENSIONS, :FILTERS // 2] = 1 / w
    n_out = FILTERS * len(WIDTHS)
    names = language.max(initial=0) + 1
    spoken = np.stack([_presence(learn, 0, (language[keep] == i) / max(1, (language[keep] == i).sum()))
                       for i in range(names)], 1)
    model = ToxicityModel(embedding, filters, np.full(n_out, -1, np.float32), np.full(n_out, 0.3, np.float32), -2.0,
                          np.log(spoken + 1e-3).astype(np.float32), np.zeros(names))
    moments: dict[str, np.ndarray] = {}

    def step(name: str, weights: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        seen = moments.setdefault(name, np.full_like(weights, 1e-6))
        seen[at] += gradient ** 2
        weights[at] -= rate * gradient / np.sqrt(seen[at])

    for _ in range(rounds):
        for chosen, words, first in _batches(learn, rng.permutation(len(learn)), 64):
            pooled, laid, cuts, answers = model.answers(words, first)
            active = np.maximum(0, pooled)
            error = (1 / (1 + np.exp(-np.clip(active @ model.out + model.out_bias, -30, 30))) - y[chosen]) / len(chosen)
            back = error[:, None] * model.out * (pooled > 0)
            top = np.stack([answers[a:b].argmax(0) + a for a, b in zip(cuts[::2], cuts[1::2])])
            slots = np.full(len(laid), -1)
            slots[np.arange(len(words)) + _GAP * np.repeat(np.arange(len(chosen)), np.diff(first))] = np.arange(len(words))
            felt = np.zeros((len(words), DIMENSIONS), np.float32)
            for k, (w, f) in enumerate(zip(WIDTHS, model.filters)):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                gradient = np.zeros_like(f)
                for i in range(w):
                    at = top[:, part] + i
                    rows = slice(i * DIMENSIONS, (i + 1) * DIMENSIONS)
                    gradient[rows] = np.einsum("nf,nfd->df", back[:, part], laid[at])
                    real = slots[at] >= 0
                    change = back[:, part, None] * f[rows].T[None]
                    np.add.at(felt, slots[at][real], change[real])
                step(f"filter{k}", f, gradient)
            step("out", model.out, error @ active)
            step("bias", model.bias, back.sum(0))
            model.out_bias -= rate * float(error.sum())
            touched = np.flatnonzero(felt.any(1))
            for k in range(len(PREFIXES)):
                buckets, group = np.unique(words[touched, k], return_inverse=True)
                gradient = np.zeros((len(buckets), DIMENSIONS), np.float32)
                np.add.at(gradient, group, felt[touched])
                step(f"embedding{k}", model.embedding[k], gradient, buckets)
    held = np.flatnonzero(~keep) if not keep.all() else np.arange(len(features))
    logits, guessed = np.zeros(len(held)), np.zeros(len(held), int)
    done = 0
    for chosen, words, first in _batches(features, held, 256):
        logits[done:done + len(chosen)] = model.logits(words, first)
        guessed[done:done + len(chosen)] = model.language(words, first)
        done += len(chosen)
    model.cuts[:] = _cut(logits, toxic[held], prior)
    for i in range(names):
        mine = guessed == i
        if toxic[held][mine].sum() >= 10 and (~toxic[held][mine]).sum() >= 10:
            model.cuts[i] = _cut(logits[mine], toxic[held][mine], prior)
    return model


def _cut(logits: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """Cut-off with the best F1 at the natural share of toxic texts, amid its gap."""
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(-logits)
    z = logits[order]
    caught = np.cumsum(toxic[order]) / toxic.sum() * prior
    wrong = np.cumsum(~toxic[order]) / (~toxic).sum() * (1 - prior)
    best = int(np.argmax(2 * caught / (caught + wrong + prior)))
    return float((z[best] + z[min(best + 1, len(z) - 1)]) / 2)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel | None:
    """Train on at most ``per_class`` texts of each class of ``labels`` (doc_id, toxic, and lang if known).

    Texts of more than ``LONGEST`` words are learned from in an excerpt.  None if a class is missing.
    """
    labels = labels.where("toxic IN (0, 1)")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None

    def make():
        finder = WordFinder(alphanumeric_bytes(), fold=True)

        def work(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for _, _, raw, offsets in slices(texts):
                features, first = word_features(finder, raw, offsets)
                rows += [excerpt(features[a:b]).tobytes() for a, b in zip(first, first[1:])]
            return [pa.array(rows, pa.binary())]
        return work

    chosen = sample_by_label(docs, labels, "toxic", per_class)
    tongue = docs.select("doc_id", "lang") if "lang" in docs.columns else docs.select("doc_id", F.lit("").alias("lang"))
    tongue = tongue.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    langs = {r.doc_id: r.lang or "" for r in tongue.collect()}
    rows = [r for r in map_text(chosen, make, [StructField("features", BinaryType())], ["doc_id", "toxic"]).collect()
            if r.features]
    rows.sort(key=lambda r: r.doc_id)
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    names = {name: i for i, name in enumerate(sorted(set(langs.values())))}
    return train([np.frombuffer(r.features, np.uint16).reshape(-1, len(PREFIXES)) for r in rows], toxic,
                 np.array([names[langs[r.doc_id]] for r in rows]), sizes[1] / sum(sizes.values()))


def score(docs: DataFrame, model: ToxicityModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``score`` (0 to 1) and ``predicted`` (1 from ``CUT`` on) of every whole text.

    Null texts, texts without words, and all texts if there is no model, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        finder, model = WordFinder(alphanumeric_bytes(), fold=True), shared.value

        def work(texts: pa.Array) -> list[pa.Array]:
            scores = np.zeros(len(texts))
            for first, end, raw, offsets in slices(texts, 1 << 20) if model else ():
                scores[first:end] = model.score(*word_features(finder, raw, offsets))
            return [pa.array(scores), pa.array((scores >= CUT).astype(np.int32))]
        return work

    return map_text(docs, make, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], keep)


def _learn(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel | None:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit(docs, labels.where(~in_fold("doc_id", 4, 2)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from labels outside one fold in four."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, _learn(spark, docs, folder)).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter stage: documents that score below ``CUT`` stay."""
    table = spark.read.parquet(f"{folder}/documents.parquet")
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    return score(whole, _learn(spark, table, folder), ("whole",)).where("predicted = 0").select("whole.*")
