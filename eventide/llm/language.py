"""Language identification in two steps: language family, then language.

A linear support vector machine for each family picks the family; inside it,
one machine for each pair of languages votes.  Features are hashed byte
trigrams of the folded text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField

from eventide.llm.arrow_text import map_text, slices
from eventide.llm.samples import in_fold, sample_by_label

# Closely related languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indo-aryan": ["hi", "bn", "mr", "ur", "ne", "gu", "pa"],
}
BUCKETS = 4096
PER_LANGUAGE = 800
# Short excerpts of the training texts, in bytes, teach the machines to judge short texts.
EXCERPTS = (24, 60, 150)
UNKNOWN = "und"


def _folded() -> np.ndarray:
    table = np.full(256, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def _buckets(c: np.ndarray) -> np.ndarray:
    """Hash of each three consecutive byte values."""
    code = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def trigram_features(raw: np.ndarray, offsets: np.ndarray, folded: np.ndarray) -> np.ndarray:
    """One row of unit length for each text: logs of its hashed trigram counts."""
    n = len(offsets) - 1
    if len(raw) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    code = _buckets(folded[raw])
    counts = np.zeros((n, BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b - a > 2:
            counts[i] = np.bincount(code[a:b - 2], minlength=BUCKETS)
    # Blanks in a row say nothing about a language.
    counts[:, _buckets(np.full(3, 32, np.uint32))[0]] = 0
    np.log1p(counts, out=counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def linear_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one the bias) that minimise squared hinge loss.

    ``side`` is 1 or -1, and 0 for rows that take no part; both sides weigh the same.
    """
    y = side.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), np.where(y < 0, 0.5 / max(1, (y < 0).sum()), 0)).astype(np.float32)
    w = look = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        pull = 2 * share * y * np.maximum(0, 1 - y * (x @ look[:-1] + look[-1]))
        new = look - (penalty * look - np.append(pull @ x, pull.sum())) / 4
        look = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Weights of the machines: one for each family, one for each pair of languages of a family."""

    languages: list[str]
    families: list[list[int]]
    family_weights: np.ndarray
    pairs: list[tuple[int, int]]
    pair_weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language of each row, and how sure it is (0 to 1)."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        margins = x @ self.family_weights[:-1] + self.family_weights[-1]
        family = margins.argmax(1)
        score = sure(margins.max(1))
        votes = np.zeros((len(x), len(self.languages)))
        if self.pairs:
            wins = sure(x @ self.pair_weights[:-1] + self.pair_weights[-1])
            for k, (a, b) in enumerate(self.pairs):
                votes[:, a] += wins[:, k]
                votes[:, b] += 1 - wins[:, k]
        language = np.zeros(len(x), int)
        for f, members in enumerate(self.families):
            mine = family == f
            language[mine] = np.array(members)[votes[mine][:, members].argmax(1)]
            if len(members) > 1:
                score[mine] = np.minimum(score[mine], votes[mine, language[mine]] / (len(members) - 1))
        return language, np.clip(score, 0, 1)


def fit(texts: DataFrame, label: str = "lang") -> LanguageModel | None:
    """Train on a bounded set of texts with their languages; None without any."""
    def make():
        folded = _folded()

        def work(column: pa.Array) -> list[pa.Array]:
            rows = []
            for t in column.cast(pa.binary()).to_pylist():
                t = t or b""
                parts = [t] + [t[len(t) // 3:][:n] for n in EXCERPTS if len(t) > 3 * n]
                raw = np.frombuffer(b"".join(parts), np.uint8)
                rows.append(trigram_features(raw, np.cumsum([0, *map(len, parts)]), folded).astype(np.float16).tobytes())
            return [pa.array(rows, pa.binary())]
        return work

    rows = map_text(texts, make, [StructField("features", BinaryType())], [label]).collect()
    if not rows:
        return None
    names = sorted({r[label] for r in rows})
    size = [len(r.features) // (2 * BUCKETS) for r in rows]
    y = np.repeat([names.index(r[label]) for r in rows], size)
    x = np.empty((len(y), BUCKETS), np.float32)
    for end in np.cumsum(size)[::-1].tolist():
        part = np.frombuffer(rows.pop().features, np.float16).reshape(-1, BUCKETS)
        x[end - len(part):end] = part
    known = [[names.index(m) for m in members if m in names] for members in FAMILIES.values()]
    alone = [[i] for i in range(len(names)) if not any(i in f for f in known)]
    families = [f for f in known if f] + alone
    family_of = np.array([next(k for k, f in enumerate(families) if i in f) for i in range(len(names))])
    family_weights = np.stack([linear_svm(x, np.where(family_of[y] == k, 1, -1)) for k in range(len(families))], 1)
    pairs = [p for f in families for p in combinations(f, 2)]
    pair_weights = [linear_svm(x, (y == a).astype(int) - (y == b)) for a, b in pairs]
    return LanguageModel(names, families, family_weights, pairs, np.stack(pair_weights, 1) if pairs else np.zeros((1, 0)))


def identify(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` of every text, judged whole.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        folded, model = _folded(), shared.value

        def work(texts: pa.Array) -> list[pa.Array]:
            languages = np.full(len(texts), UNKNOWN, object)
            scores = np.zeros(len(texts))
            if model:
                names = np.array(model.languages, object)
                for first, end, raw, offsets in slices(texts):
                    number, scores[first:end] = model.predict(trigram_features(raw, offsets, folded))
                    languages[first:end] = names[number]
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            return [pa.array(np.where(letters, languages, UNKNOWN), pa.string()), pa.array(np.where(letters, scores, 0.0))]
        return work

    return map_text(docs, make, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], keep)


def document_languages(spark: SparkSession, folder: str, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Language of each of the ``documents``, learned from those outside one fold in five.

    At most ``per_language`` labelled texts of each language are learned from.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learn = sample_by_label(docs, docs.where(~in_fold("doc_id", 5, 0)), "lang", per_language)
    return identify(docs, fit(learn)).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
