"""Classifiers on held-out texts, language-model scores against exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import language, language_model, toxicity
from tests.llm.rows import documents, no_documents, texts

# Made up: syllables of three invented languages, two of them related.
SYLLABLES = {"en": ["the", "ing", "sh", "wor", "ly"], "de": ["sch", "ung", "der", "ei", "ver"], "fr": ["eau", "que", "oi", "é", "le"]}


def speech(lang: str, seed: int, words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart_on_unseen_texts(spark):
    made = [(i, speech(lang, i, 5 + i % 60), lang) for i in range(90) for lang in SYLLABLES]
    learn = spark.createDataFrame([r for r in made if r[0] % 3], "doc_id long, text string, lang string")
    model = language.fit(learn)
    asked = spark.createDataFrame([r for r in made if r[0] % 3 == 0], "doc_id long, text string, lang string")
    got = language.identify(asked, model, ("lang",)).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language.identify(documents(spark), model).collect()}
    for i, text in enumerate(texts()):
        assert (odd[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), i


def test_texts_are_unknown_without_labels(spark):
    assert language.fit(no_documents(spark)) is None
    assert {r.lang_pred for r in language.identify(documents(spark), None).collect()} == {"und"}


def test_toxic_words_are_caught_on_unseen_texts(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = speech(rng.choice(["en", "fr"]), i, rng.randint(5, 80)).split()
        if i % 4 == 0:
            # Made up: insults share a stem and differ in their endings.
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "grobb" + rng.choice(["el", "ig", "as", "on"]))
        rows.append((i, " ".join(words), None))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marked = spark.createDataFrame([r for r in labels if r[0] % 3] + [(9999, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, marked)).collect()}
    unseen = [i for i in range(600) if i % 3 == 0]
    assert sum(got[i].predicted == (i % 4 == 0) for i in unseen) >= 0.97 * len(unseen)
    assert all((r.score >= toxicity.CUT) == (r.predicted == 1) for r in got.values())


def test_toxicity_without_both_classes_scores_zero(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.fit(documents(spark), labels) is None
    assert {r.score for r in toxicity.score(documents(spark), None).collect()} == {0.0}


@pytest.mark.parametrize("common", [1 << 19, 20])
def test_scores_match_exact_counts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    docs = documents(spark)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    split = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t in enumerate(texts()) if i % 3 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts()):
        words = split(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score <= 0
    # A text the model learned from is likelier under pairs of words than under words alone.
    assert got[1].score > got[1].base_score


def test_scores_do_not_depend_on_the_size_that_a_filter_may_have(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET", 1 << 10)
    docs = documents(spark)
    score = lambda: {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    whole = score()
    monkeypatch.setattr(language_model, "MOST_BITS", 1 << 10)
    for bits in (1 << 10, 1 << 16):
        monkeypatch.setattr(language_model, "SHARD_BITS", bits, raising=False)
        assert score() == pytest.approx(whole)


def test_empty_training_and_empty_input(spark):
    got = language_model.score_texts(documents(spark), no_documents(spark)).collect()
    assert len(got) == len(texts()) and all(r.n_known == 0 and r.train_tokens == 0 for r in got)
    assert language_model.score_texts(no_documents(spark), documents(spark)).count() == 0


def test_long_texts_are_learned_from_in_excerpts(spark):
    words = np.arange(20_000 * 3, dtype=np.uint16).reshape(-1, 3)
    part = toxicity.excerpt(words)
    assert len(part) == toxicity.LONGEST and (part[0] == words[0]).all() and (part[-1] == words[-1]).all()
    assert len(toxicity.excerpt(words[:50])) == 50
    # Made-up texts; "vile" marks the toxic ones.
    docs = spark.createDataFrame([(i, ("vile day " if i % 2 else "fine day ") * 3_000) for i in range(12)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
    got = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got)
