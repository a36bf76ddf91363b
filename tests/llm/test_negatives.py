"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, every):
    """All pairs, one anchor after the other."""
    sound = {}
    for who, vector, label, _ in rows:
        if who is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        sound[who] = min(sound.get(who, row), row)
    out = []
    for anchor in [i for i in sound if i % every == 0]:
        label, mine = sound[anchor]
        scored = sorted((-sum(a * b for a, b in zip(mine, v)), i, k) for i, (k, v) in sound.items() if i != anchor)
        for fall, positive, _ in [s for s in scored if s[2] == label][:5]:
            hits = [s for s in scored if s[2] != label and 80 * -fall <= 100 * -s[0] <= 100 * -fall][:5]
            out += [(anchor, positive, n, i, -fall, -s) for n, (s, i, _) in enumerate(hits, 1)]
    return sorted(out)


def _rows(n, levels, seed=3, size=6, labels=3):
    rng = np.random.default_rng(seed)
    return [(i, (rng.integers(-levels, levels + 1, size) / levels).tolist(), int(rng.integers(labels)), "x") for i in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 500], ids=["many ties", "some ties", "few ties"])
@pytest.mark.parametrize("few_rows", [40, 2048], ids=["blocks", "one block"])
def test_equals_all_pairs(spark, monkeypatch, levels, few_rows):
    monkeypatch.setattr(negatives, "FEW_ROWS", few_rows)
    rows = _rows(400, levels)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    expected = _plain(rows, 20)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "FEW_ROWS", 10)
    rows = _rows(60, 3)
    rows += [rows[0], rows[20], rows[7], (8, [1.0] * 6, 0, "other copy"), (20, [1.0] * 6, 2, "other copy"),
             (None, [1.0] * 6, 0, "x"), (101, None, 0, "x"), (102, [], 0, "x"), (103, [1.0] * 6, None, "x"),
             (104, [None] + [1.0] * 5, 0, "x"), (105, [float("nan")] + [1.0] * 5, 0, "x"),
             (106, [float("inf")] + [1.0] * 5, 0, "x"), (120, [0.0] * 6, 1, "zero")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 20)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 22 + i), float(-(2 ** 21) + 3 * i)], i % 2, "x") for i in range(0, 40)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 10)


def test_no_pairs(spark):
    anchors = F.col("vec_id") % 2 == 0
    for rows in ([], [(0, [1.0], 1, "x")], [(0, [1.0], 1, "x"), (1, [1.0], 1, "x")], [(1, [1.0], 1, "x"), (3, [1.0], 1, "x")]):
        assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), anchors).collect() == []
