"""Licence notices, tags and expressions."""

from __future__ import annotations

import re

import pytest

from eventide.llm import licenses
from tests.llm.rows import documents, no_documents, texts

# Made up licence lines.
LINES = ["Released under the MIT License. mit-license, MIT\tLICENSE!", "cc by cc by nc 4.0 CC-BY", "mit licensed, smit license",
         "GNU General\nPublic (License) and the Apache License", "", None, "über mit license é", "gnu general public",
         "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nmore text", "all rights reserved"]


def _plain(text, phrases):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, phrase) for phrase in phrases for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), sorted(places)


def test_places_equal_a_plain_search(spark):
    rows = LINES + texts() + ["mit license " * 3000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for row in licenses.find_licenses(docs, licenses.BASE_NOTICES, ()).collect():
        expected = _plain(rows[row.doc_id], licenses.BASE_NOTICES)
        assert (row.n_words, [(x.word, x.phrase) for x in row.licenses]) == expected, row.doc_id


@pytest.mark.parametrize("text,labels,binds", [
    ("MIT", ["mit"], 0.2),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.2),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.8),
    ("MIT OR Apache-2.0 AND GPL-2.0-only", ["mit", "apache-2.0", "gpl-2.0-only"], 0.2),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only", ["mit", "apache-2.0", "gpl-2.0-only"], 0.8),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */ x", ["mit", "apache-2.0", "gpl-2.0-only"], 0.5),
    ("GPL-2.0+ and", ["gpl-2.0+"], 0.8),
    ("((MIT or (AGPL-3.0-only", ["mit", "agpl-3.0-only"], 0.2),
    ("MIT or (", ["mit"], 0.2),
    ("MIT) or ISC", ["mit"], 0.2),
    ("mit isc", ["mit"], 0.2),
    ("and mit", [], 0.0),
    ("()", [], 0.0),
    ("LicenseRef-Own", ["licenseref-own"], 0.7),
    ("", [], 0.0),
])
def test_expressions(text, labels, binds):
    assert licenses.evaluate(text) == (labels, binds)


def test_tags_point_at_their_expression(spark):
    # Made up file headers.
    rows = ["/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */ mit license", "License-Expression = 'MIT or ISC'\nGPL",
            "é spdx-license-identifier", "SPDX-License-Identifier:\nMIT", '"SPDX-License-Identifier": "0BSD"']
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(x.word, x.labels, x.binding) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: [(0, ["gpl-2.0-only"], 0.5), (11, ["mit"], 0.2)], 1: [(0, ["mit", "isc"], 0.2)], 2: [], 3: [],
                     4: [(0, ["0bsd"], 0.1)]}


def test_document_licenses(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(LINES)), "doc_id long, text string")
    docs.unionByName(docs.where("doc_id = 0")).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(map(tuple, licenses.document_licenses(spark, str(tmp_path)).collect()))
    assert rows[0] == rows[1] == (0, 9, 3, 3, 7, "mit", "mit", 0.2)
    assert rows[2] == (1, 9, 3, 0, 7, "cc-by", "cc-by,cc-by-nc", 0.9)
    assert rows[5] == (4, 0, 0, None, None, "", "", 0.0)


def test_odd_documents(spark):
    kept = licenses.find_licenses(documents(spark), keep=["doc_id", "score", "lang"])
    assert kept.columns == ["doc_id", "score", "lang", "n_words", "licenses"] and kept.count() == len(texts())
    assert licenses.find_licenses(no_documents(spark)).collect() == []
