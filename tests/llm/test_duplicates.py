"""Near-duplicates, benchmark passages and repeats against brute force."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eventide.llm import decontaminate, repeats, simhash
from eventide.operators.components import components
from eventide.scratch import Scratch
from tests.llm.rows import documents, no_documents, prose, texts


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def smallest_reachable(nodes, linked):
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if best[b] < best[a] and linked(a, b):
                    best[a], changed = best[b], True
    return best


def test_fingerprints_and_components_match_brute_force(spark):
    prints = {i: fingerprint(t) for i, t in enumerate(texts())}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark)).collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}


@pytest.mark.parametrize("tile", [4, 1 << 15])
def test_links_join_all_close_fingerprints_however_buckets_are_split(spark, tile):
    rng = np.random.default_rng(3)
    values = [int(rng.integers(1 << 62)) for _ in range(6)]
    # Made up: a dense group around one value, more than a small tile holds.
    values += [values[0] ^ (1 << i) ^ (1 << j) for i in range(6) for j in range(i + 1, 7)]
    values = sorted(set(values))
    expected = smallest_reachable(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    scratch = Scratch(spark, "test")
    frame = spark.createDataFrame(list(zip(values, range(len(values)))), "fingerprint long, doc_id long")
    got = {r.node: r.component for r in components(simhash.links(frame, scratch, tile=tile), scratch).collect()}
    assert {i: got.get(i, i) for i in range(len(values))} == expected


@pytest.mark.parametrize("batch", [3, 7])
def test_large_buckets_are_cut_into_whole_parts_across_batches(spark, batch):
    tile, sizes = 8, [*range(1, 40), 8, 3]
    rows = np.array([(0, key, 0, i, 100 * key + i) for key, size in enumerate(sizes) for i in range(size)])
    stream = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[i:i + batch].T], names=list("ckpfd"))
              for i in range(0, len(rows), batch)]
    parts = {}
    for r in pa.Table.from_batches(simhash._compare(iter(stream), 3, tile)).to_pylist():
        if r["choice"] >= 0:
            parts.setdefault((r["key"], r["part"]), []).append(r["b"])
    assert max(map(len, parts.values())) <= tile
    for key in {k for k, _ in parts}:
        assert sorted(i for (k, _), ids in parts.items() if k == key for i in ids) == [100 * key + i for i in range(sizes[key])]
    # Made up: fingerprints that are negative as signed numbers, in one chain of small steps.
    chain = [(-(1 << 40) + (i ^ i >> 1), i) for i in range(60)]
    scratch = Scratch(spark, "test")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        frame = spark.createDataFrame(chain, "fingerprint long, doc_id long")
        got = {r.node: r.component for r in components(simhash.links(frame, scratch, tile=tile), scratch).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [got.get(i, i) for i in range(60)] == [0] * 60


def test_one_of_each_group_stays_and_rows_keep_their_columns(spark):
    docs = documents(spark)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 3, 4} <= ids and not {12, 14} & ids


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    got = {r.node: r.component for r in components(links, Scratch(spark, "test")).collect()}
    assert {got.get(i, i) for i in range(201)} == {0} and got.get(501) == 500


def test_contamination_matches_brute_force(spark):
    items = [(1, prose(5, 30)), (2, texts()[22][30:200]), (3, "one"), (4, "Two, words!"), (5, None), (6, ""), (7, prose(2, 12)),
             (8, prose(2, 12)), (9, "unrelated words that no text has at all but ten")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(name))
    got = {r.doc_id: r for r in decontaminate.contamination(
        documents(spark), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts()):
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if names := windows.get(tuple(words[j:j + n])):
                    hit.update(range(j, j + n))
                    found |= names
        assert (got[i].n_words, got[i].n_hit, got[i].items, got[i].contaminated) == (
            len(words), len(hit), sorted(found), bool(hit)), i


def test_contaminated_rows_go_whatever_their_id(spark):
    rows = [(None, prose(5, 30)), (None, prose(6, 30)), (1, prose(5, 30)), (1, prose(7, 30)), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, prose(5, 30))], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def refrains() -> list[str]:
    """Made up: a phrase that recurs every few words, between verses that recur later."""
    made = []
    for i in range(60):
        phrase, *verses = (" ".join(f"d{i}{part}{j}" for j in range(n)) for part, n in (("p", 4 + i % 9), ("v", 3 + i % 7), ("w", 5 + i % 5)))
        made.append(" ".join([phrase, verses[0], phrase, verses[1]] * 2))
    return made


@pytest.mark.parametrize("made", [texts, refrains])
def test_repeats_match_brute_force(spark, made):
    docs = spark.createDataFrame(list(enumerate(made())), "doc_id long, text string")
    seen, got = set(), {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(made()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), sum(gone), kept), i


def test_equal_windows_have_equal_representatives():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 3, 4000).astype(np.uint64)
    best = repeats.representatives(words, np.arange(4000) // 500)
    seen = {}
    for i in range(len(best)):
        if i // 500 == (i + 19) // 500:
            assert seen.setdefault(tuple(words[i:i + 20]), best[i]) == best[i]


def test_empty_tables(spark):
    none = no_documents(spark)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(documents(spark), items).where("contaminated").count() == 0


def test_rows_without_id_stay(spark):
    docs = documents(spark).selectExpr("if(doc_id % 2 = 0, null, doc_id) AS doc_id", "text", "lang")
    assert simhash.keep_one(docs).where("doc_id IS NULL").count() == docs.where("doc_id IS NULL").count()
    assert repeats.remove_repeats(docs).where("doc_id IS NULL AND n_removed > 0").count() == 0


def test_a_unique_text_with_a_shared_id_stays(spark):
    copied, alone = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(1, copied), (5, copied), (5, alone), (7, copied)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one(docs).collect())) == sorted([(1, copied), (5, alone)])
