"""Conversation repair against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from eventide.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string"


def _search(turns):
    """Cheapest (cost, letters, repaired roles and texts) over every way to edit; a way is tried up to two inserts in a row."""
    @lru_cache(None)
    def ways(i, made, inserted):
        out = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", made):
                return (0, "", ())
        if inserted < 2:
            for role in ("user", "assistant"):
                out.append((5, "I", (role, ""), i, role, inserted + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            out.append((2, "D", None, i + 1, None, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                out.append((extra, "K", (role, text), i + 1, role, 0))
                out += [(1 + extra, "R", (new, text), i + 1, new, 0) for new in ("user", "assistant")]
        best = None
        for cost, letter, turn, to, role, n in out:
            longer = made + (role[:1] or "-") if role is not None else made
            if not re.fullmatch("(s|s?(ua)*u?)", longer):
                continue
            # Only the last role and whether there are any matter from here on.
            rest = ways(to, longer if len(longer) < 3 else longer[-2:] if longer[-1] == "a" else "uau", n)
            if rest:
                found = (cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2])
                best = min(best or found, found, key=lambda f: f[:2])
        return best
    return ways(0, "", 0)


def _plain(rows):
    """Expected result of one conversation, whose rows are (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, letters, repaired = _search(tuple(turns))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def _conversations(n, seed=5):
    """Made up conversations with all kinds of faults."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "é.", "Fine. ", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "Assistant", "", None]
    return [(c, rng.choice([None, *range(8)]) if rng.random() < 0.2 else i, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5
             else f"text {rng.random()}.") for c in range(n) for i in range(rng.randint(1, 9))]


def _audit(spark, rows, **options):
    frame = spark.createDataFrame(rows, SCHEMA)
    return {r.conv_id: tuple(r)[1:] for r in repair.audit(frame, frame).collect()}


def test_equals_plain_search(spark):
    rows = _conversations(300)
    found = _audit(spark, rows)
    for conv in range(300):
        assert found[conv] == _plain([r[1:] for r in rows if r[0] == conv]), conv


@pytest.mark.parametrize("roles,cost,letters", [("", 0, ""), ("ua", 0, "KK"), ("sua", 0, "KKK"), ("u", 2, "D"), ("s", 2, "D"),
                                                 ("uu", 1, "KR"), ("uau", 2, "KKD"), ("au", 2, "RR")])
def test_small_cases(roles, cost, letters):
    assert repair.cheapest(["-" + r for r in roles])[:2] == (cost, letters)


def test_conversation_over_many_tasks(spark):
    """A long conversation, split by range, is repaired like one that lies in one task."""
    rows = [(1, i, "user" if i % 2 == 0 or i % 7 == 0 else "assistant", f"turn {i % 900}" + "." * (i % 11 > 0)) for i in range(2000)]
    rows += [(0, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Hi.")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = _audit(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen, turns = set(), []
    for _, _, role, text in rows[:2000]:
        turns.append(("d" if (role, text) in seen else "-" if text.endswith(".") else "t") + role[0])
        seen.add((role, text))
    cost, letters, _ = repair.cheapest(turns)
    assert split[1][5:7] == (cost, letters) and split[1][2] == sum(t[0] == "d" for t in turns)
    assert split[0][5:7] == (2, "D") and split[2][5:7] == (0, "KK")


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    empty = hashlib.sha256().hexdigest()
    for rows in ([], [(None, None, None, None)]):
        found = repair.audit(spark.createDataFrame(rows, SCHEMA).withColumn("same", F.lit(1)), ids).collect()
        assert sorted(map(tuple, found), key=str)[0] == (1, 0, 0, 0, 0, 0, 0, "", empty) and len(found) == 2
