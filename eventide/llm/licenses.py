"""Licences that texts name, and how far they bind whoever reuses the text.

An Aho-Corasick automaton finds notice phrases and identifier tags among the
words of a text in one pass.  Behind a tag stands a licence expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser reads it and works out what it demands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from eventide.llm.arrow_text import alphanumeric_bytes, map_text

# Phrases that name a licence, in lower-case words, and the licence's label.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
TAGS = ("spdx license identifier", "license expression")

# How far a licence binds, from 0 (not at all) to 1 (no reuse), by the start of its name; the longest start counts.
BINDING = {
    "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "apache": 0.2, "cc-by": 0.3,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN = 0.7
# An exception frees linked works, so that no more than this remains.
EXCEPTION = 0.5

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def binding(label: str) -> float:
    """How far the licence ``label`` binds."""
    known = [start for start in BINDING if label.startswith(start)]
    return BINDING[max(known, key=len)] if known else UNKNOWN


def _apply(operator: str, left: tuple[list[str], float], right: tuple[list[str], float]) -> tuple[list[str], float]:
    if operator == "with":
        return left[0], min(left[1], EXCEPTION)
    return left[0] + right[0], (min if operator == "or" else max)(left[1], right[1])


def evaluate(text: str, start: int = 0) -> tuple[list[str], float]:
    """Licences of the expression at ``start`` of ``text``, and how far it binds.

    Of alternatives (``or``) the freest counts, of joint licences (``and``) the
    strictest.  The expression ends at its line's end, at a character that
    cannot belong to it, or where an operand follows an operand.  Missing
    brackets are closed there, and an operator without a right side is dropped.
    """
    values: list[tuple[list[str], float]] = []
    operators: list[str] = []

    def reduce(least: int) -> None:
        while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= least:
            right = values.pop()
            values.append(_apply(operators.pop(), values.pop(), right))

    operand = False
    while token := _TOKEN.match(text, start):
        word = token[1].lower()
        if operand == (word == "(" or word not in PRECEDENCE and word != ")"):
            break
        start = token.end()
        if word == "(":
            operators.append(word)
        elif word == ")":
            reduce(0)
            if not operators:
                break
            operators.pop()
        elif word in PRECEDENCE:
            reduce(PRECEDENCE[word])
            operators.append(word)
            operand = False
        else:
            values.append(([word], binding(word)))
            operand = True
    while operators and not operand:
        operand = operators.pop() != "("
    while operators:
        reduce(0)
        if operators:
            operators.pop()
    return values[0] if values else ([], 0.0)


_FOUND = StructType([StructField("word", LongType()), StructField("phrase", StringType()),
                     StructField("labels", ArrayType(StringType())), StructField("binding", DoubleType())])


def _finder(notices: Mapping[str, str], tags: Sequence[str]) -> Callable[[bytes], tuple[int, list[dict]]]:
    """A function from a text in UTF-8 to its number of words and what it names."""
    inside = alphanumeric_bytes()
    fold = bytes(b + 32 if 65 <= b <= 90 else b if inside[b] else 32 for b in range(256))
    automaton = ahocorasick.Automaton()
    for phrase in [*notices, *tags]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def find(text: bytes) -> tuple[int, list[dict]]:
        words = text.translate(fold).split()
        line = f" {b' '.join(words).decode()} "
        found, ends, upto, behind = [], None, 0, -1
        for end, phrase in automaton.iter(line):
            behind += line.count(" ", upto, end + 1)
            upto = end + 1
            word = behind - phrase.count(" ") - 1
            if phrase in notices:
                labels, binds = [notices[phrase]], binding(notices[phrase])
            else:
                if ends is None:
                    plain = text.decode()
                    ends = [m.end() for m in _WORD.finditer(plain)]
                colon = re.compile(r"[\"']?[ \t]*[:=]?[ \t]*[\"']?").match(plain, ends[behind - 1])
                labels, binds = evaluate(plain, colon.end())
                if not labels:
                    continue
            found.append({"word": word, "phrase": phrase, "labels": labels, "binding": binds})
        return len(words), sorted(found, key=lambda f: (f["word"], f["phrase"]))

    return find


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = {**BASE_NOTICES, **MORE_NOTICES},
                  tags: Sequence[str] = TAGS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``n_words`` and ``licenses`` of every whole text.

    Each licence has the number of its first word (from 0), the phrase or tag
    that named it, its labels and how far it binds; they are in the order of
    the text.  Words are runs of letters, digits and non-ASCII characters, with
    A-Z in lower case.  Null and empty texts have no words; every row of
    ``docs`` gives one row, repeated ones too.
    """
    def make():
        find = _finder(notices, tags)
        kind = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("labels", pa.list_(pa.string())),
                                   ("binding", pa.float64())]))

        def work(texts: pa.Array) -> list[pa.Array]:
            binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
            rows = [find(t or b"") for t in texts.cast(binary).to_pylist()]
            return [pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], kind)]
        return work

    return map_text(docs, make, [StructField("n_words", LongType()), StructField("licenses", ArrayType(_FOUND))], keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each of the ``documents`` names: places and labels of the base notices, all labels, a score.

    The score says how far the strictest of them binds, 0 without any.
    """
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    phrases = ", ".join(f"'{p}'" for p in BASE_NOTICES)
    base = found.withColumn("base", F.expr(f"filter(licenses, x -> x.phrase IN ({phrases}))"))
    labels = "array_join(array_sort(array_distinct(flatten({}.labels))), ',')"
    return base.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                       F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
                       F.expr(labels.format("base")).alias("base_labels"),
                       F.expr(labels.format("licenses")).alias("labels"),
                       F.coalesce(F.array_max("licenses.binding"), F.lit(0.0)).alias("score"))
