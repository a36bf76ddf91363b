"""Find credentials in texts through a trigram index.

Each rule's regular expression yields a Boolean query over trigrams that any
match must hold.  Every slice of the corpus is indexed (trigram to texts),
the queries intersect and unite its postings, and only the texts that remain
are matched.  Rules without a mandatory trigram are matched on every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from eventide.llm.arrow_text import map_text, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``least`` characters count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    fold: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
         group=2, least=8, fold=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
# A key runs to its END line if no other line of dashes comes first.  Without one it runs through its
# header fields and base64 lines; the last line may be short.
_BREAK = r"""(?:[\s"',;>#*|]|\\[nrt]|\+\s)++"""
_KEY_TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_KEY_LINES = (rf"(?:(?:{_BREAK}[A-Za-z-]+:\x20[^\s\\]++)*+"
              rf"(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}})++(?:{_BREAK}[A-Za-z0-9+/]++={{0,2}})?)?")
EXTRA_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_LINES})"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + EXTRA_RULES

# A query is True (no condition), a trigram, or ("and" / "or", queries).
Query = bool | bytes | tuple
MOST_STRINGS = 64


def _join(how: str, parts: Sequence[Query]) -> Query:
    if how == "or" and any(p is True for p in parts):
        return True
    parts = [p for p in dict.fromkeys(parts) if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


def _holds(strings: set[bytes]) -> Query:
    """Any of the strings occurs."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(op, arg) -> set[bytes] | None:
    """All lower-cased strings that a part matches, or None if they are many."""
    if op is sre.LITERAL:
        return {bytes([arg]).lower()}
    if op is sre.AT:
        return {b""}
    if op is sre.IN:
        if any(kind is not sre.LITERAL for kind, _ in arg) or len(arg) > 8:
            return None
        return {bytes([c]).lower() for _, c in arg}
    if op is sre.SUBPATTERN:
        return _product([_strings(*x) for x in arg[-1]])
    if op is sre.BRANCH:
        each = [_product([_strings(*x) for x in b]) for b in arg[1]]
        return None if None in each else set().union(*each)
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[1] <= 4:
        one = _product([_strings(*x) for x in arg[2]])
        each = [_product([one] * n) for n in range(arg[0], arg[1] + 1)]
        return None if None in each else set().union(*each)
    return None


def _product(parts: list[set[bytes] | None]) -> set[bytes] | None:
    if None in parts or np.prod([len(p) for p in parts], dtype=float) > MOST_STRINGS:
        return None
    return {b"".join(x) for x in product(*parts)}


def trigram_query(parts) -> Query:
    """Trigrams that every match of a parsed expression must hold (lower case)."""
    needs, known = [], {b""}
    for op, arg in parts:
        strings = _strings(op, arg)
        longer = _product([known, strings])
        if longer is not None:
            known = longer
            continue
        needs.append(_holds(known))
        known = {b""} if strings is None else strings
        if strings is None:
            if op is sre.SUBPATTERN:
                needs.append(trigram_query(arg[-1]))
            elif op is sre.BRANCH:
                needs.append(_join("or", [trigram_query(b) for b in arg[1]]))
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] > 0:
                needs.append(trigram_query(arg[2]))
    return _join("and", [*needs, _holds(known)])


def query_of(rule: Rule) -> Query:
    """The Boolean trigram query of a rule."""
    return trigram_query(_parser.parse(rule.pattern.encode()))


def _trigrams(query: Query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set() if query is True else set().union(*map(_trigrams, query[1]))


class Index:
    """Postings of chosen trigrams for one slice of texts."""

    def __init__(self, trigrams: Sequence[bytes]):
        self.number = np.zeros(1 << 24, np.uint16)
        self.trigrams = list(trigrams)
        for i, t in enumerate(self.trigrams):
            self.number[t[0] << 16 | t[1] << 8 | t[2]] = i + 1
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32
        self.postings: dict[bytes, np.ndarray] = {}

    def build(self, raw: np.ndarray, offsets: np.ndarray) -> None:
        c = self.lower[raw]
        found = self.number[c[:-2] << np.uint32(16) | c[1:-1] << np.uint32(8) | c[2:]] if len(c) > 2 else c[:0]
        at = np.flatnonzero(found)
        rows, numbers = np.searchsorted(offsets, at, side="right") - 1, found[at]
        pairs = np.unique(numbers.astype(np.int64) << 32 | rows)
        cuts = np.searchsorted(pairs >> 32, np.arange(1, len(self.trigrams) + 2))
        self.postings = {t: pairs[a:b] & 0xFFFFFFFF for t, a, b in zip(self.trigrams, cuts, cuts[1:])}

    def texts(self, query: Query, n: int) -> np.ndarray:
        """Rows that satisfy the query, of ``n``."""
        if query is True:
            return np.arange(n)
        if isinstance(query, bytes):
            return self.postings[query]
        how, parts = query
        found = self.texts(parts[0], n)
        for part in parts[1:]:
            other = self.texts(part, n)
            found = np.intersect1d(found, other, True) if how == "and" else np.union1d(found, other)
        return found


_SPAN = StructType([StructField("start", IntegerType()), StructField("kind", StringType()),
                    StructField("end", IntegerType())])


def _scanner(rules: Sequence[Rule]):
    """A function from texts to each text's spans (start, rule number, end) in characters."""
    queries = [query_of(r) for r in rules]
    index = Index(sorted(set().union(*map(_trigrams, queries))))
    compiled = [re.compile(r.pattern.encode(), re.IGNORECASE if r.fold else 0) for r in rules]

    def scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        spans: list[list] = [[] for _ in range(len(texts))]
        for first, end, raw, offsets in slices(texts):
            data = raw.tobytes()
            index.build(raw, offsets)
            for number, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
                for i in index.texts(query, end - first).tolist():
                    text, upto, chars = data[offsets[i]:offsets[i + 1]], 0, 0
                    for m in expression.finditer(text):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            start = chars + len(text[upto:m.start()].decode())
                            upto, chars = m.end(), start + len(m[0].decode())
                            spans[first + i].append((start, number, chars))
        return [sorted(s) for s in spans]

    return scan


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``secrets``: each match's start, kind and end in characters.

    Matches of one rule do not overlap; they are ordered by start, then by the
    order of the rules.  Null and empty texts have none.
    """
    def make():
        scan = _scanner(rules)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        return lambda texts: [pa.array([[{"start": a, "kind": rules[k].kind, "end": b} for a, k, b in row]
                                        for row in scan(texts)], kind)]

    return map_text(docs, make, [StructField("secrets", ArrayType(_SPAN))], keep)


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; ``n_chars`` follows where present.

    Overlapping matches are replaced once.  All rows and other columns stay.
    """
    def make():
        scan = _scanner(rules)

        def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
            parts, upto = [], 0
            for start, _, end in spans:
                if start >= upto:
                    parts += [text[upto:start], "[secret]"]
                upto = max(upto, end)
            return "".join(parts) + text[upto:]

        def work(texts: pa.Array) -> list[pa.Array]:
            found = scan(texts)
            if not any(found):
                return [texts]
            return [pa.array([clean(t, s) if s else t for t, s in zip(texts.to_pylist(), found)], texts.type)]
        return work

    cleaned = map_text(docs, make, [docs.schema["text"]], docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each of the ``documents``: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = ", ".join(f"'{r.kind}'" for r in BASE_RULES)
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts,
                        F.sha2(F.expr(text.format(f"filter(secrets, s -> s.kind IN ({base}))")), 256).alias("base_sha256"),
                        F.expr(text.format("secrets")).alias("spans"))
