"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words with a skewed distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(words))


def texts() -> list[str | None]:
    """Plain, copied, nearly copied, periodic, empty, null, blank, very long and non-ASCII texts."""
    base = [prose(i, 60 + 7 * i) for i in range(12)]
    near = base[3].split()
    near[30] = "changed"
    shared = prose(99, 25)
    return base + [base[3], " ".join(near), base[4].upper(), None, "", " \t\n ", "one", "two words",
                   "a b " * 40, "same " * 50, f"{prose(50, 30)} {shared} {prose(51, 30)}", f"{shared} {prose(52, 40)}",
                   "naïve 中文 \U0001f600 ▁ text " * 3, prose(7, 20000), "... !!! 123"]


def documents(spark):
    """The texts as documents, with a column whose name an operator also uses."""
    rows = [(i, t, "en", "made up", len(t or ""), 0.5) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
