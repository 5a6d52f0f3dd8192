"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" + ("," if rng.random() < 0.1 else "") for _ in range(n))


def documents(spark, texts, sources=None, langs=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or ["s"] * len(texts))[i], None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)
