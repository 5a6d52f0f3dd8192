from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from marketlake.llm.phrases import DEEPER, SLOTS, Partition, collocations, in_slices

from .helpers import DOC, documents


def plain(docs, least: int, top: int) -> list[tuple]:
    """The same counts, phrase by phrase."""
    f: dict[str, Counter] = {}
    for lang, text in docs:
        counts = f.setdefault("und" if lang is None else lang, Counter())
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            for k in (1, 2, 3):
                counts.update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {tuple(p.split(" ")): a for p, a in counts.items() if " " in p and a >= least}
        total, rows = sum(a for p, a in counts.items() if " " not in p), []
        for words, a in frequent.items():
            if len(words) == 2 and any(2 * b >= a for longer, b in frequent.items() if len(longer) == 3 and words in (longer[:2], longer[1:])):
                continue
            cuts = [(1_000_000 * a * a // (left * right), k, left, right) for k in range(1, len(words))
                    for left, right in [(counts[" ".join(words[:k])], counts[" ".join(words[k:])])]]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(words).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up(n: int) -> tuple[list[str | None], list[str | None]]:
    rng = random.Random(6)
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "? "]
    word = lambda: rng.choice(["The", "the", "of", "Éa", "new", "york", "city", "x\x00y", "|", "😀", "ﬁn", f"w{rng.randrange(30)}"])
    texts = ["".join(word() + rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(n)]
    return [None, "", " . ", "new york city " * 3000, *texts], [rng.choice(["en", "de", "und", None, ""]) for _ in range(n + 4)]


@pytest.mark.parametrize("group_words, block", [(400_000, 1 << 20), (300, 97), (10, 1)])
def test_collocations_match_plain_counts(spark, group_words, block):
    texts, langs = made_up(60 if block == 1 else 400)
    if block == 1:
        texts[3] = "new york city " * 30
    docs = documents(spark, texts, langs=langs).repartition(3)
    for top in (7, 2000):
        got = collocations(docs, top=top, group_words=group_words, block_words=block)
        assert sorted(map(tuple, got.collect())) == plain(zip(langs, texts), 10, top)


def test_groups_stay_within_their_size():
    rng = np.random.default_rng(2)
    words, pairs = rng.integers(0, 50, SLOTS), rng.integers(0, 20, SLOTS)
    words[5] = pairs[9] = 100_000
    part = Partition(words, pairs, 1000)
    for groups, loads in ((part.by_word, words), (part.by_pair, pairs)):
        assert (np.flatnonzero(groups == DEEPER) == np.flatnonzero(loads > 1000)).all()
        fits = groups >= 0
        assert np.bincount(groups[fits], loads[fits]).max() <= 1000
    assert set(part.by_word) & set(part.by_pair) == {DEEPER} and part.first > part.by_pair.max()


def test_an_empty_table_has_no_collocations(spark):
    assert collocations(spark.createDataFrame([], DOC)).collect() == []


def test_long_texts_are_cut_at_spaces():
    text = b"one two  three " * 5 + b"x" * 40
    parts = list(in_slices(text, 10))
    assert b"".join(parts) == text and all(p.endswith(b" ") for p in parts[:-1]) and len(parts) > 5
