from __future__ import annotations

import random
from itertools import product

import numpy as np
from marketlake.llm.quality import drop_poor, fit_chain, forward_backward

from .helpers import DOC, documents, prose


def test_marginals_match_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    sizes, steps = np.array([1, 4, 6]), rng.normal(size=(2, 2))
    good = rng.normal(size=(3, 6))
    sure, pairs = forward_backward(np.where(np.arange(6) < sizes[:, None], good, 0), sizes, steps)
    want = np.zeros((2, 2))
    for c, n in enumerate(sizes):
        total, marginal, count = 0.0, np.zeros(n), np.zeros((2, 2))
        for y in product((0, 1), repeat=int(n)):
            moves = np.zeros((2, 2))
            for a, b in zip(y, y[1:]):
                moves[a, b] += 1
            p = np.exp(good[c, :n] @ y + (moves * steps).sum())
            total, marginal, count = total + p, marginal + p * np.array(y), count + p * moves
        assert np.allclose(sure[c, :n], marginal / total)
        want += count / total
    assert np.allclose(pairs, want)


def test_poor_documents_go_and_good_ones_stay(spark):
    rng = random.Random(13)
    good = lambda: "\n".join(prose(rng, rng.randrange(5, 40), 9000) + "." for _ in range(rng.randrange(1, 9)))
    poor = lambda: "\n".join(" ".join(w.upper() + rng.choice(["!!", "###"]) for w in line.split()) for line in good().split("\n"))
    kinds = [rng.random() < 0.7 for _ in range(300)]
    docs = documents(spark, [good() if k else poor() for k in kinds] + [None, "", "\n\n"])
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds[:150])] + [(200, None), (0, int(kinds[0]))], "doc_id long, quality int")
    kept = {r.doc_id for r in drop_poor(docs, labels).collect()}
    assert sum((i in kept) == k for i, k in enumerate(kinds[150:], 150)) >= 147


def test_no_labels_and_no_rows(spark):
    docs, labels = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, quality int")
    assert fit_chain([], []).scores(["a", None, ""]).round(6).tolist() == [0.5] * 3
    assert drop_poor(docs, labels).count() == 2
    assert drop_poor(spark.createDataFrame([], DOC), labels).count() == 0
