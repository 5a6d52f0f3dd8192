from __future__ import annotations

import random

from marketlake.llm.mixing import apportion, mix_documents, mixed_words, source_targets
from pyspark.sql import functions as F

from .helpers import DOC, documents, prose


def expected_targets(sizes: list[int], weights: list[float]) -> list[float]:
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in full)
        w = sum(weights[i] for i in range(len(sizes)) if i not in full)
        share = [3.0 * s if i in full else rest * weights[i] / w for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(share) if i not in full and s > 3 * sizes[i]}
        if not over:
            return share
        full |= over


def test_targets_fill_up_to_three_times_the_size(spark):
    sizes = {"a": 10, "b": 500, "c": 90, "d": 0, "e": 40, None: 7}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    want = expected_targets(list(sizes.values()), [5, 2, 1, 5, 2, 1])
    assert [round(got[s], 6) for s in sizes] == [round(w, 6) for w in want]


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rng = random.Random(3)
    for n, seats in ((1, 5), (4, 7), (9, 100), (30, 12), (12, 4000)):
        shares = [rng.choice([0.0, 1.0, 3.0, 1000.0]) + rng.random() for _ in range(n)]
        df = spark.createDataFrame([(i, s, seats) for i, s in enumerate(shares)], "party int, share double, seats long")
        got = {r.party: r.quota for r in apportion(df, [], [F.col("party")]).collect()}
        want = [0] * n
        for _ in range(seats):
            want[max(range(n), key=lambda i: shares[i] / (2 * want[i] + 1))] += 1
        assert [got[i] for i in range(n)] == want


def test_taken_words_come_near_the_target_and_match_the_mix(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 400)) for _ in range(300)] + [None, "", " \n "]
    sources = [rng.choice(["a", "b", "b", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources).cache()
    settings = {"shard_words": 5000}
    rows = mixed_words(docs, **settings).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert rows == mixed_words(docs.repartition(5), **settings).collect() or \
        {r.doc_id: r for r in rows} == {r.doc_id: r for r in mixed_words(docs.repartition(5), **settings).collect()}
    by_source: dict = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r.size
        by_source.setdefault((sources[r.doc_id], r.target), []).append(r.taken)
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 60
    mixed: dict = {}
    for r in mix_documents(docs, **settings).collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(r.text.split())
    assert mixed == {r.doc_id: r.taken for r in rows if r.taken}


def test_empty_and_wordless_tables(spark):
    assert mixed_words(spark.createDataFrame([], DOC)).collect() == []
    assert [r.taken for r in mixed_words(documents(spark, [None, ""])).collect()] == [0, 0]
    assert mix_documents(spark.createDataFrame([], DOC)).columns == ["doc_id", "text", "lang", "source", "n_chars"]
