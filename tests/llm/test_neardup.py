from __future__ import annotations

import random

import xxhash
from marketlake.llm.components import connected_components
from marketlake.llm.neardup import drop_near_duplicates, links, near_duplicates
from pyspark.sql import functions as F

from .helpers import DOC, documents, prose


def slow_simhash(text, n=3) -> int:
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not w:
        return 0
    parts = [w] if len(w) < n else [w[i:i + n] for i in range(len(w) - n + 1)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(n: int, pairs) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(5)
    fps = {0, (1 << 64) - 1, 1 << 63}
    while len(fps) < 900:
        fp = rng.choice(sorted(fps)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            fp ^= 1 << rng.randrange(64)
        fps.add(fp)
    fps = sorted(fps)
    df = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)], "node long, fp long")
    for most in (0, 1, 2, 3, 5):
        want = {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if (fps[i] ^ fps[j]).bit_count() <= most}
        assert {(r.a, r.b) for r in links(df, most).collect()} == want


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 50 + i) for i in range(1, 20)] + [(80, 81), (81, 82), (82, 80), (90, 90)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    root = slow_roots(100, edges)
    assert got == {i: root[i] for i in range(100) if root[i] != i}


def test_documents_match_a_slow_version(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "One two", "one TWO", "x" * 50_000, " ", "A\u0085b c d"]
    for _ in range(60):
        words = prose(rng, rng.randrange(3, 300)).split(" ")
        for _ in range(3):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    fps = [slow_simhash(t) for t in texts]
    pairs = [(i, j) for i in range(len(fps)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 3]
    root = slow_roots(len(fps), pairs)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.h, r.component_id) for r in near_duplicates(docs).select("doc_id", F.hex("fp").alias("h"), "component_id").collect()}
    assert got == {i: (f"{fp:X}", root[i]) for i, fp in enumerate(fps)}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(root))


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    a, b, c, d = (prose(random.Random(i), 80) for i in range(4))
    rows = [(None, a), (None, b), (3, b), (5, c), (5, c), (None, c), (5, d), (None, a)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, None), (b, 3), (c, 5), (d, 5)])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOC)).collect() == []


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5, 6, 7), (2, "a b c d", 8, 9, 1)], "doc_id long, text string, row_key int, component_id int, key int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a b c d", 5, 6, 7)]
