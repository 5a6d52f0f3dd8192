from __future__ import annotations

import random

from marketlake.llm.fingerprints import as_text, containment, distinct_shingles, merge, resemblance, sketch
from pyspark.sql import functions as F

from .helpers import prose


def shingles(text: str) -> set:
    w = (text or "").lower().split()
    return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_estimates_follow_the_exact_sets(spark):
    rng = random.Random(2)
    pairs = [(None, ""), ("one two", "One  two\n"), ("a b", "a c")]
    for _ in range(40):
        a, b = (prose(rng, rng.randrange(50, 900)) for _ in range(2))
        pairs.append((a + " " + b, b))
    df = spark.createDataFrame(pairs, "a string, b string")
    sa, sb = sketch(F.col("a"), 256), sketch(F.col("b"), 256)
    got = df.select("a", "b", resemblance(sa, sb, 256).alias("r"), containment(sb, sa, 256).alias("c"),
                    distinct_shingles(sa, 256).alias("n"), (as_text(sa) == as_text(sb)).alias("same")).collect()
    assert [(r.r, r.same) for r in got[:3]] == [(1.0, True), (1.0, True), (0.0, False)]
    for r in got[3:]:
        x, y = shingles(r.a), shingles(r.b)
        assert abs(r.r - len(x & y) / len(x | y)) < 0.15
        assert r.c > 0.7 and abs(r.n / len(x) - 1) < 0.3


def test_merging_two_parts_gives_the_sketch_of_their_union(spark):
    rng = random.Random(4)
    a, b = prose(rng, 300), prose(rng, 300)
    df = spark.createDataFrame([(a, b)], "a string, b string")
    one = df.select(merge(sketch(F.col("a")), sketch(F.col("b")))).first()[0]
    both = sorted(h for t in (a, b) for h in df.select(sketch(F.lit(t), 10**6)).first()[0])
    assert one == sorted(set(both))[:128]
