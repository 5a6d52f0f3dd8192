from __future__ import annotations

import random

import corpus_pipeline

from .helpers import documents, prose


def test_all_stages_keep_clean_text_and_take_effect(spark, scratch):
    rng = random.Random(15)
    leak = prose(rng, 30, 9000)
    texts = [prose(rng, rng.randrange(40, 200), 9000) + "." for _ in range(120)]
    texts += [texts[0], texts[0], texts[1] + " " + leak + " end"]
    texts += [" ".join(w.upper() + "###" for w in prose(rng, 80).split()) for _ in range(60)] + [None, ""]
    docs = documents(spark, texts, [rng.choice(["a", "b", None]) for _ in texts])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(80), *range(123, 160)]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, scratch)
        assert now.columns[:5] == docs.columns
        seen[name] = {r.doc_id for r in now.collect()}
    assert len(seen["quality"] & set(range(123))) >= 120 and not seen["quality"] & set(range(123, 183))
    assert not seen["near_duplicates"] & {120, 121}
    out = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in out} == seen["shards"] and all(leak[:60] not in r.text for r in out)
