from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from marketlake.llm import sharding
from marketlake.llm.sharding import communication_matrix, shard_rows


def test_matrix_keeps_both_margins():
    counts = [7, 0, 130, 55, 1]
    m = communication_matrix(counts, 9, 5)
    assert m.sum(1).tolist() == counts and m.sum(0).max() - m.sum(0).min() <= 1 and m.min() >= 0


def test_matrix_has_the_mean_of_a_uniform_shuffle():
    mean = np.mean([communication_matrix([30, 10], 4, s) for s in range(400)], axis=0)
    assert np.abs(mean - [[7.5] * 4, [2.5] * 4]).max() < 0.35


def test_matrix_varies_like_a_uniform_shuffle_of_very_many_rows():
    counts = [400_000_000, 300_000_000, 1_300_000_000]
    drawn = [communication_matrix(counts, 4, s) for s in range(400)]
    assert all(m.sum(1).tolist() == counts and m.sum(0).tolist() == [500_000_000] * 4 for m in drawn)
    share = np.array(counts) / sum(counts)
    want = np.sqrt(500_000_000 * share * (1 - share) * 0.75)
    assert np.abs(np.std(drawn, axis=0) / want[:, None] - 1).max() < 0.2


def test_large_populations_have_the_hypergeometric_law(monkeypatch):
    rng = np.random.default_rng(3)
    want = np.bincount(rng.hypergeometric(60, 90, 70, 40_000), minlength=61) / 40_000
    monkeypatch.setattr(sharding, "STRATUM", 0)
    got = np.bincount([sharding.hypergeometric(rng, 60, 90, 70) for _ in range(40_000)], minlength=61) / 40_000
    assert np.abs(got - want).max() < 0.015


def test_shards_are_exact_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 150, None if i % 7 == 0 else f"t{i % 3}", i) for i in range(503)], "doc_id long, text string, slot long")
    out = shard_rows(rows, shards=8, bucket_rows=20).collect()
    assert len(out) == 503
    slots: dict = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [62] + [63] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in out) == Counter((i % 150, None if i % 7 == 0 else f"t{i % 3}") for i in range(503))


def test_fewer_rows_than_shards_and_none(spark):
    one = spark.createDataFrame([(1,), (1,)], "doc_id long")
    assert sorted((r.shard, r.slot) for r in shard_rows(one, shards=2).collect()) == [(0, 0), (1, 0)]
    assert shard_rows(one.where("false")).collect() == []


def test_regions_share_out_exactly_what_the_shards_take(spark, monkeypatch):
    monkeypatch.setattr(sharding, "REGION", 3)
    counts = [5, 0, 9, 40, 1, 7, 0, 0, 13, 2]
    sizes = spark.createDataFrame([(b, n) for b, n in enumerate(counts) if n], "bucket long, n long")
    cuts = {r.of: r.cuts for r in sharding.bucket_shares(sizes, 4, 3).collect()}
    dealt = np.array([np.diff([0, *c]) for c in cuts.values()])
    assert {b: c[-1] for b, c in cuts.items()} == {b: n for b, n in enumerate(counts) if n}
    assert dealt.min() >= 0 and sorted(dealt.sum(0).tolist()) == [19, 19, 19, 20]


def test_every_landed_document_has_its_size_checksum_and_place(spark, tmp_path):
    texts = {i: None if i % 9 == 0 else "" if i % 9 == 1 else f"caf\u00e9 {i % 5}" * (i % 4) for i in range(130)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.shard_landed(spark, str(tmp_path)).collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in raw.items()}
    assert sorted((r.shard, r.slot) for r in rows) == [(s, n) for s in range(40) for n in range(4 if s < 10 else 3)]


def test_landed_documents_are_dealt_whole(spark, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(sharding, "shard_rows", lambda *args, **named: dealt.append(shard_rows(*args, **named)) or dealt[0])
    docs = [(i, f"text {i}" * i, "en", None if i % 3 else "web") for i in range(90)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    places = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_landed(spark, str(tmp_path)).collect()}
    rows = dealt[0].collect()
    assert sorted((r.doc_id, r.text, r.lang, r.source) for r in rows if r.source) == [d for d in docs if d[3]]
    assert {r.doc_id: (r.shard, r.slot) for r in rows} == places and len(places) == 90
