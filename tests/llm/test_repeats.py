from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from marketlake.llm import repeats
from marketlake.llm.repeats import cut_repeats

from .helpers import DOC, documents, prose


def slow(rows):
    """Removed byte positions of each (doc_id, text), by looking up every 50-byte string."""
    first: dict = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first[raw[i:i + 50]] = min(doc, first.get(raw[i:i + 50], doc))
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - 49) if first[raw[i:i + 50]] < doc for j in range(i, i + 50)}
        out[doc] = gone, bytes(c for i, c in enumerate(raw) if i not in gone)
    return out


def test_removed_bytes_match_a_slow_version(spark, monkeypatch):
    rng = random.Random(14)
    texts: list = [None, "", "é" * 24, "é" * 25, "é" * 26, "a" * 300, "a" * 70, "\x00" * 60, "\x00" * 55 + "b"]
    passages = [prose(rng, rng.randrange(6, 60)) for _ in range(8)]
    for _ in range(90):
        texts.append(" ".join(rng.choice([prose(rng, rng.randrange(1, 40)), rng.choice(passages), rng.choice(passages)[rng.randrange(9):]]) for _ in range(4)))
    texts += texts[10:14]
    rng.shuffle(texts)
    want = slow(list(enumerate(texts)))
    assert sum(len(g) for g, _ in want.values()) > 5000
    for bucket_bytes, parts in ((1 << 24, 3), (3000, 7)):
        monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
        rows = cut_repeats(documents(spark, texts).repartition(parts)).collect()
        assert {r.doc_id: ({j for s in r.spans for j in range(s.lo, s.hi)}, bytes(r.kept)) for r in rows} == want
        assert all(a.hi < b.lo for r in rows for a, b in zip(r.spans, r.spans[1:]))
        assert len(rows) == len(texts)


def test_no_group_holds_all_surroundings_of_a_common_line(spark, monkeypatch):
    rng = random.Random(15)
    line = prose(rng, 14)[:60]
    texts = [f"{rng.getrandbits(200):x} {line} {rng.getrandbits(200):x}" for _ in range(1500)]
    first_documents = repeats._first_documents

    def bounded(key, table):
        held = sum(len(sizes.as_py()) // 8 for sizes in table["sizes"])
        assert held < 1000, f"{held} strings in one group"
        return first_documents(key, table)

    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_first_documents", bounded)
    rows = cut_repeats(documents(spark, texts).repartition(3)).collect()
    want = slow(list(enumerate(texts)))
    assert {r.doc_id: ({j for s in r.spans for j in range(s.lo, s.hi)}, bytes(r.kept)) for r in rows} == want


def test_runs_that_several_batches_send_are_sorted_once(monkeypatch):
    rng = random.Random(16)
    runs = [prose(rng, 40).encode()[:n] for n in (50, 90, 130)]
    sent = [*runs, *reversed(runs), runs[1][7:]]
    sort_suffixes, sizes = repeats.sort_suffixes, []

    def counted(text, depth):
        sizes.append(len(text))
        return sort_suffixes(text, depth)

    monkeypatch.setattr(repeats, "sort_suffixes", counted)
    docs = [9, 8, 7, 6, 5, 11, 4]
    windows = [(r[i:i + 50], doc) for r, doc in zip(sent, docs) for i in range(len(r) - 49)]
    first: dict = {}
    for window, doc in windows:
        first[window] = min(doc, first.get(window, doc))
    least = repeats.smallest_documents(np.frombuffer(b"".join(sent), np.uint8), np.array([len(r) for r in sent]), np.array(docs))
    assert least.tolist() == [first[window] for window, _ in windows]
    assert sizes == [50 + 90 + 130 + 83]


def test_very_long_texts_fill_a_batch_of_their_own(monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 1000)
    monkeypatch.setattr(repeats, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 2)))
    texts = ["a" * 5000, None, "b" * 999, "cc", "d" * 1000, "e"]
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(6)), "text": texts})
    packed = [b.to_pylist()[0] for b in repeats._pack(iter([rows, rows.slice(5)]))]
    assert [(r["batch"] - (2 << 32), r["doc_ids"], r["lengths"]) for r in packed] == [
        (0, [0], [5000]), (1, [1, 2, 3], [0, 999, 2]), (2, [4], [1000]), (3, [5, 5], [1, 1])]


def test_empty_and_short_tables(spark):
    assert cut_repeats(spark.createDataFrame([], DOC)).collect() == []
    assert [bytes(r.kept) for r in cut_repeats(documents(spark, ["ab"])).collect()] == [b"ab"]
