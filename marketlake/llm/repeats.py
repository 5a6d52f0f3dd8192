"""Remove long byte strings that already occur in an earlier document.

Every string of ``WINDOW`` bytes that also starts in a document with a smaller
id goes, with exact results over the whole corpus.  The corpus has as many such
strings as bytes, far too many to sort or move one by one, so strings are grouped
by their anchor: the smallest hash of the 16-byte grams inside them.  Equal strings
have equal anchors, and neighbouring strings mostly share theirs, so a run of some
18 strings travels as one piece of text, and only if its anchor occurs twice:

1. the texts are packed into batches, written once
2. each batch tells which anchors it has; it learns which of them other documents have too
3. each batch sends the distinct runs at those anchors; their suffixes are sorted by
   induction, neighbours with a common prefix of ``WINDOW`` bytes are equal strings, and
   the batch learns the smallest document that has each.  A run that several batches send
   is sorted once
4. each batch cuts its documents

Batches name each anchor and run once however many of their documents share it,
so the inside of a passage that a third of all documents contain adds one run a batch.
At its edges every document goes on differently, and all these runs have the passage's
anchor.  The windows of such a large anchor travel one by one, dealt into groups of their
own by a hash of the whole window: equal ones still meet, and no group grows with the corpus.

A null text is empty.  Matches never cross documents, and repeats within one
document stay.  A row without an id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.induction import sort_suffixes, words_of
from marketlake.llm.tables import read, store

WINDOW, GRAM = 50, 16
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
STEP = 64  # windows at an anchor are counted in steps, nearly all zero, which compress well
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
LAST_ID = np.iinfo(np.int64).max
PACKED = "batch long, doc_ids array<long>, lengths array<long>, texts binary"


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of the ``size`` bytes from each position, by doubling."""
    part, width, power = text.astype(np.uint64) + np.uint64(1), 1, int(FACTOR)
    out, done = None, 0
    while True:
        if size & width:
            n = len(text) - done - width + 1
            out = part[:n] if out is None else out[:n] * np.uint64(power) + part[done:done + n]
            done += width
        if done == size:
            return out
        part = part[:-width] * np.uint64(power) + part[width:]
        width, power = 2 * width, power * power % (1 << 64)


def anchors(text: np.ndarray) -> np.ndarray:
    """The smallest mixed hash of a gram in each window of ``text``."""
    if len(text) < WINDOW:
        return np.empty(0, np.uint64)
    least = window_hashes(text, GRAM)
    least = (least ^ least >> np.uint64(31)) * FACTOR
    least ^= least >> np.uint64(32)
    span, grams = 1, WINDOW - GRAM + 1
    while span < grams:
        step = min(span, grams - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def runs_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: the anchors, and the starts with the end."""
    least = anchors(text)
    starts = np.flatnonzero(np.concatenate([[len(least) > 0], least[1:] != least[:-1]])) if len(least) else np.empty(0, np.int64)
    return least[starts], np.append(starts, len(least))


def string_starts(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where in ``at`` a window of ``text`` differs from the one before it in ``at``."""
    words, new, same = words_of(text), np.ones(len(at), bool), np.arange(1, len(at))
    for k in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        same = same[words[at[same] + k] == words[at[same - 1] + k]]
    new[same] = False
    return np.flatnonzero(new)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def distinct(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the strings of ``raw`` at ``starts``, the same for equal ones, and where each number is first."""
    seen: dict[bytes, int] = {}
    numbers = (seen.setdefault(raw[lo:hi], len(seen)) for lo, hi in zip(starts.tolist(), (starts + lengths).tolist()))
    string = np.fromiter(numbers, np.int64, len(starts))
    return string, np.flatnonzero(np.diff(np.maximum.accumulate(string), prepend=-1))


def least_of(string: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest of ``docs`` for each number in ``string``."""
    least = np.full(string.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(least, string, docs)
    return least


class Strings(NamedTuple):
    """Strings of a batch, each a number of neighbouring windows, that are sorted with those of other batches, by group."""

    docs: np.ndarray  # of each place: its document, start in the batch and string
    starts: np.ndarray
    string: np.ndarray
    at: np.ndarray  # of each distinct string: its first place, number of windows, smallest document and group
    windows: np.ndarray
    least: np.ndarray
    group: np.ndarray


class Batch:
    """A packed batch with its runs; ``values`` are its distinct anchors, mixed and in order, and so by bucket."""

    def __init__(self, row: dict, buckets: int) -> None:
        self.id, self.bytes = row["batch"], zstandard.decompress(row["texts"])
        self.raw = np.frombuffer(self.bytes, dtype=np.uint8)
        self.doc_ids, self.ends = row["doc_ids"], np.cumsum([0, *row["lengths"]])
        self.texts = [self.raw[lo:hi] for lo, hi in zip(self.ends, self.ends[1:])]
        self.order = np.array([LAST_ID if d is None else d for d in self.doc_ids], np.int64)
        runs = [runs_of(t) for t in self.texts]
        self.docs = np.repeat(np.arange(len(runs)), [len(found) for found, _ in runs])
        self.starts = np.concatenate([starts[:-1] + lo for (_, starts), lo in zip(runs, self.ends)])
        self.windows = np.concatenate([np.diff(starts) for _, starts in runs])
        self.values, self.anchor = np.unique(np.concatenate([found for found, _ in runs]) * SPREAD, return_inverse=True)
        self.bucket = ((self.values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        self.keys, self.cuts = self.values.astype(np.uint32), np.searchsorted(self.bucket, np.arange(buckets + 1))
        first, last = np.empty((2, len(self.values)), np.int64)
        first[self.anchor[::-1]], last[self.anchor] = self.docs[::-1], self.docs
        self.shared = first != last

    def window_steps(self) -> np.ndarray:
        """How many windows each of ``values`` has, in whole steps."""
        return (np.bincount(self.anchor, self.windows, len(self.values)) // STEP).astype(np.uint32)

    def marked(self, common: list[dict], bits: str) -> np.ndarray:
        """The runs whose anchor has its bit set in the answers of all buckets, in the order of their anchors."""
        out = np.zeros(len(self.values), dtype=bool)
        for c in common:
            lo, hi = self.cuts[c["bucket"]], self.cuts[c["bucket"] + 1]
            out[lo:hi] = np.unpackbits(np.frombuffer(c[bits], np.uint8), count=hi - lo)
        runs = np.flatnonzero(out[self.anchor])
        return runs[np.argsort(self.anchor[runs], kind="stable")]

    def common_runs(self, common: list[dict]) -> Strings:
        """The runs at anchors that several documents have, by bucket."""
        runs = self.marked(common, "bits")
        docs, starts, windows = self.docs[runs], self.starts[runs], self.windows[runs]
        string, new = distinct(self.bytes, starts, windows + WINDOW - 1)
        return Strings(docs, starts, string, starts[new], windows[new], least_of(string, self.order[docs]), self.bucket[self.anchor[runs[new]]])

    def large_windows(self, runs: np.ndarray, buckets: int, groups: int) -> Strings:
        """The single windows of ``runs``, dealt into ``groups`` after the ``buckets``."""
        runs = np.sort(runs)
        docs, starts = np.repeat(self.docs[runs], self.windows[runs]), ranges(self.starts[runs], self.windows[runs])
        owners, cuts = np.unique(docs, return_index=True)
        marks = [window_hashes(self.texts[d], WINDOW)[at - self.ends[d]] for d, at in zip(owners.tolist(), np.split(starts, cuts[1:]))]
        mark = np.concatenate(marks)
        group = ((mark * SPREAD >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((mark, group))
        docs, starts, group = docs[order], starts[order], group[order]
        new = string_starts(self.raw, starts)
        string = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(starts))))
        return Strings(docs, starts, string, starts[new], np.ones(len(new), np.int64), least_of(string, self.order[docs]), buckets + group[new])

    def common_strings(self, common: list[dict], groups: int) -> Iterator[Strings]:
        """All strings that may be in other documents too: whole runs, and the single windows at large anchors."""
        yield self.common_runs(common)
        if len(large := self.marked(common, "large")):
            yield self.large_windows(large, len(self.cuts) - 1, groups)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _record(names: str, *values: object) -> pa.RecordBatch:
    kinds = {"batch": pa.int64(), "bucket": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(n, pa.binary())) for n, v in zip(names.split(), values)], names.split())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group texts into batches of some ``BATCH_BYTES`` that keep their number from here on."""
    ids, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield _record("batch doc_ids lengths texts", number, ids, [len(t) for t in texts], zstandard.compress(b"".join(texts)))
                ids, texts, size, number = [], [], 0, number + 1
    if ids:
        yield _record("batch doc_ids lengths texts", number, ids, [len(t) for t in texts], zstandard.compress(b"".join(texts)))


def _common_anchors(table: pa.Table, most: int) -> pa.Table:
    """For each batch of a bucket, two bits an anchor: whether several documents have it, with up to ``most`` windows or with more.

    ``n_large`` bounds the batch's windows of the second kind.
    """
    keys = [np.frombuffer(k.as_py(), np.uint32) for k in table["keys"]]
    shared = [np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(k)) for s, k in zip(table["shared"], keys)]
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    common = (np.bincount(which, weights=np.concatenate(shared) + 1) > 1)[which]
    windows = STEP * (np.concatenate([np.frombuffer(s.as_py(), np.uint32) for s in table["steps"]]).astype(np.int64) + 1)
    large = common & (np.bincount(which, weights=windows) > most)[which]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    bits, many = ([np.packbits(p).tobytes() for p in np.split(x, cuts)] for x in (common & ~large, large))
    n_large = [int(p.sum()) for p in np.split(windows * large, cuts)]
    return pa.table({"batch": table["batch"], "bucket": table["bucket"], "bits": bits, "large": many, "n_large": pa.array(n_large, pa.int64())})


def smallest_documents(strings: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of the ``strings`` (joined), the smallest of ``docs`` whose string has it.

    Strings that are equal as a whole are sorted once.
    """
    starts, every = np.cumsum(lengths) - lengths, lengths - WINDOW + 1
    string, new = distinct(strings.tobytes(), starts, lengths)
    strings, docs, windows = strings[ranges(starts[new], lengths[new])], least_of(string, docs), every[new]
    first = ranges(np.cumsum(lengths[new]) - lengths[new], windows)
    if (windows == 1).all():
        order = np.argsort(strings.view(f"S{WINDOW}"))
    else:
        number = np.full(len(strings), -1)
        number[first] = np.arange(len(first))
        order = number[sort_suffixes(strings, WINDOW)]
        order = order[order >= 0]
    begins = string_starts(strings, first[order])
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(np.repeat(docs, windows)[order], begins), np.diff(np.append(begins, len(order))))
    return out[ranges((np.cumsum(windows) - windows)[string], every)]


def _first_documents(key: tuple, table: pa.Table) -> pa.Table:
    lengths = [np.frombuffer(x.as_py(), np.int64) for x in table["sizes"]]
    least = smallest_documents(np.frombuffer(b"".join(zstandard.decompress(s.as_py()) for s in table["strings"]), np.uint8), np.concatenate(lengths),
                               np.concatenate([np.frombuffer(d.as_py(), np.int64) for d in table["docs"]]))
    parts = np.split(least, np.cumsum([(x - WINDOW + 1).sum() for x in lengths])[:-1])
    return pa.table({"batch": table["batch"], "bucket": table["bucket"], "first": [zstandard.compress(p.tobytes()) for p in parts]})


def _without(b: Batch, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The documents of a batch without the windows at ``starts``, which are in ``docs``."""
    n = len(b.texts)
    edge = np.zeros(len(b.raw) + n + 1, np.int32)  # a gap after each document keeps its runs apart from the next one's
    edge[starts + docs] += 1
    edge[starts + docs + WINDOW] -= 1
    covered = np.cumsum(edge, dtype=np.int32) > 0
    lo, hi = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    begins = b.ends[:-1] + np.arange(n)
    owner = np.searchsorted(begins, lo, "right") - 1
    kept = b.raw[~np.delete(covered[:-1], b.ends[1:] + np.arange(n))].tobytes()
    sizes = np.diff(b.ends)
    ends = np.cumsum([0, *(sizes - np.bincount(owner, hi - lo, n).astype(np.int64))]).tolist()
    spans = pa.StructArray.from_arrays([lo - begins[owner], hi - begins[owner]], ["lo", "hi"])
    return pa.RecordBatch.from_arrays([
        pa.array(b.doc_ids, pa.int64()), pa.array(sizes, pa.int64()),
        pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), spans),
        pa.array([kept[x:y] for x, y in zip(ends, ends[1:])], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, the removed ``spans`` of bytes and the bytes ``kept``."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets, most = int(total // BUCKET_BYTES) + 1, BUCKET_BYTES // 16

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = Batch(row, buckets)
            steps = b.window_steps()
            for k in np.flatnonzero(np.diff(b.cuts)).tolist():
                at = slice(b.cuts[k], b.cuts[k + 1])
                yield _record("bucket batch keys shared steps", k, b.id, b.keys[at].tobytes(), np.packbits(b.shared[at]).tobytes(), steps[at].tobytes())

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = Batch(row, buckets)
            for found in b.common_strings(row["common"] or [], groups):
                cuts = np.append(np.unique(found.group, return_index=True)[1], len(found.group)).tolist()
                for lo, hi in zip(cuts, cuts[1:]):
                    sizes = found.windows[lo:hi] + WINDOW - 1
                    yield _record("bucket batch sizes docs strings", int(found.group[lo]), b.id, sizes.tobytes(),
                                  found.least[lo:hi].tobytes(), zstandard.compress(b.raw[ranges(found.at[lo:hi], sizes)].tobytes()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b, late = Batch(row, buckets), []
            first = {f["bucket"]: f["first"] for f in row["firsts"] or []}
            for found in b.common_strings(row["common"] or [], groups):
                least = np.frombuffer(b"".join(zstandard.decompress(first[k]) for k in np.unique(found.group).tolist()), np.int64)
                windows = found.windows[found.string]
                gone = least[ranges((np.cumsum(found.windows) - found.windows)[found.string], windows)] < np.repeat(b.order[found.docs], windows)
                late.append((np.repeat(found.docs, windows)[gone], ranges(found.starts, windows)[gone]))
            yield _without(b, *(np.concatenate(x) for x in zip(*late)))

    packed = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack, PACKED), "packed-texts")
    named = packed.mapInArrow(name_anchors, "bucket long, batch long, keys binary, shared binary, steps binary")
    common = named.groupBy("bucket").applyInArrow(lambda table: _common_anchors(table, most), "batch long, bucket long, bits binary, large binary, n_large long")
    answer = F.collect_list(F.struct("bucket", "bits", "large")).alias("common")
    common = store(common.groupBy("batch").agg(answer, F.sum("n_large").alias("n_large")), "common-anchors")
    groups = (common.agg(F.sum("n_large")).first()[0] or 0) * WINDOW // BUCKET_BYTES + 1
    sent = packed.join(common, "batch").mapInArrow(send_runs, "bucket long, batch long, sizes binary, docs binary, strings binary")
    firsts = sent.groupBy("bucket").applyInArrow(_first_documents, "batch long, bucket long, first binary")
    firsts = firsts.groupBy("batch").agg(F.collect_list(F.struct("bucket", "first")).alias("firsts"))
    answers = store(common.join(firsts, "batch", "left"), "first-documents")
    return packed.join(answers, "batch", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<lo: long, hi: long>>, kept binary")


def repeats_landed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each landed document repeats earlier ones, and a checksum of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.hi - s.lo)
    return cut_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
