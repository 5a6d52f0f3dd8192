"""Token ids in compressed files, coded with a static range asymmetric numeral system (rANS).

Documents are sorted by id, encoded with a public tokenizer and written as a
Parquet table of independent blocks.  A block holds whole documents:

* ``part``, ``first``: the block's range of ids, and the tokens of that range before it
* ``doc_ids``, ``lengths``: its documents and their numbers of ids
* ``symbols``, ``counts``, ``bits``: the frequency table, shared by all blocks of a run of
  ``TABLE_TOKENS`` ids; the counts add up to ``2 ** bits``
* ``states``, ``words``: the checkpoint, one state for each interleaved lane, and the code
* ``checksum``: CRC-32 of states and words, tested on reading

Lane ``i`` of ``n`` codes the ids i, i + n, i + 2n and so on.  Any block can be
decoded by itself.  A null text is an empty one; every document ends with ``end_id``.
Rows with the same id stand in the order of their texts; rows without an id come first.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.tables import read
from marketlake.session import new_run_dir

TABLE_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 17
LOW, HALF = np.uint64(1 << 31), np.uint64(32)
SCHEMA = ("part int, first long, doc_ids array<long>, lengths array<long>, symbols binary, counts binary, "
          "bits int, states binary, words binary, checksum long")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, each distinct word encoded once.

    A tokenizer must never join characters across white space, so that a text's ids
    are those of its words in turn; any other is refused.  Most words are Latin letters, perhaps with ASCII
    punctuation after them.  If the tokenizer treats each of these letters alike in
    every word and cuts before the punctuation, its model gets such words directly,
    spelled as its rules for single letters say.
    """

    LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
    PUNCTUATION = string.punctuation.replace("'", "")
    PLAIN = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)")

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.most_words = most_words
        probe = "Plain words, a 2nd  gap;\tand\r\nnew lines\n\n too "
        whole, *words = self.tokenizer.encode_batch([probe, *probe.split()], add_special_tokens=False)
        if whole.ids != [i for w in words for i in w.ids]:
            raise ValueError("this tokenizer joins characters across white space, so its ids cannot be found word by word")
        pieces = self._pieces(self.LETTERS + self.PUNCTUATION)
        self.spelling = {ord(c): "".join(self._pieces(c)) for c in self.LETTERS}
        self.spells = pieces == [self.LETTERS.translate(self.spelling), self.PUNCTUATION]

    def _pieces(self, text: str) -> list[str]:
        rules, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = rules.normalize_str(text) if rules else text
        return [piece for piece, _ in cut.pre_tokenize_str(text)] if cut else [text]

    def _learn(self, words: list[bytes]) -> None:
        known, pieces, tokenize, other = self.known, {}, self.tokenizer.model.tokenize, []
        for word in words:
            plain = self.spells and self.PLAIN.fullmatch(word.decode())
            if not plain:
                other.append(word)
                continue
            ids = b""
            for piece in filter(None, (plain[1].translate(self.spelling), plain[2])):
                if piece not in pieces:
                    pieces[piece] = array("I", [t.id for t in tokenize(piece)]).tobytes()
                ids += pieces[piece]
            known[word] = ids
        for lo in range(0, len(other), 10_000):
            some = other[lo:lo + 10_000]
            for word, made in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                known[word] = array("I", made.ids).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self._learn(list(dict.fromkeys(w for words in split for w in words if w not in self.known)))
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        while len(self.known) > self.most_words:  # the latest words are the rarest
            self.known.popitem()
        return out


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which keeps the words it knows from task to task."""
    return WordEncoder(tokenizer_json)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, their counts scaled to add up to a power of two, and that power."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = min(28, max(12, int(len(symbols)).bit_length() + 3))
    spare = (1 << bits) - len(symbols)
    scaled = 1 + counts * spare // len(ids)
    scaled[np.argmax(counts)] += (1 << bits) - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4"), bits


def encode_block(ids: np.ndarray, symbols: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes]:
    """States and code words of ``ids``; all lanes take a step at a time, last ids first."""
    lanes = min(1024, max(1, len(ids) // 256))
    padded = np.zeros(-(-len(ids) // lanes) * lanes, dtype=np.int64)
    place = np.zeros(int(symbols[-1]) + 1, dtype=np.int64)
    place[symbols] = np.arange(len(symbols))
    padded[:len(ids)] = place[ids]
    count, shift = counts.astype(np.uint64), np.uint64(bits)
    start = np.cumsum(count) - count
    state, words = np.full(lanes, LOW), []
    for step in padded.reshape(-1, lanes)[::-1]:
        n = count[step]
        full = state >= (n << (np.uint64(63) - shift))
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> HALF, state)
        whole = state // n
        state = (whole << shift) + (state - whole * n) + start[step]
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(states: bytes, words: bytes, n_ids: int, symbols: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    state, code = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4").astype(np.uint64)
    count, shift, mask = counts.astype(np.uint64), np.uint64(bits), np.uint64((1 << bits) - 1)
    start, symbol_at = np.cumsum(count) - count, np.repeat(np.arange(len(counts)), counts)
    out, at = np.empty((-(-n_ids // len(state)), len(state)), dtype=np.int64), 0
    for step in out:
        slot = state & mask
        step[:] = symbol_at[slot]
        state = count[step] * (state >> shift) + slot - start[step]
        empty = np.flatnonzero(state < LOW)
        state[empty] = state[empty] << HALF | code[at:at + len(empty)]
        at += len(empty)
    return symbols[out.ravel()[:n_ids]]


def _blocks(part: int, first: int, docs: list[tuple[int | None, bytes]]) -> Iterator[dict]:
    """Coded blocks of a run of documents under one frequency table."""
    symbols, counts, bits = frequency_table(np.frombuffer(b"".join(ids for _, ids in docs), "<u4"))
    lo = 0
    while lo < len(docs):
        hi, size = lo, 0
        while hi < len(docs) and size < BLOCK_TOKENS:
            size += len(docs[hi][1]) // 4
            hi += 1
        states, words = encode_block(np.frombuffer(b"".join(ids for _, ids in docs[lo:hi]), "<u4"), symbols, counts, bits)
        yield {"part": part, "first": first, "doc_ids": [d for d, _ in docs[lo:hi]], "lengths": [len(ids) // 4 for _, ids in docs[lo:hi]],
               "symbols": symbols.tobytes(), "counts": counts.tobytes(), "bits": bits, "states": states, "words": words,
               "checksum": zlib.crc32(words, zlib.crc32(states))}
        first, lo = first + size, hi


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending order of doc_id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("symbols", pa.binary()), ("counts", pa.binary()), ("bits", pa.int32()), ("states", pa.binary()),
                        ("words", pa.binary()), ("checksum", pa.int64())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = word_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, bytes]] = []
        size = 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                ids = [x + end for x in encode(some.column("text").to_pylist())]
                held += zip(some.column("doc_id").to_pylist(), ids)
                size += sum(map(len, ids)) // 4
                if size >= TABLE_TOKENS:
                    for block in _blocks(part, first, held):
                        yield pa.RecordBatch.from_pylist([block], schema)
                    first, held, size = first + size, [], 0
        if held:
            for block in _blocks(part, first, held):
                yield pa.RecordBatch.from_pylist([block], schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(coded, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before) and ids (little-endian 32-bit)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                if zlib.crc32(b["words"], zlib.crc32(b["states"])) != b["checksum"]:
                    raise ValueError(f"block at {b['first']} of part {b['part']} is damaged")
                ends = np.cumsum(b["lengths"])
                ids = decode_block(b["states"], b["words"], int(ends[-1]), np.frombuffer(b["symbols"], "<u4"),
                                   np.frombuffer(b["counts"], "<u4"), b["bits"]).tobytes()
                starts = ends - b["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["first"] + b["before"], pa.int64()),
                    pa.array([ids[4 * lo:4 * hi] for lo, hi in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.groupBy(F.col("part").alias("of")).agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("of").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = F.broadcast(sizes.select("of", before.alias("before")))  # one row for each task that wrote
    return blocks.join(parts, F.col("part") == F.col("of")).drop("of").mapInArrow(decoded, "doc_id long, start long, ids binary")


def tokens_landed(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed documents as token files, read them back and describe each document's ids."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
