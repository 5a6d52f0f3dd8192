"""Collocations: phrases whose words follow each other more often than their own counts suggest.

Phrases are counted in the suffix tree of all words, cut off at the length of the
longest phrase.  The tree is far larger than memory, so it is partitioned vertically:
the words' own counts tell how many suffixes start with each prefix, prefixes are packed
into groups of at most ``group_words`` suffixes, and a prefix too frequent for one group is
extended by its next word, and by the one after that if need be.  Each group's subtrees
are built independently of all others, and a phrase's count is the total of its leaves.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and pieces
into words at spaces and tabs.  Phrases never cross pieces; each language is counted by
itself.  A null text is empty, a null language is ``und``.  A language without any
phrase frequent enough has no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.tables import read, store

FOLD = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\x0d\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")
SLOTS = 1 << 16  # prefixes are counted and packed by a hash of this many values
BLOCK_WORDS = 1 << 20  # at most, so that three word numbers fit in 64 bits
DEEPER = -1
MIX = np.uint64(0x9E3779B97F4A7C15)


def in_slices(text: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """A text in slices of about ``size`` bytes, cut at spaces."""
    lo = 0
    while lo < len(text):
        hi = text.find(b" ", lo + size) + 1 or len(text)
        yield text[lo:hi]
        lo = hi


def word_blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[tuple[str, list[bytes], int]]:
    """Blocks of words by language, with a newline between pieces.

    A block ends with up to two words of the next one; the number tells how many words are its own.
    """
    held: dict[str, list[bytes]] = defaultdict(lambda: [b"\n"])
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in in_slices(text.as_py().encode().translate(FOLD) + b"\n"):
                words = held[lang]
                words += filter(None, part.replace(b"\n", b" \n ").split(b" "))
                lo = 0
                while len(words) - lo > block_words + 2:
                    yield lang, words[lo:lo + block_words + 2], block_words
                    lo += block_words
                if lo:
                    held[lang] = words[lo:]
    for lang, words in held.items():
        yield lang, words, len(words)


def numbered(lang: str, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words (first the newline), their hashes, and each word's number."""
    distinct = [b"\n", *(set(words) - {b"\n"})]
    place = {w: i for i, w in enumerate(distinct)}
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), dtype="<u8", count=len(distinct))
    return distinct, hashes, np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))


def slot(*hashes: np.ndarray) -> np.ndarray:
    """A hash of a prefix of one word or more, below ``SLOTS``."""
    mixed = hashes[0]
    for h in hashes[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + h
    return (((mixed ^ (mixed >> np.uint64(29))) * MIX) >> np.uint64(48)).astype(np.int64)


def survey(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Counts of single words, and of pairs by their slot."""
    pairs = np.zeros(SLOTS, dtype=np.int64)
    for lang, words, own in word_blocks(batches, block_words):
        distinct, hashes, ids = numbered(lang, words)
        n = np.bincount(ids[:own], minlength=len(distinct))
        used = np.flatnonzero(n[1:]) + 1
        starts = np.flatnonzero((ids[:-1][:own] > 0) & (ids[1:][:own] > 0))
        pairs += np.bincount(slot(hashes[ids[starts]], hashes[ids[starts + 1]]), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(used), pa.string()), pa.array([distinct[i].decode() for i in used], pa.string()),
            pa.array(slot(hashes[used]), pa.int32()), pa.array(n[used])], ["lang", "word", "slot", "n"])
    used = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([
        pa.nulls(len(used), pa.string()), pa.nulls(len(used), pa.string()), pa.array(used, pa.int32()), pa.array(pairs[used])], ["lang", "word", "slot", "n"])


def packed(loads: np.ndarray, group_words: int, first: int) -> np.ndarray:
    """The group of each slot, numbered from ``first``; ``DEEPER`` where a slot alone is too large."""
    groups, group, room = np.full(SLOTS, DEEPER), first - 1, 0
    for s, load in enumerate(loads.tolist()):
        if load > group_words:
            continue
        if load > room or group < first:
            group, room = group + 1, group_words
        groups[s], room = group, room - load
    return groups


class Partition:
    """Which group builds the subtree that a suffix belongs to."""

    def __init__(self, word_loads: np.ndarray, pair_loads: np.ndarray, group_words: int) -> None:
        self.by_word = packed(word_loads, group_words, 0)
        self.by_pair = packed(pair_loads, group_words, int(self.by_word.max()) + 1)
        self.first = int(self.by_pair.max()) + 1
        self.rest = max(1, int(pair_loads[self.by_pair == DEEPER].sum()) // group_words * 2)

    def __call__(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        group = self.by_word[slot(a)]
        deep = np.flatnonzero(group == DEEPER)
        group[deep] = self.by_pair[slot(a[deep], b[deep])]
        deep = np.flatnonzero(group == DEEPER)
        group[deep] = self.first + slot(a[deep], b[deep], c[deep]) % self.rest
        return group


def subtrees(rows: list[tuple[str, str, str]], least: int, split_pairs: bool) -> Iterator[tuple[str, str, int, int]]:
    """Phrases of two and three words with their counts, from the suffixes that blocks of text gathered.

    Each row holds a language, a first word and lines of the words after it with their count.  With
    ``split_pairs`` other groups may hold leaves of the same pairs, so these are told however rare.
    """
    trees: dict[tuple[str, str], Counter] = defaultdict(Counter)
    for lang, word, lines in rows:
        tree = trees[lang, word]
        for line in lines.split("\n"):
            rest, _, n = line.rpartition(" ")
            tree[rest] += int(n)
    for (lang, word), tree in trees.items():
        pairs: Counter = Counter()
        for rest, n in tree.items():
            second, _, third = rest.partition(" ")
            pairs[second] += n
            if third and n >= least:
                yield lang, f"{word} {rest}", 3, n
        for second, n in pairs.items():
            if n >= least or split_pairs:
                yield lang, f"{word} {second}", 2, n


def counted_phrases(docs: DataFrame, least: int, group_words: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and phrases of two or three words that occur ``least`` times or more."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    surveyed = store(texts.mapInArrow(lambda batches: survey(batches, block_words), "lang string, word string, slot int, n long"), "phrase-survey")
    words = surveyed.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    loads = np.zeros((2, SLOTS), dtype=np.int64)
    for r in surveyed.groupBy(F.col("word").isNull().cast("int").alias("pair"), "slot").agg(F.sum("n").alias("n")).collect():
        loads[r.pair, r.slot] = r.n  # at most two rows for each slot
    partition = Partition(loads[0], loads[1], group_words)
    shared = docs.sparkSession.sparkContext.broadcast(partition)  # two arrays of SLOTS numbers

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, own in word_blocks(batches, block_words):
            distinct, hashes, ids = numbered(lang, words)
            spelled = [w.decode() for w in distinct]
            a, b, c = ids[:own], np.append(ids, [0, 0])[1:own + 1], np.append(ids, [0, 0])[2:own + 2]
            start = (a > 0) & (b > 0)
            keys, n = np.unique((a << 42 | b << 21 | c)[start], return_counts=True)
            a, b, c = keys >> 42, keys >> 21 & (1 << 21) - 1, keys & (1 << 21) - 1
            group = shared.value(hashes[a], hashes[b], hashes[c])
            order = np.lexsort((a, group))
            a, group = a[order], group[order]
            cuts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (group[1:] != group[:-1]))) if len(a) else np.array([], dtype=int)
            lines = [f"{spelled[y]} {spelled[z]} {m}" if z else f"{spelled[y]} {m}" for y, z, m in zip(b[order].tolist(), c[order].tolist(), n[order].tolist())]
            ends = np.append(cuts[1:], len(a)).tolist()
            for lo in range(0, len(cuts), 10_000):
                some = cuts[lo:lo + 10_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(group[some], pa.int64()), pa.array([lang] * len(some), pa.string()), pa.array([spelled[i] for i in a[some]], pa.string()),
                    pa.array(["\n".join(lines[i:j]) for i, j in zip(some.tolist(), ends[lo:lo + 10_000])], pa.string())], ["group", "lang", "word", "lines"])

    def built(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = zip(*(table.column(c).to_pylist() for c in ("lang", "word", "lines")))
        found = list(subtrees(rows, least, key[0].as_py() >= shared.value.first))
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "phrase", "words", "n"])

    suffixes = texts.mapInArrow(gathered, "group long, lang string, word string, lines string")
    nodes = suffixes.groupBy("group").applyInArrow(built, "lang string, phrase string, words int, n long")
    phrases = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return store(words, "words"), store(phrases, "phrases")


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000,
                 group_words: int = 400_000, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n and score.

    A phrase of ``a`` occurrences, cut in two parts that occur ``l`` and ``r`` times, scores a million times
    a * a / (l * r); its weakest cut counts.  A phrase is left out if a longer one of at least ``absorbed``
    per cent of its occurrences holds it.  ``n`` is the number of words of the language.
    """
    words, phrases = counted_phrases(docs, least, group_words, block_words)
    parts = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n").union(
        phrases.where("words = 2").select("lang", "phrase", "n"))
    spelled = F.split("phrase", " ")
    joined = lambda lo, n: F.array_join(F.slice(spelled, lo, n), " ")
    cut = lambda k: F.struct(F.lit(k).alias("k"), joined(1, k).alias("left"), joined(k + 1, 2).alias("right"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(
        F.when(F.col("words") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = phrases.where("words = 3").select("lang", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"), "n")
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_landed(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of the landed documents."""
    return collocations(read(spark, root, "documents"))
