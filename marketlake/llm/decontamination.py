"""Remove benchmark passages from training text with a generalised suffix automaton.

The normalised words of all benchmark items go into one suffix automaton.  A
document's words stream through it, which gives at each word the length of the
longest run that ends there and occurs in some item.  A run of ``window`` words
is a hit, as is a whole item that has fewer.  All words inside hits are hit.

Words are runs of digits, letters and characters beyond ASCII; A-Z count as
a-z.  Null or empty texts have no words.  Repeated items count once by item_id;
an item without an id marks words but is not counted.  An empty benchmark hits nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marketlake.llm.tables import read, store

WINDOW = 10
# One automaton, which every worker holds, has at most about this many words.
AUTOMATON_WORDS = 1_000_000
WORD_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Bytes to their normal form: letters in lower case, separators as spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if WORD_BYTES.match(bytes([b])) else 32 for b in range(256))

FOUND = "struct<n_words: int, spans: array<struct<lo: int, hi: int>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences; a state stands for runs that end at the same places."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[str | None]] = {}
        short: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self._extend(state, word)
                if i + 1 >= window:
                    ends.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                short.setdefault(state, []).append((len(words), item))
        # States may split while later items are added, so what a state has seen is passed on at the end.
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for s in reversed(by_length):
            if s in ends and self.length[self.link[s]] >= window:
                ends.setdefault(self.link[s], set()).update(ends[s])
        self.items: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for s in by_length:
            up = self.link[s]
            if self.length[s] >= window:  # the items that have the last ``window`` words
                self.items[s] = self.items[up] if self.length[up] >= window else ends.get(s, set())
            if own := short.get(s, []) + self.short.get(up, []):
                self.short[s] = own

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state of the run that ends in ``word`` after ``p``, made if it shares one with longer runs."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Spans of hit words, in order and apart from each other, and the items whose windows occur."""
        follow, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[list[int]] = []
        found: set[str | None] = set()
        state = run = 0
        for i, word in enumerate(words, 1):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state, run = to, run + 1
            hit = 0
            if run >= window:
                hit = window
                found |= self.items[state]
            if state in short:
                for size, item in short[state]:
                    if size <= run:
                        hit = max(hit, size)
                        found.add(item)
            if hit:
                lo = i - hit
                while spans and spans[-1][1] >= lo:
                    lo = min(lo, spans.pop()[0])
                spans.append([lo, i])
        return spans, found


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1][1] = max(hi, out[-1][1])
        else:
            out.append([lo, hi])
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with ``leaks``: its number of words, the spans of hit words and the ids of items found.

    A benchmark too large for one automaton is split by item, and the documents
    are scanned once for each part, with what was found written in between.
    """
    n_words = benchmark.agg(F.coalesce(F.sum(F.ceil(F.octet_length("text") / 2)), F.lit(0))).first()[0]
    parts = int(-(-n_words // (3 * automaton_words))) or 1
    out = docs.withColumn("leaks", F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(F.col("item_id").cast("string"), "text")
        items = [(item, words_of(text)) for item, text in rows.toLocalIterator()]
        shared = docs.sparkSession.sparkContext.broadcast((items, window))  # one part, of bounded size
        out = out.withColumn("leaks", _scanner(shared)(F.col("text"), F.col("leaks")))
        if parts > 1:
            out = store(out, "leaks")
    return out


@lru_cache(maxsize=1)
def item_automaton(shared: Broadcast) -> ItemAutomaton:
    """The automaton of this process, which is built once and stays from task to task."""
    return ItemAutomaton(*shared.value)


def _scanner(shared: Broadcast):
    @pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = item_automaton(shared)
        for texts, before in batches:
            out = []
            for text, spans, items in zip(texts, before["spans"], before["items"]):
                words = words_of(text)
                hit, found = automaton.scan(words)
                if spans is not None:
                    hit = _merged(hit + [[s["lo"], s["hi"]] for s in spans])
                    found |= set(items)
                out.append((len(words), [{"lo": lo, "hi": hi} for lo, hi in hit], sorted(i for i in found if i is not None)))
            yield pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return scan


def _without(text: str, spans: list) -> str:
    """``text`` less the spans of words, each from its first word's start to the next word kept."""
    raw = text.encode("utf-8", "replace")
    at = [m.span() for m in WORD_BYTES.finditer(raw)]
    keep, end = [], 0
    for s in spans:
        keep.append(raw[end:at[s["lo"]][0]])
        end = at[s["hi"]][0] if s["hi"] < len(at) else len(raw)
    return b"".join([*keep, raw[end:]]).decode("utf-8")


@pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or not len(s) else _without(t, s) for t, s in zip(texts, spans)], dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without benchmark passages.

    Hit words go from the text (and n_chars, if there is such a column, follows);
    a document of which more than ``max_coverage`` of the words are hit goes whole.
    """
    held = docs.select(F.struct(*docs.columns).alias("row"), "text")
    leaks = find_leaks(held, benchmark, window)
    n_hit = hit_words(F.col("leaks.spans"))
    kept = leaks.where(n_hit <= max_coverage * F.col("leaks.n_words")).withColumn("clean", _cut("text", "leaks.spans"))
    new = {"text": F.col("clean"), "n_chars": F.when(n_hit == 0, F.col("row.n_chars")).otherwise(F.char_length("clean")) if "n_chars" in docs.columns else None}
    return kept.select(*[(new[c] if c in new else F.col("row").getField(c)).cast(t).alias(c) for c, t in docs.dtypes])


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.hi - s.lo)


def leaks_landed(spark: SparkSession, root: str) -> DataFrame:
    """Words of each landed document that lie in benchmark passages, and whose passages they are."""
    found = find_leaks(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    n_hit, items = hit_words(F.col("leaks.spans")), F.col("leaks.items")
    return found.select(
        "doc_id", F.col("leaks.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
