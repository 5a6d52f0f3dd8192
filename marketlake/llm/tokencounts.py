"""Number of tokens of a text, without encoding words that are known to be one token.

A subword model joins only what one of its pieces holds.  If no piece has a space
after another character, nothing is joined across the start of a run of spaces, so a
text's tokens are those of its pre-tokens in turn: spaces with the word after them.

``whole_tokens`` encodes every piece of the vocabulary by itself, once, and keeps
those that come out as a single token.  A pre-token among them counts one; only the
rest are merged by the model, each distinct one once for as long as it is remembered.

A null text is empty and has no tokens.  Begin and end tokens are not counted.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from marketlake.llm.tables import read

SPACE = "▁"  # how the model writes a space
PRE_TOKEN = re.compile(" *[^ ]+| +")


def whole_tokens(model: SentencePieceProcessor) -> frozenset[str] | None:
    """Pre-tokens that the model encodes as one token; None if it may join or drop characters at a space."""
    pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in range(model.get_piece_size())]
    if any(" " in p.lstrip(" ") for p in pieces) or [len(model.encode(t)) for t in ("", " ", "a  a")] != [0, 1, 3]:
        return None
    alone = [p for p in pieces if p.startswith(" ") and p != " "]
    # The model itself puts one space before a text.
    return frozenset([" "] + [p for p, ids in zip(alone, model.encode([p[1:] for p in alone])) if len(ids) == 1])


class TokenCounter:
    """Counts tokens with a model given as the bytes of its file; forgets the short pre-tokens it merged after ``most_words``."""

    def __init__(self, model: bytes, whole: frozenset[str] | None, most_words: int = 1_000_000) -> None:
        self.model, self.whole, self.most_words = SentencePieceProcessor(model_proto=model), whole, most_words
        self.known = dict.fromkeys(whole or (), 1)

    def __call__(self, texts: list[str | None]) -> list[int]:
        if self.whole is None:
            return [len(ids) for ids in self.model.encode([t or "" for t in texts], num_threads=1)]
        counts = []
        for lo in range(0, len(texts), 100):
            split = [PRE_TOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts[lo:lo + 100]]
            if len(self.known) > self.most_words:
                self.known = dict.fromkeys(self.whole, 1)
            rest = list(set().union(*split).difference(self.known))
            self.known.update(zip(rest, map(len, self.model.encode([w[1:] for w in rest], num_threads=1))))
            counts += [sum(map(self.known.__getitem__, words)) for words in split]
            for long in (w for w in rest if len(w) > 64):
                del self.known[long]
        return counts


@lru_cache(maxsize=1)
def counter(model: bytes, whole: frozenset[str] | None) -> TokenCounter:
    """The counter of this process, which keeps the words it knows from task to task."""
    return TokenCounter(model, whole)


def count_tokens(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` under the sentencepiece model in ``model_file``."""
    with open(model_file, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((model, whole_tokens(SentencePieceProcessor(model_proto=model))))  # one vocabulary

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(*shared.value)(texts.tolist()), dtype="int64")

    return count(text)


def tokens_counted(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each landed document, and whether it has more than ``limit`` tokens."""
    docs = read(spark, root, "documents")
    n = count_tokens(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), n.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
