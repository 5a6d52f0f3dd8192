from __future__ import annotations

import os
import random

from marketlake.llm.tokencounts import TokenCounter, count_tokens, tokens_counted, whole_tokens
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .helpers import DOC, documents, prose


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    rng = random.Random(4)
    signs = "aaeht  ▁\n\t.,<s>é9\x00　漢😀"
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(500)]
    return made + ["", " ", "   ", "a ", " a", "</s><unk> <0x0A>", "x" * 30_000, prose(rng, 3000), "the cat  sat"]


def test_counts_are_those_of_whole_texts():
    plain = SentencePieceProcessor(model_file=model_file())
    with open(model_file(), "rb") as f:
        model = f.read()
    texts = odd_texts()
    want = [len(ids) for ids in plain.encode(texts)]
    whole = whole_tokens(plain)
    assert len(whole) > 10_000
    assert TokenCounter(model, whole)(texts) == want
    assert TokenCounter(model, whole, most_words=len(whole) + 5)(texts) == want
    assert TokenCounter(model, None)(texts) == want


def test_every_row_is_counted(spark, scratch):
    docs = documents(spark, [None, "", *odd_texts()[-9:], "the", "the"])
    docs.withColumn("n_tokens", F.lit("mine")).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    plain = SentencePieceProcessor(model_file=model_file())
    want = [(r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or ""))) for r in docs.collect()]
    got = tokens_counted(spark, scratch, limit=2000).collect()
    assert sorted(got) == sorted((*w, w[2] > 2000) for w in want) and any(r.over_limit for r in got)
    assert spark.createDataFrame([], DOC).select(count_tokens(spark, F.col("text"), model_file())).collect() == []
