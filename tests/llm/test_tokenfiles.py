from __future__ import annotations

import os
import random

import numpy as np
import pytest
from marketlake.llm.tokenfiles import WordEncoder, decode_block, encode_block, frequency_table, read_tokens, write_tokens
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .helpers import DOC, documents, prose


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str]:
    rng = random.Random(9)
    signs = "aZé̸́>ßİΣς'sd!?*09٣\x00\x1c\x85\xa0 　 \n\t中😀½"
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(400)]
    return made + ["", " ", "it's we're <|endoftext|> x<|startoftext|>y", prose(rng, 3000), "x" * 40_000,
                   "Été, Straße! don't, they'll; l'été ÿ× a÷b ªº µm end.*** (so) a-b"]


@pytest.mark.parametrize("n, kinds", [(1, 1), (255, 3), (5000, 4000), (70_000, 9), (131_072, 49_000)])
def test_blocks_decode_to_what_was_encoded(n, kinds):
    rng = np.random.default_rng(n)
    ids = (rng.zipf(1.3, n) % kinds).astype("<u4") * 7
    table = frequency_table(ids)
    assert table[1].sum() == 1 << table[2] and table[1].min() > 0
    assert (decode_block(*encode_block(ids, *table), n, *table) == ids).all()


def test_word_by_word_ids_are_those_of_the_whole_text():
    texts = odd_texts()
    plain = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as f:
        encode = WordEncoder(f.read(), most_words=50)
    for some in (texts[:200], texts[200:], texts[:5]):
        for text, ids in zip(some, encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_return_all_documents_in_order(spark, scratch):
    texts = [None, *odd_texts()]
    write_tokens(documents(spark, texts).repartition(5), f"{scratch}/t", tokenizer_file())
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    rows = sorted(read_tokens(spark, f"{scratch}/t").collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_damage_is_noticed_and_empty_tables_work(spark, scratch):
    write_tokens(documents(spark, ["one two", "three"]), f"{scratch}/a", tokenizer_file())
    blocks = spark.read.parquet(f"{scratch}/a")
    blocks.withColumn("checksum", F.col("checksum") + 1).write.parquet(f"{scratch}/b")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, f"{scratch}/b").collect()
    write_tokens(spark.createDataFrame([], DOC), f"{scratch}/c", tokenizer_file())
    assert read_tokens(spark, f"{scratch}/c").collect() == []


def test_a_tokenizer_that_joins_across_white_space_is_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f, pytest.raises(ValueError, match="across white space"):
        WordEncoder(f.read())
