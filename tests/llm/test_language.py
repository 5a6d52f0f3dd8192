from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from marketlake.llm.language import BITS, NOT_LETTERS, Vote, fit, identify_landed, letter_profile, predict
from pyspark.sql import functions as F

from .helpers import documents

# Common words of four languages in two families, to make up texts from.
WORDS = {
    "en": "the of and with that this have from they which would there their about",
    "de": "der die und nicht mit sich auf eine wird sein auch nach über zwischen",
    "fr": "le les des une dans qui pour avec sont nous être était aussi cette",
    "es": "el los una que con para por como más pero sus está también donde",
}


def test_languages_are_told_apart_and_odd_texts_have_a_result(spark):
    rng = random.Random(12)
    langs = [rng.choice(sorted(WORDS)) for _ in range(320)]
    texts = [" ".join(rng.choice(WORDS[la].split()) for _ in range(rng.randrange(6, 60))) for la in langs]
    docs = documents(spark, texts + [None, "", "123 !?", "the " * 30_000], langs=langs + ["en", "fr", None, None])
    model = fit(docs.where("doc_id % 2 = 0"), per_language=50)
    got = {r.doc_id: r.p for r in docs.select("doc_id", predict(F.col("text"), model).alias("p")).collect()}
    held_out = [i for i in range(320) if i % 2]
    assert sum(got[i].lang == langs[i] for i in held_out) >= 0.97 * len(held_out)
    assert all(0 <= p.score <= 1 for p in got.values())
    assert [got[i].lang for i in range(320, 324)] == ["und", "und", "und", "en"]


def test_held_out_documents_teach_nothing(spark, tmp_path):
    held = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(80)}
    texts = [" ".join(WORDS["fr" if i % 2 else "de"].split()[i % 7:]) for i in range(80)]
    langs = ["zz" if held[i] else "fr" if i % 2 else "de" for i in range(80)]
    documents(spark, texts, langs=langs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in identify_landed(spark, str(tmp_path)).collect()}
    assert {i: r.held_out for i, r in rows.items()} == held and any(held.values())
    assert all(r.lang_pred == ("fr" if i % 2 else "de") for i, r in rows.items())


def test_nothing_or_one_language_to_learn_from(spark):
    docs = documents(spark, ["abc", None], langs=["xx", None])
    assert docs.select(predict(F.col("text"), fit(docs.where("false"))).lang).first()[0] == "und"
    assert [r[0] for r in docs.select(predict(F.col("text"), fit(docs)).lang).collect()] == ["xx", "und"]


def test_an_empty_label_is_a_language_like_any_other(spark):
    texts = [" ".join(WORDS[la].split()[i % 5:]) for i in range(20) for la in ("en", "de", "fr")]
    docs = documents(spark, texts + ["zzz qqq"], langs=["en", "de", "fr"] * 20 + [""])
    got = [r[0] for r in docs.orderBy("doc_id").select(predict(F.col("text"), fit(docs)).lang).collect()]
    assert got == ["en", "de", "fr"] * 20 + [""]


def test_profiles_and_votes_match_a_plain_count():
    text = "L'été, à Köln 12 über_uns!"
    spelled = " " + NOT_LETTERS.sub(" ", text.lower()) + " "
    counts = Counter()
    for n in (1, 2, 3):
        for i in range(len(spelled) - n + 1):
            h = 0
            for c in spelled[i:i + n]:
                h = (h * 0x01000193 + ord(c)) % 2**32
            counts[(h * 0x9E3779B1) % 2**32 >> 32 - BITS] += 1
    plain = np.zeros(1 << BITS)
    for slot, n in counts.items():
        plain[slot] = n ** 0.5
    assert np.allclose(letter_profile(text), plain / np.sqrt(sum(counts.values())))
    vote = Vote(["a", "b", "c"], np.array([[1.0], [1.0], [-1.0]]), np.zeros(3))  # b beats a, c beats a, b beats c
    assert vote.choose(np.array([1.0]))[0] == "b" and vote.choose(np.array([-1.0]))[0] == "a"
