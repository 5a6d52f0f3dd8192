from __future__ import annotations

import random
import re

from marketlake.llm.decontamination import decontaminate, find_leaks
from pyspark.sql import functions as F

from .helpers import DOC, documents


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow(text, items):
    words, hit, found = slow_words(text), set(), set()
    for item, body in items:
        w = slow_words(body)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def tables(spark):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["a", "B", "c!", "é-d"]) for _ in range(n))
    items = [(i, say(rng.choice([2, 6, 9, 10, 11, 14, 30]))) for i in range(2, 14)] + [(1, None), (20, "..."), (21, "zz Top"), (21, "zz Top")]
    texts = [None, "", "zz", "ZZ-top"] + [say(rng.randrange(1, 60)) for _ in range(60)]
    for _ in range(40):
        w = rng.choice(items[:12])[1].split()
        lo = rng.randrange(len(w))
        texts.append(say(8) + " x " + " ".join(w[lo:lo + rng.randrange(1, 20)]).upper() + " y " + say(3))
    return texts, items, documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")


def test_hits_match_a_slow_version_in_one_part_and_in_many(spark):
    texts, items, docs, bench = tables(spark)
    want = {i: slow(t, items) for i, t in enumerate(texts)}
    for size in (10**6, 40):
        leaks = find_leaks(docs, bench, automaton_words=size)
        got = leaks.select("doc_id", "leaks.n_words", F.expr("aggregate(leaks.spans, 0, (n, s) -> n + s.hi - s.lo)").alias("n"), "leaks.items").collect()
        assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in got} == want


def test_passages_go_and_the_rest_stays(spark):
    leak = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing to see,  here.\nReally not one bit of it was in there at all."
    docs = documents(spark, [clean, clean + " " + leak.upper() + "; then more.", leak, None])
    out = {r.doc_id: r for r in decontaminate(docs, spark.createDataFrame([(1, leak)], "item_id long, text string")).collect()}
    assert out[0].text == clean and out[1].text == clean + " then more." and out[1].n_chars == len(out[1].text)
    assert 2 not in out and out[3].text is None


def test_empty_tables(spark):
    docs, bench = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert [r.text for r in decontaminate(docs, bench).collect()] == ["a b c"]
    assert decontaminate(spark.createDataFrame([], DOC), bench).collect() == []
