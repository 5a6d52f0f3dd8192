"""Mix sources to target weights by apportioning equal blocks of words.

Each source has a weight and may be repeated at most ``max_repeats`` times.
The words of a source form a line: its documents in seeded order, split into
shards of bounded size and then into blocks of ``block_words`` words.
Sainte-Lague apportionment (highest quotients ``weight / (2 * seats + 1)``)
gives every source, and within it every shard, a whole number of blocks.  A
shard then takes its quota as full passes over all blocks plus one run of
neighbouring blocks that starts at a seeded block, so that only the documents
at the two ends of the run are cut.

Rows with null or empty text hold no words and take none.  A null source is a
source of its own, after all others.  Repeated rows count as often as they occur.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.tables import WORD, read, small_side, store, word_count

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Target words for each row of ``sizes`` (source, source_size).

    Weights are dealt to the sources in code-point order, null last.  All sizes
    are shared by weight; a target stops at ``max_repeats`` times the source's
    size and the rest is shared among the others.  Sources fill up in order of
    cap per weight, so the water level is the highest share per weight that any
    prefix of full sources leaves.  There is one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.lit(max_repeats) * F.col("source_size"))
    filled = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(W.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left_words / left_weight)
    return levels.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))).select(
        "source", "source_size", "target")


def apportion(parties: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add ``quota``: whole blocks per row by Sainte-Lague within each ``group``.

    ``parties`` has ``share`` (the weight of the row) and ``seats`` (blocks to
    give out in its group).  Every party surely gets all seats but a few around
    its exact share; only those few compete by their quotients, about nine
    candidates a party however many blocks there are.
    """
    whole = W.partitionBy(*group)
    exact = F.coalesce(F.try_divide(F.col("seats") * F.col("share"), F.sum("share").over(whole)), F.lit(0.0))
    slack = F.ceil(1.5 * F.count(F.lit(1)).over(whole) * F.coalesce(F.try_divide(F.col("exact"), F.col("seats")), F.lit(0.0))) + 2
    sure = parties.withColumn("exact", exact).withColumn("slack", slack).withColumn(
        "sure", F.greatest(F.lit(0), F.floor("exact") - F.col("slack")))
    open_seats = sure.withColumn("open", F.col("seats") - F.sum("sure").over(whole))
    rivals = open_seats.withColumn("seat", F.explode(F.sequence("sure", F.floor("exact") + F.col("slack")))).withColumn(
        "quotient", F.col("share") / (2 * F.col("seat") + 1))
    place = F.row_number().over(W.partitionBy(*group).orderBy(F.col("quotient").desc(), *order, "seat"))
    won = (F.col("place") <= F.col("open")) & (F.col("quotient") > 0)
    return rivals.withColumn("place", place).groupBy(*parties.columns, "sure").agg(
        (F.first("sure") + F.count_if(won)).alias("quota")).drop("sure")


def plan_mix(docs: DataFrame, block_words: int = 16, shard_words: int = 250_000, weights: Sequence[float] = WEIGHTS,
             max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often each word of ``docs`` (row, doc_id, source, text) is taken.

    Adds size, source_size, target, passes (whole copies) and two word ranges
    of one more copy, [cut_from, cut_to) and [0, wrap_to), empty for most documents.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sources = store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-sources")
    blocks = F.round(F.sum("source_size").over(W.partitionBy()) / block_words).cast("long")
    quotas = apportion(sources.withColumns({"share": F.col("target"), "seats": blocks}), [], [F.col("source").asc_nulls_last()])
    quotas = quotas.select(F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("seats"),
                           F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards"))
    quotas = small_side(store(quotas, "mix-quotas"))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    placed = sized.withColumn("place", place).join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod("place", "shards"))

    shards = placed.groupBy("of", "shard", "seats").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards.withColumn("share", F.col("shard_size").cast("double")), ["of"], [F.col("shard")])
    need = F.least(F.col("quota") * block_words, max_repeats * F.col("shard_size"))
    first = F.pmod(F.xxhash64(F.lit(seed + 1), "of", "shard"), F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words)))
    shards = shards.withColumn("need", need).select(
        F.col("of").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size", (first * block_words).alias("start"),
        F.coalesce(F.try_divide("need", "shard_size").cast("long"), F.lit(0)).alias("passes"),
        F.when(F.col("shard_size") > 0, F.col("need") % F.when(F.col("shard_size") > 0, F.col("shard_size"))).otherwise(0).alias("more"))
    shards = small_side(store(shards, "mix-shards"))

    line = W.partitionBy("of", "shard").orderBy("place", "doc_id", F.xxhash64("text", F.lit(seed)))
    end = F.sum("size").over(line.rowsBetween(W.unboundedPreceding, 0))
    at = placed.withColumn("end", end).join(
        shards, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
    begin, stop = F.col("end") - F.col("size"), F.col("start") + F.col("more")
    cut_from = F.greatest(F.lit(0), F.col("start") - begin)
    return at.withColumns({
        "cut_from": cut_from,
        "cut_to": F.greatest(cut_from, F.least(F.col("size"), stop - begin)),
        "wrap_to": F.greatest(F.lit(0), F.least(F.col("size"), stop - F.col("shard_size") - begin)),
    }).select(*docs.columns, "size", "source_size", "target", "passes", "cut_from", "cut_to", "wrap_to")


def mixed_words(docs: DataFrame, **settings) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes."""
    plan = plan_mix(docs.select("doc_id", "source", "text"), **settings)
    taken = F.col("passes") * F.col("size") + F.col("cut_to") - F.col("cut_from") + F.col("wrap_to")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as taken, white space kept.

    At the ends of a run a document is cut to the words taken, and n_chars, if
    there is such a column, to their length.  Documents that take no words go.
    """
    plan = plan_mix(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text"), **settings)
    whole = F.struct(F.lit(0).cast("long").alias("lo"), F.col("size").alias("hi"))
    ends = F.array(F.struct(F.col("cut_from").alias("lo"), F.col("cut_to").alias("hi")),
                   F.struct(F.lit(0).cast("long").alias("lo"), F.col("wrap_to").alias("hi")))
    copies = F.filter(F.concat(F.array_repeat(whole, F.col("passes").cast("int")), ends), lambda r: r.hi > r.lo)
    taken = plan.withColumn("part", F.explode(copies))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    piece = F.array_join(F.slice(words, (F.col("part.lo") + 1).cast("int"), (F.col("part.hi") - F.col("part.lo")).cast("int")), "")
    text = F.when(F.col("part.hi") - F.col("part.lo") == F.col("size"), F.col("text")).otherwise(piece)
    taken = taken.withColumn("text", text)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return taken.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_landed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each landed document the mix takes."""
    return mixed_words(read(spark, root, "documents"))
