"""From a landed document table to shards of training text, in five stages.

Poor documents go, one document of each group of near duplicates stays, benchmark
passages are cut out, sources are mixed to their target weights, and the rows are
dealt into shards.  Each stage takes the table that the one before it kept; ``run``
writes it to the shared folder in between, so that a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.decontamination import decontaminate
from marketlake.llm.mixing import mix_documents
from marketlake.llm.neardup import drop_near_duplicates
from marketlake.llm.quality import drop_poor
from marketlake.llm.sharding import shard_rows
from marketlake.llm.tables import read, store


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the landed labels, rejects."""
    return drop_poor(docs, read(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, words=3, max_bits=3)


def benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the passages of the landed benchmark out of the texts."""
    return decontaminate(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source as often as its target weight asks for."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the rows into 40 shards of equal size; adds ``shard`` and ``slot``."""
    return shard_rows(docs, shards=40)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("benchmark", benchmark), ("mix", mix), ("shards", shards)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
