"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import store


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """``arcs`` (u, v) with m, the smallest of u and its neighbours.

    The smallest ones are written before they are joined: Spark splits a join at a hub
    with many arcs only if neither side comes straight from an aggregate.
    """
    least = store(arcs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m")), "smallest")
    return arcs.join(least, F.col("u") == F.col("of")).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): ``root`` is the smallest node it can reach.

    Each step keeps the components and at most as many edges, and the graph ends
    as stars around the roots after about log(n) steps.  Every step is written to
    the shared folder.
    """
    now = store(edges.where("a != b").select("a", "b"), "links")
    seen = None
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(now.select("b", "a"))
        large = _to_smallest(both).where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        small = _to_smallest(down)
        small = small.select(F.col("m").alias("a"), F.col("v").alias("b")).union(small.select("m", "u"))
        now = store(small.where("a != b").distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("b").alias("node"), F.col("a").alias("root"))
        seen = state
