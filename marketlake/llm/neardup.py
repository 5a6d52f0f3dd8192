"""Near-duplicate documents by SimHash.

A bit of the fingerprint is set where more than half of a text's shingle hashes
have it.  Two fingerprints are linked if they differ in few bits.  To find the
links without comparing all pairs, each fingerprint is mapped to the bit count
of every two-bit segment; the Manhattan distance of two such vectors never
exceeds the number of differing bits.  The vector is kept in unary (a segment's
set bits moved to its low end), where that distance is the bit count of an XOR.

With at most ``d`` differing bits and ``d // 2 + 1`` groups of segments, some
group has a distance of at most one.  So the cells of the grid are a group's
counts, and a range join meets each cell with itself and with the cells one
count below.  What passes the Manhattan bound is compared bit by bit.

Equal fingerprints are one node: copies of a text, however many, add no pairs.
A null text counts as empty; texts without words have fingerprint zero.  A row
without an id belongs to a component but cannot name one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.components import connected_components
from marketlake.llm.tables import read, store

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
LOW_BITS = 0x5555555555555555


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    parts = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not parts:
        return 0
    rows = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[lo:lo + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def unary_counts(fp: Column) -> Column:
    """Each two-bit segment's bit count in unary: 00, 01 or 11."""
    high = F.shiftrightunsigned(fp, 1)
    return (fp.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))).bitwiseOR(
        F.shiftleft(fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS)), 1))


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, fp; each fp once) that differ in at most ``max_bits`` bits."""
    groups = max_bits // 2 + 1
    if groups < 2:
        groups = 2
    bounds = [32 * g // groups for g in range(groups + 1)]
    counts = nodes.withColumn("counts", unary_counts(F.col("fp")))
    cells, below = [], []
    for lo, hi in zip(bounds, bounds[1:]):
        cell = F.col("counts").bitwiseAND(F.lit(signed(sum(3 << 2 * s for s in range(lo, hi)))))
        cells.append(cell)
        below.append(cell)
        for s in range(lo, hi):
            one, two = F.lit(signed(1 << 2 * s)), F.lit(signed(2 << 2 * s))
            top = F.when(cell.bitwiseAND(two) != 0, two).when(cell.bitwiseAND(one) != 0, one)
            below.append(cell.bitwiseXOR(top))
    home = counts.select(F.explode(F.array(*cells)).alias("cell"), F.col("node").alias("a"), F.col("fp").alias("fa"), F.col("counts").alias("ca"))
    near = counts.select(F.explode(F.array_compact(F.array(*below))).alias("cell"), F.col("node").alias("b"), F.col("fp").alias("fb"), F.col("counts").alias("cb"))
    bound = F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= max_bits
    exact = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    found = home.hint("shuffle_merge").join(near, (home.cell == near.cell) & (F.col("a") != F.col("b")) & bound & exact)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fp and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.
    """
    prints = store(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "simhash")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = connected_components(links(nodes.where("node is not null"), max_bits))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    named = store(named, "simhash-groups")  # read anew, so that Spark can split the join at a text with many copies
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one of each component, that with the smallest id.

    A row without an id comes after all others; of rows that share the smallest id, any one stays.
    """
    # Written, so that keys never change; the row is held apart from them, whatever its columns are called.
    rows = store(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), words, max_bits)
    found = rows.select("key", "row.doc_id").join(found.select(F.col("doc_id").alias("of"), "component_id"), F.col("key") == F.col("of"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = found.groupBy("component_id").agg(first).select(F.col("first.key").alias("kept"))
    return rows.join(kept, F.col("key") == F.col("kept"), "left_semi").select("row.*")


def near_duplicates_landed(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of each landed document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
