"""Deal rows into shards as a uniform shuffle with exact shard sizes.

Rows fall into buckets by a seeded hash.  A communication matrix with fixed
margins, drawn from the multivariate hypergeometric distribution, says how many
rows each bucket sends to each shard, exactly as a uniform shuffle of all rows
would.  Every bucket permutes its rows and deals them out by its row of the
matrix; every shard permutes what it receives.  Shard sizes differ by at most
one row.

Buckets stay small however long the table is.  So the matrix is drawn in two
steps: first for regions of ``REGION`` buckets, then each region shares out its
part in a task of its own.  Only the counts of regions pass through the driver.

Nulls are ordinary values, repeated rows are dealt one by one, and an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.tables import read, small_side, store

REGION = 4096
# numpy draws hypergeometric counts for populations below 10**9.
STRATUM = 500_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn without replacement are good, for populations of any size.

    Each item is taken with the same probability; then the few that are missing or too many are drawn in the same way.
    """
    if good + bad <= STRATUM:
        return int(rng.hypergeometric(good, bad, sample))
    if sample < 32:
        found = 0
        for drawn in range(sample):
            found += int(rng.integers(good + bad - drawn) < good - found)
        return found
    share = sample / (good + bad)
    x, y = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
    if x + y > sample:
        return x - hypergeometric(rng, x, y, x + y - sample)
    return x + hypergeometric(rng, good - x, bad - y, sample - x - y)


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each bucket sends to each shard; columns differ by at most one in sum."""
    each, extra = divmod(sum(counts), shards)
    return shared_out(counts, each + (np.arange(shards) < extra).astype(np.int64), np.random.default_rng(seed))


def shared_out(counts: list[int], room: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows that each bucket sends to each shard, where a shard takes ``room`` rows of these buckets.

    Beyond ``STRATUM`` rows, neighbouring buckets form strata: first each stratum draws its rows' shards, then its buckets share them.
    """
    shards = len(room)
    out, lo = np.zeros((len(counts), shards), dtype=np.int64), 0
    while lo < len(counts):
        hi = lo + 1
        while hi < len(counts) and sum(counts[lo:hi + 1]) <= STRATUM:
            hi += 1
        left, rows, others = room.copy(), sum(counts[lo:hi]), int(room.sum())
        for s in range(shards if hi < len(counts) else 0):  # the last stratum takes all that is left
            others -= int(room[s])
            left[s] = hypergeometric(rng, int(room[s]), others, rows)
            rows -= int(left[s])
        room = room - left
        for b in range(lo, hi - 1):
            out[b] = rng.multivariate_hypergeometric(left, counts[b], method="marginals")
            left -= out[b]
        out[hi - 1] = left
        lo = hi
    return out


def bucket_shares(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each bucket of ``sizes`` (bucket, n): ``cuts``, how many of its rows go to each shard or one before it."""
    sizes = sizes.withColumn("region", F.floor(F.col("bucket") / REGION))
    regions = sorted(sizes.groupBy("region").agg(F.sum("n")).collect())
    matrix = communication_matrix([n for _, n in regions], shards, seed)
    rooms = sizes.sparkSession.createDataFrame([(r, row) for (r, _), row in zip(regions, matrix.tolist())], "region long, room array<long>")

    def share(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("bucket")
        rng = np.random.default_rng([seed, int(table["region"].iloc[0])])
        dealt = shared_out(table["n"].tolist(), np.array(table["room"].iloc[0]), rng)
        return pd.DataFrame({"of": table["bucket"], "cuts": np.cumsum(dealt, axis=1).tolist()})

    return sizes.join(rooms, "region").groupBy("region").applyInPandas(share, "of long, cuts array<long>")


def shard_rows(rows: DataFrame, shards: int = 40, bucket_rows: int = 1000, seed: int = 29) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard, from 0).

    Columns of these names are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    mark = F.xxhash64(F.lit(seed), *[c for c in names if dict(rows.dtypes)[c].split("<")[0] != "map"])
    held = rows.select(F.struct(*names).alias("row"), mark.alias("mark"))
    buckets = max(1, -(-held.count() // bucket_rows))
    held = held.withColumn("bucket", F.pmod("mark", F.lit(buckets)))
    sizes = store(held.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket-sizes")
    cuts = small_side(store(bucket_shares(sizes, shards, seed), "bucket-shares"))

    rank = F.row_number().over(W.partitionBy("bucket").orderBy(F.xxhash64(F.lit(seed + 1), "mark"), "mark"))
    dealt = held.withColumn("rank", rank).join(cuts, F.col("bucket") == F.col("of"))
    dealt = dealt.select("row", F.size(F.filter("cuts", lambda c: c < F.col("rank"))).alias("shard"),
                         F.xxhash64(F.lit(seed + 2), "mark", "rank").alias("key"))
    # A shard is permuted in slices of its key range, so that no task holds a whole shard.
    dealt = dealt.withColumn("slice", F.shiftright("key", 40) % max(1, buckets // shards))
    before = F.sum("n").over(W.partitionBy("in_shard").orderBy("in_slice").rowsBetween(W.unboundedPreceding, -1))
    offsets = dealt.groupBy(F.col("shard").alias("in_shard"), F.col("slice").alias("in_slice")).agg(F.count(F.lit(1)).alias("n"))
    offsets = small_side(offsets.withColumn("before", F.coalesce(before, F.lit(0))))
    place = F.row_number().over(W.partitionBy("shard", "slice").orderBy("key"))
    placed = dealt.withColumn("place", place).join(
        offsets, (F.col("shard") == F.col("in_shard")) & (F.col("slice") == F.col("in_slice")))
    return placed.select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def shard_landed(spark: SparkSession, root: str) -> DataFrame:
    """Deal the landed documents, texts and all, into 40 shards; where each one is, with its size and checksum.

    Both are taken from the dealt documents.  The size is in bytes, with 16 more for the record.
    """
    shards = shard_rows(read(spark, root, "documents"), shards=40)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
