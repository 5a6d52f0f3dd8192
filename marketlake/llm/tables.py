"""Small helpers shared by the operators: reading landed text tables, cutting lineage, checked broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not the whole lineage.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def labelled_sample(df: DataFrame, label: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null ``label``, or all if it has fewer, chosen by a hash of the id."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.pmod(F.xxhash64(F.lit(5), id_col), F.lit(1 << 20)) / (1 << 20)
    kept = [(F.col(label) == r[label]) & (share < min(1.0, per_label / r["count"])) for r in counts]
    return df.where(reduce(Column.__or__, kept, F.lit(False)))
