"""Key-level building blocks: latest row per key, repeated keys, symbol lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Symbols = str | Sequence[str] | DataFrame | None


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (pass descending columns).

    Written as ``row_number() = 1`` so Spark plans a WindowGroupLimit: each
    map task keeps only its best row per key before the shuffle, so a key
    holding a large share of the rows moves one row per task, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once in ``df``, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def batches_with_repeated_keys(df: DataFrame, batch_col: str, keys: Sequence[str]) -> DataFrame:
    """Distinct batch ids whose rows hold some key more than once."""
    return repeated_keys(df, [batch_col, *keys]).select(batch_col).distinct()


def restrict_symbols(df: DataFrame, symbols: Symbols, col: str = "symbol") -> DataFrame:
    """Rows whose ``col`` is exactly one of ``symbols``; all rows for None.

    A literal list becomes an ``IN`` filter that reaches the Parquet scan; a
    DataFrame of symbols becomes a semi join, which AQE turns into a broadcast
    when the list is small.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.col(symbols.columns[0]).alias(col)).distinct()
        return df.join(wanted, col, "left_semi").select(*df.columns)
    if isinstance(symbols, str):
        symbols = [symbols]
    return df.where(F.col(col).isin(list(symbols)))
