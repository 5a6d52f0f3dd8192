"""Data rules of the warehouse, checked on staged data as violation counts.

The rules a database would enforce as NOT NULL, UNIQUE and foreign-key
constraints become one aggregate each: a row per rule with the number of
violating rows, zero included.  Reference rules are anti-joins against the
distinct keys of the referenced table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import ex_date_from_text


def count_where(df: DataFrame, rule: str, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, as (rule, violations)."""
    return df.agg(F.count_if(condition).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def count_repeats(df: DataFrame, rule: str, keys: list[str | Column]) -> DataFrame:
    """Rows beyond the first per key, as (rule, violations)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit(rule).alias("rule"), "violations")


def count_unknown(df: DataFrame, rule: str, col: str, referenced: DataFrame, ref_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not among ``referenced.ref_col``."""
    keys = referenced.select(F.col(ref_col).alias(col)).distinct()
    missing = df.join(keys, col, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def check_constraints(quotes: DataFrame, dividends: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per rule with its violation count, over staged quotes, dividends and bars."""
    divs = dividends.withColumn("ex_date", ex_date_from_text("ex_time"))
    checks = [
        count_where(quotes, "quotes_key_not_null", F.col("symbol").isNull() | F.col("date_value").isNull()),
        count_repeats(quotes, "quotes_key_unique", ["batch_id", "symbol", "date_value"]),
        count_repeats(divs, "dividends_key_unique", ["batch_id", "symbol", "ex_date"]),
        count_unknown(divs, "dividends_symbol_known", "symbol", quotes, "symbol"),
        count_unknown(divs, "dividends_date_known", "ex_date", quotes, "date_value"),
        count_where(bars, "bars_key_not_null", F.col("symbol").isNull() | F.col("ts_utc").isNull()),
        count_unknown(bars, "bars_symbol_known", "symbol", quotes, "symbol"),
    ]
    return reduce(DataFrame.unionByName, checks)
