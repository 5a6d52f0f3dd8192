"""Keyed upsert on plain Parquet tables.

``upsert`` is the relational core: a full outer join on the keys with a
presence flag, so a NULL in an update overwrites the stored value (a
``coalesce`` would silently keep the old one).  ``upsert_partitions`` applies
it to a stored table, reading and rewriting only the partitions the updates
touch; any number of writers may do so at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.keys import repeated_keys
from marketlake.sources import versions


class RepeatedKeyError(ValueError):
    """An upsert input holds some key more than once."""


def check_unique(df: DataFrame, keys: Sequence[str], label: str) -> None:
    """Raise ``RepeatedKeyError`` when ``df`` holds a key twice (an action)."""
    sample = repeated_keys(df, keys).limit(3).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise RepeatedKeyError(f"{label} holds repeated keys {tuple(keys)}: {shown}")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of existing keys.

    NULLs in ``updates`` overwrite.  Target rows whose key is absent from the
    updates are kept unchanged.  Target columns outside ``update_cols`` keep
    their stored value for existing keys and take the update's value (or
    NULL) for new keys.  Both inputs must be unique on ``keys``.
    """
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    u = updates.withColumn("_in_u", F.lit(True)).alias("u")
    joined = t.join(u, keys, "full_outer")
    in_u = F.coalesce(F.col("u._in_u"), F.lit(False))
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in update_cols:
            out.append(F.when(in_u, F.col(f"u.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name in updates.columns:
            new_key = F.col("t._in_t").isNull()
            out.append(F.when(new_key, F.col(f"u.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}"))
    return joined.select(*out)


def upsert_newer(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Per key, the update when its ``version_col`` is at least the stored one's, else the stored row.

    A stored row without a version gives way to any update.

    With versions that only grow (batch ids in time order, arrival sequence
    numbers), the result does not depend on the order in which updates are
    applied, and re-applying an update changes nothing.
    """
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    u = updates.select(*target.columns).withColumn("_in_u", F.lit(True)).alias("u")
    joined = t.join(u, keys, "full_outer")
    take_u = F.col("u._in_u").isNotNull() & (
        F.col(f"t.{version_col}").isNull() | (F.col(f"u.{version_col}") >= F.col(f"t.{version_col}"))
    )
    out = [
        F.col(c) if c in keys else F.when(take_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        for c in target.columns
    ]
    return joined.select(*out)


Merge = Callable[[DataFrame, DataFrame], DataFrame]


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    updates: DataFrame,
    partition_col: str,
    merge: Merge,
    touched: list | None = None,
    order: Sequence[str] = (),
) -> list:
    """Merge ``updates`` into the stored partitions they touch and rewrite only those.

    The touched partition values (a short list: years or days) are collected, so
    that only these partitions are read; callers that already know them pass
    ``touched``.  If another writer stores one of them first, the updates are merged
    again with what it stored.  Returns the touched partition values.
    """
    if touched is None:
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return []
    values = {str(v) for v in touched}

    def merged(base: versions.Version) -> DataFrame:
        stored = versions.read(spark, path, schema, base, values.__contains__)
        return merge(stored, updates.select(*schema.fieldNames()))

    versions.rewrite(spark, path, partition_col, merged, {f"{partition_col}={v}" for v in values}, order)
    return sorted(touched)


def upsert_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_col: str,
    fail_on_repeats: bool = True,
    touched: list | None = None,
    order: Sequence[str] = (),
) -> list:
    """Upsert ``updates`` into the table at ``path``, rewriting touched partitions only.

    ``schema`` includes ``partition_col``, which ``updates`` must carry too.
    Raises ``RepeatedKeyError`` before writing anything when the updates
    repeat a key.  Returns the touched partition values.
    """
    if fail_on_repeats:
        check_unique(updates, keys, "update batch")
    return rewrite_partitions(
        spark, path, schema, updates, partition_col,
        lambda stored, new: upsert(stored, new, keys, update_cols),
        touched, order,
    )
