"""Symbol and date dimensions, extended insert-only from staged daily quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import date_key, date_parts
from marketlake.schemas import DIM_DATE


def load_dim_symbol(
    staged: DataFrame,
    existing: DataFrame | None = None,
    listings: DataFrame | None = None,
    batch_order: tuple[str, ...] = ("staged_at", "batch_id"),
) -> DataFrame:
    """The symbol dimension extended with every staged symbol not yet in it.

    Returns the whole dimension: existing rows unchanged plus the new symbols.
    New ids continue from the stored maximum, in order of the first batch
    (by ``batch_order``) holding the symbol, then the symbol's code points.
    Symbols match as exact text.  ``name`` is the listing's name for the
    identical symbol, NULL when there is no listing.

    The only unpartitioned step is the numbering window, which sees the new
    symbols alone (one row each), never the staged rows.
    """
    first_seen = staged.groupBy("symbol").agg(
        F.min(F.struct(*batch_order)).alias("_first")
    ).where(F.col("symbol").isNotNull())
    if existing is None:
        new, base = first_seen, F.lit(0)
    else:
        new = first_seen.join(existing.select("symbol"), "symbol", "left_anti")
        base = existing.select(F.coalesce(F.max("symbol_id"), F.lit(0))).scalar()
    order = [F.col(f"_first.{c}") for c in batch_order] + [F.col("symbol")]
    numbered = new.withColumn(
        "symbol_id", (base + F.row_number().over(Window.orderBy(*order))).cast("int")
    )
    if listings is not None:
        names = listings.select("symbol", "name")
        numbered = numbered.join(names, "symbol", "left")
    else:
        numbered = numbered.withColumn("name", F.lit(None).cast("string"))
    added = numbered.select("symbol_id", "symbol", "name")
    if existing is None:
        return added
    return existing.select("symbol_id", "symbol", "name").unionByName(added)


def load_dim_date(staged: DataFrame, existing: DataFrame | None = None, date_col: str = "date_value") -> DataFrame:
    """The date dimension extended with every staged date not yet in it.

    It holds observed quote dates only, not a full calendar.
    """
    dates = (
        staged.select(F.col(date_col).alias("date_value"))
        .where(F.col("date_value").isNotNull())
        .distinct()
    )
    if existing is not None:
        dates = dates.join(existing.select("date_value"), "date_value", "left_anti")
    added = dates.select(
        date_key("date_value").alias("date_sk"),
        "date_value",
        *(col.alias(name) for name, col in date_parts("date_value").items()),
    )
    if existing is None:
        return added
    return existing.select(*DIM_DATE.fieldNames()).unionByName(added)


def symbol_ids(dim_symbol: DataFrame) -> DataFrame:
    return dim_symbol.select("symbol_id", "symbol")


def date_keys(dim_date: DataFrame) -> DataFrame:
    return dim_date.select("date_sk", "date_value")
