"""Fact loads: daily prices, dividends and one-minute bars.

Each load exists in two forms with the same result:

* a per-batch step (``*_batch_rows``) used by the jobs, which upsert one
  staged batch at a time into a stored fact, and
* a whole-history fold (``price_fact``, ``dividend_fact``, ``minute_fact_*``)
  that replays every staged batch in one pass: for each key, the row of the
  latest accepted batch.  Folding many batches is one shuffle on the key
  (with a map-side top-1), not one job per batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import utc_date
from marketlake.operators.dims import date_keys, symbol_ids
from marketlake.operators.keys import batches_with_repeated_keys, latest_per_key
from marketlake.schemas import FACT_MINUTE, FACT_PRICE, OHLC

PRICE_KEYS = ("symbol_id", "date_sk")
PRICE_UPDATE_COLS = ("date", "open", "high", "low", "close", "adj_close", "volume", "load_ts")
DIVIDEND_UPDATE_COLS = ("dividend", "load_ts")
MINUTE_KEYS = ("symbol_id", "ts_utc")
MINUTE_VALUE_COLS = ("open", "high", "low", "close", "volume")

LoadTime = datetime | Column | str | None


def _load_time(load_ts: LoadTime) -> Column:
    """The load-time column: a fixed instant, a column of the input, or now."""
    if load_ts is None:
        return F.current_timestamp()
    if isinstance(load_ts, Column):
        return load_ts
    if isinstance(load_ts, str):
        return F.col(load_ts)
    return F.lit(load_ts).cast("timestamp")


# ----------------------------------------------------------------- daily prices

def filter_batch(staged: DataFrame, *batch_ids: str) -> DataFrame:
    """The rows of one or more staged loads, repeats included (prunes batch_id partitions)."""
    return staged.where(F.col("batch_id").isin(*batch_ids))


def price_batch_rows(batch: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame, load_ts: LoadTime = None) -> DataFrame:
    """A staged price batch mapped to fact rows through both dimensions.

    Symbols and dates match exactly; unknown ones drop out of the inner joins.
    """
    rows = batch.join(symbol_ids(dim_symbol), "symbol").join(date_keys(dim_date), "date_value")
    return rows.select(
        "symbol_id",
        "date_sk",
        F.col("date_value").alias("date"),
        *OHLC,
        "adj_close",
        "volume",
        _load_time(load_ts).alias("load_ts"),
    )


def price_fact(
    staged: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame,
    load_ts: LoadTime = None,
    batch_order: tuple[str, ...] = ("staged_at", "batch_id"),
) -> DataFrame:
    """The price fact after loading every staged batch in ``batch_order``.

    A batch holding some (symbol, date_value) twice is rejected whole; for
    every other key the latest accepted batch's row wins, NULLs included.
    ``load_ts`` may name an input column (for instance the batch's staging
    time) to make the result reproducible.
    """
    rejected = batches_with_repeated_keys(staged, "batch_id", ["symbol", "date_value"])
    accepted = staged.join(rejected, "batch_id", "left_anti")
    latest = latest_per_key(
        accepted, ["symbol", "date_value"], [F.col(c).desc() for c in batch_order]
    )
    return price_batch_rows(latest, dim_symbol, dim_date, load_ts).select(*FACT_PRICE.fieldNames())


# -------------------------------------------------------------------- dividends

def dividend_batch_rows(batch: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame, load_ts: LoadTime = None) -> DataFrame:
    """Normalised dividend rows mapped to fact rows; unknown symbols and dates drop out."""
    rows = batch.join(symbol_ids(dim_symbol), "symbol").join(
        date_keys(dim_date).withColumnRenamed("date_value", "ex_date"), "ex_date"
    )
    return rows.select("symbol_id", "date_sk", "ex_date", "dividend", _load_time(load_ts).alias("load_ts"), "batch_id")


def dividend_fact(
    dividends: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame,
    load_ts: LoadTime = None,
    batch_order: tuple[str, ...] = ("load_ts", "batch_id"),
) -> DataFrame:
    """The dividend fact after loading every normalised dividend batch in order.

    Rows with an unknown symbol or ex-date are dropped first; a batch whose
    remaining rows repeat a (symbol, ex_date) is rejected whole; otherwise the
    latest accepted batch's amount wins.
    """
    order = {f"_order_{i}": F.col(c) for i, c in enumerate(batch_order)}
    rows = (
        dividends.withColumns(order)
        .join(symbol_ids(dim_symbol), "symbol")
        .join(date_keys(dim_date).withColumnRenamed("date_value", "ex_date"), "ex_date")
    )
    rejected = batches_with_repeated_keys(rows, "batch_id", ["symbol_id", "date_sk"])
    accepted = rows.join(rejected, "batch_id", "left_anti")
    latest = latest_per_key(accepted, ["symbol_id", "date_sk"], [F.col(k).desc() for k in order])
    return latest.select(
        "symbol_id", "date_sk", "ex_date", "dividend", _load_time(load_ts).alias("load_ts")
    )


# ------------------------------------------------------------------ load report

def load_report(staged: DataFrame, keys: tuple[str, str], batch_order: tuple[str, ...], dropped: Column, feed: str) -> DataFrame:
    """What each staged batch brought in when all were loaded in ``batch_order``; one row per batch.

    A batch in which rows that are not ``dropped`` share a key is rejected.  A key
    counts as inserted by the first accepted batch that holds it and as replaced by
    later ones, even with equal values.
    """
    per_key = staged.groupBy("batch_id", *keys).agg(
        F.min(F.struct(*batch_order)).alias("_at"), F.count(F.lit(1)).alias("_n"), F.count_if(dropped).alias("_dropped"))
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("_n").alias("rows_staged"), F.sum("_dropped").alias("rows_dropped"),
        F.count_if((F.col("_dropped") == 0) & (F.col("_n") > 1)).alias("repeated_keys"))
    accepted = per_batch.where("repeated_keys = 0").select("batch_id")
    held = per_key.where("_dropped = 0").join(accepted, "batch_id", "left_semi")
    first = held.groupBy(*keys).agg(F.min_by("batch_id", "_at").alias("batch_id"))
    inserted = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("keys_inserted"))
    loaded = held.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_keys"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return per_batch.join(loaded, "batch_id", "left").join(inserted, "batch_id", "left").select(
        F.lit(feed).alias("feed"), "batch_id", "rows_staged", "rows_dropped", "repeated_keys",
        (F.col("repeated_keys") == 0).alias("accepted"), count("keys_inserted").alias("keys_inserted"),
        (count("_keys") - count("keys_inserted")).alias("keys_replaced"))


# ------------------------------------------------------------------ minute bars

def known_symbol_bars(bars: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Bars whose symbol is exactly in the dimension, with its symbol_id."""
    return bars.join(symbol_ids(dim_symbol), "symbol")


def merge_duplicate_bars(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "ts_utc")) -> DataFrame:
    """Collapse bars sharing ``keys``: max open, max high, min low, max close, summed volume.

    Each value ignores NULLs and is NULL only when all are; repeated rows
    count each time.  A plain hash aggregate with map-side partial merging.
    """
    return bars.groupBy(*keys).agg(
        F.max("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.sum("volume").alias("volume"),
    )


def minute_fact_merged(staged: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """The minute fact after the merged load of every staged batch, in batch_id order.

    Per batch, known-symbol bars sharing (symbol, ts_utc) are merged; across
    batches the latest batch holding a key replaces the stored bar whole.
    """
    known = known_symbol_bars(staged, dim_symbol)
    merged = merge_duplicate_bars(known, ("symbol_id", "ts_utc", "batch_id"))
    latest = latest_per_key(merged, list(MINUTE_KEYS), [F.col("batch_id").desc()])
    return latest.select(*FACT_MINUTE.fieldNames())


def failed_unmerged_batches(staged: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """Batch ids the unmerged load rejects: a known-symbol key occurs twice."""
    return batches_with_repeated_keys(known_symbol_bars(staged, dim_symbol), "batch_id", list(MINUTE_KEYS))


def minute_fact_unmerged(staged: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """The minute fact after the unmerged load of every staged batch, in batch_id order.

    A batch repeating a known-symbol key fails and loads nothing; the latest
    successful batch holding a key supplies the bar.
    """
    known = known_symbol_bars(staged, dim_symbol)
    ok = known.join(failed_unmerged_batches(staged, dim_symbol), "batch_id", "left_anti")
    latest = latest_per_key(ok, list(MINUTE_KEYS), [F.col("batch_id").desc()])
    return latest.select(*FACT_MINUTE.fieldNames())


def without_arrival(bars: DataFrame) -> DataFrame:
    """Sets ``seq`` to NULL: a bar merged from several arrivals has no arrival number of its own."""
    return bars.withColumn("seq", F.lit(None).cast("bigint"))


def with_bar_date(fact: DataFrame) -> DataFrame:
    """Adds ``bar_date``, the UTC date of ``ts_utc`` used to partition minute data."""
    return fact.withColumn("bar_date", utc_date("ts_utc"))


def combine_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new minute bars into stored ones, key by key, by staging batch.

    A bar from a newer batch replaces the stored one; a bar from the same batch
    combines with it (largest open, high and close, smallest low, summed
    volume, each ignoring NULLs); a bar from an older batch changes nothing.
    Both inputs hold one row per (symbol_id, ts_utc) with a ``batch_id``.
    """
    keys = list(MINUTE_KEYS)
    s = stored.withColumn("_in_s", F.lit(True)).alias("s")
    n = new.select(*stored.columns).withColumn("_in_n", F.lit(True)).alias("n")
    joined = s.join(n, keys, "full_outer")
    has_s, has_n = F.col("s._in_s").isNotNull(), F.col("n._in_n").isNotNull()
    newer = has_n & (~has_s | (F.col("n.batch_id") > F.col("s.batch_id")))
    same = has_n & has_s & (F.col("n.batch_id") == F.col("s.batch_id"))

    def pick(name: str, combined) -> object:
        return (
            F.when(newer, F.col(f"n.{name}"))
            .when(same, combined)
            .otherwise(F.col(f"s.{name}"))
            .alias(name)
        )

    vol_s, vol_n = F.col("s.volume"), F.col("n.volume")
    combined = {
        "open": F.greatest("s.open", "n.open"),
        "high": F.greatest("s.high", "n.high"),
        "low": F.least("s.low", "n.low"),
        "close": F.greatest("s.close", "n.close"),
        "volume": F.when(vol_s.isNull() & vol_n.isNull(), F.lit(None).cast("bigint")).otherwise(
            F.coalesce(vol_s, F.lit(0)) + F.coalesce(vol_n, F.lit(0))
        ),
    }
    out = []
    for name in stored.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in combined:
            out.append(pick(name, combined[name]))
        else:
            out.append(pick(name, F.col(f"s.{name}")))
    return joined.select(*out)
