"""Dashboard queries over the marts: slices, bounds, rankings and derived metrics.

Each returns a lazy DataFrame; only the caller collects.  Per-symbol top-n
selections are ``row_number() <= n`` filters, which Spark plans as a
WindowGroupLimit (a partial limit before the shuffle), and bounds are plain
aggregates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keys import Symbols, restrict_symbols

DateLike = date | str | Column


def _lit_date(d: DateLike) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def _between(col: str, start: DateLike | None, end: DateLike | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= _lit_date(start))
    if end is not None:
        cond = cond & (F.col(col) <= _lit_date(end))
    return cond


def filter_prices(prices: DataFrame, symbols: Symbols, start: DateLike, end: DateLike) -> DataFrame:
    """Daily prices of the listed symbols with ``start <= date_value <= end``."""
    return restrict_symbols(prices, symbols).where(_between("date_value", start, end))


def dividends_in_range(dividends: DataFrame, symbols: Symbols, start: DateLike, end: DateLike) -> DataFrame:
    """Dividends of the listed symbols in an inclusive ex-date range, newest first."""
    return (
        restrict_symbols(dividends, symbols)
        .where(_between("ex_date", start, end))
        .select("symbol", "name", "ex_date", "dividend")
        .orderBy(F.col("ex_date").desc())
    )


def intraday_for_symbol(last_30m: DataFrame, symbol: str, limit: int | None = None) -> DataFrame:
    """One symbol's bars of the trailing window, oldest first.

    ``limit`` is accepted for callers that pass one and deliberately ignored:
    every bar of the window is returned.
    """
    return last_30m.where(F.col("symbol") == F.lit(symbol)).orderBy("ts_utc")


def returns_in_range(returns: DataFrame, symbol: str, date_from: DateLike, date_to: DateLike) -> DataFrame:
    """One symbol's returns rows in an inclusive date range, oldest first.

    The filter sits above the windows, so every value is the one computed
    over the symbol's whole history.
    """
    return (
        returns.where(F.col("symbol") == F.lit(symbol))
        .where(_between("trade_date", date_from, date_to))
        .orderBy("trade_date")
    )


def candles_for_day(candles: DataFrame, symbol: str, trade_date: DateLike) -> DataFrame:
    """One symbol's candles of one trading day, in time order."""
    return (
        candles.where((F.col("symbol") == F.lit(symbol)) & (F.col("trade_date") == _lit_date(trade_date)))
        .select("ts_5m", "open_5m", "high_5m", "low_5m", "close_5m", "volume_5m")
        .orderBy("ts_5m")
    )


def candles_latest_day(candles: DataFrame) -> DataFrame:
    """Each symbol's candles of its most recent trading day in the mart.

    The latest day per symbol is an aggregate (one row per symbol), joined
    back on (symbol_id, trade_date), so no symbol's candles are gathered into
    one task.
    """
    latest = candles.groupBy("symbol_id").agg(F.max("trade_date").alias("trade_date"))
    return (
        candles.join(latest, ["symbol_id", "trade_date"], "left_semi")
        .select("symbol", "trade_date", "ts_5m", "open_5m", "high_5m", "low_5m", "close_5m", "volume_5m")
        .orderBy("symbol", "ts_5m")
    )


def dividend_close(dividends: DataFrame, prices: DataFrame) -> DataFrame:
    """Each dividend with the close of its symbol on exactly its ex-date (NULL if none)."""
    closes = prices.select("symbol_id", F.col("date_value").alias("ex_date"), "close")
    return dividends.join(closes, ["symbol_id", "ex_date"], "left").select(
        "symbol", "ex_date", "dividend", "close"
    )


def dividend_history_with_close(with_close: DataFrame, symbols: Symbols, start: DateLike, end: DateLike) -> DataFrame:
    """Dividends with their ex-date close for the listed symbols and range, newest first."""
    return (
        restrict_symbols(with_close, symbols)
        .where(_between("ex_date", start, end))
        .orderBy(F.col("ex_date").desc())
    )


def volume_by_day(prices: DataFrame) -> DataFrame:
    """Total volume per (date_value, symbol); 0 when every volume is NULL."""
    return (
        prices.groupBy("date_value", "symbol")
        .agg(F.coalesce(F.sum("volume"), F.lit(0).cast("bigint")).alias("volume"))
        .orderBy("date_value")
    )


def list_symbols(df: DataFrame) -> DataFrame:
    """Distinct symbols in code-point order."""
    return df.select("symbol").distinct().orderBy("symbol")


def default_symbols(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct symbols (all if fewer), ascending."""
    return list_symbols(df).limit(n)


def date_bounds(prices: DataFrame) -> DataFrame:
    """One row: the earliest and latest ``date_value`` over all symbols."""
    return prices.agg(F.min("date_value").alias("min_date"), F.max("date_value").alias("max_date"))


def symbol_date_bounds(returns: DataFrame) -> DataFrame:
    """Earliest and latest trade date of each symbol."""
    return returns.groupBy("symbol").agg(
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date")
    )


def default_date_range(returns: DataFrame, days: int = 180) -> DataFrame:
    """Per symbol: the last ``days`` calendar days of its data, clamped to its first date."""
    bounds = symbol_date_bounds(returns)
    return bounds.select(
        "symbol",
        F.greatest(F.col("min_date"), F.date_sub("max_date", days)).alias("date_from"),
        F.col("max_date").alias("date_to"),
    )


def latest_metrics(prices: DataFrame) -> DataFrame:
    """Per symbol with two or more rows: last and previous close and their change.

    ``change_pct`` is the change over the previous close times 100 in double
    precision, NULL when the previous close is 0; both changes are NULL when
    either close is.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date_value").desc())
    ranked = prices.select(
        "symbol",
        "date_value",
        "close",
        "volume",
        F.row_number().over(w).alias("_rank"),
        F.lead("close").over(w).alias("prev_close"),
        F.lead("date_value").over(w).alias("_prev_date"),
    )
    last = ranked.where("_rank = 1 AND _prev_date IS NOT NULL")
    change = F.col("close") - F.col("prev_close")
    return last.select(
        "symbol",
        F.col("close").alias("last_close"),
        "prev_close",
        change.alias("change_abs"),
        (F.try_divide(change.cast("double"), F.col("prev_close").cast("double")) * F.lit(100.0)).alias("change_pct"),
        F.col("volume").alias("last_volume"),
        F.col("date_value").alias("last_date"),
    )


def tick_delta(last_30m: DataFrame) -> DataFrame:
    """Close minus the previous bar's close within the window; NULL for each first bar."""
    w = Window.partitionBy("symbol").orderBy("ts_utc")
    return last_30m.select(
        "symbol", "ts_utc", "close", (F.col("close") - F.lag("close").over(w)).alias("delta_close")
    )


def sort_history(prices: DataFrame, newest_first: bool) -> DataFrame:
    """All rows by date ascending, or by symbol ascending then date descending."""
    if newest_first:
        return prices.orderBy(F.col("symbol").asc(), F.col("date_value").desc())
    return prices.orderBy("date_value")


def newest_per_symbol(df: DataFrame, time_col: str, n: int) -> DataFrame:
    """The ``n`` newest rows of each symbol by ``time_col``."""
    w = Window.partitionBy("symbol").orderBy(F.col(time_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def recent_quotes(prices: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest daily rows of each symbol, newest first."""
    return (
        newest_per_symbol(prices, "date_value", n)
        .select("symbol", "date_value", "open", "high", "low", "close", "adj_close", "volume")
        .orderBy(F.col("symbol"), F.col("date_value").desc())
    )


def recent_ticks(last_30m: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest bars of each symbol in the trailing window, newest first."""
    return newest_per_symbol(last_30m, "ts_utc", n).orderBy(F.col("symbol"), F.col("ts_utc").desc())


def tail_ticks(deltas: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` bars of each symbol with their delta, oldest first."""
    return newest_per_symbol(deltas, "ts_utc", n).orderBy("symbol", "ts_utc")


def returns_pct(returns: DataFrame) -> DataFrame:
    """The returns mart plus daily return and volatility in percent."""
    return returns.withColumns(
        {
            "daily_return_pct": F.col("daily_return") * F.lit(100.0),
            "vol_20d_pct": F.col("vol_20d_annualized") * F.lit(100.0),
        }
    )


def returns_page_default(returns: DataFrame, days: int = 180) -> DataFrame:
    """Every symbol's returns over its default range, with percent columns."""
    ranges = default_date_range(returns, days)
    pct = returns_pct(returns)
    in_range = pct.join(ranges, "symbol").where(
        (F.col("trade_date") >= F.col("date_from")) & (F.col("trade_date") <= F.col("date_to"))
    )
    return in_range.select(
        "symbol", "trade_date", "close", "sma_20", "sma_50", "daily_return_pct", "vol_20d_pct"
    ).orderBy("symbol", "trade_date")
