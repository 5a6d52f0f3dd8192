"""The warehouse marts: daily prices, dividends, returns, candles, trailing window.

All are plain DataFrame plans.  The dimensions are small (one row per symbol
or quoted day) and Spark broadcasts them on its own once their size is known;
the large inputs are only ever shuffled on their own keys.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import date_key, lookback, safe_ratio, time_bucket, utc_date

TRADING_DAYS_PER_YEAR = 252


# ---------------------------------------------------------------- daily marts

def price_daily(fact_price: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily prices with symbol, company name and calendar date attached."""
    return (
        fact_price.join(dim_symbol.select("symbol_id", "symbol", "name"), "symbol_id")
        .join(dim_date.select("date_sk", "date_value"), "date_sk")
        .select(
            "symbol_id", "symbol", "name", "date_sk", "date_value",
            "open", "high", "low", "close", "adj_close", "volume",
        )
    )


def dividend_daily(fact_dividend: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Dividends with symbol and name; ``ex_date`` comes from the date dimension."""
    return (
        fact_dividend.select("symbol_id", "date_sk", "dividend")
        .join(dim_symbol.select("symbol_id", "symbol", "name"), "symbol_id")
        .join(dim_date.select("date_sk", F.col("date_value").alias("ex_date")), "date_sk")
        .select("symbol_id", "symbol", "name", "date_sk", "ex_date", "dividend")
    )


def _history(fact_price: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (
        fact_price.select("symbol_id", "date_sk", "close", "adj_close")
        .join(dim_symbol.select("symbol_id", "symbol"), "symbol_id")
        .join(dim_date.select("date_sk", F.col("date_value").alias("trade_date")), "date_sk")
    )


def _by_symbol() -> Window:
    return Window.partitionBy("symbol_id").orderBy("trade_date")


def trailing_mean(value: Column | str, rows: int) -> Column:
    """Mean of the non-NULL values over this row and the ``rows - 1`` before it.

    Computed as an exact decimal sum over a count, then one double division,
    so it does not depend on summation order.  Short frames at the start of a
    series still give a value; it is NULL only when every value is NULL.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    frame = _by_symbol().rowsBetween(-(rows - 1), 0)
    value = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(value).over(frame).cast("double"), F.count(value).over(frame).cast("double"))


def simple_return(close: Column, prev: Column) -> Column:
    """close / prev - 1 in double precision; NULL when prev is 0 or either is NULL."""
    return safe_ratio(close, prev) - F.lit(1.0)


def log_return(close: Column, prev: Column) -> Column:
    """ln(close / prev) in double precision; NULL when prev is 0, close is 0 or either is NULL."""
    ratio = safe_ratio(close, prev)
    return F.when(ratio > 0, F.ln(ratio))


def annualized_volatility(returns: Column | str, rows: int = 20, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Sample standard deviation of the non-NULL returns over ``rows`` rows, times sqrt(periods).

    NULL while the frame holds fewer than two returns.
    """
    frame = _by_symbol().rowsBetween(-(rows - 1), 0)
    returns = F.col(returns) if isinstance(returns, str) else returns
    return F.stddev_samp(returns).over(frame) * F.lit(math.sqrt(periods))


def returns_daily(fact_price: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per symbol and trading day: simple and log return, SMA 20/50, annualized 20-row volatility.

    Rows are ordered by trade date within a symbol; frames count rows, not
    days, and gaps are not filled.  ``close`` drives everything.  Every window
    shares one partitioning and ordering, so the plan has a single shuffle on
    ``symbol_id`` and one sort.
    """
    w = _by_symbol()
    base = _history(fact_price, dim_symbol, dim_date)
    prev = F.lag("close").over(w)
    with_returns = base.withColumns(
        {
            "daily_return": simple_return(F.col("close"), prev),
            "log_return": log_return(F.col("close"), prev),
            "sma_20": trailing_mean("close", 20),
            "sma_50": trailing_mean("close", 50),
        }
    )
    return with_returns.withColumn(
        "vol_20d_annualized", annualized_volatility("daily_return")
    ).select(
        "symbol_id", "symbol", "date_sk", "trade_date", "close", "adj_close",
        "daily_return", "log_return", "sma_20", "sma_50", "vol_20d_annualized",
    )


def moving_average(fact_price: DataFrame, dim_date: DataFrame, rows: int) -> DataFrame:
    """Trailing mean of close over ``rows`` rows per symbol, by trade date."""
    base = fact_price.select("symbol_id", "date_sk", "close").join(
        dim_date.select("date_sk", F.col("date_value").alias("trade_date")), "date_sk"
    )
    return base.select("symbol_id", "date_sk", "trade_date", trailing_mean("close", rows).alias("sma"))


def rolling_volatility(returns: DataFrame, rows: int = 20, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Annualized rolling volatility of ``daily_return`` over ``rows`` rows per symbol."""
    return returns.select(
        "symbol_id", "date_sk", "trade_date",
        annualized_volatility("daily_return", rows, periods).alias("volatility"),
    )


# ------------------------------------------------------------- intraday marts

def candles(fact_minute: DataFrame, minutes: int = 5) -> DataFrame:
    """OHLCV per symbol_id and bucket of ``minutes``, before any calendar join.

    open is the earliest bar's open and close the latest bar's close (NULL
    when that bar's value is NULL); high, low and volume ignore NULLs.  One
    hash aggregate on (symbol_id, bucket) with map-side partial aggregation;
    the grouping key includes the time bucket, so one busy symbol spreads over
    many groups.
    """
    bucketed = fact_minute.withColumn("ts_5m", time_bucket("ts_utc", minutes))
    return bucketed.groupBy("symbol_id", "ts_5m").agg(
        F.min_by("open", "ts_utc").alias("open_5m"),
        F.max("high").alias("high_5m"),
        F.min("low").alias("low_5m"),
        F.max_by("close", "ts_utc").alias("close_5m"),
        F.sum("volume").alias("volume_5m"),
    )


def bucket_edges(fact_minute: DataFrame, minutes: int = 5) -> DataFrame:
    """Numbers the bars of each bucket from both ends: ``rn_open`` from the earliest, ``rn_close`` from the latest.

    Two rankings over (symbol_id, bucket) share one shuffle.  ``candles`` gets
    the opening and closing values from ``min_by``/``max_by`` in a single
    aggregate, without ranking.
    """
    bucketed = fact_minute.withColumn("ts_5m", time_bucket("ts_utc", minutes))
    bucket = Window.partitionBy("symbol_id", "ts_5m")
    return bucketed.withColumns({"rn_open": F.row_number().over(bucket.orderBy(F.col("ts_utc").asc())),
                                 "rn_close": F.row_number().over(bucket.orderBy(F.col("ts_utc").desc()))})


CANDLE_COLUMNS = (
    "symbol_id", "symbol", "date_sk", "trade_date", "ts_5m",
    "open_5m", "high_5m", "low_5m", "close_5m", "volume_5m",
)


def attach_trade_date(candle_rows: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Joins each candle's UTC date to the date dimension; unknown days drop out."""
    dated = candle_rows.withColumn("trade_date", utc_date("ts_5m"))
    return dated.join(
        dim_date.select("date_sk", F.col("date_value").alias("trade_date")), "trade_date"
    )


def ohlcv_5m(
    fact_minute: DataFrame,
    dim_symbol: DataFrame,
    dim_date: DataFrame | None = None,
    minutes: int = 5,
    require_calendar: bool = True,
) -> DataFrame:
    """The candle mart: one row per (symbol_id, bucket) holding at least one bar.

    With ``require_calendar`` (the default) a candle is kept only when its UTC
    date is in the date dimension, which supplies ``date_sk`` and
    ``trade_date``.  Without it, every bucket gives a row and the date key is
    computed from the UTC date, for sessions not yet in the dimension.
    """
    rows = candles(fact_minute, minutes)
    if require_calendar:
        if dim_date is None:
            raise ValueError("dim_date is required when require_calendar is set")
        dated = attach_trade_date(rows, dim_date)
    else:
        trade_date = utc_date("ts_5m")
        dated = rows.withColumns({"trade_date": trade_date, "date_sk": date_key(trade_date)})
    return dated.join(dim_symbol.select("symbol_id", "symbol"), "symbol_id").select(*CANDLE_COLUMNS)


def intraday_last_30m(
    fact_minute: DataFrame,
    dim_symbol: DataFrame,
    as_of: datetime | Column | None = None,
    minutes: int = 30,
) -> DataFrame:
    """Bars with ``ts_utc >= as_of - minutes``, with no upper bound.

    ``as_of`` defaults to the latest bar in the fact, evaluated as a scalar
    subquery inside the plan rather than collected first.
    """
    if as_of is None:
        as_of = fact_minute.select(F.max("ts_utc")).scalar()
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    cutoff = lookback(as_of, minutes=minutes)
    recent = fact_minute.where(F.col("ts_utc") >= cutoff)
    return (
        recent.join(dim_symbol.select("symbol_id", "symbol"), "symbol_id")
        .select("symbol", "ts_utc", "open", "high", "low", "close", "volume")
    )
