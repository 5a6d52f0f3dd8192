"""The warehouse state derived in one pass from the landed staging tables.

The landed ``daily_quotes`` and ``dividend_feed`` tables are the staged loads
and ``minute_polls`` is the staged bar queue.  Folding every staged batch in
order gives the same dimensions and facts as running the loads batch by batch
(see ``marketlake.plans.jobs``), so the marts can be computed without first
writing anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import lookback
from marketlake.operators import dims, facts, marts
from marketlake.operators.keys import batches_with_repeated_keys
from marketlake.operators.reshape import normalize_dividends, normalize_minute_bars
from marketlake.sources.landed import read_landed


@dataclass
class DailyModel:
    dim_symbol: DataFrame
    dim_date: DataFrame
    fact_price: DataFrame
    fact_dividend: DataFrame


@dataclass
class IntradayModel:
    dim_symbol: DataFrame
    dim_date: DataFrame
    staged_bars: DataFrame
    fact_minute: DataFrame


def daily_dimensions(spark: SparkSession, root: str, with_names: bool = True) -> tuple[DataFrame, DataFrame]:
    """Symbol and date dimensions built from every staged daily batch, rejected ones included."""
    quotes = read_landed(spark, root, "daily_quotes")
    listings = read_landed(spark, root, "symbol_listings") if with_names else None
    return dims.load_dim_symbol(quotes, listings=listings), dims.load_dim_date(quotes)


def daily_model(spark: SparkSession, root: str, load_ts: facts.LoadTime = None) -> DailyModel:
    """Dimensions plus price and dividend facts after every staged load."""
    quotes = read_landed(spark, root, "daily_quotes")
    dim_symbol, dim_date = daily_dimensions(spark, root)
    fact_price = facts.price_fact(quotes, dim_symbol, dim_date, load_ts)
    dividends = normalize_dividends(read_landed(spark, root, "dividend_feed"))
    fact_dividend = facts.dividend_fact(dividends, dim_symbol, dim_date, load_ts)
    return DailyModel(dim_symbol, dim_date, fact_price, fact_dividend)


def priced_days(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, date_value) of every row that the accepted daily batches hold.

    It tells which symbols and dates the price mart has without building the mart.
    """
    quotes = read_landed(spark, root, "daily_quotes").select("batch_id", "symbol", "date_value")
    return quotes.join(batches_with_repeated_keys(quotes, "batch_id", ["symbol", "date_value"]), "batch_id", "left_anti").drop("batch_id")


def polled_minutes(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, ts_utc) of every polled bar of a quoted symbol: the keys of the minute fact, with repeats."""
    quoted = read_landed(spark, root, "daily_quotes").select("symbol").distinct()
    return read_landed(spark, root, "minute_polls").select("symbol", "ts_utc").join(quoted, "symbol", "left_semi")


def intraday_model(spark: SparkSession, root: str, merged: bool = True) -> IntradayModel:
    """Dimensions plus the minute fact after loading every staged bar batch."""
    dim_symbol, dim_date = daily_dimensions(spark, root, with_names=False)
    staged = normalize_minute_bars(read_landed(spark, root, "minute_polls"))
    fold = facts.minute_fact_merged if merged else facts.minute_fact_unmerged
    return IntradayModel(dim_symbol, dim_date, staged, fold(staged, dim_symbol))


def price_mart(spark: SparkSession, root: str) -> DataFrame:
    m = daily_model(spark, root)
    return marts.price_daily(m.fact_price, m.dim_symbol, m.dim_date)


def dividend_mart(spark: SparkSession, root: str) -> DataFrame:
    m = daily_model(spark, root)
    return marts.dividend_daily(m.fact_dividend, m.dim_symbol, m.dim_date)


def returns_mart(spark: SparkSession, root: str) -> DataFrame:
    m = daily_model(spark, root)
    return marts.returns_daily(m.fact_price, m.dim_symbol, m.dim_date)


def candle_mart(spark: SparkSession, root: str, require_calendar: bool = True) -> DataFrame:
    m = intraday_model(spark, root)
    return marts.ohlcv_5m(m.fact_minute, m.dim_symbol, m.dim_date, require_calendar=require_calendar)


def trailing_window(spark: SparkSession, root: str, as_of=None, minutes: int = 30) -> DataFrame:
    """Bars of the ``minutes`` before ``as_of`` (by default the newest bar).

    The bars are merged key by key, so the staged ones are cut to the window first.
    """
    if as_of is None:
        as_of = polled_minutes(spark, root).select(F.max("ts_utc")).scalar()
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    dim_symbol, _ = daily_dimensions(spark, root, with_names=False)
    staged = read_landed(spark, root, "minute_polls").where(F.col("ts_utc") >= lookback(as_of, minutes=minutes))
    fact = facts.minute_fact_merged(normalize_minute_bars(staged), dim_symbol)
    return marts.intraday_last_30m(fact, dim_symbol, as_of, minutes)
