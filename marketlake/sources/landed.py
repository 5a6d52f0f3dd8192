"""Readers for the landed tables, always with their declared schemas.

A landed table lives at ``<root>/<name>.parquet`` (a file or a folder of
files).  Scans put their symbol and date predicates directly on the scan so
that Parquet row-group statistics skip what is not needed.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.keys import Symbols, restrict_symbols
from marketlake.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table read with its declared schema (never inferred)."""
    schema = LANDED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_quote_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Wide vendor downloads; their columns depend on the watch list, so the file schema is used."""
    return spark.read.parquet(table_path(root, "quote_downloads"))


def scan_daily_quotes(
    spark: SparkSession, root: str, symbols: Symbols, start: date, end: date
) -> DataFrame:
    """Landed daily quotes of the listed symbols with ``start <= date_value < end``.

    The end date is excluded, as in the vendor's range convention.  All
    batches and repeated rows are kept.
    """
    quotes = read_landed(spark, root, "daily_quotes")
    quotes = quotes.where((F.col("date_value") >= F.lit(start)) & (F.col("date_value") < F.lit(end)))
    return restrict_symbols(quotes, symbols)


def scan_dividends(spark: SparkSession, root: str, symbols: Symbols) -> DataFrame:
    """Landed dividend feed rows of the listed symbols; symbols without any add nothing."""
    return restrict_symbols(read_landed(spark, root, "dividend_feed"), symbols)


def utc_day_bounds(day: date) -> tuple[datetime, datetime]:
    """The instants [day 00:00 UTC, next day 00:00 UTC)."""
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def scan_session_bars(spark: SparkSession, root: str, dim_symbol: DataFrame, day: date) -> DataFrame:
    """One UTC day's polled minute bars for every symbol of the dimension.

    The day becomes a half-open range of instants, which reaches the Parquet
    scan as a pushed filter; symbols must match the dimension exactly.
    """
    lo, hi = utc_day_bounds(day)
    bars = read_landed(spark, root, "minute_polls").where(
        (F.col("ts_utc") >= F.lit(lo)) & (F.col("ts_utc") < F.lit(hi))
    )
    return bars.join(dim_symbol.select("symbol"), "symbol", "left_semi")
