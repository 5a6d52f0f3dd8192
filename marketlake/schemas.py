"""Declared schemas of the landed tables and the warehouse relations.

Landed tables are read with these schemas, never inferred, so a malformed file
fails loudly instead of silently changing a column type.  Prices are exact
decimals (18 digits, 6 after the point) and dividend amounts keep 10 decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 6)
AMOUNT = DecimalType(28, 10)

OHLC = ("open", "high", "low", "close")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- landed tables

SYMBOL_LISTINGS = _struct(
    ("symbol", StringType()),
    ("name", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

DAILY_QUOTES = _struct(
    ("symbol", StringType()),
    ("date_value", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("volume", LongType()),
    ("batch_id", StringType()),
    ("source", StringType()),
    ("staged_at", TimestampType()),
)

DIVIDEND_FEED = _struct(
    ("symbol", StringType()),
    ("ex_time", StringType()),
    ("dividend", DoubleType()),
    ("source", StringType()),
    ("batch_id", StringType()),
    ("load_ts", TimestampType()),
)

MINUTE_POLLS = _struct(
    ("symbol", StringType()),
    ("ts_utc", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("seq", LongType()),
    ("arrived_at", TimestampType()),
    ("batch_id", StringType()),
)

BAR_MESSAGES = _struct(
    ("topic_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("broker_ts", TimestampType()),
    ("key", StringType()),
    ("value", StringType()),
)

LANDED = {
    "symbol_listings": SYMBOL_LISTINGS,
    "daily_quotes": DAILY_QUOTES,
    "closing_quotes": DAILY_QUOTES,
    "dividend_feed": DIVIDEND_FEED,
    "minute_polls": MINUTE_POLLS,
    "bar_messages": BAR_MESSAGES,
}

# Wide vendor downloads: the quote fields, one column per field and ticker.
QUOTE_FIELDS = ("adj_close", "close", "high", "low", "open", "volume")

# ------------------------------------------------------------ warehouse tables

STG_PRICE = _struct(
    ("symbol", StringType()),
    ("date_value", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("volume", LongType()),
    ("batch_id", StringType()),
    ("source", StringType()),
    ("staged_at", TimestampType()),
)

STG_DIVIDEND = _struct(
    ("load_ts", TimestampType()),
    ("symbol", StringType()),
    ("ex_date", DateType()),
    ("dividend", AMOUNT),
    ("source", StringType()),
    ("batch_id", StringType()),
)

STG_MINUTE = _struct(
    ("symbol", StringType()),
    ("ts_utc", TimestampType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
    ("seq", LongType()),
    ("arrived_at", TimestampType()),
    ("batch_id", StringType()),
)

DIM_SYMBOL = _struct(
    ("symbol_id", IntegerType()),
    ("symbol", StringType()),
    ("name", StringType()),
)

DIM_DATE = _struct(
    ("date_sk", IntegerType()),
    ("date_value", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)

FACT_PRICE = _struct(
    ("symbol_id", IntegerType()),
    ("date_sk", IntegerType()),
    ("date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("volume", LongType()),
    ("load_ts", TimestampType()),
)

FACT_DIVIDEND = _struct(
    ("symbol_id", IntegerType()),
    ("date_sk", IntegerType()),
    ("ex_date", DateType()),
    ("dividend", AMOUNT),
    ("load_ts", TimestampType()),
)

FACT_MINUTE = _struct(
    ("symbol_id", IntegerType()),
    ("ts_utc", TimestampType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
)

RETURNS_DAILY = _struct(
    ("symbol_id", IntegerType()),
    ("symbol", StringType()),
    ("date_sk", IntegerType()),
    ("trade_date", DateType()),
    ("close", PRICE),
    ("adj_close", PRICE),
    ("daily_return", DoubleType()),
    ("log_return", DoubleType()),
    ("sma_20", DoubleType()),
    ("sma_50", DoubleType()),
    ("vol_20d_annualized", DoubleType()),
)

LOAD_REPORT = _struct(
    ("feed", StringType()),
    ("batch_id", StringType()),
    ("rows_staged", LongType()),
    ("rows_dropped", LongType()),
    ("repeated_keys", LongType()),
    ("accepted", BooleanType()),
    ("keys_inserted", LongType()),
    ("keys_replaced", LongType()),
)

OHLCV_5M = _struct(
    ("symbol_id", IntegerType()),
    ("symbol", StringType()),
    ("date_sk", IntegerType()),
    ("trade_date", DateType()),
    ("ts_5m", TimestampType()),
    ("open_5m", PRICE),
    ("high_5m", PRICE),
    ("low_5m", PRICE),
    ("close_5m", PRICE),
    ("volume_5m", LongType()),
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
