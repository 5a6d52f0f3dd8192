"""Reshaping and normalising raw feeds into warehouse types.

* wide vendor quote downloads to one row per ticker and date,
* dividend feed timestamps to ex-dates,
* polled float minute bars to decimal prices and whole volumes,
* per-symbol dividend extracts concatenated into one frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import ex_date_from_text, nan_to_null, to_amount, to_price, to_volume
from marketlake.operators.keys import Symbols, restrict_symbols
from marketlake.schemas import AMOUNT, OHLC, QUOTE_FIELDS

LONG_QUOTE_COLUMNS = ("symbol", "date_value", "open", "high", "low", "close", "adj_close", "volume")


def wide_quotes_to_long(
    df: DataFrame,
    date_col: str = "trade_date",
    keep: Sequence[str] = ("download_id",),
) -> DataFrame:
    """Reshape ``<field>__<ticker>`` columns into one row per ticker and date.

    The ticker is the text after the double underscore, upper-cased; the field
    is the text before it, lower-cased.  A row is produced only where at least
    one of the ticker's cells holds a value (NULL and NaN count as missing).
    ``adj_close`` is a copy of ``close`` only in a frame without any adjusted
    closes; otherwise a ticker without that column, or a missing cell, has NULL.  Prices
    become DECIMAL(18,6) and volume BIGINT, rounded half away from zero, with
    NaN as NULL.  One struct per ticker is exploded with ``inline``, so the
    reshape is a projection with no shuffle.
    """
    by_ticker: dict[str, dict[str, str]] = {}
    for name in df.columns:
        if "__" not in name:
            continue
        field, ticker = name.split("__", 1)
        by_ticker.setdefault(ticker.upper(), {})[field.lower()] = name

    adjusted = any("adj_close" in cells for cells in by_ticker.values())
    structs = []
    for ticker in sorted(by_ticker):
        cells = by_ticker[ticker]
        values = {}
        for field in QUOTE_FIELDS:
            source = cells.get(field)
            if field == "adj_close" and not adjusted:
                source = cells.get("close")
            values[field] = F.col(source).cast("double") if source else F.lit(None).cast("double")
        present = [nan_to_null(F.col(cells[f]).cast("double")).isNotNull() for f in QUOTE_FIELDS if f in cells]
        any_present = present[0]
        for p in present[1:]:
            any_present = any_present | p
        structs.append(
            F.struct(
                F.lit(ticker).alias("symbol"),
                any_present.alias("_present"),
                *(values[f].alias(f) for f in QUOTE_FIELDS),
            )
        )
    if not structs:
        raise ValueError("no <field>__<ticker> columns in the download frame")

    long = df.select(*keep, F.col(date_col).alias("date_value"), F.inline(F.array(*structs)))
    return long.where("_present").select(
        *keep,
        "symbol",
        "date_value",
        *(to_price(c).alias(c) for c in OHLC),
        to_price("adj_close").alias("adj_close"),
        to_volume("volume", missing=None).alias("volume"),
    )


def normalize_quotes(df: DataFrame) -> DataFrame:
    """A long vendor frame (one row per symbol and date) in warehouse form.

    Column names are lower-cased (``Adj Close`` becomes ``adj_close``) and the
    eight quote columns are selected with warehouse types.  ``adj_close`` is a
    copy of ``close`` only when the frame has no adjusted-close column at all;
    a NULL cell in an existing column stays NULL.
    """
    renamed = df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])
    if "date" in renamed.columns and "date_value" not in renamed.columns:
        renamed = renamed.withColumnRenamed("date", "date_value")
    if "adj_close" not in renamed.columns:
        renamed = renamed.withColumn("adj_close", F.col("close"))
    return renamed.select(
        "symbol",
        F.to_date("date_value").alias("date_value"),
        *(to_price(F.col(c).cast("double")).alias(c) for c in (*OHLC, "adj_close")),
        to_volume(F.col("volume").cast("double"), missing=None).alias("volume"),
    )


def normalize_dividends(df: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Feed rows with ``ex_date`` (venue-local date as written) and a 10-decimal amount.

    ``start`` and ``end`` are optional inclusive bounds on the ex-date.
    """
    out = df.select(
        "symbol",
        ex_date_from_text("ex_time").alias("ex_date"),
        to_amount("dividend").alias("dividend"),
        "source",
        "batch_id",
        "load_ts",
    )
    if start is not None:
        out = out.where(F.col("ex_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("ex_date") <= F.lit(end))
    return out


def normalize_minute_bars(df: DataFrame) -> DataFrame:
    """Cast polled float bars to warehouse types.

    NaN prices become NULL and others are rounded half away from zero to 6
    decimals; NaN or NULL volume becomes 0.  Prices are not checked against one
    another.  All other columns pass through unchanged.
    """
    casts = {c: to_price(c) for c in OHLC}
    casts["volume"] = to_volume("volume")
    return df.withColumns(casts)


def union_dividend_feeds(
    feed: DataFrame,
    symbols: Symbols,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Concatenate the current dividend extracts of the listed symbols.

    A symbol's current extract is what the latest batch holding that symbol
    (greatest ``load_ts``, then ``batch_id``) says of it, since every load repeats
    a symbol's whole history; a symbol missing from the newest batch keeps its
    own latest one.  Symbols with no dividends add nothing; no match at all gives an
    empty frame with the same three columns.
    """
    listed = restrict_symbols(feed, symbols)
    latest = listed.groupBy("symbol").agg(F.max_by("batch_id", F.struct("load_ts", "batch_id")).alias("batch_id"))
    current = listed.join(latest, ["symbol", "batch_id"], "left_semi")
    return normalize_dividends(current, start, end).select(
        "symbol", "ex_date", F.col("dividend").cast(AMOUNT).alias("dividend")
    )
