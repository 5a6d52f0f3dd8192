"""Named intraday queries over a folder of landed tables.

``minute_polls`` is the staged bar queue and ``daily_quotes`` supplies the
symbol and date dimensions.  The minute fact is the fold of every staged
batch (see ``marketlake.plans.model``).  The trailing window is taken relative
to the latest bar in the fact.  Single-symbol views take the busiest symbol
(most bars), and a single-session scan takes the latest session.  Each
``*_SQL`` constant restates its query in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import time_bucket, utc_date
from marketlake.operators import dashboard, facts, quality
from marketlake.operators.keys import latest_per_key
from marketlake.operators.reshape import normalize_minute_bars
from marketlake.plans import model
from marketlake.plans.daily import busiest_symbol
from marketlake.plans.warehouse_sql import INTRADAY_CTES
from marketlake.sources import landed


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_landed(spark, root, "minute_polls")


def normalize_minute_bars_query(spark: SparkSession, root: str) -> DataFrame:
    """Every polled bar cast to warehouse types."""
    return normalize_minute_bars(_polls(spark, root))


NORMALIZE_MINUTE_BARS_SQL = INTRADAY_CTES + "SELECT * FROM bars"


def merge_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """All normalised polls taken as one batch, merged per (symbol, ts_utc)."""
    return facts.merge_duplicate_bars(normalize_minute_bars(_polls(spark, root)))


MERGE_DUPLICATE_BARS_SQL = INTRADAY_CTES + """
SELECT symbol, ts_utc, max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM bars GROUP BY symbol, ts_utc
"""


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The most recent polled bar of each symbol (greatest ts_utc, then seq)."""
    polls = _polls(spark, root)
    return latest_per_key(polls, ["symbol"], [F.col("ts_utc").desc(), F.col("seq").desc()])


LATEST_BAR_PER_SYMBOL_SQL = """
SELECT symbol, ts_utc, open, high, low, close, volume, seq, arrived_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC, seq DESC) AS rn FROM minute_polls
) WHERE rn = 1
"""


def scan_session_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest session's polled bars for every symbol of the dimension."""
    dim_symbol, _ = model.daily_dimensions(spark, root, with_names=False)
    polls = _polls(spark, root)
    day = polls.select(F.max(utc_date("ts_utc"))).collect()[0][0]
    return landed.scan_session_bars(spark, root, dim_symbol, day)


SCAN_SESSION_BARS_SQL = INTRADAY_CTES + """
SELECT m.* FROM minute_polls m
WHERE CAST(m.ts_utc AT TIME ZONE 'UTC' AS DATE) =
      (SELECT max(CAST(ts_utc AT TIME ZONE 'UTC' AS DATE)) FROM minute_polls)
  AND m.symbol IN (SELECT symbol FROM dim_symbol)
"""


def load_fact_intraday_merged(spark: SparkSession, root: str) -> DataFrame:
    """The minute fact after the merged load of every staged batch."""
    return model.intraday_model(spark, root).fact_minute


LOAD_FACT_INTRADAY_MERGED_SQL = INTRADAY_CTES + "SELECT * FROM fact_minute"


def load_fact_intraday(spark: SparkSession, root: str) -> DataFrame:
    """The minute fact after the unmerged load; batches repeating a key fail."""
    return model.intraday_model(spark, root, merged=False).fact_minute


LOAD_FACT_INTRADAY_SQL = INTRADAY_CTES + """,
known AS (SELECT s.symbol_id, b.* FROM bars b JOIN dim_symbol s ON s.symbol = b.symbol),
failed AS (SELECT DISTINCT batch_id FROM (
    SELECT batch_id FROM known GROUP BY batch_id, symbol_id, ts_utc HAVING count(*) > 1)),
ok AS (SELECT * FROM known WHERE batch_id NOT IN (SELECT batch_id FROM failed))
SELECT symbol_id, ts_utc, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, ts_utc ORDER BY batch_id DESC) AS rn FROM ok
) WHERE rn = 1
"""


def ohlcv_5m(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute candle mart, calendared by the date dimension."""
    return model.candle_mart(spark, root)


OHLCV_5M_SQL = INTRADAY_CTES + "SELECT * FROM ohlcv_5m"


def ohlcv_5m_uncalendared(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute candles of every session, the date key computed from the UTC date."""
    return model.candle_mart(spark, root, require_calendar=False)


OHLCV_5M_UNCALENDARED_SQL = INTRADAY_CTES + """
SELECT c.symbol_id, s.symbol,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS trade_date, c.ts_5m,
       c.open_5m, c.high_5m, c.low_5m, c.close_5m, c.volume_5m
FROM (SELECT *, CAST(ts_5m AT TIME ZONE 'UTC' AS DATE) AS d FROM candles) c
JOIN dim_symbol s ON s.symbol_id = c.symbol_id
"""


def candles_for_day(spark: SparkSession, root: str) -> DataFrame:
    """The busiest symbol's candles on its latest trading day in the mart."""
    quoted = landed.read_landed(spark, root, "daily_quotes").select(F.col("date_value").alias("day")).distinct()
    buckets = model.polled_minutes(spark, root).select("symbol", time_bucket("ts_utc", 5).alias("ts_5m")).distinct()
    buckets = buckets.withColumn("day", utc_date("ts_5m")).join(quoted, "day", "left_semi")
    symbol = busiest_symbol(buckets)
    day = buckets.where(F.col("symbol") == symbol).select(F.max("day")).scalar()
    return dashboard.candles_for_day(model.candle_mart(spark, root), symbol, day)


CANDLES_FOR_DAY_SQL = INTRADAY_CTES + """,
busiest AS (SELECT symbol FROM ohlcv_5m GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
latest AS (SELECT max(trade_date) AS d FROM ohlcv_5m WHERE symbol = (SELECT symbol FROM busiest))
SELECT ts_5m, open_5m, high_5m, low_5m, close_5m, volume_5m FROM ohlcv_5m
WHERE symbol = (SELECT symbol FROM busiest) AND trade_date = (SELECT d FROM latest)
ORDER BY ts_5m
"""


def candles_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's candles on its latest calendared trading day."""
    return dashboard.candles_latest_day(model.candle_mart(spark, root))


CANDLES_LATEST_DAY_SQL = INTRADAY_CTES + """
SELECT symbol, trade_date, ts_5m, open_5m, high_5m, low_5m, close_5m, volume_5m FROM ohlcv_5m o
WHERE trade_date = (SELECT max(trade_date) FROM ohlcv_5m i WHERE i.symbol_id = o.symbol_id)
ORDER BY symbol, ts_5m
"""


def intraday_last_30m(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the last 30 minutes before the latest bar, for all symbols."""
    return model.trailing_window(spark, root).orderBy("symbol", "ts_utc")


INTRADAY_LAST_30M_SQL = INTRADAY_CTES + "SELECT * FROM last_30m ORDER BY symbol, ts_utc"


def intraday_for_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The busiest symbol's bars in the trailing window, oldest first."""
    window = model.trailing_window(spark, root)
    return dashboard.intraday_for_symbol(window, busiest_symbol(model.polled_minutes(spark, root).distinct()))


INTRADAY_FOR_SYMBOL_SQL = INTRADAY_CTES + """,
busiest AS (
    SELECT s.symbol FROM fact_minute f JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    GROUP BY s.symbol ORDER BY count(*) DESC, s.symbol LIMIT 1
)
SELECT * FROM last_30m WHERE symbol = (SELECT symbol FROM busiest) ORDER BY ts_utc
"""


def tick_delta(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change within the trailing window."""
    return dashboard.tick_delta(model.trailing_window(spark, root))


_DELTA_CTE = """,
deltas AS (
    SELECT symbol, ts_utc, close,
           CAST(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts_utc) AS DECIMAL(19,6)) AS delta_close
    FROM last_30m
)
"""

TICK_DELTA_SQL = INTRADAY_CTES + _DELTA_CTE + "SELECT * FROM deltas"


def recent_ticks(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest ``n`` bars of each symbol in the trailing window, newest first."""
    return dashboard.recent_ticks(model.trailing_window(spark, root), n)


RECENT_TICKS_SQL = INTRADAY_CTES + """
SELECT symbol, ts_utc, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC) AS rn FROM last_30m
) WHERE rn <= 50 ORDER BY symbol, ts_utc DESC
"""


def tail_ticks(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The last ``n`` bars of each symbol with their change, oldest first."""
    return dashboard.tail_ticks(dashboard.tick_delta(model.trailing_window(spark, root)), n)


TAIL_TICKS_SQL = INTRADAY_CTES + _DELTA_CTE + """
SELECT symbol, ts_utc, close, delta_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC) AS rn FROM deltas
) WHERE rn <= 10 ORDER BY symbol, ts_utc
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the warehouse's key and reference rules on staged data."""
    return quality.check_constraints(
        landed.read_landed(spark, root, "daily_quotes"),
        landed.read_landed(spark, root, "dividend_feed"),
        _polls(spark, root),
    )


CHECK_CONSTRAINTS_SQL = """
WITH q_symbols AS (SELECT DISTINCT symbol FROM daily_quotes),
q_dates AS (SELECT DISTINCT date_value FROM daily_quotes),
divs AS (SELECT *, CAST(substr(ex_time, 1, 10) AS DATE) AS ex_date FROM dividend_feed)
SELECT 'quotes_key_not_null' AS rule,
       CAST(count(*) FILTER (WHERE symbol IS NULL OR date_value IS NULL) AS BIGINT) AS violations
FROM daily_quotes
UNION ALL
SELECT 'quotes_key_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM daily_quotes GROUP BY batch_id, symbol, date_value)
UNION ALL
SELECT 'dividends_key_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM divs GROUP BY batch_id, symbol, ex_date)
UNION ALL
SELECT 'dividends_symbol_known', CAST(count(*) AS BIGINT)
FROM divs d WHERE NOT EXISTS (SELECT 1 FROM q_symbols s WHERE s.symbol = d.symbol)
UNION ALL
SELECT 'dividends_date_known', CAST(count(*) AS BIGINT)
FROM divs d WHERE NOT EXISTS (SELECT 1 FROM q_dates q WHERE q.date_value = d.ex_date)
UNION ALL
SELECT 'bars_key_not_null', CAST(count(*) FILTER (WHERE symbol IS NULL OR ts_utc IS NULL) AS BIGINT)
FROM minute_polls
UNION ALL
SELECT 'bars_symbol_known', CAST(count(*) AS BIGINT)
FROM minute_polls m WHERE NOT EXISTS (SELECT 1 FROM q_symbols s WHERE s.symbol = m.symbol)
"""
