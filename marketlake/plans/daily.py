"""Named daily queries over a folder of landed tables.

Each function takes ``(spark, root)``, where ``root`` holds the landed
``daily_quotes``, ``dividend_feed`` and ``symbol_listings`` tables, and
returns a lazy DataFrame.  The warehouse state comes from
``marketlake.plans.model``.

Where a query needs a symbol selection or a date range, the plan derives it
from the data itself so that it covers every symbol: all symbols of the mart,
over the last 180 calendar days of its history (the dashboard's default
window).  Single-symbol views take the busiest symbol, the one with the most
rows.  Each ``*_SQL`` constant restates its query in DuckDB SQL over the same
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dashboard, dims, marts
from marketlake.operators.reshape import normalize_dividends, union_dividend_feeds, wide_quotes_to_long
from marketlake.plans import model
from marketlake.plans.warehouse_sql import DAILY_CTES
from marketlake.sources import landed

WINDOW_DAYS = 180


def recent_window(df: DataFrame, col: str, days: int = WINDOW_DAYS) -> tuple[Column, Column]:
    """(start, end) of the last ``days`` calendar days of ``df``, as scalar subqueries."""
    end = df.select(F.max(col)).scalar()
    return F.date_sub(end, days), end


def busiest_symbol(df: DataFrame) -> Column:
    """The symbol with the most rows (ties: smallest symbol), as a scalar subquery."""
    return (
        df.groupBy("symbol").count()
        .orderBy(F.col("count").desc(), F.col("symbol"))
        .limit(1)
        .select("symbol")
        .scalar()
    )


# ------------------------------------------------------------------- marts

def price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily price mart: the price fact with symbol, name and calendar date."""
    return model.price_mart(spark, root)


PRICE_DAILY_SQL = DAILY_CTES + "SELECT * FROM price_daily"


def dividend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dividend mart: the dividend fact with symbol, name and ex-date."""
    return model.dividend_mart(spark, root)


DIVIDEND_DAILY_SQL = DAILY_CTES + "SELECT * FROM dividend_daily"


def returns_daily(spark: SparkSession, root: str) -> DataFrame:
    """Returns mart: returns, moving averages and annualized volatility per symbol and day."""
    return model.returns_mart(spark, root)


RETURNS_DAILY_SQL = DAILY_CTES + "SELECT * FROM returns_daily"


def moving_average(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """Trailing mean of close over ``rows`` rows per symbol (20 by default)."""
    m = model.daily_model(spark, root)
    return marts.moving_average(m.fact_price, m.dim_date, rows)


MOVING_AVERAGE_SQL = DAILY_CTES + "SELECT symbol_id, date_sk, trade_date, sma_20 AS sma FROM with_returns"


def rolling_volatility(spark: SparkSession, root: str, rows: int = 20, periods: int = 252) -> DataFrame:
    """Annualized volatility of daily returns over ``rows`` rows per symbol."""
    return marts.rolling_volatility(model.returns_mart(spark, root), rows, periods)


ROLLING_VOLATILITY_SQL = DAILY_CTES + (
    "SELECT symbol_id, date_sk, trade_date, vol_20d_annualized AS volatility FROM returns_daily"
)


def returns_pct(spark: SparkSession, root: str) -> DataFrame:
    """The returns mart with daily return and volatility in percent."""
    return dashboard.returns_pct(model.returns_mart(spark, root))


RETURNS_PCT_SQL = DAILY_CTES + (
    "SELECT *, daily_return * 100 AS daily_return_pct, vol_20d_annualized * 100 AS vol_20d_pct "
    "FROM returns_daily"
)


def returns_page_default(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Every symbol's returns page over its default range (last ``days`` days)."""
    return dashboard.returns_page_default(model.returns_mart(spark, root), days)


RETURNS_PAGE_DEFAULT_SQL = DAILY_CTES + """,
ranges AS (
    SELECT symbol, greatest(min(trade_date), CAST(max(trade_date) - INTERVAL 180 DAY AS DATE)) AS date_from,
           max(trade_date) AS date_to
    FROM returns_daily GROUP BY symbol
)
SELECT r.symbol, r.trade_date, r.close, r.sma_20, r.sma_50,
       r.daily_return * 100 AS daily_return_pct, r.vol_20d_annualized * 100 AS vol_20d_pct
FROM returns_daily r JOIN ranges g ON g.symbol = r.symbol
WHERE r.trade_date BETWEEN g.date_from AND g.date_to
ORDER BY r.symbol, r.trade_date
"""


# ----------------------------------------------------------- dashboard reads

def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sorted symbols of the returns mart."""
    return dashboard.list_symbols(model.returns_mart(spark, root))


LIST_SYMBOLS_SQL = DAILY_CTES + "SELECT DISTINCT symbol FROM returns_daily ORDER BY symbol"


def default_symbols(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` symbols of the price mart, alphabetically."""
    return dashboard.default_symbols(model.price_mart(spark, root), n)


DEFAULT_SYMBOLS_SQL = DAILY_CTES + "SELECT DISTINCT symbol FROM price_daily ORDER BY symbol LIMIT 3"


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest date of the price mart."""
    return dashboard.date_bounds(model.price_mart(spark, root))


DATE_BOUNDS_SQL = DAILY_CTES + "SELECT min(date_value) AS min_date, max(date_value) AS max_date FROM price_daily"


def symbol_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest trade date of each symbol of the returns mart."""
    return dashboard.symbol_date_bounds(model.returns_mart(spark, root))


SYMBOL_DATE_BOUNDS_SQL = DAILY_CTES + (
    "SELECT symbol, min(trade_date) AS min_date, max(trade_date) AS max_date FROM returns_daily GROUP BY symbol"
)


def default_date_range(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Per symbol: its last ``days`` calendar days, clamped to its first date."""
    return dashboard.default_date_range(model.returns_mart(spark, root), days)


DEFAULT_DATE_RANGE_SQL = DAILY_CTES + (
    "SELECT symbol, greatest(min(trade_date), CAST(max(trade_date) - INTERVAL 180 DAY AS DATE)) AS date_from, "
    "max(trade_date) AS date_to FROM returns_daily GROUP BY symbol"
)

# The selection the parameterised reads use: every symbol, last 180 days.
_SELECTION_CTE = """,
selection AS (
    SELECT CAST(max(date_value) - INTERVAL 180 DAY AS DATE) AS start_date, max(date_value) AS end_date
    FROM price_daily
)
"""


def _selected_prices(spark: SparkSession, root: str) -> DataFrame:
    prices = model.price_mart(spark, root)
    start, end = recent_window(model.priced_days(spark, root), "date_value")
    return dashboard.filter_prices(prices, None, start, end)


def filter_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices of every symbol over the last 180 days of the mart."""
    return _selected_prices(spark, root)


FILTER_PRICES_SQL = DAILY_CTES + _SELECTION_CTE + (
    "SELECT p.* FROM price_daily p, selection s WHERE p.date_value BETWEEN s.start_date AND s.end_date"
)


def volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Volume per date and symbol over the selected daily prices."""
    return dashboard.volume_by_day(_selected_prices(spark, root))


VOLUME_BY_DAY_SQL = DAILY_CTES + _SELECTION_CTE + """
SELECT p.date_value, p.symbol, CAST(coalesce(sum(p.volume), 0) AS BIGINT) AS volume
FROM price_daily p, selection s
WHERE p.date_value BETWEEN s.start_date AND s.end_date
GROUP BY p.date_value, p.symbol
ORDER BY p.date_value
"""


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Last and previous close and their change per symbol over the selected prices."""
    return dashboard.latest_metrics(_selected_prices(spark, root))


LATEST_METRICS_SQL = DAILY_CTES + _SELECTION_CTE + """,
ranked AS (
    SELECT p.symbol, p.date_value, p.close, p.volume,
           row_number() OVER (PARTITION BY p.symbol ORDER BY p.date_value DESC) AS rn,
           lead(p.close) OVER (PARTITION BY p.symbol ORDER BY p.date_value DESC) AS prev_close,
           lead(p.date_value) OVER (PARTITION BY p.symbol ORDER BY p.date_value DESC) AS prev_date
    FROM price_daily p, selection s
    WHERE p.date_value BETWEEN s.start_date AND s.end_date
)
SELECT symbol, close AS last_close, prev_close,
       CAST(close - prev_close AS DECIMAL(19,6)) AS change_abs,
       CASE WHEN prev_close <> 0
            THEN CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100 END AS change_pct,
       volume AS last_volume, date_value AS last_date
FROM ranked WHERE rn = 1 AND prev_date IS NOT NULL
"""


def sort_history(spark: SparkSession, root: str, newest_first: bool = True) -> DataFrame:
    """The whole price mart by symbol, newest first (or by date when ``newest_first`` is False)."""
    return dashboard.sort_history(model.price_mart(spark, root), newest_first)


SORT_HISTORY_SQL = DAILY_CTES + "SELECT * FROM price_daily ORDER BY symbol, date_value DESC"


def recent_quotes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest daily rows of every symbol, newest first."""
    return dashboard.recent_quotes(model.price_mart(spark, root), n)


RECENT_QUOTES_SQL = DAILY_CTES + """
SELECT symbol, date_value, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date_value DESC) AS rn FROM price_daily
) WHERE rn <= 20
ORDER BY symbol, date_value DESC
"""


def returns_in_range(spark: SparkSession, root: str) -> DataFrame:
    """The busiest symbol's returns over its last 180 days, computed on full history."""
    days = model.priced_days(spark, root)
    symbol = busiest_symbol(days.distinct())
    start, end = recent_window(days.where(F.col("symbol") == symbol), "date_value")
    return dashboard.returns_in_range(model.returns_mart(spark, root), symbol, start, end)


RETURNS_IN_RANGE_SQL = DAILY_CTES + """,
busiest AS (
    SELECT symbol FROM returns_daily GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
),
span AS (
    SELECT CAST(max(trade_date) - INTERVAL 180 DAY AS DATE) AS date_from, max(trade_date) AS date_to
    FROM returns_daily WHERE symbol = (SELECT symbol FROM busiest)
)
SELECT r.* FROM returns_daily r, span
WHERE r.symbol = (SELECT symbol FROM busiest) AND r.trade_date BETWEEN span.date_from AND span.date_to
ORDER BY r.trade_date
"""


def dividends_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Dividends of every symbol over the last 180 days of the price mart, newest first."""
    start, end = recent_window(model.priced_days(spark, root), "date_value")
    divs = model.dividend_mart(spark, root)
    return dashboard.dividends_in_range(divs, None, start, end)


DIVIDENDS_IN_RANGE_SQL = DAILY_CTES + _SELECTION_CTE + """
SELECT d.symbol, d.name, d.ex_date, d.dividend
FROM dividend_daily d, selection s
WHERE d.ex_date BETWEEN s.start_date AND s.end_date
ORDER BY d.ex_date DESC
"""


def dividend_close(spark: SparkSession, root: str) -> DataFrame:
    """Every dividend with the close of its symbol on exactly its ex-date."""
    m = model.daily_model(spark, root)
    return dashboard.dividend_close(
        marts.dividend_daily(m.fact_dividend, m.dim_symbol, m.dim_date),
        marts.price_daily(m.fact_price, m.dim_symbol, m.dim_date),
    )


DIVIDEND_CLOSE_SQL = DAILY_CTES + """
SELECT d.symbol, d.ex_date, d.dividend, p.close
FROM dividend_daily d
LEFT JOIN price_daily p ON p.symbol_id = d.symbol_id AND p.date_value = d.ex_date
"""


def dividend_history_with_close(spark: SparkSession, root: str) -> DataFrame:
    """Dividends with their ex-date close, every symbol, last 180 days, newest first."""
    prices = model.price_mart(spark, root)
    start, end = recent_window(prices, "date_value")
    return dashboard.dividend_history_with_close(dividend_close(spark, root), None, start, end)


DIVIDEND_HISTORY_WITH_CLOSE_SQL = DAILY_CTES + _SELECTION_CTE + """
SELECT d.symbol, d.ex_date, d.dividend, p.close
FROM dividend_daily d
LEFT JOIN price_daily p ON p.symbol_id = d.symbol_id AND p.date_value = d.ex_date
CROSS JOIN selection s
WHERE d.ex_date BETWEEN s.start_date AND s.end_date
ORDER BY d.ex_date DESC
"""


# ------------------------------------------------------------ dimension loads

def load_dim_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The symbol dimension over every staged daily batch."""
    return model.daily_dimensions(spark, root)[0]


LOAD_DIM_SYMBOL_SQL = DAILY_CTES + "SELECT symbol_id, symbol, name FROM dim_symbol"


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension over every staged quote date."""
    return dims.load_dim_date(landed.read_landed(spark, root, "daily_quotes"))


LOAD_DIM_DATE_SQL = DAILY_CTES + "SELECT * FROM dim_date"


# ------------------------------------------------------------------ ingest

def scan_daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes of every symbol over the last 180 days, end date excluded."""
    quotes = landed.read_landed(spark, root, "daily_quotes")
    start, end = recent_window(quotes, "date_value")
    symbols = quotes.select("symbol").distinct()
    return landed.scan_daily_quotes(spark, root, symbols, start, end)


SCAN_DAILY_QUOTES_SQL = """
SELECT q.* FROM daily_quotes q,
    (SELECT CAST(max(date_value) - INTERVAL 180 DAY AS DATE) AS s, max(date_value) AS e FROM daily_quotes) b
WHERE q.date_value >= b.s AND q.date_value < b.e
"""


def scan_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Landed dividend rows of every listed symbol."""
    listings = landed.read_landed(spark, root, "symbol_listings").select("symbol")
    return landed.scan_dividends(spark, root, listings)


SCAN_DIVIDENDS_SQL = "SELECT * FROM dividend_feed WHERE symbol IN (SELECT symbol FROM symbol_listings)"


def normalize_dividends_query(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its ex-date and 10-decimal amount (no bounds)."""
    return normalize_dividends(landed.read_landed(spark, root, "dividend_feed"))


NORMALIZE_DIVIDENDS_SQL = """
SELECT symbol, CAST(substr(ex_time, 1, 10) AS DATE) AS ex_date, CAST(dividend AS DECIMAL(28,10)) AS dividend,
       source, batch_id, load_ts
FROM dividend_feed
"""


def union_dividend_feeds_query(spark: SparkSession, root: str) -> DataFrame:
    """The current dividend extracts of every listed symbol, whole history."""
    feed = landed.read_landed(spark, root, "dividend_feed")
    listings = landed.read_landed(spark, root, "symbol_listings").select("symbol")
    return union_dividend_feeds(feed, listings)


UNION_DIVIDEND_FEEDS_SQL = """
SELECT symbol, CAST(substr(ex_time, 1, 10) AS DATE) AS ex_date, CAST(dividend AS DECIMAL(28,10)) AS dividend
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY load_ts DESC, batch_id DESC) AS age FROM dividend_feed
)
WHERE age = 1 AND symbol IN (SELECT symbol FROM symbol_listings)
"""


def wide_quotes_to_long_query(spark: SparkSession, root: str) -> DataFrame:
    """Every wide vendor download reshaped to one row per ticker and date."""
    return wide_quotes_to_long(landed.read_quote_downloads(spark, root))


def filter_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest staged daily batch (by staged_at, then batch_id)."""
    quotes = landed.read_landed(spark, root, "daily_quotes")
    latest = quotes.select(F.max_by("batch_id", F.struct("staged_at", "batch_id"))).scalar()
    return quotes.where(F.col("batch_id") == latest)


FILTER_BATCH_SQL = """
SELECT * FROM daily_quotes
WHERE batch_id = (SELECT batch_id FROM daily_quotes ORDER BY staged_at DESC, batch_id DESC LIMIT 1)
"""
