"""Shared SQL fragments (DuckDB dialect) that restate the warehouse model.

They define, as common table expressions over the landed tables, the same
dimensions, facts and marts that the Spark plans build, written
independently as plain SQL.  The tests run them in DuckDB and compare with the
Spark results; the named query constants beside each plan append one final
SELECT to these fragments.

Timestamps are converted with ``AT TIME ZONE 'UTC'`` before taking dates, so
the result does not depend on the SQL session's zone.
"""

# Dimensions and the price fact after loading every staged daily batch in
# order of (staged_at, batch_id); batches repeating a key are rejected.
DAILY_CTES = """
WITH first_batch AS (
    SELECT symbol, staged_at, batch_id,
           row_number() OVER (PARTITION BY symbol ORDER BY staged_at, batch_id) AS rn
    FROM daily_quotes
    WHERE symbol IS NOT NULL
),
dim_symbol AS (
    SELECT CAST(row_number() OVER (ORDER BY f.staged_at, f.batch_id, f.symbol) AS INTEGER) AS symbol_id,
           f.symbol, l.name
    FROM first_batch f
    LEFT JOIN symbol_listings l ON l.symbol = f.symbol
    WHERE f.rn = 1
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
           d AS date_value,
           CAST(year(d) AS INTEGER) AS year,
           CAST(month(d) AS INTEGER) AS month,
           CAST(day(d) AS INTEGER) AS day
    FROM (SELECT DISTINCT date_value AS d FROM daily_quotes WHERE date_value IS NOT NULL)
),
rejected_batches AS (
    SELECT DISTINCT batch_id
    FROM (SELECT batch_id FROM daily_quotes GROUP BY batch_id, symbol, date_value HAVING count(*) > 1)
),
latest_quotes AS (
    SELECT * FROM (
        SELECT q.*, row_number() OVER (PARTITION BY symbol, date_value
                                       ORDER BY staged_at DESC, batch_id DESC) AS rn
        FROM daily_quotes q
        WHERE batch_id NOT IN (SELECT batch_id FROM rejected_batches)
    ) WHERE rn = 1
),
fact_price AS (
    SELECT s.symbol_id, d.date_sk, q.date_value AS date, q.open, q.high, q.low, q.close,
           q.adj_close, q.volume, q.staged_at AS load_ts
    FROM latest_quotes q
    JOIN dim_symbol s ON s.symbol = q.symbol
    JOIN dim_date d ON d.date_value = q.date_value
),
price_daily AS (
    SELECT f.symbol_id, s.symbol, s.name, f.date_sk, d.date_value,
           f.open, f.high, f.low, f.close, f.adj_close, f.volume
    FROM fact_price f
    JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    JOIN dim_date d ON d.date_sk = f.date_sk
),
dividends_norm AS (
    SELECT symbol, CAST(substr(ex_time, 1, 10) AS DATE) AS ex_date,
           CAST(dividend AS DECIMAL(28,10)) AS dividend, source, batch_id, load_ts
    FROM dividend_feed
),
dividend_rows AS (
    SELECT s.symbol_id, d.date_sk, n.ex_date, n.dividend, n.batch_id, n.load_ts
    FROM dividends_norm n
    JOIN dim_symbol s ON s.symbol = n.symbol
    JOIN dim_date d ON d.date_value = n.ex_date
),
rejected_dividend_batches AS (
    SELECT DISTINCT batch_id
    FROM (SELECT batch_id FROM dividend_rows GROUP BY batch_id, symbol_id, date_sk HAVING count(*) > 1)
),
fact_dividend AS (
    SELECT symbol_id, date_sk, ex_date, dividend, load_ts FROM (
        SELECT r.*, row_number() OVER (PARTITION BY symbol_id, date_sk
                                       ORDER BY load_ts DESC, batch_id DESC) AS rn
        FROM dividend_rows r
        WHERE batch_id NOT IN (SELECT batch_id FROM rejected_dividend_batches)
    ) WHERE rn = 1
),
dividend_daily AS (
    SELECT f.symbol_id, s.symbol, s.name, f.date_sk, d.date_value AS ex_date, f.dividend
    FROM fact_dividend f
    JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    JOIN dim_date d ON d.date_sk = f.date_sk
),
history AS (
    SELECT f.symbol_id, s.symbol, f.date_sk, d.date_value AS trade_date, f.close, f.adj_close,
           lag(f.close) OVER (PARTITION BY f.symbol_id ORDER BY d.date_value) AS prev_close
    FROM fact_price f
    JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    JOIN dim_date d ON d.date_sk = f.date_sk
),
with_returns AS (
    SELECT *,
           CASE WHEN prev_close <> 0
                THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS daily_return,
           CASE WHEN prev_close <> 0 AND CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) > 0
                THEN ln(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE)) END AS log_return,
           CAST(sum(close) OVER w20 AS DOUBLE) / CAST(nullif(count(close) OVER w20, 0) AS DOUBLE) AS sma_20,
           CAST(sum(close) OVER w50 AS DOUBLE) / CAST(nullif(count(close) OVER w50, 0) AS DOUBLE) AS sma_50
    FROM history
    WINDOW w20 AS (PARTITION BY symbol_id ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY symbol_id ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
returns_daily AS (
    SELECT symbol_id, symbol, date_sk, trade_date, close, adj_close, daily_return, log_return,
           sma_20, sma_50,
           stddev_samp(daily_return) OVER (PARTITION BY symbol_id ORDER BY trade_date
                                           ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252)
               AS vol_20d_annualized
    FROM with_returns
)
"""

# Dimensions from the daily quotes (no names needed) and the minute fact after
# the merged load of every staged bar batch in batch_id order.
INTRADAY_CTES = """
WITH first_batch AS (
    SELECT symbol, staged_at, batch_id,
           row_number() OVER (PARTITION BY symbol ORDER BY staged_at, batch_id) AS rn
    FROM daily_quotes
    WHERE symbol IS NOT NULL
),
dim_symbol AS (
    SELECT CAST(row_number() OVER (ORDER BY staged_at, batch_id, symbol) AS INTEGER) AS symbol_id, symbol
    FROM first_batch WHERE rn = 1
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS date_value
    FROM (SELECT DISTINCT date_value AS d FROM daily_quotes WHERE date_value IS NOT NULL)
),
bars AS (
    SELECT symbol, ts_utc,
           try_cast(open AS DECIMAL(18,6)) AS open,
           try_cast(high AS DECIMAL(18,6)) AS high,
           try_cast(low AS DECIMAL(18,6)) AS low,
           try_cast(close AS DECIMAL(18,6)) AS close,
           coalesce(try_cast(round(volume) AS BIGINT), 0) AS volume,
           seq, arrived_at, batch_id
    FROM minute_polls
),
merged_bars AS (
    SELECT s.symbol_id, b.ts_utc, b.batch_id,
           max(b.open) AS open, max(b.high) AS high, min(b.low) AS low, max(b.close) AS close,
           CAST(sum(b.volume) AS BIGINT) AS volume
    FROM bars b JOIN dim_symbol s ON s.symbol = b.symbol
    GROUP BY s.symbol_id, b.ts_utc, b.batch_id
),
fact_minute AS (
    SELECT symbol_id, ts_utc, open, high, low, close, volume FROM (
        SELECT m.*, row_number() OVER (PARTITION BY symbol_id, ts_utc ORDER BY batch_id DESC) AS rn
        FROM merged_bars m
    ) WHERE rn = 1
),
bucketed AS (
    SELECT f.*,
           to_timestamp(CAST(floor(epoch(f.ts_utc) / 300) * 300 AS BIGINT)) AS ts_5m
    FROM fact_minute f
),
candles AS (
    SELECT symbol_id, ts_5m,
           first(open ORDER BY ts_utc) AS open_5m,
           max(high) AS high_5m,
           min(low) AS low_5m,
           last(close ORDER BY ts_utc) AS close_5m,
           CAST(sum(volume) AS BIGINT) AS volume_5m
    FROM bucketed
    GROUP BY symbol_id, ts_5m
),
ohlcv_5m AS (
    SELECT c.symbol_id, s.symbol, d.date_sk, d.date_value AS trade_date, c.ts_5m,
           c.open_5m, c.high_5m, c.low_5m, c.close_5m, c.volume_5m
    FROM candles c
    JOIN dim_symbol s ON s.symbol_id = c.symbol_id
    JOIN dim_date d ON d.date_value = CAST(c.ts_5m AT TIME ZONE 'UTC' AS DATE)
),
last_30m AS (
    SELECT s.symbol, f.ts_utc, f.open, f.high, f.low, f.close, f.volume
    FROM fact_minute f
    JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    WHERE f.ts_utc >= (SELECT max(ts_utc) FROM fact_minute) - INTERVAL 30 MINUTE
)
"""
