"""Named streaming jobs over a folder of landed tables.

Each function streams a landed table (``minute_polls`` or ``bar_messages``)
through its job with an ``availableNow`` trigger, writing under a fresh
folder in the session's shared folder, and returns what the job stored.  The
symbol and date dimensions are loaded from ``daily_quotes`` before the stream
starts.  Each ``*_SQL`` constant restates the final result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import jobs as batch_jobs
from marketlake.plans.jobs import read_minute_fact
from marketlake.plans.warehouse_sql import INTRADAY_CTES
from marketlake.schemas import MINUTE_POLLS
from marketlake.session import new_run_dir
from marketlake.sources import landed, staging, warehouse
from marketlake.sources.warehouse import Warehouse, read_table
from marketlake.streaming import jobs, topic


def _polls_path(root: str) -> str:
    return landed.table_path(root, "minute_polls")


def _messages_path(root: str) -> str:
    return landed.table_path(root, "bar_messages")


def _dims_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    wh = warehouse.create_warehouse(spark, new_run_dir(spark, label))
    quotes = landed.read_landed(spark, root, "daily_quotes")
    staging.write_batches(quotes.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    batch_jobs.extend_dimensions(spark, wh)
    return wh


def read_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar brought in as a stream and stored once."""
    run = new_run_dir(spark, "read_bar_stream")
    jobs.run(jobs.land_bar_stream(spark, _polls_path(root), f"{run}/bars", f"{run}/_checkpoint"))
    return spark.read.schema(MINUTE_POLLS).parquet(f"{run}/bars")


READ_BAR_STREAM_SQL = "SELECT * FROM minute_polls"


def repeat_bar_suppression(spark: SparkSession, root: str) -> DataFrame:
    """The polled bars emitted after repeat suppression."""
    run = new_run_dir(spark, "repeat_bar_suppression")
    jobs.run(jobs.suppress_stream(spark, _polls_path(root), f"{run}/emitted", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/emitted").select(*MINUTE_POLLS.fieldNames())


REPEAT_BAR_SUPPRESSION_SQL = """
SELECT symbol, ts_utc, open, high, low, close, volume, seq, arrived_at, batch_id FROM (
    SELECT *, lag(ts_utc) OVER (PARTITION BY symbol ORDER BY seq) AS prev_ts FROM minute_polls
) WHERE prev_ts IS NULL OR prev_ts <> ts_utc
"""


def topic_publish_bars(spark: SparkSession, root: str) -> DataFrame:
    """The messages published for the suppressed bars (key and JSON value)."""
    run = new_run_dir(spark, "topic_publish_bars")
    jobs.run(jobs.publish_stream(spark, _polls_path(root), f"{run}/topic", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/topic").select("key", "value")


def _consume(spark: SparkSession, root: str, label: str) -> Warehouse:
    wh = warehouse.create_warehouse(spark, new_run_dir(spark, label))
    jobs.run(jobs.consume_topic_stream(spark, _messages_path(root), wh, f"{wh.root}/_checkpoint"))
    return wh


def topic_consume_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """The decoded topic messages appended to staging."""
    wh = _consume(spark, root, "topic_consume_to_staging")
    return read_table(spark, wh, "stg_topic_bars").select(*topic.DECODED_COLUMNS)


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic messages set aside as undecodable."""
    wh = _consume(spark, root, "quarantined_messages")
    return read_table(spark, wh, "quarantine_messages").select(*topic.MESSAGE_COLUMNS)


# Decoding rules restated with DuckDB's JSON functions.
_DECODE_CTE = """
WITH msgs AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM bar_messages
),
typed AS (
    SELECT *,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.ts_utc') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j, '$.ts_utc'),
                                        '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})$')
                THEN try_cast(json_extract_string(j, '$.ts_utc') AS TIMESTAMPTZ) END AS ts
    FROM msgs
),
flagged AS (
    SELECT *, is_object AND coalesce(json_type(j, '$.symbol') = 'VARCHAR', false) AND ts IS NOT NULL AS ok
    FROM typed
),
decoded AS (
    SELECT topic_partition, msg_offset, broker_ts,
           json_extract_string(j, '$.symbol') AS symbol,
           ts AS ts_utc,
           CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.open') AS DECIMAL(18,6)) END AS open,
           CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.high') AS DECIMAL(18,6)) END AS high,
           CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.low') AS DECIMAL(18,6)) END AS low,
           CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.close') AS DECIMAL(18,6)) END AS close,
           CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(round(CAST(json_extract_string(j, '$.volume') AS DECIMAL(38,6))) AS BIGINT) END AS volume,
           CASE WHEN json_type(j, '$.seq') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.seq') AS BIGINT) END AS seq
    FROM flagged WHERE ok
)
"""

TOPIC_CONSUME_TO_STAGING_SQL = _DECODE_CTE + """
SELECT topic_partition, msg_offset, symbol, ts_utc, open, high, low, close, volume, seq FROM decoded
"""

QUARANTINED_MESSAGES_SQL = _DECODE_CTE + """
SELECT topic_partition, msg_offset, broker_ts, key, value FROM flagged WHERE NOT ok
"""


def topic_bars_to_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candle mart kept by the whole topic leg after every message is consumed."""
    wh = _dims_warehouse(spark, root, "topic_bars_to_candles")
    jobs.run(jobs.topic_candle_stream(spark, _messages_path(root), wh, f"{wh.root}/_checkpoint"))
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


TOPIC_BARS_TO_CANDLES_SQL = _DECODE_CTE.rstrip() + """,
first_batch AS (
    SELECT symbol, staged_at, batch_id,
           row_number() OVER (PARTITION BY symbol ORDER BY staged_at, batch_id) AS rn
    FROM daily_quotes WHERE symbol IS NOT NULL
),
dim_symbol AS (
    SELECT CAST(row_number() OVER (ORDER BY staged_at, batch_id, symbol) AS INTEGER) AS symbol_id, symbol
    FROM first_batch WHERE rn = 1
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS date_value
    FROM (SELECT DISTINCT date_value AS d FROM daily_quotes WHERE date_value IS NOT NULL)
),
topic_bars AS (
    SELECT *, 'topic-' || strftime(to_timestamp(CAST(floor(epoch(broker_ts) / 300) * 300 AS BIGINT))
                                   AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS batch_id
    FROM decoded
),
merged_bars AS (
    SELECT s.symbol_id, b.ts_utc, b.batch_id,
           max(b.open) AS open, max(b.high) AS high, min(b.low) AS low, max(b.close) AS close,
           CAST(sum(b.volume) AS BIGINT) AS volume
    FROM topic_bars b JOIN dim_symbol s ON s.symbol = b.symbol
    GROUP BY s.symbol_id, b.ts_utc, b.batch_id
),
fact_minute AS (
    SELECT symbol_id, ts_utc, open, high, low, close, volume FROM (
        SELECT m.*, row_number() OVER (PARTITION BY symbol_id, ts_utc ORDER BY batch_id DESC) AS rn
        FROM merged_bars m
    ) WHERE rn = 1
),
candles AS (
    SELECT symbol_id, to_timestamp(CAST(floor(epoch(ts_utc) / 300) * 300 AS BIGINT)) AS ts_5m,
           first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
           last(close ORDER BY ts_utc) AS close_5m, CAST(sum(volume) AS BIGINT) AS volume_5m
    FROM fact_minute GROUP BY ALL
)
SELECT c.symbol_id, s.symbol, d.date_sk, d.date_value AS trade_date, c.ts_5m,
       c.open_5m, c.high_5m, c.low_5m, c.close_5m, c.volume_5m
FROM candles c
JOIN dim_symbol s ON s.symbol_id = c.symbol_id
JOIN dim_date d ON d.date_value = CAST(c.ts_5m AT TIME ZONE 'UTC' AS DATE)
"""


def streaming_candles_5m(spark: SparkSession, root: str) -> DataFrame:
    """The candle mart kept current while every polled bar streams in."""
    wh = _dims_warehouse(spark, root, "streaming_candles_5m")
    jobs.run(jobs.candle_stream(spark, _polls_path(root), wh, f"{wh.root}/_checkpoint"))
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


STREAMING_CANDLES_5M_SQL = INTRADAY_CTES + "SELECT * FROM ohlcv_5m"


def direct_poll_stream(spark: SparkSession, root: str) -> DataFrame:
    """The minute fact written by the direct polling stream."""
    wh = _dims_warehouse(spark, root, "direct_poll_stream")
    jobs.run(jobs.direct_poll_stream(spark, _polls_path(root), wh, f"{wh.root}/_checkpoint"))
    return read_minute_fact(spark, wh)


_DIRECT_FACT_CTE = """,
direct_fact AS (
    SELECT s.symbol_id, b.ts_utc, b.open, b.high, b.low, b.close, b.volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts_utc ORDER BY seq DESC) AS rn FROM bars
    ) b JOIN dim_symbol s ON s.symbol = b.symbol
    WHERE b.rn = 1
)
"""

DIRECT_POLL_STREAM_SQL = INTRADAY_CTES + _DIRECT_FACT_CTE + "SELECT * FROM direct_fact"


def direct_poll_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candle mart kept current by direct polling into the shared minute fact."""
    wh = _dims_warehouse(spark, root, "direct_poll_candles")
    jobs.run(jobs.direct_poll_stream(spark, _polls_path(root), wh, f"{wh.root}/_checkpoint", candles=True))
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


DIRECT_POLL_CANDLES_SQL = INTRADAY_CTES + _DIRECT_FACT_CTE + """
SELECT s.symbol_id, s.symbol, d.date_sk, d.date_value AS trade_date, c.ts_5m,
       c.open_5m, c.high_5m, c.low_5m, c.close_5m, c.volume_5m
FROM (
    SELECT symbol_id, to_timestamp(CAST(floor(epoch(ts_utc) / 300) * 300 AS BIGINT)) AS ts_5m,
           first(open ORDER BY ts_utc) AS open_5m, max(high) AS high_5m, min(low) AS low_5m,
           last(close ORDER BY ts_utc) AS close_5m, CAST(sum(volume) AS BIGINT) AS volume_5m
    FROM direct_fact GROUP BY ALL
) c
JOIN dim_symbol s ON s.symbol_id = c.symbol_id
JOIN dim_date d ON d.date_value = CAST(c.ts_5m AT TIME ZONE 'UTC' AS DATE)
"""


def live_trailing_window(spark: SparkSession, root: str) -> DataFrame:
    """The live trailing window stored after the last micro-batch of the direct stream."""
    wh = _dims_warehouse(spark, root, "live_trailing_window")
    jobs.run(jobs.direct_poll_stream(spark, _polls_path(root), wh, f"{wh.root}/_checkpoint", live=True))
    return warehouse.read_mart(spark, wh, "vw_live_window")


LIVE_TRAILING_WINDOW_SQL = INTRADAY_CTES + _DIRECT_FACT_CTE + """,
live AS (
    SELECT s.symbol, f.ts_utc, f.open, f.high, f.low, f.close, f.volume,
           CAST(f.close - lag(f.close) OVER (PARTITION BY s.symbol ORDER BY f.ts_utc) AS DECIMAL(19,6)) AS delta_close
    FROM direct_fact f JOIN dim_symbol s ON s.symbol_id = f.symbol_id
    WHERE f.ts_utc >= (SELECT max(ts_utc) FROM direct_fact) - INTERVAL 30 MINUTE
)
SELECT symbol, ts_utc, open, high, low, close, volume, delta_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC) AS rn FROM live
) WHERE rn <= 10
"""


def streaming_latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The live quote board after every polled bar has streamed in."""
    wh = warehouse.create_warehouse(spark, new_run_dir(spark, "streaming_latest_bar"))
    jobs.run(jobs.latest_bar_stream(spark, _polls_path(root), wh, f"{wh.root}/_checkpoint"))
    return warehouse.read_mart(spark, wh, "vw_latest_bar")


STREAMING_LATEST_BAR_SQL = """
SELECT symbol, ts_utc, open, high, low, close, volume, seq, arrived_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_utc DESC, seq DESC) AS rn FROM minute_polls
) WHERE rn = 1
"""
