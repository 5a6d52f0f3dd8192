"""Named load jobs over a folder of landed tables.

Each function takes ``(spark, root)``, runs a job that writes a fresh
warehouse under the session's shared folder (``spark.checkpoint.dir``), and
returns what the job stored, read back.  The landed daily tables are the
staged loads; replayed loads use each batch's own staging time as its load
time, so the stored facts are reproducible.

Parameters the jobs need are derived from the data: the middle minute batch
(in text order) splits the bar queue into an earlier and a later load, and a
replay reloads the oldest accepted daily batch.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import upsert
from marketlake.operators.reshape import normalize_dividends, normalize_minute_bars, wide_quotes_to_long
from marketlake.plans import jobs
from marketlake.plans.warehouse_sql import DAILY_CTES, INTRADAY_CTES
from marketlake.session import new_run_dir
from marketlake.sources import landed, staging, versions, warehouse
from marketlake.sources.warehouse import Warehouse, read_table

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return warehouse.create_warehouse(spark, new_run_dir(spark, label))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_landed(spark, root, "daily_quotes")


def middle_minute_batch(polls: DataFrame) -> str:
    """The middle staged minute batch id in text order."""
    ids = polls.select("batch_id").distinct()
    return ids.orderBy("batch_id").offset((ids.count() - 1) // 2).first()[0]


# --------------------------------------------------------------- daily loads

FED_BY = {
    "stg_price": "daily_quotes", "stg_dividend": "dividend_feed", "stg_price_intraday": "minute_polls",
    "stg_topic_bars": "bar_messages", "dim_symbol": "symbol_listings",
}


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare every staging, dimension, fact and mart relation; lists them with the landed rows that wait for each.

    ``landed_table`` and ``landed_rows`` are NULL for relations that the warehouse fills from others.
    """
    relations = warehouse.describe_warehouse(spark, _warehouse(spark, "create_warehouse"))
    counts = reduce(DataFrame.union, [
        landed.read_landed(spark, root, table).agg(F.lit(name).alias("relation"), F.lit(table).alias("landed_table"), F.count(F.lit(1)).alias("landed_rows"))
        for name, table in FED_BY.items()])
    return relations.join(counts, "relation", "left")


def eod_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage, dimension and upsert every daily batch in order; the stored price fact."""
    wh = _warehouse(spark, "eod_daily_load")
    jobs.run_eod(
        spark, wh, _quotes(spark, root), landed.read_landed(spark, root, "dividend_feed"),
        landed.read_landed(spark, root, "symbol_listings"),
    )
    return jobs.read_price_fact(spark, wh)


# The load time is the clock's, so SQL states all other columns.
EOD_DAILY_LOAD_SQL = DAILY_CTES + "SELECT * EXCLUDE (load_ts) FROM fact_price"


def load_fact_dividend(spark: SparkSession, root: str) -> DataFrame:
    """The dividend fact after loading every staged dividend batch, with dimensions from all daily quotes."""
    wh = _warehouse(spark, "load_fact_dividend")
    staging.write_batches(_quotes(spark, root).select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    jobs.extend_dimensions(spark, wh, landed.read_landed(spark, root, "symbol_listings"))
    jobs.load_dividends(spark, wh, landed.read_landed(spark, root, "dividend_feed"))
    return read_table(spark, wh, "fact_dividend").drop("year")


LOAD_FACT_DIVIDEND_SQL = DAILY_CTES + "SELECT * EXCLUDE (load_ts) FROM fact_dividend"


def latest_clean_batch(quotes: DataFrame) -> str | None:
    """The latest daily batch (by staged_at, then batch_id) that repeats no key."""
    keys = quotes.groupBy("batch_id", "symbol", "date_value").agg(F.count(F.lit(1)).alias("n"), F.max("staged_at").alias("staged_at"))
    batches = keys.groupBy("batch_id").agg(F.max("n").alias("n"), F.max("staged_at").alias("staged_at")).where("n = 1")
    latest = batches.orderBy(F.col("staged_at").desc(), F.col("batch_id").desc()).first()
    return latest["batch_id"] if latest else None


def load_fact_price(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """One daily batch loaded into an empty price fact: ``batch_id``, or the latest that repeats no key.

    A batch that repeats a key fails the load, and nothing is written.
    """
    quotes = _quotes(spark, root)
    wh = _warehouse(spark, "load_fact_price")
    staging.write_batches(quotes.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    jobs.extend_dimensions(spark, wh, landed.read_landed(spark, root, "symbol_listings"))
    batch_id = batch_id or latest_clean_batch(quotes)
    if batch_id is None:
        raise upsert.RepeatedKeyError("every staged batch repeats a key")
    outcome = jobs.load_price_batch(spark, wh, batch_id)
    if outcome.status != "loaded":
        raise upsert.RepeatedKeyError(f"batch {batch_id} {outcome.status}")
    return jobs.read_price_fact(spark, wh)


_CLEAN_BATCH_CTE = """,
clean_batch AS (
    SELECT batch_id FROM daily_quotes
    WHERE batch_id NOT IN (SELECT batch_id FROM rejected_batches)
    GROUP BY batch_id ORDER BY max(staged_at) DESC, batch_id DESC LIMIT 1
)
"""

LOAD_FACT_PRICE_SQL = DAILY_CTES + _CLEAN_BATCH_CTE + """
SELECT s.symbol_id, d.date_sk, q.date_value AS date, q.open, q.high, q.low, q.close, q.adj_close,
       q.volume
FROM daily_quotes q
JOIN dim_symbol s ON s.symbol = q.symbol
JOIN dim_date d ON d.date_value = q.date_value
WHERE q.batch_id = (SELECT batch_id FROM clean_batch)
"""


def replay_daily_batch(spark: SparkSession, root: str) -> DataFrame:
    """After the full daily load, reload the oldest accepted batch as the newest load."""
    quotes = _quotes(spark, root)
    wh = _warehouse(spark, "replay_daily_batch")
    outcomes = jobs.run_eod(
        spark, wh, quotes, listings=landed.read_landed(spark, root, "symbol_listings"),
    )
    accepted = [r["batch_id"] for r in outcomes.where("status = 'loaded'").collect()]
    if accepted:
        jobs.replay_price_batch(spark, wh, accepted[0])
    return jobs.read_price_fact(spark, wh)


def eod_from_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Whole daily job from wide vendor downloads; the stored price fact."""
    wh = _warehouse(spark, "eod_from_downloads")
    jobs.run_eod_from_downloads(
        spark, wh, landed.read_quote_downloads(spark, root),
        landed.read_landed(spark, root, "symbol_listings"), source="vendor_download",
    )
    return jobs.read_price_fact(spark, wh)


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest clean daily batch into a table holding the first batch.

    Target and updates are keyed (symbol, date_value); the update columns are
    the prices, volume and ``batch_id``, so each row tells which batch
    supplied it.  The target is partitioned by year and only the years the
    update touches are rewritten.  A key repeated in either input fails the
    upsert before anything is written.
    """
    quotes = _quotes(spark, root)
    ordered = jobs._ordered_batches(quotes, ["staged_at", "batch_id"])
    update_batch = latest_clean_batch(quotes)
    if update_batch is None:
        raise upsert.RepeatedKeyError("every staged batch repeats a key")
    keys = ["symbol", "date_value"]
    cols = ["symbol", "date_value", "open", "high", "low", "close", "adj_close", "volume", "batch_id"]
    target_rows = quotes.where(F.col("batch_id") == ordered[0]).select(*cols)
    updates = quotes.where(F.col("batch_id") == update_batch).select(*cols)
    upsert.check_unique(target_rows, keys, "target batch")
    upsert.check_unique(updates, keys, "update batch")

    path = f"{new_run_dir(spark, 'keyed_upsert')}/quotes"
    versions.replace_partitions(_with_year(target_rows), path, "year")
    schema = _with_year(target_rows).schema
    upsert.upsert_partitions(spark, path, schema, _with_year(updates), keys, cols[2:], "year")
    return versions.read(spark, path, schema).select(*cols)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date_value"))


KEYED_UPSERT_SQL = DAILY_CTES + _CLEAN_BATCH_CTE + """,
first_batch_id AS (
    SELECT batch_id FROM daily_quotes GROUP BY batch_id ORDER BY max(staged_at), batch_id LIMIT 1
),
t AS (SELECT * FROM daily_quotes WHERE batch_id = (SELECT batch_id FROM first_batch_id)),
u AS (SELECT * FROM daily_quotes WHERE batch_id = (SELECT batch_id FROM clean_batch))
SELECT symbol, date_value, open, high, low, close, adj_close, volume, batch_id FROM u
UNION ALL
SELECT symbol, date_value, open, high, low, close, adj_close, volume, batch_id FROM t
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.symbol = t.symbol AND u.date_value = t.date_value)
"""


def refresh_returns_mart(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored returns mart twice; readers get the newest complete copy."""
    wh = _warehouse(spark, "refresh_returns_mart")
    jobs.run_eod(
        spark, wh, _quotes(spark, root), listings=landed.read_landed(spark, root, "symbol_listings"),
        price_load_ts="staged_at",
    )
    jobs.refresh_returns_mart(spark, wh)
    return warehouse.read_mart(spark, wh, "mv_returns_daily")


REFRESH_RETURNS_MART_SQL = DAILY_CTES + "SELECT * FROM returns_daily"


# ------------------------------------------------------------ intraday loads

def _stage_polls(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Stage every landed poll, normalised, in its batch; returns rows per batch."""
    polls = normalize_minute_bars(landed.read_landed(spark, root, "minute_polls"))
    return staging.stage_minute_bars(spark, wh, polls, stage_run="landed")


def _intraday_warehouse(spark: SparkSession, root: str, label: str, calendar: bool = True) -> Warehouse:
    """A warehouse with the daily dimensions (dates only with ``calendar``) and every landed poll staged."""
    wh = _warehouse(spark, label)
    quotes = _quotes(spark, root)
    staging.write_batches(quotes.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    jobs.extend_dim_symbol(spark, wh)
    if calendar:
        jobs.extend_dim_date(spark, wh, quotes)
    _stage_polls(spark, root, wh)
    return wh


def stage_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stage every normalised poll in its batch; rows appended per batch."""
    wh = _warehouse(spark, "stage_minute_bars")
    return _stage_polls(spark, root, wh)


STAGE_MINUTE_BARS_SQL = "SELECT batch_id, count(*) AS rows FROM minute_polls GROUP BY batch_id"


def drain_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage every raw poll, drain the batches up to the middle one, return what is left."""
    polls = landed.read_landed(spark, root, "minute_polls")
    schema = polls.withColumn("stage_run", F.lit("landed")).schema
    queue = staging.Queue(spark, f"{new_run_dir(spark, 'drain_staging')}/stg_minute_polls", schema)
    queue.put(polls, "landed")
    queue.drain(["landed"], up_to=middle_minute_batch(polls))
    return queue.pending().select(*polls.columns)


DRAIN_STAGING_SQL = """
WITH middle AS (
    SELECT batch_id FROM (
        SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS rn, count(*) OVER () AS n
        FROM (SELECT DISTINCT batch_id FROM minute_polls)
    ) WHERE rn = (n + 1) // 2
)
SELECT * FROM minute_polls WHERE batch_id > (SELECT batch_id FROM middle)
"""


def load_fact_intraday_merged_job(spark: SparkSession, root: str) -> DataFrame:
    """Merged minute load of the whole staged queue in two runs; the stored minute fact."""
    wh = _intraday_warehouse(spark, root, "load_fact_intraday_merged")
    middle = middle_minute_batch(staging.pending_minute_bars(spark, wh))
    jobs.run_intraday(spark, wh, up_to=middle, refresh="none")
    jobs.run_intraday(spark, wh, refresh="none")
    return jobs.read_minute_fact(spark, wh)


def load_fact_intraday_job(spark: SparkSession, root: str) -> DataFrame:
    """Unmerged minute load of the whole staged queue; the stored minute fact."""
    wh = _intraday_warehouse(spark, root, "load_fact_intraday")
    jobs.load_intraday_unmerged(spark, wh)
    return jobs.read_minute_fact(spark, wh)


def intraday_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute job run twice over the staged queue; the refreshed candle mart."""
    wh = _intraday_warehouse(spark, root, "intraday_staging_load")
    middle = middle_minute_batch(staging.pending_minute_bars(spark, wh))
    jobs.run_intraday(spark, wh, up_to=middle)
    jobs.run_intraday(spark, wh)
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


INTRADAY_STAGING_LOAD_SQL = INTRADAY_CTES + "SELECT * FROM ohlcv_5m"


def refresh_candle_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the candle mart over the loaded minute fact; the stored copy."""
    wh = _intraday_warehouse(spark, root, "refresh_candle_mart")
    jobs.run_intraday(spark, wh, refresh="full")
    jobs.refresh_candle_mart(spark, wh)
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


REFRESH_CANDLE_MART_SQL = INTRADAY_CTES + "SELECT * FROM ohlcv_5m"


def incremental_candle_refresh(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Load the bar queue in two steps, refreshing only touched or newly calendared days.

    First the batches up to ``batch_id`` (the middle one by default) load, and
    their candles are stored with the dates quoted by the time those batches had
    arrived.  Then the later quotes extend the date dimension, the rest of the
    queue loads, and only days with new bars or new in the dimension are recomputed.
    The symbol dimension holds every quoted symbol from the start, since a load
    drops the bars of symbols that it does not know.
    """
    quotes, polls = _quotes(spark, root), landed.read_landed(spark, root, "minute_polls")
    wh = _intraday_warehouse(spark, root, "incremental_candle_refresh", calendar=False)
    middle = batch_id or middle_minute_batch(polls)
    arrived = polls.where(F.col("batch_id") <= middle).agg(F.max("arrived_at").alias("arrived_at"))
    jobs.extend_dim_date(spark, wh, quotes.join(arrived, F.col("staged_at") <= F.col("arrived_at")).select(*quotes.columns))
    jobs.run_intraday(spark, wh, up_to=middle, refresh="full")

    new_dates = jobs.extend_dim_date(spark, wh, quotes)
    run = jobs.run_intraday(spark, wh, refresh="none")
    jobs.refresh_candles_for_dates(spark, wh, list(run["touched_dates"]) + list(new_dates))
    return warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")


INCREMENTAL_CANDLE_REFRESH_SQL = INTRADAY_CTES + "SELECT * FROM ohlcv_5m"


# ------------------------------------------------------------------- staging

def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stage each wide vendor download, reshaped, as its own batch; the staged rows."""
    wh = _warehouse(spark, "stage_prices")
    long = wide_quotes_to_long(landed.read_quote_downloads(spark, root))
    staging.stage_prices(spark, wh, long, "vendor_download")
    return read_table(spark, wh, "stg_price").drop("staged_at")


def stage_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Re-stage each dividend feed batch as a new batch with one load time; the staged rows."""
    wh = _warehouse(spark, "stage_dividends")
    feed = landed.read_landed(spark, root, "dividend_feed")
    load_ts = datetime.now(timezone.utc)
    for batch_id in jobs._ordered_batches(feed, ["load_ts", "batch_id"]):
        rows = normalize_dividends(feed.where(F.col("batch_id") == F.lit(batch_id)))
        staging.stage_dividends(spark, wh, rows, "vendor_div", load_ts=load_ts)
    return read_table(spark, wh, "stg_dividend")
