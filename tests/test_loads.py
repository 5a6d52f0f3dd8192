"""Write-side jobs: loads, upserts, drains and mart refreshes, read back and checked."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.reshape import wide_quotes_to_long
from marketlake.operators import dims, facts
from marketlake.plans import jobs, loads, model
from marketlake.sources import landed, staging, versions, warehouse
from tests.helpers import assert_matches_sql, assert_same_rows, duck, rows_of_spark

SQL_CASES = [
    ("eod_daily_load", loads.eod_daily_load, loads.EOD_DAILY_LOAD_SQL),
    ("load_fact_dividend", loads.load_fact_dividend, loads.LOAD_FACT_DIVIDEND_SQL),
    ("load_fact_price", loads.load_fact_price, loads.LOAD_FACT_PRICE_SQL),
    ("keyed_upsert", loads.keyed_upsert, loads.KEYED_UPSERT_SQL),
    ("refresh_returns_mart", loads.refresh_returns_mart, loads.REFRESH_RETURNS_MART_SQL),
    ("stage_minute_bars", loads.stage_minute_bars, loads.STAGE_MINUTE_BARS_SQL),
    ("drain_staging", loads.drain_staging, loads.DRAIN_STAGING_SQL),
    ("intraday_staging_load", loads.intraday_staging_load, loads.INTRADAY_STAGING_LOAD_SQL),
    ("refresh_candle_mart", loads.refresh_candle_mart, loads.REFRESH_CANDLE_MART_SQL),
    ("incremental_candle_refresh", loads.incremental_candle_refresh, loads.INCREMENTAL_CANDLE_REFRESH_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_job_matches_sql(spark, sf001, name, query, sql):
    stored = query(spark, sf001)
    if name.startswith("load_fact") or name == "eod_daily_load":
        assert stored.where("load_ts IS NULL OR load_ts < current_timestamp() - INTERVAL 1 HOUR").isEmpty()
        stored = stored.drop("load_ts")
    assert_matches_sql(stored, duck(sf001), sql)


def test_minute_jobs_match_folds(spark, sf001):
    merged = loads.load_fact_intraday_merged_job(spark, sf001)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(model.intraday_model(spark, sf001).fact_minute))
    unmerged = loads.load_fact_intraday_job(spark, sf001)
    expected = model.intraday_model(spark, sf001, merged=False).fact_minute
    assert_same_rows(rows_of_spark(unmerged), rows_of_spark(expected))


def test_replay_changes_only_the_replayed_keys(spark, sf001):
    before = {(r.symbol_id, r.date_sk): r for r in loads.eod_daily_load(spark, sf001).collect()}
    loaded = max(r.load_ts for r in before.values())
    after = {(r.symbol_id, r.date_sk): r for r in loads.replay_daily_batch(spark, sf001).collect()}
    assert before.keys() == after.keys()
    quotes = landed.read_landed(spark, sf001, "daily_quotes")
    oldest = quotes.orderBy("staged_at", "batch_id").first().batch_id
    replayed = {(r.symbol, r.date_value) for r in quotes.where(F.col("batch_id") == oldest).collect()}
    dim = {r.symbol_id: r.symbol for r in model.daily_dimensions(spark, sf001)[0].collect()}
    latest = [key for key, row in after.items() if (dim[key[0]], row.date) in replayed]
    others = [key for key in after if key not in set(latest)]
    assert latest and min(after[k].load_ts for k in latest) > max([loaded, *(after[k].load_ts for k in others)])
    assert all(after[k][:-1] == before[k][:-1] for k in others)


def test_downloads_load_matches_fold(spark, sf001):
    stored = loads.eod_from_downloads(spark, sf001).drop("load_ts")
    long = wide_quotes_to_long(landed.read_quote_downloads(spark, sf001)).withColumnRenamed(
        "download_id", "batch_id"
    )
    dim_symbol = dims.load_dim_symbol(long, batch_order=("batch_id",))
    dim_date = dims.load_dim_date(long)
    expected = facts.price_fact(long, dim_symbol, dim_date, batch_order=("batch_id",)).drop("load_ts")
    assert_same_rows(rows_of_spark(stored), rows_of_spark(expected))


def test_staged_prices_one_batch_per_download(spark, sf001):
    staged = loads.stage_prices(spark, sf001)
    downloads = landed.read_quote_downloads(spark, sf001).select("download_id").distinct().count()
    assert staged.select("batch_id").distinct().count() == downloads
    assert staged.count() == wide_quotes_to_long(landed.read_quote_downloads(spark, sf001)).count()


def test_staged_dividends_keep_rows(spark, sf001):
    staged = loads.stage_dividends(spark, sf001)
    feed = landed.read_landed(spark, sf001, "dividend_feed")
    assert staged.count() == feed.count()
    assert staged.select("batch_id").distinct().count() == feed.select("batch_id").distinct().count()
    assert staged.select("load_ts").distinct().count() == 1


def test_create_warehouse_lists_relations(spark, sf001):
    rows = {r.relation: r for r in loads.create_warehouse(spark, sf001).collect()}
    assert {"stg_price", "dim_symbol", "fact_price", "fact_price_intraday", "mv_returns_daily"} <= rows.keys()
    assert rows["stg_price"].landed_rows == landed.read_landed(spark, sf001, "daily_quotes").count()
    assert rows["fact_price"].landed_rows is None


def test_mart_read_with_bound_parameters(spark, sf001, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    quotes = landed.read_landed(spark, sf001, "daily_quotes")
    jobs.run_eod(spark, wh, quotes, price_load_ts="staged_at")
    symbol = quotes.orderBy("symbol").first().symbol
    sliced = warehouse.read_mart_slice(
        spark, wh,
        "SELECT * FROM mv_returns_daily WHERE symbol = :symbol AND trade_date BETWEEN :d0 AND :d1",
        symbol=symbol, d0="2025-09-01", d1="2025-10-31",
    )
    expected = model.returns_mart(spark, sf001).where(
        (F.col("symbol") == symbol) & F.col("trade_date").between("2025-09-01", "2025-10-31")
    )
    assert sliced.count() > 0
    assert_same_rows(rows_of_spark(sliced), rows_of_spark(expected))


def downloads_of_two_tickers(spark, n: int):
    """Made-up overlapping downloads: the i-th holds days i to i + 2 at price i; ticker AAB starts with the second one."""
    rows = [(f"d{i}", dt.date(2023, 12, 30) + dt.timedelta(i + day), float(i), float(i) if i else None) for i in range(n) for day in range(3)]
    return spark.createDataFrame(rows, "download_id string, trade_date date, close__bbb double, close__aab double")


def test_downloads_are_staged_by_one_write_as_batches_of_their_own(spark, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    batches = staging.stage_prices(spark, wh, wide_quotes_to_long(downloads_of_two_tickers(spark, 5)), "test")
    assert list(batches) == [f"d{i}" for i in range(5)] and len(set(batches.values())) == 5
    assert versions.newest(spark, wh.path("stg_price")).number == 1
    rows = warehouse.read_table(spark, wh, "stg_price").collect()
    closes = {b: {(r.symbol, int(r.close)) for r in rows if r.batch_id == b} for b in batches.values()}
    assert closes == {b: {("BBB", i)} | ({("AAB", i)} if i else set()) for i, b in enumerate(batches.values())} and len(rows) == 27


def test_one_write_stores_what_loading_batch_by_batch_does(spark, tmp_path):
    downloads = downloads_of_two_tickers(spark, 5)
    repeat = downloads.where("download_id = 'd3'").limit(1)  # so that this download is rejected
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    outcomes = jobs.run_eod_from_downloads(spark, wh, downloads.union(repeat)).collect()
    assert versions.newest(spark, wh.path("fact_price")).number == 1
    assert [(r.kind, r.status[:8], r.rows) for r in sorted(outcomes, key=lambda r: r.kind)] == [
        ("download d0", "loaded", 3), ("download d1", "loaded", 6), ("download d2", "loaded", 6), ("download d3", "rejected", 0), ("download d4", "loaded", 6)]
    stored = {(r.symbol_id, r.date): r.close for r in jobs.read_price_fact(spark, wh).collect()}
    one_by_one = warehouse.Warehouse(str(tmp_path / "one"))
    staging.write_batches(warehouse.read_table(spark, wh, "stg_price"), one_by_one.path("stg_price"))
    jobs.extend_dimensions(spark, one_by_one)
    for batch_id in jobs._ordered_batches(warehouse.read_table(spark, wh, "stg_price"), ["staged_at", "batch_id"]):
        jobs.load_price_batch(spark, one_by_one, batch_id)
    assert stored == {(r.symbol_id, r.date): r.close for r in jobs.read_price_fact(spark, one_by_one).collect()}
    assert {r.symbol: r.symbol_id for r in warehouse.read_table(spark, wh, "dim_symbol").collect()} == {"BBB": 1, "AAB": 2}


def made_up_loads(spark, n: int):
    """Made-up daily quotes and dividends in n batches, each with the same two days at its own price."""
    at, day = dt.datetime(2024, 1, 3, 22), dt.date(2023, 12, 31)
    quotes = [("AAA", day + dt.timedelta(d), *[D(i)] * 5, 1, f"b{i}", "test", at + dt.timedelta(i)) for i in range(n) for d in range(2)]
    paid = [("AAA", "2023-12-31 00:00:00-05:00", float(i), "test", f"v{i}", at + dt.timedelta(i)) for i in range(n)]
    return spark.createDataFrame(quotes, schemas.DAILY_QUOTES), spark.createDataFrame(paid, schemas.DIVIDEND_FEED)


def test_dividend_batches_are_merged_by_one_write(spark, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    jobs.run_eod(spark, wh, *made_up_loads(spark, 3))
    assert versions.newest(spark, wh.path("fact_dividend")).number == 1
    assert [r.dividend for r in warehouse.read_table(spark, wh, "fact_dividend").collect()] == [D(2)]


def test_price_batches_are_merged_by_one_write(spark, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    outcomes = jobs.run_eod(spark, wh, made_up_loads(spark, 3)[0])
    assert versions.newest(spark, wh.path("fact_price")).number == 1
    assert [r.close for r in jobs.read_price_fact(spark, wh).collect()] == [D(2), D(2)]
    assert [(r.batch_id, r.status, r.rows) for r in outcomes.orderBy("batch_id").collect()] == [(f"b{i}", "loaded", 2) for i in range(3)]


def test_staging_query_makes_one_batch_per_download(spark, tmp_path):
    downloads_of_two_tickers(spark, 4).write.parquet(f"{tmp_path}/quote_downloads.parquet")
    staged = loads.stage_prices(spark, str(tmp_path)).collect()
    held = {b: {int(r.close) for r in staged if r.batch_id == b} for b in {r.batch_id for r in staged}}
    assert sorted(map(list, held.values())) == [[0], [1], [2], [3]] and len(staged) == 21


def test_more_batches_need_no_more_spark_jobs(spark, tmp_path):
    def jobs_of(n: int) -> int:
        spark.sparkContext.setJobGroup(f"{n} batches", "daily load")
        wh = warehouse.Warehouse(str(tmp_path / f"wh{n}"))
        jobs.run_eod(spark, wh, *made_up_loads(spark, n))
        assert warehouse.read_table(spark, wh, "load_report").where("accepted").count() == 2 * n
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} batches"))

    assert 0 < jobs_of(7) < jobs_of(2) + 8
