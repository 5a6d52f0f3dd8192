"""Staging, streams and fact writes lose no rows; every table here is made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import marts, reshape, upsert
from marketlake.plans import jobs, loads
from marketlake.sources import staging, versions, warehouse
from marketlake.streaming import jobs as streams
from marketlake.streaming import topic

DAY = dt.date(2024, 1, 2)


def minute(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 2, 14, n)


def bars(spark, rows):
    """Polls of (symbol, minute, close, volume, seq, batch_id)."""
    return spark.createDataFrame(
        [(s, minute(m), c, c, c, c, v, q, minute(m), b) for s, m, c, v, q, b in rows], schemas.MINUTE_POLLS)


def with_symbols(spark, root, *symbols):
    wh = warehouse.create_warehouse(spark, root)
    at = dt.datetime(2024, 1, 2, 22)
    quotes = spark.createDataFrame([(s, DAY, D(1), D(1), D(1), D(1), D(1), 1, "q", "test", at) for s in symbols], schemas.DAILY_QUOTES)
    staging.write_batches(quotes.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    jobs.extend_dimensions(spark, wh)
    return wh


def fact(spark, wh):
    return {(r.symbol_id, r.ts_utc.minute): (r.close, r.volume) for r in jobs.read_minute_fact(spark, wh).collect()}


def test_rows_added_to_a_drained_batch_load_and_merge(spark, scratch):
    wh = with_symbols(spark, scratch, "A")
    stage = lambda rows: staging.stage_minute_bars(spark, wh, reshape.normalize_minute_bars(bars(spark, rows)))
    stage([("A", 30, 1.0, 5.0, 1, "b1")])
    jobs.run_intraday(spark, wh)
    stage([("A", 31, 2.0, 7.0, 2, "b1"), ("A", 30, 3.0, 4.0, 3, "b1")])
    assert staging.pending_minute_bars(spark, wh).count() == 2
    jobs.run_intraday(spark, wh)
    assert fact(spark, wh) == {(1, 30): (D(3), 9), (1, 31): (D(2), 7)}
    assert staging.pending_minute_bars(spark, wh).isEmpty()


def test_two_streams_share_a_warehouse_without_replacing_rows(spark, scratch):
    wh = with_symbols(spark, f"{scratch}/wh", "A")
    for i in (1, 2):
        bars(spark, [("A", 30 + i, float(i), 1.0, i, "b1")]).write.parquet(f"{scratch}/in{i}")
        streams.run(streams.candle_stream(spark, f"{scratch}/in{i}", wh, f"{scratch}/checkpoint{i}"))
    assert fact(spark, wh) == {(1, 31): (D(1), 1), (1, 32): (D(2), 1)}
    assert warehouse.read_table(spark, wh, "stg_price_intraday").count() == 2


def test_a_rewrite_that_broke_off_is_lost_whole_and_can_be_repeated(spark, scratch, monkeypatch):
    path, schema = f"{scratch}/t", spark.createDataFrame([], "k int, v int, p int").schema
    put = lambda rows: upsert.upsert_partitions(spark, path, schema, spark.createDataFrame(rows, schema), ["k"], ["v", "p"], "p")
    held = lambda: {tuple(r) for r in versions.read(spark, path, schema).collect()}
    put([(1, 1, 0), (2, 2, 0)])

    def crash(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(versions, "_put", crash)
        with pytest.raises(OSError):
            put([(3, 3, 0)])
    assert held() == {(i, i, 0) for i in (1, 2)}
    put([(4, 4, 0)])
    put([(3, 3, 0)])
    assert held() == {(i, i, 0) for i in (1, 2, 3, 4)}


def test_incremental_refresh_keeps_symbols_quoted_later(spark, scratch):
    polls = [("A", 30, 1.0, 1.0, 1, "x1"), ("B", 30, 2.0, 2.0, 2, "x1"), ("B", 40, 3.0, 3.0, 3, "x2"), ("A", 41, 4.0, 4.0, 4, "x3")]
    bars(spark, polls).write.parquet(f"{scratch}/minute_polls.parquet")
    quotes = [(s, DAY, D(1), D(1), D(1), D(1), D(1), 1, b, "test", at)
              for s, b, at in (("A", "q1", dt.datetime(2024, 1, 1, 22)), ("B", "q2", dt.datetime(2024, 1, 3, 22)))]
    spark.createDataFrame(quotes, schemas.DAILY_QUOTES).write.parquet(f"{scratch}/daily_quotes.parquet")
    for batch in ("x1", "x2", "x3", None):
        got = {(r.symbol, r.ts_5m.minute): r.volume_5m for r in loads.incremental_candle_refresh(spark, scratch, batch).collect()}
        assert got == {("A", 30): 1, ("B", 30): 2, ("B", 40): 3, ("A", 40): 4}


def test_small_returns_are_exact(spark):
    closes = [D("1000000"), D("1000001"), D("1000003")]
    rows = spark.createDataFrame([(1, 20240102 + i, c, c) for i, c in enumerate(closes)], "symbol_id int, date_sk int, close decimal(18,6), adj_close decimal(18,6)")
    dates = spark.createDataFrame([(20240102 + i, DAY + dt.timedelta(i)) for i in range(3)], "date_sk int, date_value date")
    got = marts.returns_daily(rows, spark.createDataFrame([(1, "A")], "symbol_id int, symbol string"), dates).orderBy("date_sk").collect()
    assert math.isclose(got[1].log_return, math.log1p(1e-6), rel_tol=1e-9)
    a, b = 1000001 / 1000000 - 1, 1000003 / 1000001 - 1
    assert math.isclose(got[2].vol_20d_annualized, abs(a - b) / math.sqrt(2) * math.sqrt(252), rel_tol=1e-9)


def test_adjusted_close_is_copied_only_in_frames_without_any(spark):
    df = spark.createDataFrame([("d", DAY, 1.0, 2.0, 3.0)], "download_id string, trade_date date, close__aaa double, adj_close__aaa double, close__bbb double")
    got = lambda df: {r.symbol: r.adj_close for r in reshape.wide_quotes_to_long(df).collect()}
    assert got(df) == {"AAA": D(2), "BBB": None}
    assert got(df.drop("adj_close__aaa")) == {"AAA": D(1), "BBB": D(3)}


def test_messages_decode_every_iso_time_with_a_zone(spark):
    at = dt.datetime(2024, 1, 2, 14, 30)
    good = {"2024-01-02T14:30Z": at, "2024-01-02T14:30:00.123456789Z": at.replace(microsecond=123456), "2024-01-02T15:30:00+0100": at,
            "2024-01-02T15:30:00+01": at, "20240102T143000Z": at, "2024-01-02T09:00:00-05:30": at, "2024-01-02T14:30:00,5Z": at.replace(microsecond=500000)}
    bad = ["2024-01-02T14:30:00", "2024-01-02", "2024-13-02T14:30Z", "noon", "2024-01-02T1430Z"]
    rows = [(0, i, at, "A", f'{{"symbol":"A","ts_utc":"{t}","volume":0.4999999}}') for i, t in enumerate([*good, *bad])]
    parsed = topic.parse_messages(spark.createDataFrame(rows, schemas.BAR_MESSAGES)).orderBy("msg_offset").collect()
    assert [r.ts_utc for r in parsed] == [*good.values(), *[None] * len(bad)]
    assert [r._ok for r in parsed] == [True] * len(good) + [False] * len(bad) and {r.volume for r in parsed} == {0}


def test_stored_prices_dividends_and_live_bars_answer_sql(spark, scratch):
    wh = warehouse.Warehouse(scratch)
    at = dt.datetime(2024, 1, 2, 22)
    quotes = spark.createDataFrame([(s, DAY, D(1), D(1), D(1), D(c), D(1), 1, "q", "test", at) for s, c in (("A", 5), ("B", 6))], schemas.DAILY_QUOTES)
    feed = spark.createDataFrame([("A", "2024-01-02 00:00:00-05:00", 0.5, "t", "d1", at)], schemas.DIVIDEND_FEED)
    jobs.run_eod(spark, wh, quotes, feed)
    staging.stage_minute_bars(spark, wh, reshape.normalize_minute_bars(bars(spark, [("A", 5, 1.0, 1.0, 1, "b"), ("A", 50, 2.0, 1.0, 2, "b")])))
    jobs.run_intraday(spark, wh)
    ask = lambda view, col: [r[0] for r in warehouse.read_mart_slice(spark, wh, f"SELECT {col} FROM {view} WHERE symbol = :s", s="A").collect()]
    assert ask("vw_price_daily", "close") == [D(5)] and ask("vw_dividend_daily", "dividend") == [D("0.5")]
    assert ask("vw_intraday_last_30m", "close") == [D(2)]


def test_repeated_key_fails_a_single_batch_load(spark, scratch):
    at = dt.datetime(2024, 1, 2, 22)
    rows = [("A", DAY, D(1), D(1), D(1), D(1), D(1), 1, b, "test", at) for b in ("q1", "q1", "q2")]
    spark.createDataFrame(rows, schemas.DAILY_QUOTES).write.parquet(f"{scratch}/daily_quotes.parquet")
    spark.createDataFrame([], "symbol string, name string, exchange string, currency string, listed_on date, delisted_on date").write.parquet(f"{scratch}/symbol_listings.parquet")
    assert loads.load_fact_price(spark, scratch).count() == 1
    with pytest.raises(upsert.RepeatedKeyError):
        loads.load_fact_price(spark, scratch, "q1")


def test_a_load_that_breaks_off_before_draining_counts_no_bar_twice(spark, scratch, monkeypatch):
    wh = with_symbols(spark, scratch, "A")
    stage = lambda rows: staging.stage_minute_bars(spark, wh, reshape.normalize_minute_bars(bars(spark, rows)))
    stage([("A", 30, 1.0, 5.0, 1, "b1")])
    with monkeypatch.context() as broken:
        def crash(*_):
            raise OSError("lost")

        broken.setattr(jobs, "refresh_candles_for_dates", crash)
        with pytest.raises(OSError):
            jobs.run_intraday(spark, wh, refresh="touched")
    stage([("A", 30, 2.0, 4.0, 2, "b1")])
    jobs.run_intraday(spark, wh, refresh="touched")
    assert fact(spark, wh) == {(1, 30): (D(2), 9)} and staging.pending_minute_bars(spark, wh).isEmpty()
    assert [r.volume_5m for r in warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m").collect()] == [9]


def test_a_stream_between_two_steps_of_a_load_keeps_its_bars(spark, scratch, monkeypatch):
    """The load has merged its bars but not stored them when the stream stores others of the same day."""
    wh = with_symbols(spark, f"{scratch}/wh", "A")
    staging.stage_minute_bars(spark, wh, reshape.normalize_minute_bars(bars(spark, [("A", 30, 1.0, 1.0, 1, "b1")])))
    bars(spark, [("A", 31, 2.0, 2.0, 2, "b2"), ("A", 30, 9.0, 9.0, 3, "b2")]).write.parquet(f"{scratch}/in")
    put = versions._put

    def stream_first(spark, path, version):
        if path == wh.path("fact_price_intraday"):
            monkeypatch.setattr(versions, "_put", put)
            streams.run(streams.candle_stream(spark, f"{scratch}/in", wh, f"{scratch}/checkpoint"))
        return put(spark, path, version)

    monkeypatch.setattr(versions, "_put", stream_first)
    jobs.run_intraday(spark, wh, refresh="touched")
    assert fact(spark, wh) == {(1, 30): (D(9), 9), (1, 31): (D(2), 2)}
    assert [r.volume_5m for r in warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m").collect()] == [11]


def test_loads_side_by_side_give_each_symbol_one_id(spark, scratch):
    wh = warehouse.create_warehouse(spark, scratch)

    def load(i: int) -> None:
        at = dt.datetime(2024, 1, 2, 22, i)
        quotes = [(s, DAY, D(1), D(1), D(1), D(1), D(1), 1, f"q{i}", "test", at) for s in ("A", f"B{i}", f"C{i}")]
        staging.write_batches(spark.createDataFrame(quotes, schemas.DAILY_QUOTES).select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
        jobs.extend_dimensions(spark, wh)

    with ThreadPoolExecutor(4) as loads_at_once:
        list(loads_at_once.map(load, range(4)))
    rows = warehouse.read_table(spark, wh, "dim_symbol").collect()
    assert len(rows) == len({r.symbol for r in rows}) == 9 and {r.symbol_id for r in rows} == set(range(1, 10))
    assert warehouse.read_table(spark, wh, "dim_date").count() == 1


def test_odd_numbers_in_a_message_do_not_stop_the_topic(spark, scratch):
    wh = with_symbols(spark, f"{scratch}/wh", "A")
    odd = ["1e19", "-1e19", "1e400", "-7", "0.5", '"12"', "true", "[]", "{}", "null", "123456789012345678901234567890123456789012"]
    fields = ("open", "high", "low", "close", "volume", "seq")
    values = [f'{{"symbol":"A","ts_utc":"2024-01-02T14:30:00Z","{f}":{v}}}' for f in fields for v in odd]
    rows = [(0, i, minute(30), "A", v) for i, v in enumerate([*values, '{"symbol":"A","ts_utc":"2024-01-02T14:31:00Z","volume":3}'])]
    spark.createDataFrame(rows, schemas.BAR_MESSAGES).write.parquet(f"{scratch}/in")
    streams.run(streams.topic_candle_stream(spark, f"{scratch}/in", wh, f"{scratch}/checkpoint"))
    kept = warehouse.read_table(spark, wh, "stg_topic_bars").count() + warehouse.read_table(spark, wh, "quarantine_messages").count()
    assert kept == len(rows) and fact(spark, wh)[1, 31] == (None, 3)


def test_dividends_of_a_symbol_missing_from_the_newest_batch(spark):
    at = [dt.datetime(2024, 1, d, 22) for d in (1, 2)]
    feed = [("A", "2023-05-01 00:00:00-05:00", 0.5, "t", "d1", at[0]), ("B", "2023-06-01 00:00:00-05:00", 1.0, "t", "d1", at[0]),
            ("B", "2023-06-01 00:00:00-05:00", 2.0, "t", "d2", at[1])]
    got = reshape.union_dividend_feeds(spark.createDataFrame(feed, schemas.DIVIDEND_FEED), ["A", "B", "C"]).collect()
    assert {(r.symbol, r.dividend) for r in got} == {("A", D("0.5")), ("B", D(2))} and len(got) == 2


def test_trailing_window_views_end_where_asked_and_open_few_days(spark, scratch):
    wh = with_symbols(spark, scratch, "A")
    polls = bars(spark, [("A", m, float(m), 1.0, m, "b") for m in (0, 10, 50)])
    earlier = polls.withColumn("ts_utc", F.col("ts_utc") - F.expr("INTERVAL 3 DAYS"))
    staging.stage_minute_bars(spark, wh, reshape.normalize_minute_bars(polls.union(earlier)))
    jobs.run_intraday(spark, wh, refresh="none")
    count = lambda **at: warehouse.read_mart_slice(spark, wh, "SELECT count(*) FROM vw_intraday_last_30m", **at).first()[0]
    assert count() == 1 and count(as_of=minute(40)) == 2 and count(as_of=minute(20)) == 3
    recent, _ = warehouse.recent_bars(spark, wh)
    assert len(recent.inputFiles()) == 1 and recent.count() == 3
