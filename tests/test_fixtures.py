"""Hand-worked cases on small made-up tables (prices, bars and dividends invented for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import dashboard, dims, facts, marts
from marketlake.operators.reshape import (
    normalize_dividends,
    normalize_minute_bars,
    normalize_quotes,
    union_dividend_feeds,
    wide_quotes_to_long,
)
from marketlake.operators.upsert import RepeatedKeyError, check_unique, upsert
from marketlake.plans import jobs
from marketlake.sources import staging, warehouse

D = Decimal
DAY = dt.date(2024, 1, 2)


def ts(hhmm: str, day: dt.date = DAY) -> dt.datetime:
    h, m = hhmm.split(":")
    return dt.datetime(day.year, day.month, day.day, int(h), int(m))


def one_symbol_dims(spark, days):
    dim_symbol = spark.createDataFrame([(1, "AAA", "Alpha")], schemas.DIM_SYMBOL)
    dim_date = dims.load_dim_date(spark.createDataFrame([(d,) for d in days], "date_value date"))
    return dim_symbol, dim_date


def test_fx1_wide_quotes(spark):
    # Made-up vendor frame: AAA and BBB, BBB missing on the second day, no adj_close columns.
    rows = [("dl", DAY, 1.0, 2.0, 0.5, 1.5, 100.0, 3.0, 4.0, 2.5, 3.5, 50.0),
            ("dl", DAY + dt.timedelta(days=1), 1.1, 2.1, 0.6, 1.6, 110.0, None, None, None, None, float("nan"))]
    cols = ["download_id", "trade_date"] + [f"{f}__{t}" for t in ("aaa", "bbb") for f in ("open", "high", "low", "close", "volume")]
    frame = spark.createDataFrame(rows, cols)
    out = {(r.symbol, r.date_value): r for r in wide_quotes_to_long(frame).collect()}
    assert len(out) == 3
    assert out[("AAA", DAY)].adj_close == out[("AAA", DAY)].close == D("1.500000")
    with_adj = frame.withColumn("adj_close__aaa", F.lit(None).cast("double"))
    assert wide_quotes_to_long(with_adj).where("symbol = 'AAA'").first().adj_close is None


def test_fx2_returns(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]
    closes = [100, 110, 99, 0, 50]
    dim_symbol, dim_date = one_symbol_dims(spark, days)
    fact = spark.createDataFrame(
        [(1, int(d.strftime("%Y%m%d")), d, D(c), D(c), D(c), D(c), D(c), 1, None) for d, c in zip(days, closes)],
        schemas.FACT_PRICE,
    )
    rows = marts.returns_daily(fact, dim_symbol, dim_date).orderBy("trade_date").collect()
    assert rows[0].daily_return is None and rows[0].sma_20 == 100 and rows[0].vol_20d_annualized is None
    assert math.isclose(rows[1].daily_return, 0.1) and math.isclose(rows[1].log_return, 0.0953101798, rel_tol=1e-9)
    assert math.isclose(rows[2].daily_return, -0.1) and math.isclose(rows[2].sma_20, 103)
    assert math.isclose(rows[2].vol_20d_annualized, 2.244994, rel_tol=1e-6)
    assert math.isclose(rows[3].daily_return, -1) and rows[3].log_return is None
    assert math.isclose(rows[3].vol_20d_annualized, 9.301613, rel_tol=1e-6)
    assert rows[4].daily_return is None and math.isclose(rows[4].sma_20, 71.8)


def test_fx2_frame_edges(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    dim_symbol, dim_date = one_symbol_dims(spark, days)
    fact = spark.createDataFrame(
        [(1, int(d.strftime("%Y%m%d")), d, None, None, None, D(i + 1), None, None, None) for i, d in enumerate(days)],
        schemas.FACT_PRICE,
    )
    rows = marts.returns_daily(fact, dim_symbol, dim_date).orderBy("trade_date").collect()
    assert rows[19].sma_20 == 10.5 and rows[20].sma_20 == 11.5 and rows[59].sma_20 == 50.5
    assert rows[59].sma_50 == 35.5


def bars_frame(spark, rows, symbol="AAA", batch="b1"):
    data = [(symbol, t, *(None if v is None else float(v) for v in vals), seq, t, batch)
            for seq, (t, vals) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.MINUTE_POLLS)


def test_fx3_duplicate_bars(spark):
    # Made-up polls of one minute, plus an unknown symbol.
    b1 = bars_frame(spark, [(ts("14:30"), (10, 12, 9, 11, 100)), (ts("14:30"), (10.5, 11, 8, 10, 50))], batch="b1")
    b1 = b1.unionByName(bars_frame(spark, [(ts("14:30"), (1, 1, 1, 1, 1))], symbol="ZZZ", batch="b1"))
    b2 = bars_frame(spark, [(ts("14:30"), (10, 10, 10, None, 7))], batch="b2")
    dim_symbol, _ = one_symbol_dims(spark, [DAY])
    after1 = facts.minute_fact_merged(normalize_minute_bars(b1), dim_symbol).collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in after1] == [(D("10.5"), D(12), D(8), D(11), 150)]
    both = normalize_minute_bars(b1.unionByName(b2))
    after2 = facts.minute_fact_merged(both, dim_symbol).collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in after2] == [(D(10), D(10), D(10), None, 7)]
    assert facts.failed_unmerged_batches(normalize_minute_bars(b1), dim_symbol).collect()[0].batch_id == "b1"


def test_fx4_candles(spark):
    bars = [("14:30", (None, 11, 9, 10, 100)), ("14:31", (10, 13, 10, 12, None)), ("14:34", (12, 12, 8, 9, 50)),
            ("14:35", (9, 10, 9, 10, 10)), ("14:45", (10, 10, 10, 10, None))]
    fact = spark.createDataFrame(
        [(1, ts(t), *(None if v is None else D(v) for v in vals[:4]), vals[4]) for t, vals in bars]
        + [(1, ts("14:30", dt.date(2024, 1, 3)), D(1), D(1), D(1), D(1), 1)],
        schemas.FACT_MINUTE,
    )
    dim_symbol, dim_date = one_symbol_dims(spark, [DAY])
    got = {r.ts_5m: (r.open_5m, r.high_5m, r.low_5m, r.close_5m, r.volume_5m)
           for r in marts.ohlcv_5m(fact, dim_symbol, dim_date).collect()}
    assert got == {ts("14:30"): (None, D(13), D(8), D(9), 150), ts("14:35"): (D(9), D(10), D(9), D(10), 10),
                   ts("14:45"): (D(10), D(10), D(10), D(10), None)}
    uncal = marts.ohlcv_5m(fact, dim_symbol, require_calendar=False)
    assert uncal.count() == 4


def test_fx6_trailing_window(spark):
    fact = spark.createDataFrame(
        [(1, ts(t), None, None, None, D(c), 1) for t, c in (("14:29", 9), ("14:30", 10), ("14:59", 12), ("15:01", 11))],
        schemas.FACT_MINUTE,
    )
    dim_symbol, _ = one_symbol_dims(spark, [DAY])
    window = marts.intraday_last_30m(fact, dim_symbol, as_of=ts("15:00"))
    deltas = [r.delta_close for r in dashboard.tick_delta(window).orderBy("ts_utc").collect()]
    assert deltas == [None, D(2), D(-1)]


def test_fx7_two_daily_loads(spark, tmp_path):
    # Made-up staged loads: BBB first, then AAA and a revised BBB.
    def quotes(batch, staged_at, rows):
        return spark.createDataFrame(
            [(s, d, D(c), D(c), D(c), D(c), D(c), 10, batch, "test", staged_at) for s, d, c in rows],
            schemas.DAILY_QUOTES,
        )
    jan2, jan3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    load1 = quotes("b1", dt.datetime(2024, 1, 3, 22), [("BBB", jan2, 1), ("BBB", jan3, 2)])
    load2 = quotes("b2", dt.datetime(2024, 1, 4, 22), [("AAA", jan3, 5), ("BBB", jan3, 3)])
    wh = warehouse.Warehouse(str(tmp_path / "wh"))
    jobs.run_eod(spark, wh, load1)
    first_ts = {r.date_sk: r.load_ts for r in jobs.read_price_fact(spark, wh).collect()}
    jobs.run_eod(spark, wh, load2)
    ids = {r.symbol: r.symbol_id for r in warehouse.read_table(spark, wh, "dim_symbol").collect()}
    assert ids == {"BBB": 1, "AAA": 2}
    fact = {(r.symbol_id, r.date_sk): r for r in jobs.read_price_fact(spark, wh).collect()}
    assert len(fact) == 3 and fact[(1, 20240103)].close == D(3)
    assert fact[(1, 20240102)].load_ts == first_ts[20240102]
    divs = spark.createDataFrame(
        [("AAA", "2024-01-02 00:00:00-05:00", 0.5, "t", "d1", dt.datetime(2024, 1, 4)),
         ("BBB", "2024-01-06 00:00:00-05:00", 0.5, "t", "d1", dt.datetime(2024, 1, 4)),
         ("ZZZ", "2024-01-02 00:00:00-05:00", 0.5, "t", "d1", dt.datetime(2024, 1, 4))],
        schemas.DIVIDEND_FEED,
    )
    dim_symbol = warehouse.read_table(spark, wh, "dim_symbol")
    dim_date = dims.load_dim_date(spark.createDataFrame([(jan2,), (jan3,)], "date_value date"))
    fact_div = facts.dividend_fact(normalize_dividends(divs), dim_symbol, dim_date)
    assert [(r.symbol_id, r.ex_date) for r in fact_div.collect()] == [(2, jan2)]
    prices = marts.price_daily(jobs.read_price_fact(spark, wh), dim_symbol, dim_date)
    closes = dashboard.dividend_close(marts.dividend_daily(fact_div, dim_symbol, dim_date), prices).collect()
    assert closes[0].close is None


def test_fx8_latest_metrics(spark):
    rows = [("AAA", DAY, D(100), 1), ("AAA", DAY + dt.timedelta(days=1), D(110), 2),
            ("BBB", DAY, D(0), 1), ("BBB", DAY + dt.timedelta(days=1), D(5), 2), ("CCC", DAY, D(1), 1)]
    prices = spark.createDataFrame(rows, "symbol string, date_value date, close decimal(18,6), volume bigint")
    got = {r.symbol: r for r in dashboard.latest_metrics(prices).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert got["AAA"].change_abs == D(10) and math.isclose(got["AAA"].change_pct, 10.0)
    assert got["BBB"].change_abs == D(5) and got["BBB"].change_pct is None


def test_fx9_ingest_edges(spark):
    feed = spark.createDataFrame(
        [("AAA", "2024-01-02 00:00:00-05:00", 0.1, "t", "b", dt.datetime(2024, 1, 9)),
         ("AAA", "2024-01-05 00:00:00-05:00", 0.2, "t", "b", dt.datetime(2024, 1, 9))],
        schemas.DIVIDEND_FEED,
    )
    kept = normalize_dividends(feed, dt.date(2024, 1, 2), dt.date(2024, 1, 5))
    assert kept.count() == 2
    empty = union_dividend_feeds(feed, ["ZZZ"])
    assert empty.columns == ["symbol", "ex_date", "dividend"] and empty.count() == 0
    bars = bars_frame(spark, [(ts("14:30"), (float("nan"), 1.0, 1.0, 1.0, float("nan"))),
                              (ts("14:31"), (1.0, 1.0, 1.0, 1.0, None))])
    norm = normalize_minute_bars(bars).orderBy("ts_utc").collect()
    assert norm[0].open is None and norm[0].volume == 0 and norm[1].volume == 0


def test_stage_dividends_empty_writes_nothing(spark, tmp_path):
    wh = warehouse.create_warehouse(spark, str(tmp_path / "wh"))
    empty = spark.createDataFrame([], schemas.STG_DIVIDEND)
    batch_id = staging.stage_dividends(spark, wh, empty, "t")
    assert batch_id and warehouse.read_table(spark, wh, "stg_dividend").count() == 0


def test_upsert_overwrites_with_null_and_keeps_others(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("a", None), ("c", 3)], "k string, v int")
    got = {r.k: r.v for r in upsert(target, updates, ["k"], ["v"]).collect()}
    assert got == {"a": None, "b": 2, "c": 3}
    with pytest.raises(RepeatedKeyError):
        check_unique(spark.createDataFrame([("a",), ("a",)], "k string"), ["k"], "t")


def test_bucket_edges_agree_with_candles(spark, sf0001):
    from marketlake.plans import model

    fact = model.intraday_model(spark, sf0001).fact_minute
    edges = marts.bucket_edges(fact)
    by_rank = edges.groupBy("symbol_id", "ts_5m").agg(
        F.max(F.when(F.col("rn_open") == 1, F.col("open"))).alias("open_5m"),
        F.max(F.when(F.col("rn_close") == 1, F.col("close"))).alias("close_5m"),
    )
    by_value = marts.candles(fact).select("symbol_id", "ts_5m", "open_5m", "close_5m")
    assert sorted(by_rank.collect()) == sorted(by_value.collect())


def test_normalize_long_quotes(spark):
    # Made-up long vendor frame with capitalised names and no adjusted close.
    frame = spark.createDataFrame(
        [("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0), ("AAA", "2024-01-03", None, None, None, None, None)],
        "symbol string, Date string, Open double, High double, Low double, Close double, Volume double",
    )
    rows = normalize_quotes(frame).orderBy("date_value").collect()
    assert rows[0].adj_close == rows[0].close == D("1.500000") and rows[0].volume == 10
    assert rows[1].adj_close is None and rows[1].volume is None
