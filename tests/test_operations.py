"""Jobs that run, repair and clean up the warehouse, against SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlake import schemas
from marketlake.operators.reshape import wide_quotes_to_long
from marketlake.plans import jobs
from marketlake.sources import staging, warehouse
from tests.helpers import assert_same_rows


def test_a_batch_refreshes_only_the_rows_it_affects(spark, scratch):
    wh, start = warehouse.create_warehouse(spark, scratch), dt.date(2023, 11, 1)

    def load(batch: str, hour: int, rows) -> None:
        at = dt.datetime(2024, 3, 1, hour)
        quotes = [(s, start + dt.timedelta(i), D(1), D(1), D(1), D(c), D(a), 1, batch, "test", at) for s, i, c, a in rows]
        staging.write_batches(spark.createDataFrame(quotes, schemas.DAILY_QUOTES).select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
        jobs.extend_dimensions(spark, wh)
        assert jobs.load_price_batch(spark, wh, batch).status == "loaded"
        jobs.refresh_returns_for_batch(spark, wh, batch)

    load("b1", 1, [(s, i, 10, 10) for s in "AB" for i in range(80)])
    load("b2", 2, [("A", 5, 11, 10), ("A", 70, 10, 9), ("B", 3, 10, 10), ("B", 80, 12, 12)])
    rows = warehouse.read_mart(spark, wh, "mv_returns_by_batch").collect()
    changed = {(r.symbol, (r.trade_date - start).days) for r in rows if r.refreshed_by == "b2"}
    assert len(rows) == 161 and changed == {("A", i) for i in (*range(5, 55), 70)} | {("B", 80)}
    jobs.refresh_returns_mart(spark, wh)
    full = warehouse.read_mart(spark, wh, "mv_returns_daily")
    assert_same_rows([tuple(r)[:-1] for r in rows], [tuple(r) for r in full.collect()])


def test_a_refresh_sends_no_history_through_the_driver(spark, scratch, monkeypatch):
    wh, at, plans = warehouse.create_warehouse(spark, scratch), dt.datetime(2024, 3, 1), []
    quotes = [("A", dt.date(2024, 1, 1) + dt.timedelta(i), *[D(1)] * 5, 1, "b1", "test", at) for i in range(5)]
    staging.write_batches(spark.createDataFrame(quotes, schemas.DAILY_QUOTES).select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    jobs.extend_dimensions(spark, wh)
    jobs.load_price_batch(spark, wh, "b1")
    jobs.refresh_returns_for_batch(spark, wh, "b1")
    monkeypatch.setattr(jobs, "upsert_partitions", lambda spark, path, schema, rows, *_, **__: plans.append(rows._jdf.queryExecution().toString()))
    jobs.refresh_returns_for_batch(spark, wh, "b1")
    optimized = plans[0].partition("== Optimized Logical Plan ==")[2]
    assert optimized.count("strategy=merge") >= 3  # the stored mart, the changed rows and the rows near them


def test_bars_that_wait_are_never_expired(spark, scratch):
    wh = warehouse.create_warehouse(spark, scratch)
    at = dt.datetime(2024, 1, 2, 14, 30)
    rows = [("A", at, D(1), D(1), D(1), D(1), 1, i, at, b) for i, b in enumerate(("b1", "b2", "b3"))]
    bars = spark.createDataFrame(rows, schemas.STG_MINUTE)
    staging.stage_minute_bars(spark, wh, bars, "first")
    staging.stage_minute_bars(spark, wh, bars, "second")
    staging.minute_queue(spark, wh).drain(["first"], "b2")
    jobs.expire_warehouse(spark, wh, "b2")
    left = {(r.stage_run, r.batch_id) for r in warehouse.read_table(spark, wh, "stg_price_intraday").collect()}
    assert left == {("first", "b3"), *(("second", b) for b in ("b1", "b2", "b3"))}
    assert staging.pending_minute_bars(spark, wh).count() == 4
