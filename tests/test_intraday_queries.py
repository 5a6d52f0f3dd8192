"""Intraday marts, trailing-window reads and data rules against their SQL restatements."""

from __future__ import annotations

import pytest

from marketlake.plans import intraday
from tests.helpers import assert_matches_sql, duck, rows_of_spark

CASES = [
    ("normalize_minute_bars", intraday.normalize_minute_bars_query, intraday.NORMALIZE_MINUTE_BARS_SQL),
    ("merge_duplicate_bars", intraday.merge_duplicate_bars, intraday.MERGE_DUPLICATE_BARS_SQL),
    ("latest_bar_per_symbol", intraday.latest_bar_per_symbol, intraday.LATEST_BAR_PER_SYMBOL_SQL),
    ("scan_session_bars", intraday.scan_session_bars, intraday.SCAN_SESSION_BARS_SQL),
    ("load_fact_intraday_merged", intraday.load_fact_intraday_merged, intraday.LOAD_FACT_INTRADAY_MERGED_SQL),
    ("load_fact_intraday", intraday.load_fact_intraday, intraday.LOAD_FACT_INTRADAY_SQL),
    ("ohlcv_5m", intraday.ohlcv_5m, intraday.OHLCV_5M_SQL),
    ("ohlcv_5m_uncalendared", intraday.ohlcv_5m_uncalendared, intraday.OHLCV_5M_UNCALENDARED_SQL),
    ("candles_for_day", intraday.candles_for_day, intraday.CANDLES_FOR_DAY_SQL),
    ("candles_latest_day", intraday.candles_latest_day, intraday.CANDLES_LATEST_DAY_SQL),
    ("intraday_last_30m", intraday.intraday_last_30m, intraday.INTRADAY_LAST_30M_SQL),
    ("intraday_for_symbol", intraday.intraday_for_symbol, intraday.INTRADAY_FOR_SYMBOL_SQL),
    ("tick_delta", intraday.tick_delta, intraday.TICK_DELTA_SQL),
    ("recent_ticks", intraday.recent_ticks, intraday.RECENT_TICKS_SQL),
    ("tail_ticks", intraday.tail_ticks, intraday.TAIL_TICKS_SQL),
    ("check_constraints", intraday.check_constraints, intraday.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, root_name, name, query, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), duck(root), sql)


def test_uncalendared_is_superset(spark, sf001):
    cal = set(rows_of_spark(intraday.ohlcv_5m(spark, sf001)))
    uncal = set(rows_of_spark(intraday.ohlcv_5m_uncalendared(spark, sf001)))
    assert cal <= uncal and len(uncal) > len(cal)


def test_tail_ticks_oldest_first(spark, sf001):
    rows = rows_of_spark(intraday.tail_ticks(spark, sf001).select("symbol", "ts_utc"))
    assert rows == sorted(rows)
