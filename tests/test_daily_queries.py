"""Daily marts and dashboard reads against their SQL restatements."""

from __future__ import annotations

import pytest

from marketlake.plans import daily
from tests.helpers import assert_matches_sql, duck, rows_of_spark

CASES = [
    ("price_daily", daily.price_daily, daily.PRICE_DAILY_SQL),
    ("dividend_daily", daily.dividend_daily, daily.DIVIDEND_DAILY_SQL),
    ("returns_daily", daily.returns_daily, daily.RETURNS_DAILY_SQL),
    ("moving_average", daily.moving_average, daily.MOVING_AVERAGE_SQL),
    ("rolling_volatility", daily.rolling_volatility, daily.ROLLING_VOLATILITY_SQL),
    ("returns_pct", daily.returns_pct, daily.RETURNS_PCT_SQL),
    ("returns_page_default", daily.returns_page_default, daily.RETURNS_PAGE_DEFAULT_SQL),
    ("list_symbols", daily.list_symbols, daily.LIST_SYMBOLS_SQL),
    ("default_symbols", daily.default_symbols, daily.DEFAULT_SYMBOLS_SQL),
    ("date_bounds", daily.date_bounds, daily.DATE_BOUNDS_SQL),
    ("symbol_date_bounds", daily.symbol_date_bounds, daily.SYMBOL_DATE_BOUNDS_SQL),
    ("default_date_range", daily.default_date_range, daily.DEFAULT_DATE_RANGE_SQL),
    ("filter_prices", daily.filter_prices, daily.FILTER_PRICES_SQL),
    ("volume_by_day", daily.volume_by_day, daily.VOLUME_BY_DAY_SQL),
    ("latest_metrics", daily.latest_metrics, daily.LATEST_METRICS_SQL),
    ("sort_history", daily.sort_history, daily.SORT_HISTORY_SQL),
    ("recent_quotes", daily.recent_quotes, daily.RECENT_QUOTES_SQL),
    ("returns_in_range", daily.returns_in_range, daily.RETURNS_IN_RANGE_SQL),
    ("dividends_in_range", daily.dividends_in_range, daily.DIVIDENDS_IN_RANGE_SQL),
    ("dividend_close", daily.dividend_close, daily.DIVIDEND_CLOSE_SQL),
    ("dividend_history_with_close", daily.dividend_history_with_close, daily.DIVIDEND_HISTORY_WITH_CLOSE_SQL),
    ("load_dim_symbol", daily.load_dim_symbol, daily.LOAD_DIM_SYMBOL_SQL),
    ("load_dim_date", daily.load_dim_date, daily.LOAD_DIM_DATE_SQL),
    ("scan_daily_quotes", daily.scan_daily_quotes, daily.SCAN_DAILY_QUOTES_SQL),
    ("scan_dividends", daily.scan_dividends, daily.SCAN_DIVIDENDS_SQL),
    ("normalize_dividends", daily.normalize_dividends_query, daily.NORMALIZE_DIVIDENDS_SQL),
    ("union_dividend_feeds", daily.union_dividend_feeds_query, daily.UNION_DIVIDEND_FEEDS_SQL),
    ("filter_batch", daily.filter_batch, daily.FILTER_BATCH_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, root_name, name, query, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), duck(root), sql)


def test_returns_has_one_window_shuffle(spark, sf001):
    plan = daily.returns_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sort_history_order(spark, sf001):
    rows = rows_of_spark(daily.sort_history(spark, sf001, newest_first=True).select("symbol", "date_value"))
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1].toordinal()))
    rows = rows_of_spark(daily.sort_history(spark, sf001, newest_first=False).select("date_value"))
    assert rows == sorted(rows)
