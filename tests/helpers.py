"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = (
    "symbol_listings",
    "quote_downloads",
    "daily_quotes",
    "dividend_feed",
    "minute_polls",
    "bar_messages",
    "closing_quotes",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), 0 if x is None else round(x, 6) if isinstance(x, float) else x) for x in row)


def _same(a, b) -> bool:
    """Equal, or doubles that differ only by the order of summation."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e) and all(map(_same, a, e)), f"row {i}: {a} != {e}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), ordered)
