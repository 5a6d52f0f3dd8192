"""Scalar column expressions.

Every function returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation.  Time arithmetic is done on epoch microseconds,
which makes UTC dates and five-minute buckets independent of the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import AMOUNT, PRICE

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """yyyymmdd integer key of a date: year * 10000 + month * 100 + day."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Calendar year, month and day of a date, as integers."""
    d = _col(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def time_bucket(ts: Column | str, minutes: int = 5) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, aligned in UTC.

    Buckets are aligned to the epoch, so for five minutes the result is the
    start of the hour plus the minute rounded down to a multiple of five.
    """
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_price(c: Column | str) -> Column:
    """Float price to DECIMAL(18,6), rounded half away from zero; NaN is NULL."""
    return nan_to_null(c).cast(PRICE)


def to_amount(c: Column | str) -> Column:
    """Float cash amount to DECIMAL(28,10), rounded half away from zero."""
    return nan_to_null(c).cast(AMOUNT)


def to_volume(c: Column | str, missing: int | None = 0) -> Column:
    """Float share count to BIGINT, rounded half away from zero.

    NaN and NULL become ``missing`` (0 by default, as the poller does); pass
    ``missing=None`` to keep them NULL.
    """
    rounded = F.round(nan_to_null(c), 0).cast("bigint")
    return rounded if missing is None else F.coalesce(rounded, F.lit(missing).cast("bigint"))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b in double precision; NULL when either is NULL or b is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def lookback(t: Column | str, minutes: int = 0, days: int = 0) -> Column:
    """Instant ``t`` moved back by a fixed span (minutes for instants, days for dates)."""
    t = _col(t)
    if days:
        return F.date_sub(t, days)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def ex_date_from_text(ex_time: Column | str) -> Column:
    """Ex-dividend date: the local date exactly as the feed wrote it.

    The feed writes ``YYYY-MM-DD HH:MM:SS+HH:MM`` in the venue's zone; the
    first ten characters are the venue-local date, taken without any time zone
    conversion.
    """
    return F.to_date(F.substring(_col(ex_time), 1, 10), "yyyy-MM-dd")
