"""Warehouse layout: versioned Parquet tables under one root folder.

* ``stg/stg_price``, ``stg/stg_dividend``: staged daily quotes and dividends, by ``batch_id``
* ``stg/stg_price_intraday``, ``stg/stg_topic_bars``: staged minute bars, by the write that staged them
* ``dim/dim_symbol``, ``dim/dim_date``: insert-only dimensions
* ``fact/fact_price``, ``fact/fact_dividend``: keyed (symbol_id, date_sk), by year
* ``fact/fact_price_intraday``: minute bars, keyed (symbol_id, ts_utc), by day
* ``mart/<name>``: stored marts

Facts are partitioned by time, so that an upsert rewrites only the years or days
its batch touches, and sorted by symbol and time within a partition, so that a
read of one symbol skips most pages.  Readers of any table see the newest complete
version (see ``marketlake.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from marketlake.operators import marts
from marketlake import schemas
from marketlake.sources import versions

def _with(schema: StructType, name: str, dtype) -> StructType:
    return StructType(schema.fields + [StructField(name, dtype, True)])


# name -> (relative path, schema as stored, partition column or None).
# Minute staging is partitioned by ``stage_run``, the write that staged the rows (a
# stream's micro-batch or a batch run): a stream can deliver one poll batch
# across several micro-batches.
TABLES: dict[str, tuple[str, StructType, str | None]] = {
    "stg_price": ("stg/stg_price", schemas.STG_PRICE, "batch_id"),
    "stg_dividend": ("stg/stg_dividend", schemas.STG_DIVIDEND, "batch_id"),
    "stg_price_intraday": (
        "stg/stg_price_intraday",
        _with(schemas.STG_MINUTE, "stage_run", StringType()),
        "stage_run",
    ),
    "stg_topic_bars": (
        "stg/stg_topic_bars",
        StructType(
            [StructField(n, t, True) for n, t in (
                ("topic_partition", IntegerType()),
                ("msg_offset", schemas.BAR_MESSAGES["msg_offset"].dataType),
                ("broker_ts", TimestampType()),
            )]
            + [f for f in schemas.STG_MINUTE.fields if f.name not in ("arrived_at",)]
            + [StructField("stage_run", StringType(), True)]
        ),
        "stage_run",
    ),
    "quarantine_messages": (
        "stg/quarantine_messages",
        StructType(schemas.BAR_MESSAGES.fields + [StructField("stage_run", StringType(), True)]),
        "stage_run",
    ),
    "dim_symbol": ("dim/dim_symbol", schemas.DIM_SYMBOL, None),
    "dim_date": ("dim/dim_date", schemas.DIM_DATE, None),
    "fact_price": ("fact/fact_price", _with(schemas.FACT_PRICE, "year", IntegerType()), "year"),
    "fact_dividend": ("fact/fact_dividend", _with(schemas.FACT_DIVIDEND, "year", IntegerType()), "year"),
    # The minute fact keeps the staging batch that supplied each bar, so a
    # later load replaces a bar only with one from the same or a newer batch.
    # Bars from direct polling also keep their arrival sequence number: the
    # newest arrival of a bar replaces the stored one.  Merged bars have none.
    "fact_price_intraday": (
        "fact/fact_price_intraday",
        _with(
            _with(_with(schemas.FACT_MINUTE, "batch_id", StringType()), "seq", schemas.MINUTE_POLLS["seq"].dataType),
            "bar_date",
            schemas.DIM_DATE["date_value"].dataType,
        ),
        "bar_date",
    ),
    # Bars of several feeds side by side; a message also keeps its place in the topic.
    "fact_bar_feeds": (
        "fact/fact_bar_feeds",
        StructType(schemas.FACT_MINUTE.fields + [StructField(n, t, True) for n, t in (
            ("seq", schemas.MINUTE_POLLS["seq"].dataType), ("feed", StringType()), ("msg_offset", schemas.BAR_MESSAGES["msg_offset"].dataType),
            ("topic_partition", IntegerType()), ("bar_date", schemas.DIM_DATE["date_value"].dataType))]),
        "bar_date",
    ),
    "load_report": ("fact/load_report", schemas.LOAD_REPORT, None),
}

LIVE_WINDOW = StructType(
    [f for f in schemas.FACT_MINUTE.fields if f.name != "symbol_id"]
    + [StructField("symbol", StringType(), True), StructField("delta_close", schemas.DecimalType(19, 6), True)]
)

MARTS: dict[str, StructType] = {
    "mv_returns_daily": schemas.RETURNS_DAILY,
    # The same, kept current batch by batch; tells which batch a row was last computed for.
    "mv_returns_by_batch": _with(schemas.RETURNS_DAILY, "refreshed_by", StringType()),
    "mv_intraday_ohlcv_5m": schemas.OHLCV_5M,
    "vw_live_window": StructType(
        [LIVE_WINDOW[c] for c in ("symbol", "ts_utc", "open", "high", "low", "close", "volume", "delta_close")]
    ),
    "vw_latest_bar": schemas.MINUTE_POLLS,
}


# Stored marts that are split by a column; the others are one partition.
MART_PARTITIONS = {"mv_returns_daily": "year", "mv_returns_by_batch": "year", "mv_intraday_ohlcv_5m": "trade_date"}
# Order of the rows within a partition.
SORTED_BY = {
    "fact_price": ("symbol_id", "date_sk"), "fact_dividend": ("symbol_id", "date_sk"), "fact_price_intraday": ("symbol_id", "ts_utc"),
    "fact_bar_feeds": ("symbol_id", "ts_utc"), "mv_returns_daily": ("symbol", "trade_date"), "mv_returns_by_batch": ("symbol", "trade_date"),
    "mv_intraday_ohlcv_5m": ("symbol", "ts_5m"),
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``root`` (a folder shared by all executors)."""

    root: str

    def path(self, name: str) -> str:
        if name in TABLES:
            return f"{self.root}/{TABLES[name][0]}"
        if name in MARTS:
            return f"{self.root}/mart/{name}"
        raise KeyError(name)

    def schema(self, name: str) -> StructType:
        return TABLES[name][1] if name in TABLES else MARTS[name]

    def partition_col(self, name: str) -> str | None:
        return TABLES[name][2] if name in TABLES else MART_PARTITIONS.get(name)


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Declare every relation: each table reads as an empty one of its schema until it is written.

    Existing tables are left as they are, so this is safe to run before every
    load.  Each table is also registered as a temporary view under its name.
    """
    wh = Warehouse(root)
    for name in TABLES:
        read_table(spark, wh, name).createOrReplaceTempView(name)
    return wh


def describe_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per declared relation: name, kind, path, partition column, columns."""
    rows = []
    for name in (*TABLES, *MARTS):
        kind = name.split("_", 1)[0] if name in TABLES else "mart"
        rows.append((name, kind, wh.path(name), wh.partition_col(name), ", ".join(wh.schema(name).fieldNames())))
    return spark.createDataFrame(
        rows, "relation string, kind string, path string, partitioned_by string, columns string"
    )


def read_table(spark: SparkSession, wh: Warehouse, name: str, only: Callable[[str], bool] | None = None) -> DataFrame:
    """The newest version of a stored table or mart with its declared schema (empty if never written).

    ``only`` picks partitions by their value as text; no other file is listed or opened.
    """
    return versions.read(spark, wh.path(name), wh.schema(name), only=only)


# --------------------------------------------------------------------- marts

def write_mart(spark: SparkSession, wh: Warehouse, name: str, make: Callable[[], DataFrame]) -> None:
    """Store what ``make`` computes as the new content of a mart.

    Until it is complete, readers keep the previous copy.  If another refresh
    finishes first, ``make`` is called again, so the mart never falls back
    behind tables that were loaded meanwhile.
    """
    versions.rewrite(spark, wh.path(name), wh.partition_col(name), lambda _: make(), order=SORTED_BY.get(name, ()))


def read_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The current copy of a mart (empty with its schema if never refreshed)."""
    return read_table(spark, wh, name)


def recent_bars(spark: SparkSession, wh: Warehouse, as_of: datetime | None = None, minutes: int = 30) -> tuple[DataFrame, datetime | None]:
    """The stored days that can hold bars of the ``minutes`` before ``as_of``, and that instant.

    By default it is that of the newest stored bar.  Only these days' files are
    listed, however long the history is.
    """
    if as_of is None:
        days = [part.partition("=")[2] for part in versions.newest(spark, wh.path("fact_price_intraday")).parts]
        last = read_table(spark, wh, "fact_price_intraday", only=lambda day: day == max(days))
        newest = last.agg((F.unix_micros(F.max("ts_utc"))).alias("at")).first().at
        if newest is None:
            return last, None
        as_of = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=newest)
    elif as_of.tzinfo is None:
        as_of = as_of.astimezone(timezone.utc)  # as Spark reads it: in the zone of the process
    first = (as_of - timedelta(minutes=minutes)).astimezone(timezone.utc).date().isoformat()
    return read_table(spark, wh, "fact_price_intraday", only=lambda day: day >= first), as_of


def register_marts(spark: SparkSession, wh: Warehouse, as_of: datetime | None = None) -> None:
    """A temporary view for each mart, dimension and fact, for SQL readers.

    A view keeps the file list of its making, so each call makes all of them anew.
    Stored marts show their current copy.  Daily prices, dividends and the last
    30 minutes of bars before ``as_of`` (by default the newest stored bar) are
    joined from the facts on reading.
    """
    for name in MARTS:
        read_mart(spark, wh, name).createOrReplaceTempView(name)
    for name in TABLES:
        if name.startswith(("dim_", "fact_")):
            read_table(spark, wh, name).createOrReplaceTempView(name)
    symbols, dates = read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")
    marts.price_daily(read_table(spark, wh, "fact_price"), symbols, dates).createOrReplaceTempView("vw_price_daily")
    marts.dividend_daily(read_table(spark, wh, "fact_dividend"), symbols, dates).createOrReplaceTempView("vw_dividend_daily")
    bars, as_of = recent_bars(spark, wh, as_of)
    marts.intraday_last_30m(bars, symbols, as_of).createOrReplaceTempView("vw_intraday_last_30m")


def read_mart_slice(spark: SparkSession, wh: Warehouse, query: str, as_of: datetime | None = None, **params) -> DataFrame:
    """Run a dashboard SQL query with named parameters over the current marts.

    ``as_of`` sets the instant of the trailing window and is a parameter too.
    """
    register_marts(spark, wh, as_of)
    return spark.sql(query, args=params | ({"as_of": as_of} if ":as_of" in query else {}))


# ------------------------------------------------------------- year helpers

def with_year(df: DataFrame, key: str = "date_sk") -> DataFrame:
    """Adds the ``year`` partition column from a yyyymmdd key."""
    return df.withColumn("year", (F.col(key) / F.lit(10000)).cast("int"))
