"""Batch jobs that write the warehouse.

* ``run_eod``: stage daily quotes and dividends, extend both dimensions,
  upsert both facts with every batch in order (rejecting batches that repeat a key),
  then refresh the returns mart.
* ``run_eod_from_downloads``: the same from wide vendor downloads, one staged
  batch per download.
* ``replay_price_batch``: load an already loaded batch again as the newest.
* ``load_waiting``: merge staged minute bars into the minute fact; every load and
  stream writes the fact through it.
* ``run_intraday``: load everything staged in the minute queue, refresh the
  candle mart and drain the queue.
* ``load_intraday_unmerged``: the unmerged minute load; a batch repeating a
  key fails and stays staged.
* ``refresh_candles_for_dates``: recompute only the candle partitions of
  given days.

Loops in these jobs iterate over batch ids (load metadata), never over data
rows; each step is a distributed Spark job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlake.operators import dims, facts, marts
from marketlake.operators.keys import latest_per_key
from marketlake.operators.reshape import normalize_dividends, wide_quotes_to_long
from marketlake.operators.upsert import Merge, upsert_newer, upsert_partitions
from marketlake.sources import staging, versions, warehouse
from marketlake.sources.warehouse import SORTED_BY, Warehouse, read_table, with_year

MINUTE_QUEUES = ("stg_price_intraday", "stg_topic_bars")


@dataclass
class BatchOutcome:
    """What a load did with one staged batch."""

    batch_id: str
    kind: str
    status: str
    rows: int
    dropped: int = 0


def outcomes_frame(spark: SparkSession, outcomes: Sequence[BatchOutcome]) -> DataFrame:
    return spark.createDataFrame(
        [asdict(o) for o in outcomes],
        "batch_id string, kind string, status string, rows bigint, dropped bigint",
    )


# ------------------------------------------------------------------ dimensions

def extend_dimensions(spark: SparkSession, wh: Warehouse, listings: DataFrame | None = None,
                      batch_order: tuple[str, ...] = ("staged_at", "batch_id")) -> list:
    """Add every staged symbol and date not yet in the dimensions; existing ids never change.

    Returns the newly added dates.
    """
    extend_dim_symbol(spark, wh, listings, batch_order)
    return extend_dim_date(spark, wh, read_table(spark, wh, "stg_price"))


def extend_dim_symbol(spark: SparkSession, wh: Warehouse, listings: DataFrame | None = None,
                      batch_order: tuple[str, ...] = ("staged_at", "batch_id")) -> None:
    """Add the staged symbols missing from the symbol dimension.

    If another load adds symbols at the same time, the new ones are numbered
    again after its own, so no id is given twice.
    """

    def extended(base: versions.Version) -> DataFrame | None:
        staged = read_table(spark, wh, "stg_price").select("symbol", *batch_order)
        existing = versions.read(spark, wh.path("dim_symbol"), wh.schema("dim_symbol"), base)
        if base.number and staged.select("symbol").dropna().join(existing, "symbol", "left_anti").isEmpty():
            return None
        return dims.load_dim_symbol(staged, existing, listings, batch_order)

    versions.rewrite(spark, wh.path("dim_symbol"), None, extended)


def extend_dim_date(spark: SparkSession, wh: Warehouse, staged: DataFrame) -> list:
    """Add the staged dates missing from the date dimension; returns those dates.

    The list is one entry per newly quoted day, which the candle refresh uses
    to recompute exactly the days that just became calendared.
    """
    added: list = []

    def extended(base: versions.Version) -> DataFrame | None:
        existing = versions.read(spark, wh.path("dim_date"), wh.schema("dim_date"), base)
        new = staged.select("date_value").dropna().distinct().join(existing, "date_value", "left_anti")
        added[:] = sorted(r[0] for r in new.select("date_value").collect())
        return dims.load_dim_date(staged, existing) if added else None

    versions.rewrite(spark, wh.path("dim_date"), None, extended)
    return added


# ------------------------------------------------------------------ daily load

def _ordered_batches(df: DataFrame, order: Sequence[str]) -> list[str]:
    """Distinct batch ids in load order (a short list of load metadata)."""
    rows = df.select("batch_id", *[c for c in order if c != "batch_id"]).distinct()
    return [r["batch_id"] for r in rows.orderBy(*order).collect()]


def _key_profiles(rows: DataFrame, keys: Sequence[str], year_of: Column | str) -> dict[str, tuple[int, int, list]]:
    """(rows, most rows sharing one key, touched years) of each batch, in one aggregate."""
    per_key = rows.groupBy("batch_id", *keys).agg(F.count(F.lit(1)).alias("_n"), F.first(year_of).alias("_year"))
    stats = per_key.groupBy("batch_id").agg(F.sum("_n").alias("rows"), F.max("_n").alias("most"), F.collect_set("_year").alias("years"))
    return defaultdict(lambda: (0, 0, []), {r.batch_id: (r.rows, r.most, r.years) for r in stats.collect()})


def load_price_batches(spark: SparkSession, wh: Warehouse, batch_ids: Sequence[str],
                       load_ts: facts.LoadTime = None) -> list[BatchOutcome]:
    """Upsert staged price batches into the fact in order of staged_at and batch_id; a batch repeating a key is rejected.

    Aggregates over the batches decide rejection and list the touched years.  One more job
    merges all accepted batches into those years of the fact: a key gets the row of the last
    batch that holds it, NULLs included, as it would if each batch were stored on its own.
    """
    symbols, dates = read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")
    staged = facts.filter_batch(read_table(spark, wh, "stg_price"), *batch_ids)
    found = _key_profiles(staged, ["symbol", "date_value"], F.year("date_value"))
    accepted = [b for b in batch_ids if found[b][1] <= 1]
    staged = facts.filter_batch(staged, *accepted)
    known = staged.join(dims.symbol_ids(symbols), "symbol").join(dims.date_keys(dates), "date_value")
    kept = _key_profiles(with_year(known), facts.PRICE_KEYS, "year")
    upsert_partitions(
        spark, wh.path("fact_price"), wh.schema("fact_price"), with_year(facts.price_fact(staged, symbols, dates, load_ts)),
        facts.PRICE_KEYS, facts.PRICE_UPDATE_COLS, "year", fail_on_repeats=False,
        touched=_years(kept, accepted), order=SORTED_BY["fact_price"],
    )
    return [BatchOutcome(b, "price", "loaded", kept[b][0], found[b][0] - kept[b][0]) if found[b][1] <= 1
            else BatchOutcome(b, "price", "rejected: repeated (symbol, date_value)", 0) for b in batch_ids]


def load_price_batch(spark: SparkSession, wh: Warehouse, batch_id: str,
                     load_ts: facts.LoadTime = None) -> BatchOutcome:
    """Upsert one staged price batch into the fact; a batch repeating a key is rejected."""
    return load_price_batches(spark, wh, [batch_id], load_ts)[0]


def load_dividend_batches(spark: SparkSession, wh: Warehouse, batch_ids: Sequence[str],
                          load_ts: facts.LoadTime = None) -> list[BatchOutcome]:
    """Upsert staged dividend batches in order of load_ts and batch_id; unknown symbols and dates are dropped and counted.

    All accepted batches are merged at once, as prices are.
    """
    symbols, dates = read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")
    staged = facts.filter_batch(read_table(spark, wh, "stg_dividend"), *batch_ids)
    total = defaultdict(int, {r.batch_id: r["count"] for r in staged.groupBy("batch_id").count().collect()})
    kept = _key_profiles(with_year(facts.dividend_batch_rows(staged, symbols, dates)), facts.PRICE_KEYS, "year")
    accepted = [b for b in batch_ids if kept[b][1] <= 1]
    rows = facts.dividend_fact(facts.filter_batch(staged, *accepted), symbols, dates, load_ts)
    upsert_partitions(
        spark, wh.path("fact_dividend"), wh.schema("fact_dividend"), with_year(rows),
        facts.PRICE_KEYS, facts.DIVIDEND_UPDATE_COLS, "year", fail_on_repeats=False,
        touched=_years(kept, accepted), order=SORTED_BY["fact_dividend"],
    )
    return [BatchOutcome(b, "dividend", "loaded", kept[b][0], total[b] - kept[b][0]) if kept[b][1] <= 1
            else BatchOutcome(b, "dividend", "rejected: repeated (symbol, ex_date)", 0, total[b] - kept[b][0]) for b in batch_ids]


def _years(profiles: dict[str, tuple[int, int, list]], batch_ids: Sequence[str]) -> list:
    return sorted({year for b in batch_ids for year in profiles[b][2]})


def refresh_returns_mart(spark: SparkSession, wh: Warehouse) -> None:
    """Recompute the returns mart in full and store it."""
    warehouse.write_mart(spark, wh, "mv_returns_daily", lambda: with_year(marts.returns_daily(
        read_table(spark, wh, "fact_price"), read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date"))))


def refresh_returns_for_batch(spark: SparkSession, wh: Warehouse, batch_id: str) -> None:
    """Bring the mart ``mv_returns_by_batch`` up to date after one loaded price batch.

    A batch affects the rows it inserts or whose close or adjusted close it changes,
    and the 49 rows after an inserted row or changed close, as far as any window
    reaches.  Only these are computed and stored anew; the history of other symbols is not read.
    Sides that grow with the history are merged, so that none of them passes through the driver.
    """
    symbols, dates = read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")
    path, schema = wh.path("mv_returns_by_batch"), _with_year_field(wh.schema("mv_returns_by_batch"))
    batch = facts.price_batch_rows(facts.filter_batch(read_table(spark, wh, "stg_price"), batch_id), symbols, dates)
    stored = versions.read(spark, path, schema).select("symbol_id", "date_sk", F.struct("close", "adj_close").alias("was"))
    now = batch.select("symbol_id", "date_sk", "close", "adj_close").join(stored.hint("merge"), ["symbol_id", "date_sk"], "left")
    moved = F.col("was").isNull() | ~F.col("close").eqNullSafe(F.col("was.close"))
    changed = now.where(moved | ~F.col("adj_close").eqNullSafe(F.col("was.adj_close"))).select("symbol_id", "date_sk", moved.alias("moved"))

    fact = read_table(spark, wh, "fact_price").join(changed.select("symbol_id").distinct(), "symbol_id", "left_semi")
    reach = Window.partitionBy("symbol_id").orderBy("date_sk").rowsBetween(-49, 0)
    near = fact.select("symbol_id", "date_sk").join(changed.hint("merge"), ["symbol_id", "date_sk"], "left")
    near = near.withColumn("near", F.col("moved").isNotNull() | F.coalesce(F.max("moved").over(reach), F.lit(False))).where("near")
    rows = marts.returns_daily(fact, symbols, dates).join(
        near.select("symbol_id", "date_sk").hint("merge"), ["symbol_id", "date_sk"], "left_semi")
    rows = with_year(rows.withColumn("refreshed_by", F.lit(batch_id)))
    columns = [c for c in schema.fieldNames() if c not in facts.PRICE_KEYS]
    years = [r.year for r in with_year(near).select("year").distinct().collect()]
    upsert_partitions(spark, path, schema, rows, facts.PRICE_KEYS, columns, "year", fail_on_repeats=False,
                      touched=years, order=SORTED_BY["mv_returns_by_batch"])


def _with_year_field(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("year", IntegerType())])


def store_load_report(spark: SparkSession, wh: Warehouse) -> None:
    """Store what every staged price and dividend batch brought in, as a table beside the facts."""
    symbols, dates = read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")
    prices = read_table(spark, wh, "stg_price").select("batch_id", "staged_at", "symbol", "date_value")
    dividends = read_table(spark, wh, "stg_dividend").select("batch_id", "load_ts", "symbol", "ex_date")
    dividends = dividends.join(symbols.select("symbol", "symbol_id"), "symbol", "left").join(
        dates.select(F.col("date_value").alias("ex_date"), "date_sk"), "ex_date", "left")
    unknown = F.col("symbol_id").isNull() | F.col("date_sk").isNull()
    report = facts.load_report(prices, ("symbol", "date_value"), ("staged_at", "batch_id"), F.lit(False), "prices").union(
        facts.load_report(dividends, ("symbol", "ex_date"), ("load_ts", "batch_id"), unknown, "dividends"))
    versions.replace_partitions(report, wh.path("load_report"), None)


def expire_warehouse(spark: SparkSession, wh: Warehouse, up_to: str) -> None:
    """Remove loaded minute batches up to ``up_to``, and outdated copies of every table and mart, from storage.

    Batches that are still to be loaded stay, and so does the current version of every table.
    """
    staging.minute_queue(spark, wh).expire(up_to)
    for name in (*warehouse.TABLES, *warehouse.MARTS):
        versions.expire(spark, wh.path(name))


def run_eod(
    spark: SparkSession,
    wh: Warehouse,
    quotes: DataFrame,
    dividend_feed: DataFrame | None = None,
    listings: DataFrame | None = None,
    price_load_ts: facts.LoadTime = None,
    dividend_load_ts: facts.LoadTime = None,
) -> DataFrame:
    """End-of-day load of staged daily quotes (and dividends); returns one outcome row per batch.

    Batches load in order of (staged_at, batch_id) for prices and
    (load_ts, batch_id) for dividends.  The dimensions are extended before
    any fact load.  ``*_load_ts`` default to the clock at each batch's load;
    naming a staging column (``"staged_at"``, ``"load_ts"``) replays the loads
    at the time they were staged.
    """
    warehouse.create_warehouse(spark, wh.root)
    stg_schema = wh.schema("stg_price")
    staging.write_batches(quotes.select(*stg_schema.fieldNames()), wh.path("stg_price"))
    extend_dimensions(spark, wh, listings)

    outcomes = load_price_batches(spark, wh, _ordered_batches(quotes, ["staged_at", "batch_id"]), price_load_ts)
    if dividend_feed is not None:
        outcomes += load_dividends(spark, wh, dividend_feed, dividend_load_ts)
    store_load_report(spark, wh)
    refresh_returns_mart(spark, wh)
    return outcomes_frame(spark, outcomes)


def load_dividends(spark: SparkSession, wh: Warehouse, feed: DataFrame, load_ts: facts.LoadTime = None) -> list[BatchOutcome]:
    """Stage a dividend feed and upsert its batches in order of load_ts and batch_id."""
    normalized = normalize_dividends(feed).select(*wh.schema("stg_dividend").fieldNames())
    staging.write_batches(normalized, wh.path("stg_dividend"))
    return load_dividend_batches(spark, wh, _ordered_batches(feed, ["load_ts", "batch_id"]), load_ts)


def replay_price_batch(spark: SparkSession, wh: Warehouse, batch_id: str,
                       load_ts: facts.LoadTime = None) -> BatchOutcome:
    """Load an already staged batch again as the newest load; dimensions are not touched."""
    return load_price_batch(spark, wh, batch_id, load_ts)


def run_eod_from_downloads(
    spark: SparkSession,
    wh: Warehouse,
    downloads: DataFrame,
    listings: DataFrame | None = None,
    source: str = "vendor_download",
    load_ts: facts.LoadTime = None,
) -> DataFrame:
    """Reshape each wide download, stage it as its own batch, extend dimensions, upsert.

    Downloads are taken in ``download_id`` order; that order is also the
    staging order, so symbol ids follow the first download holding a symbol.
    The returns mart is refreshed at the end.
    """
    warehouse.create_warehouse(spark, wh.root)
    batches = staging.stage_prices(spark, wh, wide_quotes_to_long(downloads), source)
    extend_dimensions(spark, wh, listings)
    outcomes = load_price_batches(spark, wh, list(batches.values()), load_ts)
    for download_id, outcome in zip(batches, outcomes):
        outcome.kind = f"download {download_id}"
    refresh_returns_mart(spark, wh)
    return outcomes_frame(spark, outcomes)


def read_price_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh, "fact_price").select(*facts.FACT_PRICE.fieldNames())


# -------------------------------------------------------------- intraday load

def newest_batch_bars(known: DataFrame) -> DataFrame:
    """Bars sharing a key merged within each staging batch; of several batches the newest counts."""
    merged = facts.merge_duplicate_bars(known, ("symbol_id", "ts_utc", "batch_id"))
    return facts.without_arrival(latest_per_key(merged, list(facts.MINUTE_KEYS), [F.col("batch_id").desc()]))


def load_waiting(spark: SparkSession, wh: Warehouse, queue_name: str = "stg_price_intraday",
                 prepare: Callable[[DataFrame], DataFrame] = newest_batch_bars, merge: Merge = facts.combine_bars,
                 runs: Collection[str] | None = None, up_to: str | None = None) -> tuple[list[str], list]:
    """Merge staged bars of known symbols into the minute fact; returns the writes taken and the days they touch.

    Takes the waiting writes (only those in ``runs``, if given) up to the batch
    ``up_to``.  The fact's notes tell how much of each waiting write it holds, and change
    with its rows in one step, so a load that is repeated after a crash, or
    runs beside another one, counts no bar twice and undoes no newer one.  The caller
    drains the writes once everything that depends on them is done.
    """
    queue = staging.minute_queue(spark, wh, queue_name)
    taken = [run for run in queue.waiting() if runs is None or run in runs]
    schema = wh.schema("fact_price_intraday")

    def known_rows(since: dict[str, str]) -> DataFrame:
        return facts.with_bar_date(facts.known_symbol_bars(queue.rows(since, up_to), read_table(spark, wh, "dim_symbol")))

    since = {run: done for run, (done, _) in queue.waiting().items() if run in taken}
    days = sorted(r[0] for r in known_rows(since).select("bar_date").distinct().collect())
    if not days:
        return taken, []
    names = {day.isoformat() for day in days}

    def merged(base: versions.Version) -> DataFrame:
        held, waiting = base.notes.get("held", {}), queue.waiting()
        left = {run: max(waiting[run][0], held.get(run, "")) for run in taken if run in waiting}
        stored = versions.read(spark, wh.path("fact_price_intraday"), schema, base, names.__contains__)
        return merge(stored, facts.with_bar_date(prepare(known_rows(left))).select(*schema.fieldNames()))

    def noted(notes: dict) -> dict:
        waiting = {run: last for name in MINUTE_QUEUES for run, (_, last) in staging.minute_queue(spark, wh, name).waiting().items()}
        held = {run: batch for run, batch in notes.get("held", {}).items() if run in waiting}
        return notes | {"held": held | {run: waiting[run] if up_to is None else up_to for run in taken if run in waiting}}

    versions.rewrite(spark, wh.path("fact_price_intraday"), "bar_date", merged, {f"bar_date={n}" for n in names},
                     SORTED_BY["fact_price_intraday"], noted)
    return taken, days


def refresh_candle_mart(spark: SparkSession, wh: Warehouse) -> None:
    """Recompute the candle mart in full and store it, partitioned by day."""
    warehouse.write_mart(spark, wh, "mv_intraday_ohlcv_5m", lambda: marts.ohlcv_5m(
        read_table(spark, wh, "fact_price_intraday"), read_table(spark, wh, "dim_symbol"), read_table(spark, wh, "dim_date")))


def refresh_candles_for_dates(spark: SparkSession, wh: Warehouse, dates: Sequence) -> list:
    """Recompute only the candles of ``dates``; other days stay as stored.

    Bars of one UTC day only ever fall into candles of that day, so reading
    the fact's partitions of those days suffices.  Readers see each day's old
    candles or its new ones.
    """
    dates = sorted(set(dates))
    path = wh.path("mv_intraday_ohlcv_5m")
    if not versions.newest(spark, path).number:
        refresh_candle_mart(spark, wh)
        return dates
    names = {day.isoformat() for day in dates}

    def candles(_: versions.Version) -> DataFrame:
        day_dim = read_table(spark, wh, "dim_date").where(F.col("date_value").isin(dates))
        fact = read_table(spark, wh, "fact_price_intraday", only=names.__contains__)
        return marts.ohlcv_5m(fact, read_table(spark, wh, "dim_symbol"), day_dim)

    if dates:
        versions.rewrite(spark, path, "trade_date", candles, {f"trade_date={n}" for n in names}, SORTED_BY["mv_intraday_ohlcv_5m"])
    return dates


def run_intraday(
    spark: SparkSession,
    wh: Warehouse,
    up_to: str | None = None,
    refresh: str = "full",
) -> dict:
    """Merge and upsert every waiting staged minute batch, refresh candles, drain the queue.

    What waits at the start of the run (optionally only batches whose id sorts
    at or before ``up_to``) is loaded.  Bars sharing (symbol, ts_utc) in a batch are
    merged, also with those that an earlier run loaded from the same batch, and
    the newest batch holding a key wins, so the result does not depend on how
    runs split the staged rows.  ``refresh`` is ``"full"`` (recompute the
    mart), ``"touched"`` (only days of the loaded bars) or ``"none"``.
    """
    taken, touched = load_waiting(spark, wh, up_to=up_to)
    if refresh == "full":
        refresh_candle_mart(spark, wh)
    elif refresh == "touched":
        refresh_candles_for_dates(spark, wh, touched)
    staging.minute_queue(spark, wh).drain(taken, up_to)
    return {"writes": taken, "touched_dates": touched}


def load_intraday_unmerged(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Unmerged minute load of every waiting batch; returns one outcome row per batch.

    A batch holding some known-symbol (symbol, ts_utc) twice, exact repeats
    included, fails: it loads nothing and stays staged.  Every other batch
    replaces the stored bars of its keys whole and is drained, unknown
    symbols included.  All batches are decided in one pass over the queue.
    """
    queue, dim_symbol = staging.minute_queue(spark, wh), read_table(spark, wh, "dim_symbol")
    waiting = queue.pending()
    counts = waiting.join(dim_symbol.select("symbol", "symbol_id"), "symbol", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged"), F.count("symbol_id").alias("known"))
    failed = facts.failed_unmerged_batches(waiting, dim_symbol).withColumn("failed", F.lit(True))
    # Stored, since the load changes what it is computed from.
    report = f"{wh.root}/stg/reports/{staging.new_batch_id()}"
    loaded = F.when(F.col("failed").isNull(), F.col("known")).otherwise(0)
    counts.join(failed, "batch_id", "left").select(
        "batch_id", F.lit("minute").alias("kind"),
        F.when(F.col("failed").isNull(), "loaded").otherwise("failed: repeated (symbol, ts_utc)").alias("status"),
        loaded.cast("bigint").alias("rows"), (F.col("staged") - loaded).cast("bigint").alias("dropped"),
    ).write.parquet(report)
    outcomes = spark.read.parquet(report)
    good = queue.set_aside(outcomes.where("status <> 'loaded'"))

    def newest(known: DataFrame) -> DataFrame:
        return facts.without_arrival(latest_per_key(known, list(facts.MINUTE_KEYS), [F.col("batch_id").desc()]))

    taken, _ = load_waiting(spark, wh, prepare=newest, runs=good,
                            merge=lambda stored, new: upsert_newer(stored, new, facts.MINUTE_KEYS, "batch_id"))
    queue.drain(taken)
    return outcomes


def read_minute_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh, "fact_price_intraday").select(*facts.FACT_MINUTE.fieldNames())
