"""Streaming jobs: any split into micro-batches and a restart give the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.plans import jobs as batch_jobs
from marketlake.plans import model, streams
from marketlake.plans.jobs import read_minute_fact
from marketlake.schemas import MINUTE_POLLS
from marketlake.sources import landed, staging, warehouse
from marketlake.streaming import jobs, suppression, topic
from tests.helpers import assert_same_rows, rows_of_spark

PARTS = 4


def land_in_parts(spark, df, folder: str, order_col: str, parts: int = PARTS) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order, with increasing file times."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).persist()
    paths = []
    for i in range(parts):
        chunk = ranked.where(F.col("_part") == i + 1).drop("_part")
        part_dir = f"{folder}/tmp-{i}"
        chunk.coalesce(1).write.parquet(part_dir)
        src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
        dest = f"{folder}/part-{i:03d}.parquet"
        os.rename(f"{part_dir}/{src}", dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(dest)
    ranked.unpersist()
    return paths


def run_split(spark, folder, start, restart_after: int = 2):
    """Run ``start(folder)`` over the first files, then again over all of them (a restart)."""
    staged = sorted(os.listdir(folder))
    hold = tempfile.mkdtemp(prefix="later-", dir=os.path.dirname(folder))
    for name in staged[restart_after:]:
        os.rename(f"{folder}/{name}", f"{hold}/{name}")
    jobs.run(start(folder))
    for name in staged[restart_after:]:
        os.rename(f"{hold}/{name}", f"{folder}/{name}")
    jobs.run(start(folder))


@pytest.fixture()
def polls_landing(spark, sf0001, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    land_in_parts(spark, landed.read_landed(spark, sf0001, "minute_polls"), folder, "seq")
    return folder


def test_bar_stream_every_row_once(spark, sf0001, polls_landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_split(spark, polls_landing, lambda src: jobs.land_bar_stream(spark, src, out, ck, max_files_per_trigger=1))
    expected = landed.read_landed(spark, sf0001, "minute_polls")
    assert_same_rows(rows_of_spark(spark.read.schema(MINUTE_POLLS).parquet(out)), rows_of_spark(expected))


def test_suppression_split_and_restart(spark, sf0001, polls_landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_split(spark, polls_landing, lambda src: jobs.suppress_stream(spark, src, out, ck, max_files_per_trigger=1))
    polls = landed.read_landed(spark, sf0001, "minute_polls")
    expected = rows_of_spark(suppression.suppress_repeated_bars_batch(polls))
    got = spark.read.parquet(out).select(*MINUTE_POLLS.fieldNames())
    assert_same_rows(rows_of_spark(got), expected)
    out2, ck2 = str(tmp_path / "out2"), str(tmp_path / "ck2")
    run_split(spark, polls_landing, lambda src: jobs.suppress_stream_with_state_store(
        spark, src, out2, ck2, max_files_per_trigger=1))
    assert_same_rows(rows_of_spark(spark.read.schema(MINUTE_POLLS).parquet(out2)), expected)


def test_chunked_lag_matches_plain_lag(spark, sf0001):
    polls = landed.read_landed(spark, sf0001, "minute_polls")
    w = Window.partitionBy("symbol").orderBy("seq")
    plain = polls.withColumn("_p", F.lag("ts_utc").over(w))
    plain = plain.where(F.col("_p").isNull() | (F.col("_p") != F.col("ts_utc"))).drop("_p")
    for chunk in (10**9, 60 * 10**9, 10**15):
        assert_same_rows(rows_of_spark(suppression.suppress_repeated_bars_batch(polls, chunk)),
                         rows_of_spark(plain))


def test_suppression_rule_on_hand_rows(spark, tmp_path):
    # Made-up arrivals: seq 1..4 at 14:30, 14:30, 14:31, 14:30 emit seq 1, 3 and 4.
    rows = [("AAA", f"2024-01-02 {t}:00", 1.0, 1.0, 1.0, 1.0, 1.0, seq, "2024-01-02 14:35:00", "b")
            for seq, t in [(1, "14:30"), (2, "14:30"), (3, "14:31"), (4, "14:30")]]
    df = spark.createDataFrame(rows, "symbol string, ts string, open double, high double, low double, "
                                     "close double, volume double, seq long, arr string, batch_id string")
    df = df.select("symbol", F.to_timestamp("ts").alias("ts_utc"), "open", "high", "low", "close", "volume",
                   "seq", F.to_timestamp("arr").alias("arrived_at"), "batch_id")
    assert [r.seq for r in suppression.suppress_repeated_bars_batch(df).orderBy("seq").collect()] == [1, 3, 4]
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    land_in_parts(spark, df, folder, "seq", parts=4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_split(spark, folder, lambda src: jobs.suppress_stream(spark, src, out, ck, max_files_per_trigger=1))
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 3, 4]
    assert sorted(r.seq for r in suppression.suppress_repeated_bars_batch(df, chunk=1).collect()) == [1, 3, 4]


def _dims_warehouse(spark, root, tmp_path):
    wh = warehouse.create_warehouse(spark, str(tmp_path / "wh"))
    quotes = landed.read_landed(spark, root, "daily_quotes")
    staging.write_batches(quotes.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    batch_jobs.extend_dimensions(spark, wh)
    return wh


def test_candle_stream_split_matches_batch(spark, sf0001, polls_landing, tmp_path):
    wh = _dims_warehouse(spark, sf0001, tmp_path)
    ck = str(tmp_path / "ck")
    run_split(spark, polls_landing, lambda src: jobs.candle_stream(spark, src, wh, ck, max_files_per_trigger=1))
    stored = warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")
    assert_same_rows(rows_of_spark(stored), rows_of_spark(model.candle_mart(spark, sf0001)))


def test_direct_stream_split_matches_newest_arrival(spark, sf0001, polls_landing, tmp_path):
    wh = _dims_warehouse(spark, sf0001, tmp_path)
    ck = str(tmp_path / "ck")
    run_split(spark, polls_landing, lambda src: jobs.direct_poll_stream(
        spark, src, wh, ck, max_files_per_trigger=1, live=True))
    m = model.intraday_model(spark, sf0001)
    known = m.staged_bars.join(m.dim_symbol.select("symbol_id", "symbol"), "symbol")
    from marketlake.operators.keys import latest_per_key
    expected = latest_per_key(known, ["symbol_id", "ts_utc"], [F.col("seq").desc()]).select(
        "symbol_id", "ts_utc", "open", "high", "low", "close", "volume")
    assert_same_rows(rows_of_spark(read_minute_fact(spark, wh)), rows_of_spark(expected))
    live = warehouse.read_mart(spark, wh, "vw_live_window")
    assert live.groupBy("symbol").count().where("count > 10").count() == 0


def test_latest_board_split(spark, sf0001, polls_landing, tmp_path):
    wh = warehouse.create_warehouse(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    run_split(spark, polls_landing, lambda src: jobs.latest_bar_stream(spark, src, wh, ck, max_files_per_trigger=1))
    board = warehouse.read_mart(spark, wh, "vw_latest_bar")
    from marketlake.plans import intraday
    assert_same_rows(rows_of_spark(board), rows_of_spark(intraday.latest_bar_per_symbol(spark, sf0001)))


def test_topic_leg_split_matches_single_run(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    messages = landed.read_landed(spark, sf0001, "bar_messages")
    land_in_parts(spark, messages, folder, "broker_ts")
    wh = _dims_warehouse(spark, sf0001, tmp_path)
    ck = str(tmp_path / "ck")
    run_split(spark, folder, lambda src: jobs.topic_candle_stream(spark, src, wh, ck, max_files_per_trigger=1))
    split = warehouse.read_mart(spark, wh, "mv_intraday_ohlcv_5m")
    whole = streams.topic_bars_to_candles(spark, sf0001)
    assert_same_rows(rows_of_spark(split), rows_of_spark(whole))
    decoded = warehouse.read_table(spark, wh, "stg_topic_bars").count()
    bad = warehouse.read_table(spark, wh, "quarantine_messages").count()
    assert decoded + bad == messages.count()


def test_published_values_round_trip(spark, sf0001):
    published = streams.topic_publish_bars(spark, sf0001)
    emitted = suppression.suppress_repeated_bars_batch(landed.read_landed(spark, sf0001, "minute_polls"))
    assert published.count() == emitted.count()
    decoded, bad = topic.decode_messages(
        published.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                         F.current_timestamp().alias("broker_ts"), "key", "value"))
    assert bad.count() == 0
    sample = published.limit(50).collect()
    for r in sample:
        assert r.key in r.value
