"""Structured Streaming jobs for polled minute bars and the bar topic.

Every job checkpoints its source position (and any operator state) in the
checkpoint folder it is given, so a stopped or failed query resumes after the
last committed micro-batch.  Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writers whose effects are idempotent per micro-batch:

* each micro-batch is staged as a write named after it, which is never staged twice;
* the minute fact's notes tell which staged writes it holds, so a replayed
  micro-batch is not loaded again, and loads and other streams may write the fact
  at the same time.

``trigger`` defaults to ``availableNow`` (process what is there, then stop);
pass ``{"processingTime": "60 seconds"}`` to poll like the live feed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import dashboard, facts, marts
from marketlake.operators.keys import latest_per_key
from marketlake.operators.reshape import normalize_minute_bars
from marketlake.operators.upsert import rewrite_partitions, upsert, upsert_newer
from marketlake.plans import jobs as batch_jobs
from marketlake.sources import files, staging, warehouse
from marketlake.sources.warehouse import Warehouse, read_table
from marketlake.streaming import sources, suppression, topic

Trigger = dict | None


def _start(writer, trigger: Trigger) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def stream_runs(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names a stream's micro-batches by the stream's id and the epoch.

    Spark keeps the id in the checkpoint, so a restarted stream names a replayed
    micro-batch as before, and two streams never share a name.
    """
    stream: list[str] = []

    def name(epoch_id: int) -> str:
        if not stream:
            stream.append(json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"])
        return f"{stream[0]}-{_epoch(epoch_id)}"

    return name


# ------------------------------------------------------------ file streams

def land_bar_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    trigger: Trigger = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy landed bar files as a stream into a Parquet table, each row exactly once."""
    stream = sources.read_bar_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def _state_version(epoch_id: int) -> str:
    return f"v={_epoch(epoch_id)}"


def _state_before(spark: SparkSession, state_root: str, epoch_id: int) -> DataFrame:
    """The per-symbol state committed by the latest micro-batch before ``epoch_id``."""
    for folder in reversed(files.list_subdirs(spark, state_root)):
        if folder < _state_version(epoch_id) and files.committed(spark, f"{state_root}/{folder}"):
            return spark.read.schema(SUPPRESSION_STATE).parquet(f"{state_root}/{folder}")
    return spark.createDataFrame([], SUPPRESSION_STATE)


SUPPRESSION_STATE = "symbol string, last_ts timestamp, last_seq long"


def suppressed_batch(spark: SparkSession, batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(emitted rows, new per-symbol state) for one micro-batch given the state before it."""
    with_prev = suppression.with_previous_ts(batch)
    resumed = with_prev.join(state.select("symbol", "last_ts"), "symbol", "left")
    prev = F.coalesce(F.col("_prev_ts"), F.col("last_ts"))
    emitted = resumed.where(prev.isNull() | (F.col("ts_utc") != prev)).select(*batch.columns)
    latest = batch.groupBy("symbol").agg(
        F.max_by("ts_utc", "seq").alias("last_ts"), F.max("seq").alias("last_seq")
    )
    new_state = upsert(state, latest, ["symbol"], ["last_ts", "last_seq"])
    return emitted, new_state


def suppress_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    trigger: Trigger = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit polled bars after repeat suppression into a Parquet table.

    The last timestamp per symbol is kept in a state table beside the
    checkpoint, one committed copy per micro-batch.  A micro-batch reads the
    copy left by the one before it and writes its emitted rows into its own
    sub-folder of ``out``, so a replay after a failure produces the same rows
    and the same state.  Within a micro-batch the comparison runs over
    ``seq`` chunks, so a busy symbol is spread over many tasks.
    """
    state_root, run_name = f"{checkpoint}/suppression_state", stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        emitted, new_state = suppressed_batch(spark, batch, _state_before(spark, state_root, epoch_id))
        (
            emitted.withColumn("stage_run", F.lit(run_name(epoch_id)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("stage_run").parquet(out)
        )
        new_state.write.mode("overwrite").parquet(f"{state_root}/{_state_version(epoch_id)}")

    stream = sources.read_bar_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def suppress_stream_with_state_store(spark: SparkSession, source: str, out: str, checkpoint: str,
                                     trigger: Trigger = None,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Repeat suppression with Spark's state store (``applyInPandasWithState``) and a file sink.

    Lower latency per micro-batch than ``suppress_stream``; each symbol's rows
    of one micro-batch meet in one pandas group, so keep micro-batches bounded
    (``max_files_per_trigger``).
    """
    stream = suppression.suppress_repeated_bars(sources.read_bar_stream(spark, source, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def publish_stream(spark: SparkSession, source: str, topic_out: str, checkpoint: str,
                   trigger: Trigger = None, max_files_per_trigger: int | None = None,
                   kafka: dict | None = None) -> StreamingQuery:
    """Publish suppressed bars as JSON messages keyed by symbol.

    By default messages go to a key/value Parquet folder, one sub-folder per
    micro-batch, written before the checkpoint commits the source position;
    a replay rewrites the same sub-folder.  With ``kafka``
    (``{"servers": ..., "topic": ...}``) they go to the topic with the
    producer waiting for all replicas, using the state-store suppression.
    """
    bars = sources.read_bar_stream(spark, source, max_files_per_trigger)
    if kafka:
        messages = topic.encode_bars(suppression.suppress_repeated_bars(bars))
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka["servers"])
            .option("topic", kafka["topic"])
            .option("kafka.acks", "all")
            .option("checkpointLocation", checkpoint)
        )
        return _start(writer, trigger)
    state_root, run_name = f"{checkpoint}/suppression_state", stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        emitted, new_state = suppressed_batch(spark, batch, _state_before(spark, state_root, epoch_id))
        (
            topic.encode_bars(emitted).withColumn("stage_run", F.lit(run_name(epoch_id)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("stage_run").parquet(topic_out)
        )
        new_state.write.mode("overwrite").parquet(f"{state_root}/{_state_version(epoch_id)}")

    writer = bars.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---------------------------------------------------------- bar upserts

def candle_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                  trigger: Trigger = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep five-minute candles current as polled bars stream in.

    Each micro-batch is normalised and staged, merged into the minute fact by
    staging batch (a newer batch replaces a bar, the same batch combines with
    it, an older one changes nothing), and the candles of every touched UTC
    day are recomputed from the fact.  No watermark: a bar of any age counts.
    """
    run_name = stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        run = run_name(epoch_id)
        staging.minute_queue(spark, wh).put(normalize_minute_bars(batch), run)
        taken, touched = batch_jobs.load_waiting(spark, wh, runs=[run])
        batch_jobs.refresh_candles_for_dates(spark, wh, touched)
        staging.minute_queue(spark, wh).drain(taken)

    stream = sources.read_bar_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def live_window(spark: SparkSession, wh: Warehouse, as_of=None, minutes: int = 30, tail: int = 10) -> DataFrame:
    """The trailing window over the minute fact: last ``tail`` bars per symbol with close deltas."""
    bars, as_of = warehouse.recent_bars(spark, wh, as_of, minutes)
    window = marts.intraday_last_30m(bars, read_table(spark, wh, "dim_symbol"), as_of, minutes)
    by_time = Window.partitionBy("symbol").orderBy("ts_utc")
    with_delta = window.withColumn("delta_close", F.col("close") - F.lag("close").over(by_time))
    return dashboard.newest_per_symbol(with_delta, "ts_utc", tail).orderBy("symbol", "ts_utc")


def newest_arrivals(known: DataFrame) -> DataFrame:
    """The latest arrival of each bar."""
    return latest_per_key(known, list(facts.MINUTE_KEYS), [F.col("seq").desc()])


def direct_poll_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                       trigger: Trigger = None, max_files_per_trigger: int | None = None,
                       live: bool = False, as_of=None, candles: bool = False) -> StreamingQuery:
    """Direct path: stage each poll and upsert it; the newest arrival of a bar wins.

    Within a micro-batch only the highest-``seq`` row per (symbol, ts_utc)
    counts; against the stored fact a bar with a higher or equal ``seq``
    replaces the stored one whole, NULLs included, so any split into
    micro-batches gives the same fact.  Symbols outside the dimension are
    staged but never loaded.  What a micro-batch staged is drained at its end.
    With ``candles``, the candles of every touched day are recomputed; with
    ``live``, the trailing window is re-evaluated and stored as a new copy
    after every micro-batch.
    """
    run_name = stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        run = run_name(epoch_id)
        staging.minute_queue(spark, wh).put(normalize_minute_bars(batch), run)
        taken, touched = batch_jobs.load_waiting(
            spark, wh, prepare=newest_arrivals, runs=[run],
            merge=lambda stored, new: upsert_newer(stored, new, facts.MINUTE_KEYS, "seq"))
        if candles:
            batch_jobs.refresh_candles_for_dates(spark, wh, touched)
        if live:
            warehouse.write_mart(spark, wh, "vw_live_window", lambda: live_window(spark, wh, as_of))
        staging.minute_queue(spark, wh).drain(taken)

    stream = sources.read_bar_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def newest_of_feeds(bars: DataFrame) -> DataFrame:
    """Per symbol and minute the row with the highest ``seq``; then a poll before a message, then the later message."""
    order = [F.col(c).desc_nulls_last() for c in ("seq", "feed", "msg_offset", "topic_partition")]
    return latest_per_key(bars, list(facts.MINUTE_KEYS), order)


def feed_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, feed: str,
                trigger: Trigger = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the bars of one feed, ``poll`` or ``message``, in the minute fact that all feeds share.

    Any number of these streams may run at the same time.  Which row of a minute stays
    depends on the rows alone, so neither order, splits nor repeats change the result.
    """
    run_name, schema = stream_runs(spark, checkpoint), wh.schema("fact_bar_feeds")
    queue = staging.minute_queue(spark, wh, "stg_price_intraday" if feed == "poll" else "stg_topic_bars")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        run = run_name(epoch_id)
        if feed == "poll":
            queue.put(normalize_minute_bars(batch), run)
        else:
            _stage_messages(spark, wh, batch, run)
        bars = facts.known_symbol_bars(queue.rows({run: ""}), read_table(spark, wh, "dim_symbol")).withColumn("feed", F.lit(feed))
        for name in ("msg_offset", "topic_partition"):
            if name not in bars.columns:
                bars = bars.withColumn(name, F.lit(None).cast(schema[name].dataType))
        rewrite_partitions(
            spark, wh.path("fact_bar_feeds"), schema, newest_of_feeds(facts.with_bar_date(bars)), "bar_date",
            lambda stored, new: newest_of_feeds(stored.unionByName(new)), order=warehouse.SORTED_BY["fact_bar_feeds"])
        queue.drain([run])

    read = sources.read_bar_stream if feed == "poll" else sources.read_message_stream
    stream = read(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def latest_bar_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                      trigger: Trigger = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live quote board: each symbol's most recent bar (greatest ts_utc, then seq).

    A streaming aggregate keeps one row per symbol in checkpointed state;
    after each micro-batch the symbols it changed are written into a new copy
    of the board.  A late bar with an older timestamp never wins.
    """
    stream = sources.read_bar_stream(spark, source, max_files_per_trigger)
    cols = stream.columns
    latest = stream.groupBy("symbol").agg(
        F.max_by(F.struct(*cols), F.struct("ts_utc", "seq")).alias("bar")
    ).select("bar.*")

    def on_batch(changed: DataFrame, epoch_id: int) -> None:
        def board() -> DataFrame:
            return upsert(warehouse.read_mart(spark, wh, "vw_latest_bar"), changed, ["symbol"], [c for c in cols if c != "symbol"])

        warehouse.write_mart(spark, wh, "vw_latest_bar", board)

    writer = (
        latest.writeStream.outputMode("update").foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


# --------------------------------------------------------------- topic leg

def _stage_messages(spark: SparkSession, wh: Warehouse, messages: DataFrame, run: str) -> None:
    """Decode a micro-batch of messages, stage the bars and quarantine the rest.

    The staging batch of a bar is the five-minute window of its broker time.
    Both writes are named after the micro-batch, so a replay neither loses nor
    repeats rows.
    """
    parsed = topic.parse_messages(messages).withColumn("batch_id", topic.topic_batch_id("broker_ts")).persist()
    try:
        staging.minute_queue(spark, wh, "stg_topic_bars").put(parsed.where("_ok"), run)
        bad = topic.quarantined_rows(parsed).withColumn("stage_run", F.lit(run))
        staging.write_batches(bad, wh.path("quarantine_messages"), "stage_run")
    finally:
        parsed.unpersist()


def consume_topic_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                         trigger: Trigger = None, max_files_per_trigger: int | None = None,
                         stream: DataFrame | None = None) -> StreamingQuery:
    """Consume the bar topic: decode, quarantine malformed messages, stage decoded bars.

    The source offsets are committed to the checkpoint only after the
    micro-batch's staging and quarantine writes succeed.
    """
    stream = stream if stream is not None else sources.read_message_stream(spark, source, max_files_per_trigger)
    run_name = stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        _stage_messages(spark, wh, batch, run_name(epoch_id))

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def topic_candle_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                        trigger: Trigger = None, max_files_per_trigger: int | None = None,
                        stream: DataFrame | None = None) -> StreamingQuery:
    """The whole topic leg: consume, stage, merge into the minute fact, drain, refresh candles.

    Staging batches are five-minute windows of broker time.  Merged rows keep
    NULL volume when every volume of the key is NULL.
    """
    run_name = stream_runs(spark, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        run = run_name(epoch_id)
        _stage_messages(spark, wh, batch, run)
        taken, touched = batch_jobs.load_waiting(spark, wh, "stg_topic_bars", runs=[run])
        batch_jobs.refresh_candles_for_dates(spark, wh, touched)
        staging.minute_queue(spark, wh, "stg_topic_bars").drain(taken)

    stream = stream if stream is not None else sources.read_message_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
