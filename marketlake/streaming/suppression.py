"""Repeat suppression of polled bars: drop a bar whose time equals the symbol's last emitted one.

The rule only compares with the last emitted timestamp, so the first version
of a bar wins, an exact repeat is dropped, and a return to an earlier time
(A, B, A) is emitted again.  Because a dropped row always carries the same
timestamp as the last emitted one, "last emitted" equals "last seen": a row is
emitted exactly when its timestamp differs from the previous row of its
symbol in arrival (``seq``) order.

* In batch this is the previous row's ``ts_utc`` by ``seq`` within each
  symbol, computed over ``seq`` chunks so a busy symbol is spread over many
  tasks.
* In a stream the previous row may sit in an earlier micro-batch, so the last
  timestamp per symbol is carried across micro-batches: either in Spark's
  state store with ``applyInPandasWithState`` (``suppress_repeated_bars``;
  each group is sorted by ``seq`` across its Arrow chunks, and holds one
  micro-batch of one symbol), or in a small per-symbol state table updated by
  each micro-batch (``marketlake.streaming.jobs.suppress_stream``), which
  keeps the whole comparison inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "last_ts_us long"
_TS_US = "_ts_us"
FLOAT_COLUMNS = ("open", "high", "low", "close", "volume")


# Width of the seq ranges a symbol's rows are cut into (five minutes when seq
# is an arrival time in nanoseconds).  It only sets chunk sizes, never results.
SEQ_CHUNK = 300 * 1_000_000_000


def with_previous_ts(bars: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Adds ``_prev_ts``: the ts_utc of the symbol's previous row by ``seq`` (NULL for its first).

    A symbol can hold a large share of all rows, so its rows are not ordered
    in one task.  They are cut into ranges of ``seq`` (chunks); the previous
    row is found inside the chunk with ``lag``, and for a chunk's first row it
    is the last row of the symbol's preceding non-empty chunk, taken from a
    small per-chunk table (one row per symbol and chunk).
    """
    chunked = bars.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    in_chunk = Window.partitionBy("symbol", "_chunk").orderBy("seq")
    chunked = chunked.withColumn("_prev_in_chunk", F.lag("ts_utc").over(in_chunk))
    last = chunked.groupBy("symbol", "_chunk").agg(F.max_by("ts_utc", "seq").alias("_last_ts"))
    boundary = last.withColumn(
        "_prev_chunk_ts", F.lag("_last_ts").over(Window.partitionBy("symbol").orderBy("_chunk"))
    ).select("symbol", "_chunk", "_prev_chunk_ts")
    joined = chunked.join(boundary, ["symbol", "_chunk"])
    first_in_chunk = F.col("_prev_in_chunk").isNull()
    prev = F.when(first_in_chunk, F.col("_prev_chunk_ts")).otherwise(F.col("_prev_in_chunk"))
    return joined.withColumn("_prev_ts", prev).drop("_chunk", "_prev_in_chunk", "_prev_chunk_ts")


def suppress_repeated_bars_batch(bars: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Batch form: keep rows whose ts_utc differs from the previous row of the symbol by seq."""
    with_prev = with_previous_ts(bars, chunk)
    keep = F.col("_prev_ts").isNull() | (F.col("ts_utc") != F.col("_prev_ts"))
    return with_prev.where(keep).select(*bars.columns)


def _suppress_group(key, chunks: Iterator, state: GroupState):
    import pandas as pd

    frames = [c for c in chunks if len(c)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True).sort_values("seq", kind="mergesort")
    ts = pdf[_TS_US]
    prev = ts.shift(1)
    if state.exists:
        prev.iloc[0] = state.get[0]
    keep = prev.isna() | (ts != prev)
    state.update((int(ts.iloc[-1]),))
    yield pdf.loc[keep.to_numpy()].drop(columns=[_TS_US])


def suppress_repeated_bars(stream: DataFrame) -> DataFrame:
    """Streaming form with the last timestamp per symbol in checkpointed state.

    Output rows keep every input column unchanged.  The state is one long per
    symbol, so it stays small however long the stream runs.  Arrow hands
    pandas NaN and NULL alike, so NaN cells are flagged before the stateful
    step and restored after it.
    """
    floats = [c for c in FLOAT_COLUMNS if c in stream.columns]
    flags = {f"_nan_{c}": F.coalesce(F.isnan(c), F.lit(False)) for c in floats}
    keyed = stream.withColumns({_TS_US: F.unix_micros("ts_utc"), **flags})
    out_schema = keyed.drop(_TS_US).schema
    emitted = keyed.groupBy("symbol").applyInPandasWithState(
        _suppress_group,
        outputStructType=out_schema,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    restored = emitted.withColumns(
        {c: F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c)) for c in floats}
    )
    return restored.select(*stream.columns)
