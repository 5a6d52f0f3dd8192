"""Staging writers and the queues of staged minute bars.

Daily staging tables are partitioned by ``batch_id``: staging a batch again replaces it.

Minute bars are staged write by write.  Each write is a partition of its own, so a
repeated or broken write never touches the rows of another, and the table's notes list the
writes that are still to be loaded.  A load opens only these, however long the
history of staged writes is.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources import versions
from marketlake.sources.warehouse import Warehouse


def new_batch_id() -> str:
    """A fresh batch id (UUID text), one per staged extract."""
    return str(uuid.uuid4())


def write_batches(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    """Store whole batches in a staging table; a batch stored before is replaced."""
    versions.replace_partitions(df, path, partition_col)


def stage_prices(
    spark: SparkSession,
    wh: Warehouse,
    quotes: DataFrame,
    source: str,
    extract_col: str = "download_id",
    staged_at: datetime | None = None,
) -> dict[str, str]:
    """Append each extract of long daily quotes to price staging as a batch of its own; returns their batch ids.

    ``extract_col`` tells the extracts apart.  They count as staged one after the other in
    its order, the first at ``staged_at`` (by default now).  All are written at once, however many there are.
    """
    extracts = [r[0] for r in quotes.select(extract_col).distinct().orderBy(extract_col).collect()]
    start = staged_at or datetime.now(timezone.utc)
    batches = [(extract, new_batch_id(), start + timedelta(microseconds=i)) for i, extract in enumerate(extracts)]
    stamps = spark.createDataFrame(batches, f"{extract_col} string, batch_id string, staged_at timestamp")
    stamped = quotes.join(F.broadcast(stamps), extract_col).withColumn("source", F.lit(source))
    write_batches(stamped.select(*wh.schema("stg_price").fieldNames()), wh.path("stg_price"))
    return {extract: batch_id for extract, batch_id, _ in batches}


def stage_dividends(
    spark: SparkSession,
    wh: Warehouse,
    dividends: DataFrame,
    source: str,
    load_ts: datetime | None = None,
    batch_id: str | None = None,
) -> str:
    """Append normalised dividends as one batch; empty input writes nothing.

    A batch id is returned either way.
    """
    batch_id = batch_id or new_batch_id()
    if dividends.isEmpty():
        return batch_id
    stamped = dividends.select("symbol", "ex_date", "dividend").withColumns(
        {
            "load_ts": F.lit(load_ts).cast("timestamp") if load_ts else F.current_timestamp(),
            "source": F.lit(source),
            "batch_id": F.lit(batch_id),
        }
    )
    schema = wh.schema("stg_dividend")
    write_batches(stamped.select(*schema.fieldNames()), wh.path("stg_dividend"))
    return batch_id


# ----------------------------------------------------- minute staging queues

def _taken(since: dict[str, str]) -> Column:
    """Whether a row's batch sorts no later than the one that ``since`` gives for its write."""
    return reduce(lambda a, b: a | b, [(F.col("stage_run") == run) & (F.col("batch_id") <= batch) for run, batch in since.items() if batch], F.lit(False))


@dataclass(frozen=True)
class Queue:
    """A staging table partitioned by ``stage_run``, whose notes tell what is still to be loaded.

    ``waiting`` in the notes maps a write to two batch ids: the last one taken
    from it ("" at first) and the last one it holds.  Batches are taken in text order.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def put(self, rows: DataFrame, run: str) -> None:
        """Stage ``rows`` as the write ``run``; a write of that name is never staged twice, and an empty one not at all."""
        if f"stage_run={run}" in versions.newest(self.spark, self.path).parts or rows.isEmpty():
            return
        rows = rows.withColumn("stage_run", F.lit(run)).select(*self.schema.fieldNames())
        last = rows.agg(F.max("batch_id")).first()[0]
        versions.replace_partitions(rows, self.path, "stage_run", ("batch_id",),
                                    lambda n: n | {"waiting": n.get("waiting", {}) | {run: ["", last]}})

    def waiting(self) -> dict[str, list[str]]:
        return versions.newest(self.spark, self.path).notes.get("waiting", {})

    def rows(self, since: dict[str, str], up_to: str | None = None) -> DataFrame:
        """Rows of the writes in ``since`` whose batch sorts after the one given for the write, and not after ``up_to``."""
        found = versions.read(self.spark, self.path, self.schema, only=since.__contains__).where(~_taken(since))
        return found if up_to is None else found.where(F.col("batch_id") <= up_to)

    def pending(self, up_to: str | None = None) -> DataFrame:
        """Staged rows that are still to be loaded."""
        return self.rows({run: taken for run, (taken, _) in self.waiting().items()}, up_to)

    def drain(self, runs: Collection[str], up_to: str | None = None) -> None:
        """Take the batches of ``runs`` up to ``up_to`` (all if None) off the queue, whatever symbols their rows hold."""

        def without(notes: dict) -> dict:
            left = {}
            for run, (taken, last) in notes.get("waiting", {}).items():
                now = max(taken, last if up_to is None else up_to) if run in runs else taken
                if now < last:
                    left[run] = [now, last]
            return notes | {"waiting": left}

        versions.note(self.spark, self.path, without)

    def set_aside(self, batches: DataFrame) -> list[str]:
        """Part the waiting rows of ``batches`` (batch_id) from the rest; returns the waiting writes without any.

        A write that holds both is stored again as two.
        """
        waiting = self.waiting()
        staged = versions.read(self.spark, self.path, self.schema, only=waiting.__contains__)
        marked = staged.join(batches.select("batch_id", F.lit(True).alias("_listed")), "batch_id", "left")
        aside = F.col("_listed").isNotNull() & ~_taken({run: done for run, (done, _) in waiting.items()})
        marked = marked.withColumn("_aside", aside)
        ends = {(r.stage_run, r._aside): r.last for r in marked.groupBy("stage_run", "_aside").agg(F.max("batch_id").alias("last")).collect()}
        both = [run for run in waiting if (run, True) in ends and (run, False) in ends]
        if both:
            name = F.when(F.col("_aside"), F.concat("stage_run", F.lit("-aside"))).otherwise(F.col("stage_run"))
            rows = marked.where(F.col("stage_run").isin(both)).withColumn("stage_run", name).select(*self.schema.fieldNames())
            ahead = {run: [waiting[run][0], ends[run, False]] for run in both} | {f"{run}-aside": ["", ends[run, True]] for run in both}
            versions.replace_partitions(rows, self.path, "stage_run", ("batch_id",), lambda n: n | {"waiting": n["waiting"] | ahead})
        return [run for run in waiting if (run, False) in ends]

    def expire(self, up_to: str) -> None:
        """Remove the loaded batches up to ``up_to`` from storage for good; what is still to be loaded stays."""

        def rest(base: versions.Version) -> DataFrame:
            waiting = {run: done for run, (done, _) in base.notes.get("waiting", {}).items()}
            staged = versions.read(self.spark, self.path, self.schema, base, only=old.__contains__)
            still_open = F.col("stage_run").isin(list(waiting)) & ~_taken(waiting)
            return staged.where((F.col("batch_id") > up_to) | still_open)

        staged = versions.read(self.spark, self.path, self.schema)
        old = {r.stage_run for r in staged.groupBy("stage_run").agg(F.min("batch_id").alias("first")).where(F.col("first") <= up_to).collect()}
        if old:
            versions.rewrite(self.spark, self.path, "stage_run", rest, {f"stage_run={run}" for run in old}, ("batch_id",))
        versions.expire(self.spark, self.path)


def minute_queue(spark: SparkSession, wh: Warehouse, name: str = "stg_price_intraday") -> Queue:
    return Queue(spark, wh.path(name), wh.schema(name))


def stage_minute_bars(
    spark: SparkSession, wh: Warehouse, bars: DataFrame, stage_run: str | None = None
) -> DataFrame:
    """Append normalised minute bars, repeats included, as one write.

    ``stage_run`` names this write (a stream passes its micro-batch id, so a
    replay does not add the rows again).  Returns the rows appended per
    batch, read back from staging.  Empty input writes nothing and returns no rows.
    """
    queue, run = minute_queue(spark, wh), stage_run or new_batch_id()
    queue.put(bars, run)
    return queue.rows({run: ""}).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def pending_minute_bars(spark: SparkSession, wh: Warehouse, up_to: str | None = None) -> DataFrame:
    """Staged minute bars of the warehouse that are still to be loaded."""
    return minute_queue(spark, wh).pending(up_to)
