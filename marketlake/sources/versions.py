"""Parquet tables that several jobs change at the same time, whole partitions at a time.

A write puts its partitions into a folder of its own under ``data``.  Then it adds a
numbered version file, which tells for every partition of the table the folder that holds
it.  So readers see all of a write or nothing of it, and a write that breaks off leaves
the table as it was.  A number can be taken only once: a writer that comes second merges
again with what the first has stored, unless the two touched different partitions.

A version also carries notes, such as which staged writes a fact already holds.  Both
change in one step, so work that is repeated after a crash is never counted twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources import files

WHOLE = ""  # the only partition of a table without a partition column


@dataclass(frozen=True)
class Version:
    """Where each partition (``column=value``) is, and the table's notes.  ``cut`` names folders of which some partitions are outdated."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    cut: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def holding(self, folder: str, parts: Collection[str], gone: Collection[str] | None = ()) -> Version:
        """With ``parts`` in ``folder``, and without the partitions in ``gone`` (None: all others)."""
        kept = {} if gone is None else {p: f for p, f in self.parts.items() if p not in gone and p not in parts}
        outdated = {f for p, f in self.parts.items() if p not in kept}
        return replace(self, parts=kept | dict.fromkeys(parts, folder), cut=sorted(outdated | set(self.cut) & set(kept.values())))


def newest(spark: SparkSession, path: str) -> Version:
    """The current version of the table; number 0 and no partitions if nothing was ever stored."""
    names = files.list_files(spark, f"{path}/_versions")
    return Version(**json.loads(files.read_text(spark, f"{path}/_versions/{names[-1]}"))) if names else Version()


def _put(spark: SparkSession, path: str, version: Version) -> bool:
    """Store ``version`` unless its number is taken."""
    return files.write_new(spark, f"{path}/_versions/{version.number:012d}", json.dumps(version.__dict__))


def note(spark: SparkSession, path: str, change: Callable[[dict], dict]) -> Version:
    """Change only the notes of a table."""
    while True:
        base = newest(spark, path)
        new = replace(base, number=base.number + 1, notes=change(base.notes))
        if new.notes == base.notes or _put(spark, path, new):
            return new


def read(spark: SparkSession, path: str, schema: StructType, version: Version | None = None,
         only: Callable[[str], bool] | None = None) -> DataFrame:
    """The table in its declared schema; with ``only``, just the partitions whose value (as text) it accepts."""
    version = version or newest(spark, path)
    parts = {p: f for p, f in version.parts.items() if only is None or only(p.partition("=")[2])}
    whole = set(parts.values()).difference(version.cut) if only is None else set()
    folders = sorted(whole) + sorted(f"{f}/{p}" for p, f in parts.items() if f not in whole)
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/data")
    return reader.parquet(*[f"{path}/data/{f}" for f in folders]).select(*schema.fieldNames())


def write_folder(rows: DataFrame, path: str, partition_col: str | None, order: Sequence[str] = ()) -> tuple[str, list[str]]:
    """Write ``rows`` to a new folder, one partition in few files sorted by ``order``; returns it and its partitions."""
    folder = f"w=f{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    target = f"{path}/data/{folder}"
    if partition_col:
        rows = rows.hint("rebalance", partition_col)
    if order:
        rows = rows.sortWithinPartitions(*([partition_col] if partition_col else []), *order)
    writer = rows.write.partitionBy(partition_col) if partition_col else rows.write
    writer.parquet(target)
    files.made(target)
    return folder, files.list_subdirs(rows.sparkSession, target) if partition_col else [WHOLE]


def rewrite(spark: SparkSession, path: str, partition_col: str | None, make: Callable[[Version], DataFrame | None],
            touched: Collection[str] | None = None, order: Sequence[str] = (),
            notes: Callable[[dict], dict] = lambda n: n) -> Version:
    """Replace the partitions ``touched`` (all if None) by the rows that ``make`` derives from the current version.

    ``make`` reads all its inputs anew and is called again if another writer changed one of these
    partitions meanwhile.  It returns None to leave the table alone.  A partition that gets no rows goes.
    """
    while True:
        base = newest(spark, path)
        rows = make(base)
        if rows is None:
            return base
        folder, parts = write_folder(rows, path, partition_col, order)
        now = base
        while all(now.parts.get(p) == base.parts.get(p) for p in (touched if touched is not None else now.parts | base.parts)) and now.notes == base.notes:
            new = replace(now.holding(folder, parts, touched), number=now.number + 1, notes=notes(now.notes))
            if _put(spark, path, new):
                return new
            now = newest(spark, path)


def replace_partitions(rows: DataFrame, path: str, partition_col: str | None, order: Sequence[str] = (),
                       notes: Callable[[dict], dict] = lambda n: n, all_others: bool = False) -> Version:
    """Store the partitions that ``rows`` hold, whatever the table held there; with ``all_others``, drop the rest."""
    spark = rows.sparkSession
    folder, parts = write_folder(rows, path, partition_col, order)
    while True:
        base = newest(spark, path)
        new = replace(base.holding(folder, parts, None if all_others else ()), number=base.number + 1, notes=notes(base.notes))
        if _put(spark, path, new):
            return new


def expire(spark: SparkSession, path: str) -> None:
    """Remove outdated partitions from storage.

    Only folders that this process wrote are touched; others are left to the storage's own retention
    rules.  Readers that opened an outdated version before must have finished.
    """
    current = newest(spark, path)
    for folder in files.list_subdirs(spark, f"{path}/data"):
        at = f"{path}/data/{folder}"
        if not files.is_made(at):
            continue
        if folder not in current.parts.values():
            files.delete_made(spark, at)
        elif folder in current.cut:
            for part in files.list_subdirs(spark, at):
                if current.parts.get(part) != folder:
                    files.delete_made(spark, f"{at}/{part}")
