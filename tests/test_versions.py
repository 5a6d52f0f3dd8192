"""Tables with several writers; every table here is made up for the test."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marketlake.sources import files, versions

SCHEMA = "k int, v int, p int"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path, **which):
    return sorted(tuple(r) for r in versions.read(spark, path, table(spark, []).schema, **which).collect())


def add(spark, path, rows, parts):
    schema = table(spark, []).schema

    def make(base):
        return versions.read(spark, path, schema, base, lambda v: f"p={v}" in parts).union(table(spark, rows))

    return versions.rewrite(spark, path, "p", make, parts)


def test_writers_at_once_lose_no_rows(spark, scratch):
    path = f"{scratch}/t"
    with ThreadPoolExecutor(8) as writers:
        list(writers.map(lambda i: add(spark, path, [(i, i, 0), (i, i, i % 3)], {"p=0", f"p={i % 3}"}), range(12)))
    assert stored(spark, path) == sorted([(i, i, 0) for i in range(12)] + [(i, i, i % 3) for i in range(12)])
    assert versions.newest(spark, path).number == 12


def test_a_write_that_breaks_off_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    add(spark, path, [(1, 1, 0), (2, 2, 1)], {"p=0", "p=1"})
    with monkeypatch.context() as broken:
        def crash(*_):
            raise OSError("lost")

        broken.setattr(versions, "_put", crash)
        with pytest.raises(OSError):
            add(spark, path, [(3, 3, 0)], {"p=0"})
    assert stored(spark, path) == [(1, 1, 0), (2, 2, 1)]
    add(spark, path, [(4, 4, 0)], {"p=0"})
    assert stored(spark, path) == [(1, 1, 0), (2, 2, 1), (4, 4, 0)]
    assert stored(spark, path, only=lambda v: v == "1") == [(2, 2, 1)]


def test_outdated_copies_leave_storage_and_current_ones_stay(spark, scratch):
    path = f"{scratch}/t"
    on_disk = lambda: spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/data").count()
    add(spark, path, [(1, 1, 0), (2, 2, 1)], {"p=0", "p=1"})
    add(spark, path, [(3, 3, 0)], {"p=0"})
    assert on_disk() == 4
    versions.expire(spark, path)
    assert on_disk() == 3 and stored(spark, path) == [(1, 1, 0), (2, 2, 1), (3, 3, 0)]
    versions.replace_partitions(table(spark, [(9, 9, 5)]), path, "p", all_others=True)
    versions.expire(spark, path)
    assert on_disk() == 1 and stored(spark, path) == [(9, 9, 5)]
    table(spark, [(1, 1, 1)]).write.parquet(f"{path}/data/w=other")
    versions.expire(spark, path)
    assert on_disk() == 2
    with pytest.raises(PermissionError):
        files.delete_made(spark, f"{path}/data/w=other")


def test_notes_change_with_the_rows_and_alone(spark, scratch):
    path = f"{scratch}/t"
    versions.replace_partitions(table(spark, [(1, 1, 1)]), path, "p", notes=lambda n: {"seen": ["a"]})
    with ThreadPoolExecutor(4) as writers:
        list(writers.map(lambda i: versions.note(spark, path, lambda n: {"seen": sorted({*n["seen"], str(i)})}), range(6)))
    assert versions.newest(spark, path).notes == {"seen": sorted(["a", *map(str, range(6))])}
    assert stored(spark, path) == [(1, 1, 1)]


def test_tables_without_partitions(spark, scratch):
    versions.rewrite(spark, f"{scratch}/t", None, lambda base: table(spark, [(1, 1, 1)]))
    versions.rewrite(spark, f"{scratch}/t", None, lambda base: None)
    versions.rewrite(spark, f"{scratch}/t", None, lambda base: versions.read(spark, f"{scratch}/t", table(spark, []).schema, base).withColumn("v", F.lit(2)))
    assert stored(spark, f"{scratch}/t") == [(1, 2, 1)] and stored(spark, f"{scratch}/none") == []
