"""Batch tables: attempts, commits, replacement without deletion."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from lossguard.sources.writers import AlertHistory, BatchTable, upsert_by_key, write_snapshot

ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _files(path):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_uncommitted_attempts_are_invisible_and_rewrites_replace(spark, scratch_dir):
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), ROWS, "batch_id")
    assert table.read().count() == 0 and not table.done(1)
    first = table.write(spark.createDataFrame([("a", 1), ("b", 2)], ROWS), 1)
    assert table.read().count() == 0
    table.commit(first, [1])
    assert table.done(1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1, 1), ("b", 2, 1)]
    written = _files(table.path)
    second = table.write(spark.createDataFrame([("c", 3)], ROWS), 1)
    table.commit(second, [1])
    assert [tuple(r) for r in table.read().collect()] == [("c", 3, 1)]
    assert set(written) <= set(_files(table.path))  # nothing was deleted


def test_batches_are_independent_and_null_batches_work(spark, scratch_dir):
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), ROWS, "day", T.DateType())
    rows = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1)), ("b", 2, None)],
                                 "k string, v long, day date")
    table.commit(table.write(rows))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1, dt.date(2024, 1, 1)), ("b", 2, None)]
    # an empty attempt committed for one day replaces only that day
    table.commit(table.write(spark.createDataFrame([], "k string, v long, day date")), [dt.date(2024, 1, 1)])
    assert [tuple(r) for r in table.read().collect()] == [("b", 2, None)]


def test_appending_a_run_twice_adds_no_rows(spark, scratch_dir):
    schema = T.StructType([T.StructField("event_id", T.StringType())])
    base = spark.createDataFrame([("e0",)], schema)
    history = AlertHistory(spark, base, os.path.join(scratch_dir, "h"))
    run = spark.createDataFrame([("e1",), ("e2",)], schema)
    history.append_run(run, "r1")
    history.append_run(run, "r1")
    assert sorted(r.event_id for r in history.table().collect()) == ["e0", "e1", "e2"]


def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark):
    existing = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], ROWS)
    updates = spark.createDataFrame([("b", 20), ("c", 3)], ROWS)
    once = upsert_by_key(existing, updates, ["k"])
    twice = upsert_by_key(once, updates, ["k"])
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("b", 20), ("c", 3)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_snapshots_never_overwrite(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    write_snapshot(spark.createDataFrame([("a", 1)], ROWS), path)
    with pytest.raises(Exception):
        write_snapshot(spark.createDataFrame([("b", 2)], ROWS), path)


def test_compaction_keeps_the_current_content_and_deletes_nothing(spark, scratch_dir):
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), ROWS, "batch_id")
    for batch, rows in ((1, [("a", 1)]), (2, [("b", 2)]), (1, [("c", 3)]), (3, [])):
        table.commit(table.write(spark.createDataFrame(rows, ROWS), batch), [batch])
    before = _files(table.path)
    compacted = table.compact(os.path.join(scratch_dir, "c"))
    assert sorted(tuple(r) for r in compacted.read().collect()) == [("b", 2, 2), ("c", 3, 1)]
    assert all(compacted.done(b) for b in (1, 2, 3))
    assert _files(table.path) == before
