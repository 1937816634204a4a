"""The commit log and the keyed table in buckets."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from postline.sources.versioned import COMMITS, CommitLog, KeyedTable

ROW = StructType([StructField("key", LongType()), StructField("value", StringType())])


def _replace(stored, changes):
    """Changed rows stand for stored ones; a null value deletes its key."""
    kept = stored.join(changes, "key", "left_anti")
    return kept.unionByName(changes.where("value is not null"))


def test_log_reads_few_files_however_long_it_is(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log", ROW)
    assert log.read().collect() == []
    for n in range(3 * CommitLog.PART_FILES + 5):
        log.append_row(n, None if n % 2 else "é")
    log.append(spark.createDataFrame([(-1, "many"), (-2, "rows")], ROW))
    rows = log.read().distinct().collect()
    assert sorted(r.key for r in rows) == list(range(-2, 3 * CommitLog.PART_FILES + 5))
    assert {r.value for r in rows if r.key >= 0} == {None, "é"}
    assert len(log.read().inputFiles()) <= 2 * CommitLog.PART_FILES


def test_slow_writer_to_the_part_before_is_read(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log", ROW)
    part = log._open_part()
    for n in range(CommitLog.PART_FILES + 1):
        log.append_row(n, "")
    # A second writer had chosen its part before the next one was opened.
    log._files.put(part, ROW, [(1000, "late")])
    for _ in range(2):
        assert log.read().where("key = 1000").distinct().count() == 1
        for n in range(CommitLog.PART_FILES):
            log.append_row(n, "")


def test_log_ignores_a_part_whose_opening_was_cut_short(spark, scratch):
    schema = StructType([StructField("at", TimestampType())])
    log = CommitLog(spark, f"{scratch}/log", schema)
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901, dt.timezone.utc)
    log.append_row(at)
    log._files._storage.mkdirs(log._files._path(f"{scratch}/log/{1:012d}/_temporary"))
    log.append_row(None)
    assert {r[0] for r in log.read().select(F.unix_micros("at")).collect()} == {int(at.timestamp()) * 10**6 + 678901, None}


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ROW, ["key"], buckets=64)
    assert table.read().collect() == []
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.lit("old").alias("value"))
    assert len(table.upsert(rows, _replace)) == 64
    before = set(table.read().inputFiles())
    changes = spark.createDataFrame([(5, "new"), (7, None), (None, "no key"), (20_000, "more")], ROW)
    touched = table.upsert(changes, _replace, batch=1)
    assert len(touched) <= 4
    assert len(before - set(table.read().inputFiles())) == len(touched)
    # Again after a replay, and with other settings than the table was made with.
    again = KeyedTable(spark, f"{scratch}/t", ROW, ["key"], buckets=3)
    assert again.upsert(changes, _replace, batch=1) == []
    assert again.upsert(spark.createDataFrame([(5, "newer")], ROW), _replace) != []
    stored = {r.key: r.value for r in again.read().collect()}
    assert len(stored) == again.read().count() == 20_001
    assert {k: v for k, v in stored.items() if v != "old"} == {5: "newer", None: "no key", 20_000: "more"}


def test_bucket_without_rows_left(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ROW, ["key"], buckets=8)
    table.upsert(spark.createDataFrame([(1, "a")], ROW), _replace)
    table.upsert(spark.createDataFrame([(1, None)], ROW), _replace)
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([], ROW), _replace)
    table.upsert(spark.createDataFrame([(1, "b")], ROW), _replace)
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]


def test_staged_rows_are_added_one_by_one(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log", ROW)
    rows = spark.range(4).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in ROW.fields], "id")
    staged = log.stage(rows, F.col("id"))
    files = sum(len(names) for _, _, names in os.walk(scratch))
    for step in range(3):
        assert sorted(r.key for r in log.read().collect()) == list(range(step))
        log.add_step(staged, step)
    assert sorted(r.key for r in CommitLog(spark, f"{scratch}/log", ROW).read().collect()) == [0, 1, 2]
    # However many steps, the log gets no more files.
    assert sum(len(names) for _, _, names in os.walk(scratch)) == files


def test_fetched_log_equals_the_read_one(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log", COMMITS)
    assert log.fetch().num_rows == 0
    for i in range(CommitLog.PART_FILES + 2):
        # Others add every third row.
        (log if i % 3 else CommitLog(spark, f"{scratch}/log", COMMITS)).append_row("w", i, f"f{i}", None, i)
        if i % 20 == 0:
            assert set(log.fetch()["batch"].to_pylist()) == set(range(i + 1))
    assert set(log.fetch()["batch"].to_pylist()) == {r["batch"] for r in log.read().collect()}
    steps = spark.createDataFrame([("w", 100 + i, "s", None, None) for i in range(2)], COMMITS)
    staged = log.stage(steps, F.col("batch") - 100)
    log.add_step(staged, 0)
    assert max(log.fetch()["batch"].to_pylist()) == 100
