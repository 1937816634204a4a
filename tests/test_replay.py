"""Jobs that share tables, are replayed after a crash, or start again with a new checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postline.plans.capture import CaptureState, capture_increment, catch_up
from postline.plans.topics import upsert_word_counts
from postline.schemas import  TOPIC_RECORD, TWEETS, WORD_COUNT
from postline.sources.sink_tables import create_sink_tables, sink_tables
from postline.sources.tables import read_folder_stream
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming import counts as SC
from postline.streaming.common import AVAILABLE_NOW, wait_all
from postline.streaming.panels import source_panel_stream
from postline.streaming.word_counts import PANEL
from tests.test_capture import _posts, _published
from tests.test_streaming import BATCH_0, BATCH_1, T0, _land, _stream


def test_uncommitted_write_is_not_read_and_is_done_again(spark, scratch):
    table = BatchAppendTable(spark, f"{scratch}/t")
    table.write(spark.range(3), 0)
    spark.range(5).write.parquet(f"{scratch}/t/write=cut-short")
    assert table.read().count() == 3
    table.write(spark.range(5), 1)
    table.write(spark.range(5), 1)
    assert table.read().count() == 8


def test_each_upsert_call_counts(spark, scratch):
    state = spark.createDataFrame([("en", 1, "old")], WORD_COUNT)
    for offset, words in enumerate((5, 6)):
        value = '{"schema": {}, "payload": {"words": %d, "created_at": "t"}}' % words
        log = spark.createDataFrame([(b"en", value.encode(), "word_count", 0, offset, T0)], TOPIC_RECORD)
        upsert_word_counts(spark, state, log, f"{scratch}/table", f"{scratch}/q")
    assert [tuple(r) for r in VersionedTable(spark, f"{scratch}/table", WORD_COUNT).read().collect()] == [("en", 6, "t")]


def _language_counts(spark, scratch, checkpoint):
    wait_all(SC.language_counts_stream(spark, _stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/q", checkpoint))
    return sorted(map(tuple, VersionedTable(spark, f"{scratch}/out", SC.COUNTS).read().collect()))


def _changelog(spark, scratch, checkpoint):
    out = f"{scratch}/out"
    wait_all(SC.count_changelog_stream(spark, _stream(spark, f"{scratch}/in"), out, f"{scratch}/n", f"{scratch}/q", checkpoint))
    rows = BatchAppendTable(spark, out).read(SC.CHANGELOG).where("count is not null").distinct()
    return sorted((r.language, r["count"]) for r in rows.collect())


def _hourly(spark, scratch, checkpoint):
    wait_all(SC.hourly_language_counts_stream(spark, _stream(spark, f"{scratch}/in"), f"{scratch}/out", checkpoint))
    rows = SC.read_hourly_counts(spark, f"{scratch}/out").collect()
    return sorted((r.language, r["count"]) for r in rows)


def _source_panel(spark, scratch, checkpoint):
    posts = read_folder_stream(spark, f"{scratch}/posts/*", TWEETS)
    wait_all([source_panel_stream(spark, posts, f"{scratch}/out", checkpoint, AVAILABLE_NOW)])
    return [(r.metric, r.value) for r in VersionedTable(spark, f"{scratch}/out", PANEL).read().collect()]


@pytest.mark.parametrize(
    "run, first, last",
    [
        (_language_counts, [("en", 7)], [("en", 8)]),
        (_changelog, [("en", 6), ("en", 7)], [("en", 6), ("en", 7), ("en", 8)]),
        (_hourly, [("en", 7), ("fr", 2)], [("en", 8), ("fr", 2)]),
        (_source_panel, [("web", 9.0)], [("web", 10.0)]),
    ],
)
def test_streams_survive_a_replay_and_a_new_checkpoint(spark, scratch, run, first, last):
    def land(name, posts):
        _land(spark, f"{scratch}/in", name, posts)
        rows = [(i, "t", lang, "web", "2024-01-01 00:00:00+00") for i, lang in posts]
        spark.createDataFrame(rows, TWEETS).coalesce(1).write.parquet(f"{scratch}/posts/{name}")

    land("b0", BATCH_0 + BATCH_1)
    assert run(spark, scratch, f"{scratch}/ck") == first
    # As if the process had died after storing the trigger's rows and before committing the trigger.
    for folder, _, files in os.walk(f"{scratch}/ck"):
        if os.path.basename(folder) == "commits":
            for name in files:
                os.remove(f"{folder}/{name}")
    assert run(spark, scratch, f"{scratch}/ck") == first
    land("b1", [(10, "en")])
    assert run(spark, scratch, f"{scratch}/ck") == last
    assert run(spark, scratch, f"{scratch}/new") == last


def test_jobs_run_on_freshly_created_tables(spark, scratch):
    create_sink_tables(spark, scratch)
    _land(spark, f"{scratch}/in", "b0", BATCH_0 + BATCH_1)
    wait_all(SC.language_counts_stream(spark, _stream(spark, f"{scratch}/in"), f"{scratch}/counts", f"{scratch}/q", f"{scratch}/ck"))
    state = spark.createDataFrame([("en", 1, "old")], WORD_COUNT)
    upsert_word_counts(spark, state, spark.createDataFrame([], TOPIC_RECORD), f"{scratch}/word_count", f"{scratch}/q2")
    create_sink_tables(spark, scratch)
    tables = sink_tables(spark, scratch)
    assert [tuple(r) for r in tables["counts"].read().collect()] == [("en", 7)]
    assert [tuple(r) for r in tables["word_count"].read().collect()] == [("en", 1, "old")]
    assert tables["tweets"].read().count() == 0


def test_capture_keeps_a_point_for_each_table(spark, scratch):
    state = CaptureState(spark, f"{scratch}/state")
    capture_increment(spark, _posts(spark, range(1, 9)), state, f"{scratch}/topic")
    capture_increment(spark, _posts(spark, [2, 3]), state, f"{scratch}/topic", table="archive")
    assert _published(spark, f"{scratch}/topic") == sorted([*range(1, 9), 2, 3])


def test_catch_up_finishes_planned_runs_first(spark, scratch):
    state, topic = CaptureState(spark, f"{scratch}/state"), f"{scratch}/topic"
    # A capture run planned ids 1-5; then a catch-up planned two rounds and published one of them.
    state.record("pg-source", "tweets", 1, "planned", None, 5)
    rounds = catch_up(spark, _posts(spark, range(1, 8)), state, topic, round_size=2)
    assert sorted((r.id, r["round"]) for r in rounds.collect()) == [*[(i, 1) for i in range(1, 6)], (6, 2), (7, 2)]
    state.record("pg-source", "tweets", 3, "planned", None, 9)
    BatchAppendTable(spark, topic).write(
        BatchAppendTable(spark, topic).read().limit(2).withColumn("id", F.col("id") * 0 + 8).limit(1), 3, "pg-source/tweets"
    )
    catch_up(spark, _posts(spark, range(1, 12)), state, topic, round_size=2)
    # Run 3 was published before its point was stored, so it is not published again.
    assert _published(spark, topic) == [1, 2, 3, 4, 5, 6, 7, 8, 10, 11]
