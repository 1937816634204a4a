"""Incremental capture of the posts table and catch-up in bounded rounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postline.functions.avro import decode_tweet_message
from postline.operators.capture import capture_range
from postline.plans import capture as CP
from postline.plans.capture import CaptureState, capture_increment, catch_up
from postline.schemas import CAPTURE_STATE, TWEETS
from postline.sources.tables import read_table
from postline.sources.versioned import BatchAppendTable
from tests import brute


def _posts(spark, ids, text="t"):
    return spark.createDataFrame([(i, f"{text}{i}", "en", "web", "2024-01-01 00:00:00+00") for i in ids], TWEETS)


def _published(spark, topic):
    return sorted(r.id for r in BatchAppendTable(spark, topic).read().collect())


def test_capture_polls_only_new_ids(spark, scratch):
    state = CaptureState(spark, f"{scratch}/state")
    topic = f"{scratch}/topic"
    table = _posts(spark, range(1, 13))
    assert capture_increment(spark, table, state, topic) == 1
    assert _published(spark, topic) == list(range(1, 13))
    assert capture_increment(spark, table, state, topic) is None
    updated = _posts(spark, [3], text="changed").unionByName(_posts(spark, [i for i in range(1, 21) if i != 3]))
    assert capture_increment(spark, updated, state, topic) == 2
    published = BatchAppendTable(spark, topic).read()
    assert _published(spark, topic) == list(range(1, 21))
    assert published.where(F.col("id") == 3).first().text == "t3"
    values = {r.id: bytes(r.value) for r in published.collect()}
    assert decode_tweet_message(values[15])[1:] == (15, "t15", "en", "web", "2024-01-01 00:00:00+00")
    assert state.latest("pg-source")["last_id"] == 20


def test_capture_retry_reuses_the_planned_range(spark, scratch):
    state = CaptureState(spark, f"{scratch}/state")
    topic = f"{scratch}/topic"
    state.record("pg-source", "tweets", 1, "planned", None, 5)
    # The table grew after the failed run planned its range; the retry still publishes 1-5.
    capture_increment(spark, _posts(spark, range(1, 9)), state, topic)
    assert _published(spark, topic) == [1, 2, 3, 4, 5]
    capture_increment(spark, _posts(spark, range(1, 9)), state, topic)
    assert _published(spark, topic) == list(range(1, 9))


def test_capture_starts_from_stored_point(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    state = CaptureState(spark, f"{scratch}/state")
    state.seed(read_table(spark, folder, "capture_state"))
    lo = [r for r in brute.rows(folder, "capture_state") if r["connector"] == "pg-source"][0]["last_id"]
    tweets = read_table(spark, folder, "tweets")
    capture_increment(spark, tweets, state, f"{scratch}/topic")
    want = sorted(r["id"] for r in brute.rows(folder, "tweets") if lo is None or r["id"] > lo)
    assert _published(spark, f"{scratch}/topic") == want


def test_capture_filter_reaches_the_scan(spark, data_dir):
    tweets = read_table(spark, f"{data_dir}/sf0.001", "tweets")
    plan = capture_range(tweets, 10, 20)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(id,10)" in plan and "LessThanOrEqual(id,20)" in plan


def test_catch_up_rounds_and_points(spark, scratch):
    state = CaptureState(spark, f"{scratch}/state")
    state.seed(spark.createDataFrame([("pg-source", "tweets", 4, dt.datetime(2026, 1, 1))], CAPTURE_STATE))
    ids = [1, 4, 5, 9, 10, 11, 30, 31, 40]
    rounds = catch_up(spark, _posts(spark, ids), state, f"{scratch}/topic", round_size=2).collect()
    assert sorted((r.id, r["round"]) for r in rounds) == [(5, 1), (9, 1), (10, 2), (11, 2), (30, 3), (31, 3), (40, 4)]
    points = state.ledger.read().where(F.col("status") == "committed").where(F.col("run") > 0).orderBy("run").collect()
    assert [p.last_id for p in points] == [9, 11, 31, 40]
    assert _published(spark, f"{scratch}/topic") == [5, 9, 10, 11, 30, 31, 40]
    assert catch_up(spark, _posts(spark, ids), state, f"{scratch}/topic2", round_size=2).count() == 0


def test_capture_catch_up_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lo = [r for r in brute.rows(folder, "capture_state") if r["connector"] == "pg-source"][0]["last_id"]
    ids = sorted(r["id"] for r in brute.rows(folder, "tweets") if lo is None or r["id"] > lo)
    got = sorted((r.id, r["round"]) for r in CP.capture_catch_up(spark, folder).collect())
    assert got == [(i, 1 + n // 100) for n, i in enumerate(ids)]


def test_route_tables_and_inspect_counts_topic(spark):
    from postline.operators.capture import route_tables
    from postline.operators.changelog import count_topic_records
    from postline.operators.topic_log import inspect_counts_topic

    routed = route_tables({"tweets": _posts(spark, [1, 2]), "archive": _posts(spark, [3])})
    assert sorted((r.topic, r.id) for r in routed.collect()) == [("pgarchive", 3), ("pgtweets", 1), ("pgtweets", 2)]
    changelog = spark.createDataFrame([(1, "en", None), (2, "en", 6), (3, "fr", 300)], "id long, language string, count long")
    log = count_topic_records(changelog).select(
        "key", "value", F.lit("counts").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")
    )
    got = sorted((r.offset, r.key, r.value_text) for r in inspect_counts_topic(log).collect())
    assert got == [(1, "en", None), (2, "en", '{"count":6}'), (3, "fr", '{"count":300}')]
