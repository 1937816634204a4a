"""The table of captured posts kept by a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from postline.operators.topic_log import decode_tweet_log, distinct_tweets
from postline.sources.tables import read_table
from postline.streaming.captured_posts import captured_posts_stream, captured_posts_table
from postline.streaming.common import wait_all
from tests.test_streaming import T0, _land, _stream


def test_latest_record_stands_in_any_order_and_after_a_replay(spark, scratch):
    table, checkpoint = captured_posts_table(spark, f"{scratch}/t", 16), f"{scratch}/ck"

    def run():
        wait_all([captured_posts_stream(spark, _stream(spark, f"{scratch}/in"), table.path, checkpoint, buckets=16)])
        return {r.id: r.language for r in table.read().collect()}

    later = T0 + dt.timedelta(hours=1)
    _land(spark, f"{scratch}/in", "b0", [(i, "en") for i in range(200)], later)
    assert run() == dict.fromkeys(range(200), "en")
    before = set(table.read().inputFiles())
    # An older copy changes nothing, a newer one replaces its row.
    _land(spark, f"{scratch}/in", "b1", [(1, "old")], T0)
    _land(spark, f"{scratch}/in", "b2", [(2, "fr")], later + dt.timedelta(hours=1))
    want = dict.fromkeys(range(200), "en") | {2: "fr"}
    assert run() == want
    assert len(before - set(table.read().inputFiles())) <= 2
    # As if the process had died after storing the last trigger and before committing it.
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    stored = table.read().inputFiles()
    assert run() == want
    assert table.read().inputFiles() == stored
