"""The history of the word-count table, and trending hashtags, against direct computations."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from postline.schemas import TOPIC_RECORD, TWEETS, WORD_COUNT
from postline.sources.tables import read_folder_stream
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming import word_counts as SW
from postline.streaming.common import AVAILABLE_NOW, wait_all
from postline.streaming.hashtags import TRENDS, trending_hashtags_stream
from tests.compare import assert_same_rows


def test_older_records_write_no_version(spark, scratch):
    def land(name, hour, words):
        # A record made up for the test.
        value = json.dumps({"schema": {}, "payload": {"words": words, "created_at": "t"}}).encode()
        rows = [(b"en", value, "word_count", 0, hour, dt.datetime(2024, 1, 1, hour))]
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        log = read_folder_stream(spark, f"{scratch}/in/*", TOPIC_RECORD)
        wait_all(SW.word_count_sink_stream(spark, log, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", history_path=f"{scratch}/h"))

    SW.seed_word_count_table(spark, f"{scratch}/t", spark.createDataFrame([("en", 1, "old")], WORD_COUNT), f"{scratch}/h")
    for name, hour, words in (("a", 5, 50), ("b", 3, 30), ("c", 5, 50), ("d", 6, 50)):
        land(name, hour, words)
    rows = BatchAppendTable(spark, f"{scratch}/h").read(SW.HISTORY).orderBy("trigger").collect()
    assert [(r.trigger, r.words, r.offset) for r in rows] == [(0, 1, None), (1, 50, 5), (4, 50, 6)]


def _trends(posts):
    def inside(c):
        return c == "_" or unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"

    used = Counter()
    for _, text, _, _, time in posts:
        tags = set()
        for at in re.finditer("#", text or ""):
            end = at.end()
            while end < len(text) and inside(text[end]):
                end += 1
            if end > at.end() and not (at.start() and inside(text[at.start() - 1])):
                tags.add(text[at.end() : end].lower())
        if time.startswith("2024"):
            used.update((dt.date.fromisoformat(time[:10]), tag) for tag in tags)
    out = []
    for day in {day for day, _ in used}:
        rise = [(used[day - dt.timedelta(1), tag] - n, tag, n) for (d, tag), n in used.items() if d == day]
        out += [(day, k, tag, n, -r) for k, (r, tag, n) in enumerate(sorted(x for x in rise if x[0] < 0)[:10], 1)]
    return out


def test_trends_do_not_depend_on_arrival_order(spark, scratch):
    draw = random.Random(4)
    # Posts made up for the test.
    tags = ["#Rain", "#rain", "#été", "a#no", "##two", "#", "#x_1", "#हिन्दी", "#a#b", "#z!", *(f"#t{k}" for k in range(12))]
    posts = [
        (i, " ".join(draw.choices(tags, k=3)), "en", "web", f"2024-01-0{draw.randint(1, 6)} 10:00:00+00") for i in range(300)
    ]
    posts += [(900, None, "en", "web", "2024-01-01 10:00:00+00"), (901, "#rain", "en", "web", "now")]
    for order in range(2):
        draw.shuffle(posts)
        work = f"{scratch}/{order}"
        for k in range(3):
            spark.createDataFrame(posts[k::3], TWEETS).coalesce(1).write.parquet(f"{work}/in/{k}")
            stream = read_folder_stream(spark, f"{work}/in/*", TWEETS)
            wait_all([trending_hashtags_stream(spark, stream, f"{work}/n", f"{work}/panel", f"{work}/ck", AVAILABLE_NOW)])
        assert_same_rows(VersionedTable(spark, f"{work}/panel", TRENDS).read().collect(), _trends(posts))
