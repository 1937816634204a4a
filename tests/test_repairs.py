"""Publishing missed posts again, and CSV ingest that stops a file at its first bad record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postline.plans.capture import CaptureState, republish_missed
from postline.operators.capture import missed_posts
from postline.operators.topic_log import decode_tweet_log
from postline.schemas import TOPIC_RECORD, TWEETS
from tests.test_streaming import _land


def test_missed_posts_are_published_once(spark, scratch):
    topic, day = f"{scratch}/topic", dt.datetime(2024, 1, 2)
    # Made-up posts: 2 never reached the topic, 3 changed later, 4 was corrected there, 6 is above the point.
    _land(spark, topic, "a", [(1, "en"), (3, "Unknown"), (4, "Unknown"), (5, None)])
    _land(spark, topic, "b", [(4, "en")], day)
    languages = {1: "en", 2: "en", 3: "fr", 4: "en", 5: None, 6: "en"}
    rows = [(i, f"text {i}", language, "web", "2024-01-01 00:00:00+00") for i, language in languages.items()]
    tweets = spark.createDataFrame(rows, TWEETS)
    state = CaptureState(spark, f"{scratch}/state")

    def log():
        return spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", True).parquet(topic)

    def run(**how):
        found = republish_missed(spark, tweets, log(), state, f"{topic}/again", **how)
        return sorted((r.id, r.reason) for r in found.collect())

    assert run() == []
    state.record("pg-source", "tweets", 1, "committed", None, 5)
    assert run(options={"compression": "gzip"}) == [(2, "missing"), (3, "changed")]
    assert run() == []
    assert missed_posts(tweets, decode_tweet_log(log()), 6).select("id").collect() == [(6,)]
    assert log().groupBy("partition", "offset").count().where(F.col("count") > 1).where("offset > 5").isEmpty()
    assert state.latest()["last_id"] == 5
