"""Running counts by language over the captured posts topic.

The counts table keeps one row per language whose number of distinct posts is above the threshold.
The changelog form reproduces what a record-at-a-time counter emits: each post, taken in id order
within its language, yields its language's new count, or a tombstone (null) while the count is
not above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.avro import count_avro_value
from postline.operators.posts import LEADERBOARD_THRESHOLD
from postline.operators.ranking import range_bucket, rank_within
from postline.operators.topic_log import distinct_tweets


def countable_posts(decoded: DataFrame) -> DataFrame:
    """One (id, language) per distinct decoded post with a language."""
    return distinct_tweets(decoded).where(F.col("language").isNotNull()).select("id", "language")


def language_counts(posts: DataFrame, threshold: int = LEADERBOARD_THRESHOLD) -> DataFrame:
    """Counts table rows: languages (exact decoded text) with more than `threshold` distinct posts."""
    counted = posts.groupBy("language").agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") > threshold)


def count_changelog(posts: DataFrame, threshold: int = LEADERBOARD_THRESHOLD) -> DataFrame:
    """Per distinct post (id, language): the count its language reaches with it, in id order, or
    null (a tombstone) while that count is not above `threshold`.

    Numbering within a language runs per id range and adds the sizes of earlier ranges, so a
    language with a large share of posts is spread over many tasks.
    """
    bucket = range_bucket(posts, "id")
    ranked = rank_within(posts, ["language"], ["id"], bucket, out="_n")
    return ranked.select(
        "id", "language", F.when(F.col("_n") > threshold, F.col("_n")).cast("long").alias("count")
    )


def count_topic_records(changelog: DataFrame) -> DataFrame:
    """Keyed Avro messages for the counts topic: key = language as UTF-8 bytes, value = framed
    one-long record, or null for a tombstone."""
    return changelog.select(
        "id", F.col("language").cast("binary").alias("key"), count_avro_value("count").alias("value")
    )
