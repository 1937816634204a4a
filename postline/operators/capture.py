"""Incremental capture of the posts table to the posts topic.

Capture publishes the rows whose id lies above the stored capture point, as framed Avro messages
to topic prefix + table name. Like id-based capture in general, it never sees updates to rows at or
below the point, nor a lower id that commits late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.avro import tweet_avro_value
from postline.operators.ranking import range_bucket, rank_within
from postline.operators.topic_log import TWEET_FIELDS, distinct_tweets

TOPIC_PREFIX = "pg"
CAPTURE_CONNECTOR = "pg-source"
CAPTURE_TABLE = "tweets"
ROUND_SIZE = 100


def topic_name(table: str = CAPTURE_TABLE, prefix: str = TOPIC_PREFIX) -> str:
    """Topic a captured table publishes to."""
    return prefix + table


def capture_range(tweets: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Rows with lo < id <= hi; both bounds are pushed down to the table scan."""
    rows = tweets
    if lo is not None:
        rows = rows.where(F.col("id") > F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("id") <= F.lit(hi))
    return rows


def tweets_to_avro(tweets: DataFrame) -> DataFrame:
    """id and the framed Avro message value of every row."""
    return tweets.select("id", tweet_avro_value().alias("value"))


def capture_records(rows: DataFrame, topic: str) -> DataFrame:
    """Rows as published: the row, the topic name and the framed Avro value."""
    return rows.select("id", "text", "language", "source", "datetime", F.lit(topic).alias("topic"), tweet_avro_value().alias("value"))


def catch_up_rounds(rows: DataFrame, round_size: int = ROUND_SIZE) -> DataFrame:
    """Assign each row above the capture point to the bounded round that publishes it: round r
    takes the next `round_size` smallest ids, so round = 1 + floor(rank / round_size)."""
    bucket = range_bucket(rows, "id")
    ranked = rank_within(rows.select("id"), [], ["id"], bucket, out="_rank")
    return ranked.select("id", (F.floor((F.col("_rank") - 1) / round_size) + 1).cast("long").alias("round"))


def round_points(rounds: DataFrame) -> DataFrame:
    """The capture point each round leaves behind: its largest id."""
    return rounds.groupBy("round").agg(F.max("id").alias("last_id"))


def route_tables(tables: dict[str, DataFrame], prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Records of several captured tables, each routed to topic prefix + table name; the tables
    share the posts-table columns."""
    routed = [capture_records(df, topic_name(name, prefix)) for name, df in sorted(tables.items())]
    out = routed[0]
    for more in routed[1:]:
        out = out.unionByName(more)
    return out


def missed_posts(tweets: DataFrame, decoded: DataFrame, hi: int) -> DataFrame:
    """Posts up to id `hi` that the decoded topic lacks or whose latest copy there differs from the table.

    id, reason ('missing' or 'changed') and the framed Avro value to publish. Fields are compared exactly, null
    being equal to null only.
    """
    copies = distinct_tweets(decoded).select(
        F.col("id").alias("_copy"), F.struct(*TWEET_FIELDS).alias("_fields")
    )
    rows = capture_range(tweets, None, hi)
    both = rows.join(copies, rows["id"] == copies["_copy"], "left")
    same = F.struct(*TWEET_FIELDS).eqNullSafe(F.col("_fields"))
    reason = F.when(F.col("_copy").isNull(), "missing").when(~same, "changed")
    return both.select("id", reason.alias("reason"), tweet_avro_value().alias("value")).where("reason is not null")


def as_topic_records(messages: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """`messages` (id, value) as records that follow those of `log`: in id order after the last offset of
    partition 0, and no earlier than any record, so that they are the latest copies of their posts."""
    end = log.agg(
        F.coalesce(F.max(F.when(F.col("partition") == 0, F.col("offset"))), F.lit(-1)).alias("_offset"),
        F.greatest(F.max("timestamp") + F.expr("interval 1 microsecond"), F.current_timestamp()).alias("timestamp"),
    )
    ranked = rank_within(messages.select("id", "value"), [], ["id"], range_bucket(messages, "id"), out="_rank")
    return ranked.crossJoin(F.broadcast(end)).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("_offset") + F.col("_rank")).alias("offset"),
        "timestamp",
    )
