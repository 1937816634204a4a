"""A table of the captured posts, one row per id, kept up to date from the posts topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from postline.operators.topic_log import TWEET_FIELDS, decodable, decode_tweet_log
from postline.operators.upsert import upsert_latest
from postline.schemas import TWEETS
from postline.sources.versioned import KeyedTable
from postline.streaming.common import AVAILABLE_NOW, each_batch

POSITION = StructType(
    [
        StructField("pos_timestamp", TimestampType()),
        StructField("pos_partition", IntegerType()),
        StructField("pos_offset", LongType()),
    ]
)


def captured_posts_table(spark: SparkSession, path: str, buckets: int = 256) -> KeyedTable:
    """The table at `path`: posts with the position of the record each row comes from."""
    return KeyedTable(spark, path, StructType(TWEETS.fields + POSITION.fields), ["id"], buckets)


def captured_posts_stream(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    buckets: int = 256,
) -> StreamingQuery:
    """Upsert each trigger's decodable posts by id. The record with the greatest (timestamp, partition, offset)
    stands, in whatever order records arrive. Only the buckets of the trigger's ids are rewritten. Records that don't
    decode are left out; the counting streams quarantine them."""
    table = captured_posts_table(spark, table_path, buckets)

    def merge(stored: DataFrame, posts: DataFrame) -> DataFrame:
        return upsert_latest(stored, posts, ["id"], TWEET_FIELDS)

    def upsert(posts: DataFrame, epoch: int, writer: str) -> None:
        table.upsert(posts, merge, epoch, writer)

    position = [F.col(f.name.removeprefix("pos_")).alias(f.name) for f in POSITION.fields]
    posts = decodable(decode_tweet_log(records)).select("id", *TWEET_FIELDS, *position)
    writer = posts.writeStream.foreachBatch(each_batch(upsert)).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()
