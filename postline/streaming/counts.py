"""Streaming jobs over the captured posts topic: running counts by language, the exact count
changelog, the running total of distinct posts and hourly counts.

Each post counts once, however often it was delivered. Where its copies differ, the record with the greatest
(timestamp, partition, offset) stands: when a later copy changes a post that was counted before, the old count is
taken back and the new one added. State holds the copies of each post, in RocksDB unless the session names another
store. No watermark is set: every record counts whenever it arrives, so late records are never dropped.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from postline.functions.times import parse_time, utc_hour
from postline.operators.changelog import count_topic_records
from postline.operators.posts import LEADERBOARD_THRESHOLD
from postline.operators.ranking import range_bucket, rank_within
from postline.operators.topic_log import decode_tweet_log
from postline.session import default_parallelism
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming.common import AVAILABLE_NOW, each_batch, quarantine, start_with_large_state

COUNTS = StructType([StructField("language", StringType()), StructField("count", LongType())])
CHANGELOG = StructType([StructField("id", LongType()), *COUNTS.fields])
COUNT_MESSAGES = StructType(
    [StructField("id", LongType()), StructField("key", BinaryType()), StructField("value", BinaryType())]
)
TOTAL = StructType([StructField("total", LongType())])
HOURLY = StructType(
    [StructField("hour", TimestampType()), StructField("language", StringType()), StructField("count", LongType())]
)


def standing_posts(decoded: DataFrame) -> DataFrame:
    """Changes to the posts that stand (id, language, datetime, change): the sum of `change` over any grouping of
    all rows so far is its number of distinct posts, each as its latest copy has it.

    State holds the copies of each post, with the time of the trigger that brought them. A post's row before a
    trigger is therefore known after it, and is taken back if another one stands now.
    """
    # The same for all rows of a trigger, also when it is run again.
    trigger = F.current_timestamp().alias("trigger")
    fields = F.struct("language", "datetime").alias("fields")
    copies = decoded.where(F.col("status").isNull()).select("id", "timestamp", "partition", "offset", fields, trigger)
    copy = F.struct("timestamp", "partition", "offset", "fields", "trigger")
    grouped = copies.groupBy("id").agg(F.collect_list(copy).alias("copies")).select("*", trigger)
    latest = grouped.select(
        "id",
        F.array_max(F.filter("copies", lambda c: c["trigger"] != F.col("trigger")))["fields"].alias("old"),
        F.array_max("copies")["fields"].alias("new"),
    )
    changes = F.array(
        F.struct(F.col("old").alias("fields"), F.lit(-1).cast("long").alias("change")),
        F.struct(F.col("new").alias("fields"), F.lit(1).cast("long").alias("change")),
    )
    changed = latest.where(~F.col("old").eqNullSafe(F.col("new"))).select("id", F.inline(changes))
    changed = changed.where("fields is not null").select("id", "fields.language", "fields.datetime", "change")
    # Moves nothing. But Spark would take the rows as dealt by id, and then not find a kept batch again when it is joined
    # with itself: all state would be computed again for each side.
    return changed.coalesce(max(2, default_parallelism(decoded.sparkSession)))


def _split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded records, and those to quarantine (with a reason)."""
    decoded = decode_tweet_log(records)
    reason = F.coalesce(F.col("status"), F.when(F.col("language").isNull(), F.lit("null_language")))
    bad = decoded.where(reason.isNotNull()).select("topic", "partition", "offset", "timestamp", reason.alias("reason"))
    return decoded, bad


def _added(batch: DataFrame, before: DataFrame) -> DataFrame:
    """Running counts by language after a trigger's changes."""
    changed = batch.where("language is not null").groupBy("language").agg(F.sum("change").alias("_change"))
    count = F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("_change"), F.lit(0))
    return before.join(changed, "language", "full").select("language", count.alias("count"))


def language_counts_stream(
    spark: SparkSession,
    records: DataFrame,
    counts_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    threshold: int = LEADERBOARD_THRESHOLD,
) -> list[StreamingQuery]:
    """Running count of distinct posts per language; languages above `threshold` are upserted
    into the counts table after every trigger, and leave it if a later copy of a post takes them below. The counts
    of all languages are kept with the checkpoint. Returns the counting and quarantine queries."""
    decoded, bad = _split(records)
    table = VersionedTable(spark, counts_path, COUNTS)
    totals = VersionedTable(spark, f"{checkpoint}/totals", COUNTS)

    def upsert(batch: DataFrame, epoch: int, writer: str) -> None:
        totals.write(_added(batch, totals.read()), epoch, writer)
        changed = totals.read().join(batch.select("language").distinct(), "language", "left_semi")
        others = table.read().join(changed, "language", "left_anti")
        table.write(others.unionByName(changed.where(F.col("count") > threshold)), epoch, writer)

    output = (
        standing_posts(decoded)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch(upsert))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(**trigger)
    )
    main = start_with_large_state(spark, output)
    return [main, quarantine(bad, quarantine_path, f"{checkpoint}/quarantine", trigger)]


def count_changelog_stream(
    spark: SparkSession,
    records: DataFrame,
    changelog_path: str,
    counts_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    threshold: int = LEADERBOARD_THRESHOLD,
    topic_path: str | None = None,
) -> list[StreamingQuery]:
    """Per new distinct post, its language's new count (or a tombstone up to `threshold`).

    Each trigger numbers its new posts within their language in id order (spread over id ranges),
    adds the counts reached in earlier triggers, appends the changelog rows as its own batch and
    stores the new counts as a new version; a replayed trigger adds nothing twice, and a new
    checkpoint, which reads the topic from its start, counts from zero. A post whose later copy changes its
    language gets a new row there, and the language it leaves counts one less from then on. With `topic_path`, the changelog is also published there as keyed Avro count messages.
    """
    decoded, bad = _split(records)
    counts = VersionedTable(spark, counts_path, COUNTS)
    out = BatchAppendTable(spark, changelog_path)
    topic = BatchAppendTable(spark, topic_path) if topic_path else None

    def emit(batch: DataFrame, epoch: int, writer: str) -> None:
        gone = _added(batch.where("change < 0"), counts.read(writer))
        before = gone.withColumnRenamed("count", "_before")
        posts = batch.where("change > 0 and language is not null").select("id", "language")
        ranked = rank_within(posts, ["language"], ["id"], range_bucket(posts, "id"), out="_n")
        numbered = ranked.join(before, "language", "left").withColumn(
            "_n", F.col("_n") + F.coalesce(F.col("_before"), F.lit(0))
        )
        changelog = numbered.select(
            "id", "language", F.when(F.col("_n") > threshold, F.col("_n")).cast("long").alias("count")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        out.write(changelog, epoch, writer)
        if topic is not None:
            topic.write(count_topic_records(changelog).withColumn("topic", F.lit("counts")), epoch, writer)
        changelog.unpersist()
        counts.write(_added(batch, counts.read(writer)), epoch, writer)

    output = (
        standing_posts(decoded)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch(emit))
        .option("checkpointLocation", f"{checkpoint}/changelog")
        .trigger(**trigger)
    )
    main = start_with_large_state(spark, output)
    return [main, quarantine(bad, quarantine_path, f"{checkpoint}/quarantine", trigger)]


def tweet_total_stream(
    spark: SparkSession, records: DataFrame, total_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Running number of distinct decoded post ids; each trigger stores the new total."""
    decoded = decode_tweet_log(records).where(F.col("status").isNull())
    total = decoded.select("id").dropDuplicates(["id"]).agg(F.count(F.lit(1)).alias("total"))
    table = VersionedTable(spark, total_path, TOTAL)
    output = (
        total.writeStream.outputMode("complete")
        .foreachBatch(each_batch(table.write))
        .option("checkpointLocation", f"{checkpoint}/total")
        .trigger(**trigger)
    )
    return [start_with_large_state(spark, output)]


def hourly_language_counts_stream(
    spark: SparkSession, records: DataFrame, counts_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Distinct posts per (hour of post time, language), late records included.

    The table grows with time, so each trigger appends only what it changed, as its own batch;
    `read_hourly_counts` adds the changes up.
    """
    table = BatchAppendTable(spark, counts_path)

    def append(batch: DataFrame, epoch: int, writer: str) -> None:
        hourly = batch.select(utc_hour(parse_time("datetime")).alias("hour"), "language", "change")
        changed = hourly.where("hour is not null and language is not null").groupBy("hour", "language")
        # The time of writing tells which stream wrote last.
        table.write(changed.agg(F.sum("change").alias("count")), epoch, writer, F.max(F.lit(time.time_ns())))

    output = (
        standing_posts(decode_tweet_log(records))
        .writeStream.outputMode("update")
        .foreachBatch(each_batch(append))
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .trigger(**trigger)
    )
    return [start_with_large_state(spark, output)]


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current (hour, language, count) rows of a table kept by `hourly_language_counts_stream`.

    A stream with a new checkpoint counts from zero, so only the changes of the latest one count."""
    table = BatchAppendTable(spark, counts_path)
    latest = table.commits.read().orderBy(F.desc("noted")).first()
    changes = table.read(HOURLY, writer=latest["writer"] if latest else None)
    return changes.groupBy("hour", "language").agg(F.sum("count").alias("count")).where("count > 0")
