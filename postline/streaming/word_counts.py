"""Streaming jobs for word counts: posts topic to word-count messages, and word-count messages
upserted into the word-count table, with the language panel recomputed after each upsert."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from postline.operators.panels import language_panel
from postline.operators.topic_log import decode_tweet_log
from postline.operators.upsert import newer_rows, upsert_latest
from postline.operators.word_counts import (
    POSITION_COLS,
    as_sink_table,
    as_sink_updates,
    word_count_log_records,
    word_count_messages,
)
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming.common import AVAILABLE_NOW, EVERY_FIVE_SECONDS, each_batch, quarantine

WORD_COUNT_TABLE = StructType(
    [
        StructField("language", StringType()),
        StructField("words", LongType()),
        StructField("created_at", StringType()),
        StructField(POSITION_COLS[0], TimestampType()),
        StructField(POSITION_COLS[1], IntegerType()),
        StructField(POSITION_COLS[2], LongType()),
    ]
)
PANEL = StructType(
    [
        StructField("position", IntegerType()),
        StructField("time", TimestampType()),
        StructField("value", DoubleType()),
        StructField("metric", StringType()),
    ]
)
# Every row the sink wrote, with the trigger that wrote it and the record it came from.
HISTORY = StructType(
    [
        StructField("trigger", LongType()),
        *WORD_COUNT_TABLE.fields[:3],
        StructField("timestamp", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)
# Names the write of the rows the sink starts from.
SEED = "seed"


def word_count_messages_stream(
    spark: SparkSession,
    records: DataFrame,
    topic_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Each distinct decoded post with text, language and time becomes a keyed word-count message
    appended to the word-count topic folder (the file sink commits each batch once); records
    that do not decode or lack one of those fields go to the quarantine."""
    decoded = decode_tweet_log(records)
    ready = F.col("text").isNotNull() & F.col("language").isNotNull() & F.col("datetime").isNotNull()
    reason = F.coalesce(F.col("status"), F.when(~ready, F.lit("null_field")))
    good = decoded.where(reason.isNull()).select("id", "text", "language", "datetime")
    bad = decoded.where(reason.isNotNull()).select("topic", "partition", "offset", "timestamp", reason.alias("reason"))
    # Words are counted first, so no texts are shuffled to find repeated posts.
    messages = word_count_messages(good).dropDuplicates(["seq"]).withColumn("topic", F.lit("word_count"))
    main = (
        messages.writeStream.format("parquet")
        .option("path", topic_path)
        .option("checkpointLocation", f"{checkpoint}/messages")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return [main, quarantine(bad, quarantine_path, f"{checkpoint}/quarantine", trigger)]


def _versions(rows: DataFrame, trigger: int) -> DataFrame:
    """Rows of the word-count table as rows of its history."""
    position = [F.col(c).alias(f.name) for c, f in zip(POSITION_COLS, HISTORY.fields[-3:])]
    return rows.select(F.lit(trigger).cast("long").alias("trigger"), "language", "words", "created_at", *position)


def seed_word_count_table(
    spark: SparkSession, table_path: str, state: DataFrame, history_path: str | None = None
) -> VersionedTable:
    """Start the word-count table from stored rows, unless it already holds rows. In the history they are what
    trigger 0 wrote."""
    table = VersionedTable(spark, table_path, WORD_COUNT_TABLE)
    if table.read().isEmpty():
        if history_path:
            BatchAppendTable(spark, history_path).write(_versions(as_sink_table(state), 0), 0, SEED)
        table.write(as_sink_table(state), writer=SEED)
    return table


def word_count_sink_stream(
    spark: SparkSession,
    log: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    panel_path: str | None = None,
    history_path: str | None = None,
) -> list[StreamingQuery]:
    """Upsert each trigger's valid word-count records into the word-count table by language, the
    record with the greatest (timestamp, partition, offset) winning and an older record never
    overwriting a newer row; invalid records go to the quarantine. With `panel_path`, the language
    panel is recomputed from the new table after each upsert. With `history_path`, every row that a trigger writes
    is also kept there for good (triggers count from 1). The table must be seeded first."""
    table = VersionedTable(spark, table_path, WORD_COUNT_TABLE)
    panel = VersionedTable(spark, panel_path, PANEL) if panel_path else None
    rejects = BatchAppendTable(spark, quarantine_path)
    history = BatchAppendTable(spark, history_path) if history_path else None

    def upsert(batch: DataFrame, epoch: int, writer: str) -> None:
        # Envelopes are parsed once for the upsert and the quarantine.
        records = word_count_log_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = records.where(F.col("reason").isNull())
            before, updates = table.read(), as_sink_updates(valid)
            if history is not None:
                # Before the table moves on, so that a replayed trigger finds its versions stored.
                history.write(_versions(newer_rows(before, updates), epoch + 1), epoch, writer)
            merged = upsert_latest(before, updates, ["language"], ["words", "created_at"], POSITION_COLS)
            rejects.write(
                records.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), epoch, writer
            )
            table.write(merged, epoch, writer)
        finally:
            records.unpersist()
        if panel is not None:
            panel.write(language_panel(table.read()), epoch, writer)

    q = (
        log.writeStream.foreachBatch(each_batch(upsert))
        .option("checkpointLocation", f"{checkpoint}/sink")
        .trigger(**trigger)
        .start()
    )
    return [q]


def language_panel_stream(
    spark: SparkSession,
    log: DataFrame,
    table_path: str,
    panel_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict = EVERY_FIVE_SECONDS,
) -> list[StreamingQuery]:
    """The word-count sink with the language panel refreshed after every upsert (every five
    seconds by default)."""
    return word_count_sink_stream(spark, log, table_path, quarantine_path, checkpoint, trigger, panel_path)
