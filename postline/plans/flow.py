"""Whole-flow and table-management jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import changelog as C
from postline.operators import panels as PN
from postline.operators import topic_log as TL
from postline.operators import word_counts as WC
from postline.operators.language_guess import holdout_report
from postline.operators.language_guess import language_guess as _language_guess
from postline.plans.capture import CaptureState, capture_increment
from postline.plans.ingest import IngestPaths, ingest_csv
from postline.plans.topics import upsert_word_counts
from postline.session import fresh_dir
from postline.sources.posts_table import PostsTable
from postline.sources.sink_tables import create_sink_tables as _create_sink_tables
from postline.sources.sink_tables import describe_tables, sink_tables
from postline.sources.tables import read_table
from postline.sources.versioned import BatchAppendTable

log = logging.getLogger(__name__)


def create_sink_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the posts, counts and word-count tables in a new warehouse where the posts and
    word-count tables already hold the stored rows; only the absent counts table is created.
    Returns each table's columns and row count."""
    warehouse = fresh_dir(spark, "warehouse")
    tables = sink_tables(spark, warehouse)
    tables["tweets"].append(read_table(spark, folder, "tweets"))
    tables["word_count"].write(read_table(spark, folder, "word_count_state"))
    _create_sink_tables(spark, warehouse)
    return describe_tables(spark, warehouse)


def language_guess(spark: SparkSession, folder: str) -> DataFrame:
    """Language guesses for posts stored without a language; logs the held-out accuracy."""
    guesses, accuracy = _language_guess(read_table(spark, folder, "tweets", per_row_work=True))
    log.info("language guess held-out accuracy: %.4f", accuracy)
    return guesses


def language_guess_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the language guesser per stored language."""
    return holdout_report(read_table(spark, folder, "tweets", per_row_work=True))


def _topic_log(published: DataFrame) -> DataFrame:
    """Published posts messages as topic records: one partition, offsets in id order."""
    return published.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def _word_count_log(messages: DataFrame) -> DataFrame:
    """Word-count messages as topic records, in post order (offset = post id)."""
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("word_count").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def feed_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole flow on the landed CSV records: ingest into a new posts table, capture it to
    the posts topic, count posts by language and turn posts into word-count messages, upsert those
    into the word-count table (starting from the stored one), and serve both panels and the
    leaderboard. Returns (panel, position, time, value, metric) rows."""
    work = fresh_dir(spark, "flow")
    paths = IngestPaths.under(work)
    ingest_csv(spark, read_table(spark, folder, "feed_records"), paths)
    posts = PostsTable(spark, paths.table).read()

    state = CaptureState(spark, f"{work}/capture_state")
    capture_increment(spark, posts, state, f"{work}/pgtweets")
    decoded = TL.decode_tweet_log(_topic_log(BatchAppendTable(spark, f"{work}/pgtweets").read()))
    distinct = TL.distinct_tweets(decoded).checkpoint(eager=True)

    leaderboard = C.language_counts(distinct.where(F.col("language").isNotNull()).select("id", "language"))
    # Word-count messages are published to their topic; the sink reads the topic, as it would in
    # production.
    word_count_topic = BatchAppendTable(spark, f"{work}/word_count_topic")
    word_count_topic.write(_word_count_log(WC.word_count_messages(distinct)), 0)
    tables = sink_tables(spark, work)
    tables["counts"].write(leaderboard)
    upsert_word_counts(
        spark, read_table(spark, folder, "word_count_state"), word_count_topic.read(), f"{work}/word_count", f"{work}/rejects"
    )

    language = PN.language_panel(tables["word_count"].read())
    source = PN.source_panel(posts)
    board = tables["counts"].read().select(
        F.row_number().over(_by_count()).cast("int").alias("position"),
        F.lit(None).cast("timestamp").alias("time"),
        F.col("count").cast("double").alias("value"),
        F.col("language").alias("metric"),
    )
    return (
        language.withColumn("panel", F.lit("language"))
        .unionByName(source.withColumn("value", F.col("value").cast("double")).withColumn("panel", F.lit("source")))
        .unionByName(board.withColumn("panel", F.lit("leaderboard")))
        .select("panel", "position", "time", "value", "metric")
    )


def _by_count():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("count"), F.asc("language"))
