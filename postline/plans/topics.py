"""Jobs over the captured posts topic and the word-count topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.times import parse_time
from postline.operators import changelog as C
from postline.operators import panels as PN
from postline.operators import topic_log as TL
from postline.operators import word_counts as WC
from postline.operators.upsert import upsert_latest
from postline.session import fresh_dir, shared_dir
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.plans.sql import parsed
from postline.sources.tables import read_table


def _decoded_posts_log(spark: SparkSession, folder: str) -> DataFrame:
    return TL.decode_tweet_log(read_table(spark, folder, "tweet_log", per_row_work=True))


def _word_count_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_count_log", per_row_work=True)


def tweet_log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable records of the posts topic as typed post rows."""
    return TL.tweet_log_rows(_decoded_posts_log(spark, folder))


def tweet_log_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Posts-topic records that would stop the counting or word-count jobs, with the reason."""
    return TL.tweet_log_bad_records(_decoded_posts_log(spark, folder))


def tweet_log_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The at-least-once posts topic reduced to one row per post id."""
    return TL.distinct_tweets(_decoded_posts_log(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids the topic delivered more than once."""
    return TL.redelivered_records(_decoded_posts_log(spark, folder))


def capture_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Captured posts whose table row changed after capture."""
    return TL.capture_mismatches(_decoded_posts_log(spark, folder), read_table(spark, folder, "tweets"))


def capture_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from post time to topic per day."""
    return TL.capture_delay_by_day(_decoded_posts_log(spark, folder))


def _countable_posts(spark: SparkSession, folder: str) -> DataFrame:
    # The distinct posts feed three jobs (bounds, numbering, sizes); they are written once to the
    # shared checkpoint folder so the Avro bodies are decoded once.
    shared_dir(spark)
    return C.countable_posts(_decoded_posts_log(spark, folder)).checkpoint(eager=True)


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-post count changelog with tombstones up to the threshold."""
    return C.count_changelog(_countable_posts(spark, folder))


def count_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The count changelog as keyed Avro messages for the counts topic."""
    return C.count_topic_records(C.count_changelog(_countable_posts(spark, folder)))


def topic_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Key and readable value of every record of both topics."""
    return TL.topic_inspect(_decoded_posts_log(spark, folder), _word_count_log(spark, folder))


def decode_word_count_log(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count envelopes unwrapped into typed rows."""
    return WC.decode_word_count_log(_word_count_log(spark, folder))


def word_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count records the sink cannot store."""
    return WC.word_count_rejects(_word_count_log(spark, folder))


def latest_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Latest word-count record per language, from the topic alone."""
    return WC.latest_word_count(_word_count_log(spark, folder))


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count table (with record positions) after upserting the topic into the stored table."""
    return WC.word_count_sink(read_table(spark, folder, "word_count_state"), _word_count_log(spark, folder))


def upsert_word_counts(
    spark: SparkSession, state: DataFrame, log: DataFrame, table_path: str, quarantine_path: str, batch: int | None = None
) -> None:
    """Upsert a batch of word-count records into the word-count table at `table_path` (seeded from
    `state` while it holds no rows), and quarantine the invalid records. The table keeps each row's
    record position, so an older record never overwrites a newer one. Every call is a new batch;
    give its number `batch` to have a repeated call change nothing."""
    from postline.streaming.word_counts import seed_word_count_table

    table = seed_word_count_table(spark, table_path, state)
    records = WC.word_count_log_records(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = records.where(F.col("reason").isNull())
        merged = upsert_latest(
            table.read(), WC.as_sink_updates(valid), ["language"], ["words", "created_at"], WC.POSITION_COLS
        )
        BatchAppendTable(spark, quarantine_path).write(
            records.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), batch
        )
        table.write(merged, batch)
    finally:
        records.unpersist()


def word_count_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the word-count topic into a new word-count table started from the stored one, with
    invalid records quarantined; returns language, words, created_at."""
    from postline.streaming.word_counts import WORD_COUNT_TABLE

    work = fresh_dir(spark, "word-count-sink")
    upsert_word_counts(
        spark, read_table(spark, folder, "word_count_state"), _word_count_log(spark, folder), f"{work}/word_count", f"{work}/quarantine"
    )
    return VersionedTable(spark, f"{work}/word_count", WORD_COUNT_TABLE).read().select("language", "words", "created_at")


def late_word_count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count records older than an earlier record of the same key."""
    return WC.late_word_count_records(_word_count_log(spark, folder))


def language_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The language panel over the word-count table after the upsert."""
    return PN.language_panel(word_count_table(spark, folder).select("language", "words", "created_at"))


def series_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current word count per language as the dashboard bar reduces the series."""
    valid = WC.valid_word_counts(WC.word_count_log_records(_word_count_log(spark, folder)))
    series = valid.select(
        F.col("language").alias("metric"),
        parse_time("created_at").alias("time"),
        F.col("words").alias("value"),
        "timestamp",
        "partition",
        "offset",
    )
    return PN.series_current(series).select("metric", "time", "value")


def source_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The source panel over the posts table."""
    return PN.source_panel(read_table(spark, folder, "tweets"))


# --- result SQL (DuckDB) for the word-count topic jobs ---------------------------------------

_WORD_COUNT_RECORDS = """
WITH t AS (SELECT partition, "offset", timestamp, key, TRY(decode(value)) AS s FROM word_count_log),
u AS (SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM t),
r AS (
  SELECT partition, "offset", timestamp,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
         WHEN NOT json_exists(j, '$.schema') THEN 'no_schema'
         WHEN coalesce(json_type(j, '$.payload'), '') <> 'OBJECT' THEN 'no_payload'
         WHEN coalesce(json_type(j, '$.payload.words'), '') NOT IN ('BIGINT', 'UBIGINT')
              OR TRY_CAST(json_extract_string(j, '$.payload.words') AS BIGINT) IS NULL THEN 'bad_words'
         WHEN coalesce(json_type(j, '$.payload.created_at'), '') <> 'VARCHAR' THEN 'bad_created_at'
    END AS reason,
    TRY(decode(key)) AS language,
    TRY_CAST(json_extract_string(j, '$.payload.words') AS BIGINT) AS words,
    json_extract_string(j, '$.payload.created_at') AS created_at
  FROM u),
valid AS (SELECT * FROM r WHERE reason IS NULL),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY language ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1),
sink AS (
  SELECT coalesce(l.language, s.language) AS language,
         CASE WHEN l.language IS NOT NULL THEN l.words ELSE s.words END AS words,
         CASE WHEN l.language IS NOT NULL THEN l.created_at ELSE s.created_at END AS created_at
  FROM latest l FULL OUTER JOIN word_count_state s ON l.language = s.language)
"""

DECODE_WORD_COUNT_LOG_SQL = _WORD_COUNT_RECORDS + """
SELECT partition, "offset", timestamp, language, words, created_at FROM valid
"""

WORD_COUNT_REJECTS_SQL = _WORD_COUNT_RECORDS + """
SELECT partition, "offset", reason FROM r WHERE reason IS NOT NULL
"""

LATEST_WORD_COUNT_SQL = _WORD_COUNT_RECORDS + """
SELECT language, words, created_at, partition, "offset" FROM latest
"""

WORD_COUNT_SINK_SQL = _WORD_COUNT_RECORDS + """
SELECT language, words, created_at FROM sink
"""

LANGUAGE_PANEL_SQL = _WORD_COUNT_RECORDS + f"""
, panel AS (SELECT {parsed('created_at')} AS time, CAST(words AS DOUBLE) AS value, language AS metric FROM sink)
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS LAST, metric COLLATE "binary") AS INTEGER) AS position, time, value, metric
FROM panel ORDER BY time ASC NULLS LAST, metric COLLATE "binary" LIMIT 10
"""

SERIES_CURRENT_SQL = _WORD_COUNT_RECORDS + f"""
, series AS (SELECT language AS metric, {parsed('created_at')} AS time, words AS value, timestamp, partition, "offset" FROM valid)
SELECT metric, time, value FROM series
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY time DESC NULLS LAST, timestamp DESC, partition DESC, "offset" DESC) = 1
"""

LATE_WORD_COUNT_RECORDS_SQL = _WORD_COUNT_RECORDS + f"""
, timed AS (SELECT partition, "offset", timestamp, language, created_at, {parsed('created_at')} AS t FROM valid),
marked AS (
  SELECT *, max(t) OVER (PARTITION BY language ORDER BY timestamp, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM timed WHERE t IS NOT NULL)
SELECT partition, "offset", language, created_at, CAST(epoch_us(before) - epoch_us(t) AS BIGINT) AS behind_us
FROM marked WHERE t < before
"""

SOURCE_PANEL_SQL = f"""
WITH g AS (SELECT source, count(*) AS value, min({parsed('datetime')}) AS time FROM tweets GROUP BY source),
top AS (SELECT * FROM g ORDER BY value DESC, source COLLATE "binary" ASC NULLS LAST LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS LAST, source COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS position,
       time, value, source AS metric
FROM top
"""
