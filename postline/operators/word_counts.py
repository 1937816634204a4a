"""Word-count messages: one per post, keyed by language, with a self-describing JSON envelope;
and the word-count table the sink keeps from them (the latest record per language wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.envelope import accept_repeated_keys, parsed_json, word_count_envelope, word_count_record
from postline.functions.text import word_count
from postline.functions.times import parse_time
from postline.operators.ranking import range_bucket, running_max_before
from postline.operators.upsert import latest_by, record_position, upsert_latest

POSITION_COLS = ("pos_timestamp", "pos_partition", "pos_offset")


def word_count_envelopes(tweets: DataFrame) -> DataFrame:
    """Per post with text, language and time: id, key = language, value = JSON envelope of
    (words, created_at = stored time text)."""
    ready = tweets.where(
        F.col("text").isNotNull() & F.col("language").isNotNull() & F.col("datetime").isNotNull()
    )
    return ready.select(
        "id", F.col("language").alias("key"), word_count_envelope(word_count("text"), F.col("datetime")).alias("value")
    )


def word_count_messages(posts: DataFrame) -> DataFrame:
    """Word-count messages for posts (id, text, language, datetime) with all three present:
    seq = post id (the order the sink follows), key, words, created_at and the envelope."""
    ready = posts.where(
        F.col("text").isNotNull() & F.col("language").isNotNull() & F.col("datetime").isNotNull()
    )
    words = word_count("text")
    return ready.select(
        F.col("id").alias("seq"),
        F.col("language").alias("key"),
        words.alias("words"),
        F.col("datetime").alias("created_at"),
        word_count_envelope(words, F.col("datetime")).alias("value"),
    )


def word_count_log_records(log: DataFrame) -> DataFrame:
    """Topic records with the envelope checked and unwrapped: partition, offset, timestamp,
    reason (null when valid), language, words, created_at."""
    accept_repeated_keys(log.sparkSession)
    # One-element generators keep the parse and the checks in steps of their own, so each envelope is
    # parsed once, not again for every field or inside a pushed-down filter.
    parsed = log.select("*", F.explode(F.array(parsed_json(F.col("value").cast("string")))).alias("_json"))
    return parsed.select(
        "partition", "offset", "timestamp", F.inline(F.array(word_count_record("key", "value", F.col("_json"))))
    )


def valid_word_counts(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNull()).drop("reason")


def decode_word_count_log(log: DataFrame) -> DataFrame:
    """One typed row per valid word-count record; the key becomes the language."""
    return valid_word_counts(word_count_log_records(log)).select(
        "partition", "offset", "timestamp", "language", "words", "created_at"
    )


def word_count_rejects(log: DataFrame) -> DataFrame:
    """Word-count records the sink cannot store, with the first failing reason."""
    return word_count_log_records(log).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def latest_word_count(log: DataFrame) -> DataFrame:
    """Per language key, its valid record with the greatest (timestamp, partition, offset)."""
    valid = valid_word_counts(word_count_log_records(log))
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    return latest_by(valid, ["language"], order, ["words", "created_at", "partition", "offset"])


def as_sink_updates(valid: DataFrame) -> DataFrame:
    """Valid word-count records as upsert rows carrying their record position."""
    return valid.select(
        "language",
        "words",
        "created_at",
        F.col("timestamp").alias(POSITION_COLS[0]),
        F.col("partition").alias(POSITION_COLS[1]),
        F.col("offset").alias(POSITION_COLS[2]),
    )


def as_sink_table(state: DataFrame) -> DataFrame:
    """A stored word-count table (language, words, created_at[, positions]) in upsert form; rows
    stored without a record position sort before every record."""
    cols = [F.col("language"), F.col("words").cast("long").alias("words"), F.col("created_at")]
    for name, kind in zip(POSITION_COLS, ("timestamp", "int", "long")):
        cols.append(F.col(name) if name in state.columns else F.lit(None).cast(kind).alias(name))
    return state.select(*cols)


def word_count_sink(state: DataFrame, log: DataFrame) -> DataFrame:
    """The word-count table after upserting the topic into `state` by language: each key with a
    valid record takes its latest record's words and created_at, whatever the created_at; other
    rows stay. Positions are kept, so an older record never overwrites a newer one and replaying
    records changes nothing."""
    updates = as_sink_updates(valid_word_counts(word_count_log_records(log)))
    return upsert_latest(as_sink_table(state), updates, ["language"], ["words", "created_at"], POSITION_COLS)


def late_word_count_records(log: DataFrame) -> DataFrame:
    """Valid records whose created_at is earlier than the latest created_at among the earlier
    records of the same key (records ordered by timestamp, partition, offset); behind_us is the
    gap in microseconds. Records without a valid time neither qualify nor count."""
    # Bucket bounds come from the record times alone, so finding them parses no JSON.
    bucket = range_bucket(log, F.unix_micros("timestamp"))
    valid = valid_word_counts(word_count_log_records(log))
    timed = valid.withColumn("_us", F.unix_micros(parse_time("created_at"))).where(F.col("_us").isNotNull())
    timed = timed.withColumn("_ts", F.unix_micros("timestamp"))
    marked = running_max_before(timed, ["language"], ["_ts", "partition", "offset"], "_us", bucket, out="_max_us")
    late = marked.where(F.col("_us") < F.col("_max_us"))
    return late.select(
        "partition", "offset", "language", "created_at", (F.col("_max_us") - F.col("_us")).alias("behind_us")
    )


__all__ = [
    "word_count_envelopes",
    "word_count_messages",
    "word_count_log_records",
    "decode_word_count_log",
    "word_count_rejects",
    "latest_word_count",
    "word_count_sink",
    "late_word_count_records",
    "record_position",
]
