"""The captured posts topic: decoding framed Avro records, checking them, and reducing the
at-least-once delivery to one row per post id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.avro import decode_count_value, decode_tweet_value
from postline.functions.times import parse_time, utc_day

TWEET_FIELDS = ["text", "language", "source", "datetime"]
RECORD_ORDER = ["timestamp", "partition", "offset"]


def decode_tweet_log(log: DataFrame) -> DataFrame:
    """Topic records with the value decoded: status (null when decodable, else 'bad_frame' or
    'bad_body'), id, text, language, source, datetime. Other record columns pass through."""
    others = [c for c in log.columns if c != "value"]
    decoded = log.select(*others, decode_tweet_value("value").alias("_m"))
    return decoded.select(*others, "_m.*")


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isNull())


def tweet_log_rows(decoded: DataFrame) -> DataFrame:
    """One row per decodable record; redelivered copies each give a row."""
    return decodable(decoded).select("partition", "offset", "timestamp", "id", *TWEET_FIELDS)


def tweet_log_bad_records(decoded: DataFrame) -> DataFrame:
    """Records the counting or word-count jobs cannot take: the frame or body does not decode,
    or the post has no text or no language. The first failing reason is given."""
    reason = F.coalesce(
        F.col("status"),
        F.when(F.col("text").isNull(), "null_text").when(F.col("language").isNull(), "null_language"),
    )
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def distinct_tweets(decoded: DataFrame) -> DataFrame:
    """One row per decoded post id, from its record with the greatest (timestamp, partition,
    offset), with the number of decodable deliveries."""
    ok = decodable(decoded)
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    row = F.struct(*[F.col(c) for c in TWEET_FIELDS])
    grouped = ok.groupBy("id").agg(F.max_by(row, order).alias("_r"), F.count(F.lit(1)).alias("deliveries"))
    return grouped.select("id", *[F.col(f"_r.{c}").alias(c) for c in TWEET_FIELDS], "deliveries")


def redelivered_records(decoded: DataFrame) -> DataFrame:
    """Post ids delivered in two or more decodable records, with where the copies sit."""
    grouped = decodable(decoded).groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("partition").alias("partitions"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def capture_mismatches(decoded: DataFrame, tweets: DataFrame) -> DataFrame:
    """Captured posts whose table row differs from the latest captured copy (null-safe, exact),
    one row per differing field; ids missing from the table give one 'missing' row."""
    latest = distinct_tweets(decoded).select("id", *[F.col(c).alias(f"_topic_{c}") for c in TWEET_FIELDS])
    table = tweets.select(
        F.col("id").alias("_table_id"), *[F.col(c).alias(f"_table_{c}") for c in TWEET_FIELDS]
    )
    joined = latest.join(table, latest["id"] == table["_table_id"], "left")
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"_topic_{c}").alias("topic_value"),
                F.col(f"_table_{c}").alias("table_value"),
            )
            for c in TWEET_FIELDS
        ]
    )
    differing = F.filter(diffs, lambda d: ~d["topic_value"].eqNullSafe(d["table_value"]))
    missing = F.array(
        F.struct(
            F.lit("missing").alias("field"),
            F.lit(None).cast("string").alias("topic_value"),
            F.lit(None).cast("string").alias("table_value"),
        )
    )
    entries = F.when(F.col("_table_id").isNull(), missing).otherwise(differing)
    return joined.select("id", F.inline(entries))


def capture_delay_by_day(decoded: DataFrame) -> DataFrame:
    """Per UTC day of the record time: decodable records with a valid post time, and the mean and
    greatest delay from post time to record time in seconds (every delivery counts)."""
    timed = decodable(decoded).select(
        "timestamp", F.unix_micros("timestamp").alias("_ts_us"), F.unix_micros(parse_time("datetime")).alias("_post_us")
    ).where(F.col("_post_us").isNotNull())
    delay = ((F.col("_ts_us") - F.col("_post_us")) / 1_000_000).cast("double")
    return timed.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def inspect_counts_topic(counts_log: DataFrame) -> DataFrame:
    """Key and readable value of every record of the counts topic: the count as JSON
    ({"count": n}), null for a tombstone or an undecodable value."""
    decoded = counts_log.select(
        "topic", "partition", "offset", "key", decode_count_value("value").alias("_c")
    )
    return decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.when(F.col("_c.count").isNotNull(), F.to_json(F.struct(F.col("_c.count").alias("count")))).alias("value_text"),
    )


def topic_inspect(decoded_tweet_log: DataFrame, word_count_log: DataFrame, counts_log: DataFrame | None = None) -> DataFrame:
    """Key and readable value of every record of the posts topic and the word-count topic, and of
    the counts topic when given."""
    record = F.struct("id", *TWEET_FIELDS)
    posts = decoded_tweet_log.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.when(F.col("status").isNull(), F.to_json(record, {"ignoreNullFields": "false"})).alias("value_text"),
    )
    words = word_count_log.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value_text"),
    )
    inspected = posts.unionByName(words)
    return inspected if counts_log is None else inspected.unionByName(inspect_counts_topic(counts_log))
