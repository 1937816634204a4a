"""Time-based views of the posts table; times are parsed from the stored time text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.text import normalize_field, word_count
from postline.functions.times import parse_time, render_time, utc_day, utc_hour
from postline.operators.ranking import range_bucket, running_max_before


def parse_tweet_times(tweets: DataFrame) -> DataFrame:
    """id and the parsed time of each post (null when the text has another form)."""
    return tweets.select("id", parse_time("datetime").alias("time"))


def render_tweet_times(tweets: DataFrame) -> DataFrame:
    """id and the post time rewritten as canonical UTC text."""
    return tweets.select("id", render_time(parse_time("datetime")).alias("datetime_utc"))


def daily_language_counts(tweets: DataFrame) -> DataFrame:
    """Posts per (UTC day, normalized language); posts without a valid time are left out."""
    day = utc_day(parse_time("datetime"))
    dated = tweets.select(day.alias("day"), normalize_field("language").alias("language"))
    return dated.where(F.col("day").isNotNull()).groupBy("day", "language").agg(
        F.count(F.lit(1)).alias("tweets")
    )


def hourly_tweet_volume(tweets: DataFrame) -> DataFrame:
    """Per UTC hour: posts, total words over posts with text, distinct normalized languages."""
    timed = tweets.select(
        utc_hour(parse_time("datetime")).alias("hour"),
        word_count("text").alias("words"),
        normalize_field("language").alias("language"),
    ).where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("words"),
        F.count_distinct("language").alias("languages"),
    )


def language_first_last_seen(tweets: DataFrame) -> DataFrame:
    """Per normalized language: posts and the least and greatest valid post time."""
    timed = tweets.select(normalize_field("language").alias("language"), parse_time("datetime").alias("time"))
    return timed.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def late_rows(tweets: DataFrame) -> DataFrame:
    """Posts whose time is earlier than the latest time among posts with smaller ids.

    The running maximum over the id order is computed per id range and combined with the maxima
    of earlier ranges, so no task has to see the whole table. behind_us is that maximum minus
    the post's time, in microseconds.
    """
    timed = tweets.select("id", parse_time("datetime").alias("time")).where(F.col("time").isNotNull())
    timed = timed.withColumn("_us", F.unix_micros("time"))
    bucket = range_bucket(timed, "id")
    marked = running_max_before(timed, [], ["id"], "_us", bucket, out="_before_us")
    late = marked.where(F.col("_us") < F.col("_before_us"))
    return late.select("id", "time", (F.col("_before_us") - F.col("_us")).alias("behind_us"))
