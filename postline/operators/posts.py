"""Aggregates and listings over the posts table (id, text, language, source, datetime).

Language and posting client (source) are normalized the way ingest fills them: null or empty
becomes 'Unknown', anything else is kept exactly. Every grouping here is a hash aggregate with a
partial (map-side) step, so a language or client holding a large share of the rows is combined on
each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.text import UNKNOWN, normalize_field, spaced, word_bucket, word_count
from postline.operators.ranking import top_k_per_group, with_position

# A language must have strictly more posts than this to enter the leaderboard and counts table.
LEADERBOARD_THRESHOLD = 5


def normalized(tweets: DataFrame) -> DataFrame:
    """id, language and source with missing values filled with 'Unknown'."""
    return tweets.select(
        "id",
        normalize_field("language").alias("language"),
        normalize_field("source").alias("source"),
    )


def tweet_total(tweets: DataFrame) -> DataFrame:
    """One row: total number of rows of the posts table (0 when empty)."""
    return tweets.agg(F.count(F.lit(1)).alias("total"))


def tweet_preview(tweets: DataFrame, n: int = 2) -> DataFrame:
    """The n rows with the smallest ids, with position 1..n."""
    first = tweets.orderBy("id").limit(n)
    return with_position(first, ["id"]).select("position", "id", "text", "language", "source", "datetime")


def tweet_word_counts(tweets: DataFrame) -> DataFrame:
    """id and the number of white-space separated words of each post (null for null text)."""
    return tweets.select("id", word_count("text").alias("words"))


def count_by_language(tweets: DataFrame) -> DataFrame:
    """Rows per normalized language over all history."""
    return tweets.groupBy(normalize_field("language").alias("language")).agg(
        F.count(F.lit(1)).alias("count")
    )


def language_leaderboard(tweets: DataFrame, threshold: int = LEADERBOARD_THRESHOLD) -> DataFrame:
    """Languages with more than `threshold` posts, most first, ties by language (code points)."""
    passing = count_by_language(tweets).where(F.col("count") > threshold)
    ranked = with_position(passing, [F.desc("count"), F.asc("language")])
    return ranked.select("position", "language", "count")


def language_share(tweets: DataFrame) -> DataFrame:
    """Each normalized language's number of posts and share of all posts."""
    total = tweets.select(F.count(F.lit(1))).scalar()
    return count_by_language(tweets).select(
        "language", "count", (F.col("count") / total).cast("double").alias("share")
    )


def language_source_counts(tweets: DataFrame) -> DataFrame:
    """Posts per (normalized language, normalized source) pair."""
    return tweets.groupBy(
        normalize_field("language").alias("language"), normalize_field("source").alias("source")
    ).agg(F.count(F.lit(1)).alias("tweets"))


def top_sources_per_language(tweets: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest posting clients within each language, ties by source (code points)."""
    pairs = language_source_counts(tweets)
    top = top_k_per_group(pairs, ["language"], [F.desc("tweets"), F.asc("source")], k, out="rank")
    return top.select("language", "rank", "source", "tweets")


def words_by_source(tweets: DataFrame) -> DataFrame:
    """Per normalized source: posts, total words over posts with text, and mean words per such post."""
    words = word_count("text")
    return tweets.groupBy(normalize_field("source").alias("source")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("total_words"),
        F.avg(words).cast("double").alias("avg_words"),
    )


def average_words_by_language(tweets: DataFrame) -> DataFrame:
    """Per normalized language: posts and the true mean of words over its posts with text."""
    return tweets.groupBy(normalize_field("language").alias("language")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg(word_count("text")).cast("double").alias("avg_words"),
    )


def empty_tweets_by_source(tweets: DataFrame) -> DataFrame:
    """Per normalized source with any post without words: such posts and all its posts."""
    empty = F.col("text").isNull() | (word_count("text") == 0)
    counted = tweets.groupBy(normalize_field("source").alias("source")).agg(
        F.count(F.when(empty, F.lit(1))).alias("empty"),
        F.count(F.lit(1)).alias("tweets"),
    )
    return counted.where(F.col("empty") > 0)


def unknown_rate_by_source(tweets: DataFrame) -> DataFrame:
    """Per normalized source: posts, posts without a known language, and their share."""
    unknown = normalize_field("language") == F.lit(UNKNOWN)
    counted = tweets.groupBy(normalize_field("source").alias("source")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(unknown, F.lit(1))).alias("unknown"),
    )
    return counted.withColumn("share", (F.col("unknown") / F.col("tweets")).cast("double"))


def word_count_histogram(tweets: DataFrame) -> DataFrame:
    """Posts with text per (normalized language, doubling-scale word-count bucket)."""
    with_text = tweets.where(F.col("text").isNotNull())
    return with_text.groupBy(
        normalize_field("language").alias("language"), word_bucket(word_count("text")).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("tweets"))


def longest_tweets(tweets: DataFrame, n: int = 10) -> DataFrame:
    """The n posts with the most words, ties by id; a top-n planned as TakeOrderedAndProject."""
    scored = tweets.where(F.col("text").isNotNull()).select("id", word_count("text").alias("words"), "language")
    top = scored.orderBy(F.desc("words"), F.asc("id")).limit(n)
    return with_position(top, [F.desc("words"), F.asc("id")]).select("position", "id", "words", "language")


def duplicate_texts(tweets: DataFrame) -> DataFrame:
    """Texts stored two or more times (exact comparison; null text left out, empty text counted):
    copies, first id and the number of distinct stored languages among the copies."""
    grouped = tweets.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.count_distinct("language").alias("languages"),
    )
    return grouped.where(F.col("copies") >= 2)


def distinctive_words(tweets: DataFrame, k: int = 20) -> DataFrame:
    """Per language the `k` words that mark it most: how often they occur, weighted by how few languages have them.

    score = occurrences * ln(languages with words / languages with the word), rounded to 6 decimals; words that every
    language has score 0 and are left out. Ties go by the word.
    """
    found = F.explode(F.regexp_extract_all(spaced("text"), F.lit("[^ ]+"), F.lit(0)))
    words = tweets.select(normalize_field("language").alias("language"), found.alias("word"))
    counts = words.groupBy("language", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("_having"))
    languages = counts.agg(F.count_distinct("language").alias("_languages"))
    score = F.round(F.col("occurrences") * F.log(F.col("_languages") / F.col("_having")), 6)
    scored = counts.join(spread, "word").crossJoin(F.broadcast(languages)).withColumn("score", score).where("score > 0")
    ranked = top_k_per_group(scored, ["language"], [F.desc("score"), "word"], k, out="position")
    return ranked.select("language", "position", "word", "occurrences", "score")
