"""Jobs over the posts table: counts, leaderboards, word statistics, times and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.operators import posts as P
from postline.operators import sketches as S
from postline.operators import timeline as T
from postline.operators.capture import tweets_to_avro as _tweets_to_avro
from postline.operators.word_counts import word_count_envelopes as _word_count_envelopes
from postline.plans.sql import WORD_RE, norm, parsed, words
from postline.sources.tables import read_table


def _tweets(spark: SparkSession, folder: str, per_row_work: bool = False) -> DataFrame:
    return read_table(spark, folder, "tweets", per_row_work)


def tweet_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the posts table."""
    return P.tweet_total(_tweets(spark, folder))


TWEET_TOTAL_SQL = "SELECT count(*) AS total FROM tweets"


def tweet_preview(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first n stored posts by id."""
    return P.tweet_preview(_tweets(spark, folder), n)


TWEET_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, text, language, source, datetime
FROM tweets ORDER BY id LIMIT 2
"""


def normalize_tweet_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Language and source of every post with missing values filled."""
    return P.normalized(_tweets(spark, folder))


NORMALIZE_TWEET_FIELDS_SQL = f"SELECT id, {norm('language')} AS language, {norm('source')} AS source FROM tweets"


def tweet_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """White-space separated words of every post."""
    return P.tweet_word_counts(_tweets(spark, folder, per_row_work=True))


TWEET_WORD_COUNTS_SQL = f"SELECT id, {words('text')} AS words FROM tweets"


def count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per normalized language."""
    return P.count_by_language(_tweets(spark, folder))


COUNT_BY_LANGUAGE_SQL = f"SELECT {norm('language')} AS language, count(*) AS count FROM tweets GROUP BY 1"


def language_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Languages with more than five posts, most first."""
    return P.language_leaderboard(_tweets(spark, folder))


LANGUAGE_LEADERBOARD_SQL = f"""
WITH c AS (SELECT {norm('language')} AS language, count(*) AS count FROM tweets GROUP BY 1 HAVING count(*) > 5)
SELECT CAST(row_number() OVER (ORDER BY count DESC, language COLLATE "binary") AS INTEGER) AS position, language, count
FROM c ORDER BY position
"""


def language_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's share of all posts."""
    return P.language_share(_tweets(spark, folder))


LANGUAGE_SHARE_SQL = f"""
SELECT {norm('language')} AS language, count(*) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM tweets) AS share
FROM tweets GROUP BY 1
"""


def language_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per language and posting client."""
    return P.language_source_counts(_tweets(spark, folder))


LANGUAGE_SOURCE_COUNTS_SQL = f"""
SELECT {norm('language')} AS language, {norm('source')} AS source, count(*) AS tweets FROM tweets GROUP BY 1, 2
"""


def top_sources_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest posting clients of each language."""
    return P.top_sources_per_language(_tweets(spark, folder))


TOP_SOURCES_PER_LANGUAGE_SQL = f"""
WITH c AS (SELECT {norm('language')} AS language, {norm('source')} AS source, count(*) AS tweets FROM tweets GROUP BY 1, 2),
r AS (SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY tweets DESC, source COLLATE "binary") AS INTEGER) AS rank,
             source, tweets FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def words_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and word totals per posting client."""
    return P.words_by_source(_tweets(spark, folder, per_row_work=True))


WORDS_BY_SOURCE_SQL = f"""
SELECT {norm('source')} AS source, count(*) AS tweets, CAST(coalesce(sum({words('text')}), 0) AS BIGINT) AS total_words,
       avg({words('text')}) AS avg_words
FROM tweets GROUP BY 1
"""


def average_words_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """True mean words per post for each language."""
    return P.average_words_by_language(_tweets(spark, folder, per_row_work=True))


AVERAGE_WORDS_BY_LANGUAGE_SQL = f"""
SELECT {norm('language')} AS language, count(*) AS tweets, avg({words('text')}) AS avg_words FROM tweets GROUP BY 1
"""


def empty_tweets_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Posts without any word per posting client."""
    return P.empty_tweets_by_source(_tweets(spark, folder, per_row_work=True))


EMPTY_TWEETS_BY_SOURCE_SQL = f"""
SELECT {norm('source')} AS source, count(*) FILTER (WHERE text IS NULL OR {words('text')} = 0) AS empty, count(*) AS tweets
FROM tweets GROUP BY 1 HAVING count(*) FILTER (WHERE text IS NULL OR {words('text')} = 0) > 0
"""


def unknown_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of posts without a known language per posting client."""
    return P.unknown_rate_by_source(_tweets(spark, folder))


UNKNOWN_RATE_BY_SOURCE_SQL = f"""
SELECT {norm('source')} AS source, count(*) AS tweets, count(*) FILTER (WHERE {norm('language')} = 'Unknown') AS unknown,
       CAST(count(*) FILTER (WHERE {norm('language')} = 'Unknown') AS DOUBLE) / count(*) AS share
FROM tweets GROUP BY 1
"""


def word_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per language and doubling-scale word-count bucket."""
    return P.word_count_histogram(_tweets(spark, folder, per_row_work=True))


WORD_COUNT_HISTOGRAM_SQL = f"""
WITH w AS (SELECT {norm('language')} AS language, {words('text')} AS n FROM tweets WHERE text IS NOT NULL)
SELECT language, CAST(CASE WHEN n = 0 THEN 0 ELSE length(bin(n)) END AS INTEGER) AS bucket,
       count(*) AS tweets
FROM w GROUP BY 1, 2
"""


def longest_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten posts with the most words."""
    return P.longest_tweets(_tweets(spark, folder, per_row_work=True))


LONGEST_TWEETS_SQL = f"""
WITH w AS (SELECT id, {words('text')} AS words, language FROM tweets WHERE text IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY words DESC, id) AS INTEGER) AS position, id, words, language
FROM w ORDER BY words DESC, id LIMIT 10
"""


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts stored more than once."""
    return P.duplicate_texts(_tweets(spark, folder))


DUPLICATE_TEXTS_SQL = """
SELECT text, count(*) AS copies, min(id) AS first_id, count(DISTINCT language) AS languages
FROM tweets WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
"""


def parse_tweet_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed time of every post."""
    return T.parse_tweet_times(_tweets(spark, folder, per_row_work=True))


PARSE_TWEET_TIMES_SQL = f"SELECT id, {parsed('datetime')} AS time FROM tweets"


def render_tweet_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every post time as canonical UTC text."""
    return T.render_tweet_times(_tweets(spark, folder, per_row_work=True))


RENDER_TWEET_TIMES_SQL = f"""
WITH p AS (SELECT id, {parsed('datetime')} AS t FROM tweets)
SELECT id, CASE WHEN t IS NULL THEN NULL
  ELSE strftime(t, '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN microsecond(t) % 1000000 = 0 THEN ''
            ELSE '.' || rtrim(lpad(CAST(microsecond(t) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00' END AS datetime_utc
FROM p
"""


def daily_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per UTC day and language."""
    return T.daily_language_counts(_tweets(spark, folder, per_row_work=True))


DAILY_LANGUAGE_COUNTS_SQL = f"""
WITH p AS (SELECT CAST({parsed('datetime')} AS DATE) AS day, {norm('language')} AS language FROM tweets)
SELECT day, language, count(*) AS tweets FROM p WHERE day IS NOT NULL GROUP BY 1, 2
"""


def hourly_tweet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, words and distinct languages per UTC hour."""
    return T.hourly_tweet_volume(_tweets(spark, folder, per_row_work=True))


HOURLY_TWEET_VOLUME_SQL = f"""
WITH p AS (SELECT date_trunc('hour', {parsed('datetime')}) AS hour, {words('text')} AS w, {norm('language')} AS language FROM tweets)
SELECT hour, count(*) AS tweets, CAST(coalesce(sum(w), 0) AS BIGINT) AS words, count(DISTINCT language) AS languages
FROM p WHERE hour IS NOT NULL GROUP BY 1
"""


def language_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last post time and volume per language."""
    return T.language_first_last_seen(_tweets(spark, folder, per_row_work=True))


LANGUAGE_FIRST_LAST_SEEN_SQL = f"""
SELECT {norm('language')} AS language, count(*) AS tweets, min({parsed('datetime')}) AS first_time,
       max({parsed('datetime')}) AS last_time
FROM tweets GROUP BY 1
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Posts committed late: earlier time than some post with a lower id."""
    return T.late_rows(_tweets(spark, folder, per_row_work=True))


LATE_ROWS_SQL = f"""
WITH p AS (SELECT id, {parsed('datetime')} AS time FROM tweets),
q AS (SELECT id, time, max(time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM p WHERE time IS NOT NULL)
SELECT id, time, CAST(epoch_us(before) - epoch_us(time) AS BIGINT) AS behind_us FROM q WHERE time < before
"""


def approx_distinct_sources_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting clients per language."""
    return S.approx_distinct_sources_by_language(_tweets(spark, folder))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct post texts."""
    return S.approx_distinct_texts(_tweets(spark, folder))


def approx_word_quantiles_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of words per post for each language."""
    return S.approx_word_quantiles_by_language(_tweets(spark, folder, per_row_work=True))


def approx_top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Posting clients holding at least one percent of posts."""
    return S.approx_top_sources(_tweets(spark, folder))


def word_count_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's word count and time wrapped in the JSON envelope, keyed by language."""
    return _word_count_envelopes(_tweets(spark, folder, per_row_work=True))


def tweets_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Every post encoded as the Avro message capture publishes."""
    return _tweets_to_avro(_tweets(spark, folder, per_row_work=True))


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words that mark each language most."""
    return P.distinctive_words(_tweets(spark, folder, per_row_work=True))


DISTINCTIVE_WORDS_SQL = f"""
WITH words AS (
    SELECT {norm("language")} AS language, unnest(regexp_extract_all(text, '{WORD_RE}')) AS word FROM tweets
), counts AS (
    SELECT language, word, count(*) AS occurrences FROM words GROUP BY ALL
), scored AS (
    SELECT *, round(occurrences * ln((SELECT count(DISTINCT language) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts
), ranked AS (
    SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY score DESC, word) AS INTEGER) AS position,
           word, occurrences, score
    FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE position <= 20
"""
