"""Approximate answers from mergeable sketches: each executor builds a sketch of its rows and the
sketches are merged after the shuffle, so a hot group costs one sketch, not its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.text import normalize_field, word_count

# HLL register counts (log2): 2^14 registers give about 0.8% relative error, 2^16 about 0.4%.
# Small sets are kept as exact coupon lists by the sketch.
SOURCES_LG_K = 14
TEXTS_LG_K = 16
# Rank error of the percentile sketch is 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sources_by_language(tweets: DataFrame, lg_k: int = SOURCES_LG_K) -> DataFrame:
    """Per normalized language: exact posts and an estimate of distinct normalized sources."""
    return tweets.groupBy(normalize_field("language").alias("language")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(normalize_field("source"), lg_k)).cast("double").alias(
            "sources_estimate"
        ),
    )


def approx_distinct_texts(tweets: DataFrame, lg_k: int = TEXTS_LG_K) -> DataFrame:
    """One row: estimate of distinct non-null texts and the exact number of rows."""
    # The sketch ignores the empty text.
    others = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("text", lg_k)), F.lit(0))
    empty = F.coalesce(F.max((F.col("text") == "").cast("int")), F.lit(0))
    return tweets.agg(
        (others + empty).cast("double").alias("texts_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_word_quantiles_by_language(tweets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per normalized language: posts with text and the 50th, 90th and 99th percentile of words."""
    counted = tweets.where(F.col("text").isNotNull()).select(
        normalize_field("language").alias("language"), word_count("text").alias("words")
    )
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], accuracy)
    grouped = counted.groupBy("language").agg(F.count(F.lit(1)).alias("tweets"), q.alias("_q"))
    return grouped.select(
        "language",
        "tweets",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_sources(tweets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sources (as stored, null one group) holding at least `min_share` of all posts.

    Counting per source is a partially aggregated group-by, so the reported counts are exact; only
    sources over the share pass the filter, and the total is a scalar subquery.
    """
    total = tweets.select(F.count(F.lit(1))).scalar()
    counted = tweets.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") >= F.lit(min_share) * total).select(
        "source", F.col("_n").cast("double").alias("tweets_estimate")
    )
