"""Dashboard panels: the source panel over the posts table and the language panel over the
word-count table, plus the 'current value per series' reduction a bar chart applies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.times import parse_time
from postline.operators.ranking import with_position
from postline.operators.upsert import latest_by

SOURCE_PANEL_SIZE = 5
LANGUAGE_PANEL_SIZE = 10


def source_panel(
    tweets: DataFrame,
    k: int = SOURCE_PANEL_SIZE,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """The k busiest sources (as stored; null is a group) with their first-seen time, ordered by
    that time. With `start`/`end` (UTC, inclusive) only posts whose time lies in range count."""
    timed = tweets.select("source", parse_time("datetime").alias("time"))
    if start is not None or end is not None:
        timed = timed.where(F.col("time").isNotNull())
        if start is not None:
            timed = timed.where(F.col("time") >= F.lit(start))
        if end is not None:
            timed = timed.where(F.col("time") <= F.lit(end))
    grouped = timed.groupBy("source").agg(F.count(F.lit(1)).alias("value"), F.min("time").alias("time"))
    busiest = grouped.orderBy(F.desc("value"), F.asc_nulls_last("source")).limit(k)
    placed = with_position(busiest, [F.asc_nulls_last("time"), F.asc_nulls_last("source")])
    return placed.select("position", "time", "value", F.col("source").alias("metric"))


def source_panel_in_range(
    tweets: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, k: int = SOURCE_PANEL_SIZE
) -> DataFrame:
    """Source panel over the dashboard's time range; by default the five minutes before now."""
    if end is None:
        end = dt.datetime.now(dt.timezone.utc)
    if start is None:
        start = end - dt.timedelta(minutes=5)
    return source_panel(tweets, k=k, start=start, end=end)


def language_panel(word_count_table: DataFrame, k: int = LANGUAGE_PANEL_SIZE) -> DataFrame:
    """Per language of the word-count table: its stored word count and time; the k least recently
    updated first (time ascending, nulls last, ties by language)."""
    rows = word_count_table.select(
        parse_time("created_at").alias("time"),
        F.col("words").cast("double").alias("value"),
        F.col("language").alias("metric"),
    )
    first = rows.orderBy(F.asc_nulls_last("time"), F.asc("metric")).limit(k)
    placed = with_position(first, [F.asc_nulls_last("time"), F.asc("metric")])
    return placed.select("position", "time", "value", "metric")


def series_current(records: DataFrame) -> DataFrame:
    """Current value per series of (metric, time, value, timestamp, partition, offset) records: the
    record with the greatest time (nulls lowest), ties by the greatest record position."""
    order = [
        F.coalesce(F.unix_micros("time"), F.lit(-(2**63))),
        F.unix_micros("timestamp"),
        F.col("partition"),
        F.col("offset"),
    ]
    return latest_by(records, ["metric"], order, ["time", "value"])
