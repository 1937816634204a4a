"""A live panel of trending hashtags: those used in more posts on a day than on the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from postline.functions.times import parse_time, utc_day
from postline.operators.ranking import top_k_per_group
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming.common import EVERY_FIVE_SECONDS, each_batch

# '#' and the letters, marks, digits and underscores after it, unless such a character stands before the '#'.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"
DAILY = StructType([StructField("day", DateType()), StructField("hashtag", StringType()), StructField("posts", LongType())])
TRENDS = StructType(
    [
        StructField("day", DateType()),
        StructField("position", IntegerType()),
        StructField("hashtag", StringType()),
        StructField("posts", LongType()),
        StructField("rise", LongType()),
    ]
)


def hashtags(text: Column | str) -> Column:
    """The distinct hashtags of a text, lower-cased and without '#'."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(HASHTAG), F.lit(1)))


def daily_hashtags(tweets: DataFrame) -> DataFrame:
    """(day, hashtag, posts): posts of each UTC day that hold the hashtag. Posts without a valid time are left out."""
    used = tweets.select(utc_day(parse_time("datetime")).alias("day"), F.explode(hashtags("text")).alias("hashtag"))
    return used.where("day is not null").groupBy("day", "hashtag").agg(F.count("*").alias("posts"))


def trending(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day the `k` hashtags whose posts rose most since the calendar day before; ties by hashtag."""
    before = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("posts").alias("_before"))
    rise = F.col("posts") - F.coalesce(F.col("_before"), F.lit(0))
    risen = daily.join(before, ["day", "hashtag"], "left").withColumn("rise", rise).where("rise > 0")
    return top_k_per_group(risen, ["day"], [F.desc("rise"), "hashtag"], k, out="position").select(*TRENDS.fieldNames())


def trending_hashtags_stream(
    spark: SparkSession,
    tweets: DataFrame,
    counts_path: str,
    panel_path: str,
    checkpoint: str,
    trigger: dict = EVERY_FIVE_SECONDS,
    k: int = 10,
) -> StreamingQuery:
    """Keep the trends of every day from the posts table read as a stream.

    A trigger appends the daily counts that it changed and ranks only their days and the days after, as a late post
    also lowers the next day's rise. Counts only grow, so the greatest one of a day and hashtag holds.
    """
    counts = BatchAppendTable(spark, counts_path)
    panel = VersionedTable(spark, panel_path, TRENDS)

    def refresh(batch: DataFrame, epoch: int, writer: str) -> None:
        counts.write(batch.select(*DAILY.fieldNames()), epoch, writer)
        changed = batch.select(F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct()
        needed = changed.select(F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
        daily = counts.read(DAILY).join(needed, "day", "left_semi").groupBy("day", "hashtag").agg(F.max("posts").alias("posts"))
        fresh = trending(daily, k).join(changed, "day", "left_semi")
        panel.write(panel.read().join(changed, "day", "left_anti").unionByName(fresh), epoch, writer)

    return (
        daily_hashtags(tweets)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch(refresh))
        .option("checkpointLocation", f"{checkpoint}/hashtags")
        .trigger(**trigger)
        .start()
    )
