"""The source panel kept current from the posts table read as an append-only stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.functions.times import parse_time
from postline.operators.panels import SOURCE_PANEL_SIZE
from postline.operators.ranking import with_position
from postline.sources.versioned import VersionedTable
from postline.streaming.common import EVERY_FIVE_SECONDS, each_batch
from postline.streaming.word_counts import PANEL


def source_panel_stream(
    spark: SparkSession,
    tweets: DataFrame,
    panel_path: str,
    checkpoint: str,
    trigger: dict = EVERY_FIVE_SECONDS,
    k: int = SOURCE_PANEL_SIZE,
) -> StreamingQuery:
    """Count posts and first-seen time per source continuously (state: one row per source); each
    refresh rewrites the whole panel from the complete aggregate."""
    grouped = tweets.select("source", parse_time("datetime").alias("time")).groupBy("source").agg(
        F.count(F.lit(1)).alias("value"), F.min("time").alias("time")
    )
    table = VersionedTable(spark, panel_path, PANEL)

    def refresh(batch: DataFrame, epoch: int, writer: str) -> None:
        busiest = batch.orderBy(F.desc("value"), F.asc_nulls_last("source")).limit(k)
        placed = with_position(busiest, [F.asc_nulls_last("time"), F.asc_nulls_last("source")])
        table.write(placed.select("position", "time", "value", F.col("source").alias("metric")), epoch, writer)

    return (
        grouped.writeStream.outputMode("complete")
        .foreachBatch(each_batch(refresh))
        .option("checkpointLocation", f"{checkpoint}/source_panel")
        .trigger(**trigger)
        .start()
    )
