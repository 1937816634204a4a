"""Shared pieces of the streaming jobs: triggers, quarantine sinks and batch handling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The dashboard refreshes every five seconds.
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}
# Process everything available now, in as many micro-batches as source limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}
# State for every key a topic ever had. Spark's default store holds it all as objects on the heap, where collecting
# garbage takes ever more of the time as it grows. Counting the stored keys would look each one up again.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_large_state(spark: SparkSession, output: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state grows with its topic, so that the state is kept in RocksDB.

    What the session sets itself stands, and a query goes on with the store its checkpoint was made with."""
    unset = [name for name in LARGE_STATE if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, LARGE_STATE[name])
    try:
        # The query takes a copy of the session's settings when it starts.
        return output.start()
    finally:
        for name in unset:
            spark.conf.unset(name)


def quarantine(bad: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    """Append rejected records to a Parquet folder; the file sink commits each batch once."""
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.outputMode("append").trigger(**trigger).start()


def each_batch(handler: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so the batch is computed once even when the handler reads it
    several times, and released afterwards.

    The handler also gets the id of its streaming query. It stays the same over restarts and is new with a
    new checkpoint, so with the trigger number it names a write for good."""

    def run(batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            writer = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch, epoch, writer)
        finally:
            batch.unpersist()

    return run


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an availableNow trigger to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
