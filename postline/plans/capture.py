"""Capture jobs: publish new posts-table rows to the posts topic as Avro.

The capture state is a log of (connector, table_name, last_id, committed_at, run, status) rows, with a point
of its own for each connector and table. A run first records the greatest id it will publish ('planned'),
then publishes the rows from the point up to that id, then records the new point ('committed'). Whatever
starts next first finishes the runs that were planned but not committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from postline.operators import capture as CP
from postline.operators.topic_log import decode_tweet_log
from postline.schemas import TWEETS
from postline.session import fresh_dir
from postline.sources.tables import read_table
from postline.sources.versioned import BatchAppendTable, CommitLog, empty_frame

CAPTURE_LEDGER = StructType(
    [
        StructField("connector", StringType()),
        StructField("table_name", StringType()),
        StructField("last_id", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("run", LongType()),
        StructField("status", StringType()),
        StructField("lo", LongType()),
    ]
)
MISSED = StructType(
    [StructField("id", LongType()), StructField("reason", StringType()), StructField("value", BinaryType())]
)
# Rows as published: the post, the topic and the Avro message.
PUBLISHED = StructType(TWEETS.fields + [StructField("topic", StringType()), StructField("value", BinaryType())])


class CaptureState:
    """The capture log of one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = CommitLog(spark, path, CAPTURE_LEDGER)

    def seed(self, state: DataFrame) -> None:
        """Start the log from a stored state table (connector, table_name, last_id, committed_at)."""
        rows = state.select(
            "connector",
            "table_name",
            F.col("last_id").cast("long"),
            F.col("committed_at").cast("timestamp"),
            F.lit(0).cast("long").alias("run"),
            F.lit("committed").alias("status"),
            F.lit(None).cast("long").alias("lo"),
        )
        self.ledger.append(rows)

    def _entries(self, connector: str, table: str, status: str) -> DataFrame:
        wanted = (F.col("connector") == connector) & (F.col("table_name") == table) & (F.col("status") == status)
        return self.ledger.read().where(wanted)

    def latest(self, connector: str = CP.CAPTURE_CONNECTOR, table: str = CP.CAPTURE_TABLE) -> dict | None:
        """The last committed run, whose last_id is the capture point."""
        row = self._entries(connector, table, "committed").orderBy(F.desc("run"), F.desc("committed_at")).first()
        return None if row is None else row.asDict()

    def planned(self, connector: str, table: str) -> DataFrame:
        """(run, last_id) of the runs still to be published."""
        latest = self.latest(connector, table)
        rows = self._entries(connector, table, "planned").where(F.col("run") > (latest["run"] if latest else 0))
        return rows.groupBy("run").agg(F.max("last_id").alias("last_id"))

    def record(self, connector: str, table: str, run: int, status: str, lo: int | None, last_id: int | None) -> None:
        self.ledger.append_row(connector, table, last_id, dt.datetime.now(dt.timezone.utc), run, status, lo)

    def _runs(self, connector: str, table: str, points: DataFrame, status: str, lo: Column) -> DataFrame:
        return points.select(
            F.lit(connector).alias("connector"),
            F.lit(table).alias("table_name"),
            "last_id",
            F.current_timestamp().alias("committed_at"),
            F.col("batch").alias("run"),
            F.lit(status).alias("status"),
            lo.cast("long").alias("lo"),
            "step",
        )

    def plan(self, connector: str, table: str, points: DataFrame) -> None:
        """Record many runs as planned; `points` has the number, last id and step of each (batch, last_id, step)."""
        self.ledger.append(self._runs(connector, table, points, "planned", F.lit(None)))

    def stage(self, connector: str, table: str, points: DataFrame, point: int | None) -> str:
        """Keep the capture points of many runs ready for `CommitLog.add_step`, which stores each after its run.
        Their time is that of staging."""
        # One row for each run, so ordering them all in one task is cheap.
        lo = F.coalesce(F.lag("last_id").over(Window.orderBy("step")), F.lit(point).cast("long"))
        return self.ledger.stage(self._runs(connector, table, points, "committed", lo), F.col("step"))


def _publish_planned(
    spark: SparkSession, tweets: DataFrame, state: CaptureState, topic_path: str, connector: str, table: str
) -> int | None:
    """Publish the planned runs in order, storing the point after each; returns the last run, if any."""
    latest, run = state.latest(connector, table), None
    point = latest["last_id"] if latest else None
    topic = BatchAppendTable(spark, topic_path)
    for run, last_id in state.planned(connector, table).orderBy("run").toLocalIterator():
        records = CP.capture_records(CP.capture_range(tweets, point, last_id), CP.topic_name(table))
        topic.write(records, run, _writer(connector, table))
        state.record(connector, table, run, "committed", point, last_id)
        point = last_id
    return run


def _writer(connector: str, table: str) -> str:
    return f"{connector}/{table}"


def capture_increment(
    spark: SparkSession,
    tweets: DataFrame,
    state: CaptureState,
    topic_path: str,
    connector: str = CP.CAPTURE_CONNECTOR,
    table: str = CP.CAPTURE_TABLE,
) -> int | None:
    """Publish the rows above the capture point (up to the table's maximum id when the run starts)
    to the topic folder; returns the run number, or None when there was nothing to publish."""
    if state.planned(connector, table).isEmpty():
        latest = state.latest(connector, table)
        point = latest["last_id"] if latest else None
        last_id = CP.capture_range(tweets, point, None).agg(F.max("id")).first()[0]
        if last_id is None:
            return None
        state.record(connector, table, latest["run"] + 1 if latest else 1, "planned", point, last_id)
    return _publish_planned(spark, tweets, state, topic_path, connector, table)


def catch_up(
    spark: SparkSession,
    tweets: DataFrame,
    state: CaptureState,
    topic_path: str,
    round_size: int = CP.ROUND_SIZE,
    connector: str = CP.CAPTURE_CONNECTOR,
    table: str = CP.CAPTURE_TABLE,
) -> DataFrame:
    """Catch the topic up with the table in bounded rounds of `round_size` rows until no row is left.

    The rounds are planned and their records prepared in one distributed pass (each row's round follows
    from its rank above the point). They are then published one after the other, each with its capture point
    stored before the next, which takes two calls to the storage a round and no Spark job. Returns (id, round) of the
    published rows, where runs left over from an earlier start count as rounds.
    """
    latest = state.latest(connector, table)
    first_run = latest["run"] + 1 if latest else 1
    topic, writer = BatchAppendTable(spark, topic_path), _writer(connector, table)
    _publish_planned(spark, tweets, state, topic_path, connector, table)
    while True:
        latest = state.latest(connector, table)
        point, done = (latest["last_id"], latest["run"]) if latest else (None, 0)
        rows = CP.capture_range(tweets, point, None)
        if rows.isEmpty():
            break
        rounds = CP.catch_up_rounds(rows.select("id"), round_size).checkpoint()
        points = CP.round_points(rounds).select((F.col("round") + done).alias("batch"), "last_id").checkpoint()
        points = points.withColumn("step", F.col("batch") - (done + 1))
        state.plan(connector, table, points)
        batches = rounds.select("id", (F.col("round") + done).alias("batch"))
        prepared = topic.prepare(CP.capture_records(rows, CP.topic_name(table)).join(batches, "id"), points, writer)
        committed = state.stage(connector, table, points, point)
        for step in range(points.count()):
            topic.commit_step(prepared, step)
            state.ledger.add_step(committed, step)
    published = topic.read(PUBLISHED, writer=writer, numbered=True)
    return published.where(F.col("batch") >= first_run).select(
        "id", (F.col("batch") - first_run + 1).cast("long").alias("round")
    )


def republish_missed(
    spark: SparkSession,
    tweets: DataFrame,
    log: DataFrame,
    state: CaptureState,
    topic_path: str | None,
    topic_format: str = "parquet",
    options: dict[str, str] | None = None,
    connector: str = CP.CAPTURE_CONNECTOR,
    table: str = CP.CAPTURE_TABLE,
) -> DataFrame:
    """Publish again every captured post that the topic `log` lacks or holds with other fields.

    Incremental capture never looks below its point, so it can't repair rows that were lost or changed since. The
    records go to `topic_path` in `topic_format` with `options` (for "kafka", without a path, the topic is named by
    the records). The capture point stays. Returns id, reason and value of what was published; once the topic holds
    it, a second run publishes nothing.
    """
    latest = state.latest(connector, table)
    hi = latest["last_id"] if latest else None
    if hi is None:
        return empty_frame(spark, MISSED)
    # What is missing is decided once and stored, as it looks different after publishing.
    plan = fresh_dir(spark, "missed-posts")
    CP.missed_posts(tweets, decode_tweet_log(log), hi).write.parquet(plan)
    missed = spark.read.schema(MISSED).parquet(plan)
    if not missed.isEmpty():
        records = CP.as_topic_records(missed, log, CP.topic_name(table))
        records.write.format(topic_format).options(**(options or {})).mode("append").save(topic_path)
    return missed


# --- jobs over a folder of tables -------------------------------------------------------------


def _seeded_state(spark: SparkSession, folder: str, work: str) -> CaptureState:
    state = CaptureState(spark, f"{work}/capture_state")
    state.seed(read_table(spark, folder, "capture_state"))
    return state


def incremental_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the posts above the stored capture point and advance the point; returns the
    published records."""
    work = fresh_dir(spark, "capture")
    tweets = read_table(spark, folder, "tweets")
    capture_increment(spark, tweets, _seeded_state(spark, folder, work), f"{work}/topic")
    return BatchAppendTable(spark, f"{work}/topic").read(PUBLISHED)


def capture_catch_up(spark: SparkSession, folder: str, round_size: int = CP.ROUND_SIZE) -> DataFrame:
    """Catch the topic up with the table in bounded rounds; returns (id, round)."""
    work = fresh_dir(spark, "catch-up")
    tweets = read_table(spark, folder, "tweets")
    return catch_up(spark, tweets, _seeded_state(spark, folder, work), f"{work}/topic", round_size)


def republish_missed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the captured topic: publish posts again that it lacks or that changed in the table since."""
    work = fresh_dir(spark, "republish")
    tables = read_table(spark, folder, "tweets"), read_table(spark, folder, "tweet_log", per_row_work=True)
    return republish_missed(spark, *tables, _seeded_state(spark, folder, work), f"{work}/topic")


CAPTURE_CATCH_UP_SQL = """
WITH point AS (SELECT max_by(last_id, committed_at) AS lo FROM capture_state WHERE connector = 'pg-source'),
rows AS (SELECT id FROM tweets, point WHERE point.lo IS NULL OR id > point.lo)
SELECT id, CAST(1 + (row_number() OVER (ORDER BY id) - 1) // 100 AS BIGINT) AS round FROM rows
"""
