"""Streaming jobs: threshold crossing, exact changelog, restarts, replays and agreement with the
batch jobs however the input is cut into triggers."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from postline.functions.avro import decode_tweet_value, tweet_avro_value
from postline.operators import changelog as C
from postline.operators import topic_log as TL
from postline.operators import word_counts as WC
from postline.operators.upsert import upsert_latest
from postline.schemas import  TOPIC_RECORD, TWEETS
from postline.sources.tables import read_folder_stream, read_table, read_table_stream
from postline.sources.versioned import BatchAppendTable, VersionedTable
from postline.streaming import counts as SC
from postline.streaming import word_counts as SW
from postline.streaming.common import AVAILABLE_NOW, each_batch, wait_all
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 1)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _land(spark, folder: str, name: str, posts: list[tuple], at: dt.datetime = T0) -> None:
    """Write posts (id, language) as posts-topic records, one file per call."""
    df = spark.createDataFrame(
        [(i, f"text {i}", lang, "web", "2024-01-01 00:00:00+00") for i, lang in posts], TWEETS
    )
    records = df.select(
        F.lit(None).cast("binary").alias("key"),
        tweet_avro_value().alias("value"),
        F.lit("pgtweets").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.lit(at).alias("timestamp"),
    )
    records.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _stream(spark, landing: str):
    return read_folder_stream(spark, f"{landing}/*", TOPIC_RECORD)


BATCH_0 = [(1, "en"), (2, "en"), (3, "en"), (4, "fr"), (5, "en"), (6, "en")]
BATCH_1 = [(7, "en"), (8, "fr"), (9, "en")]


def test_running_counts_cross_the_threshold_and_resume(spark, scratch):
    landing, counts = f"{scratch}/landing", f"{scratch}/counts"

    def run():
        wait_all(SC.language_counts_stream(spark, _stream(spark, landing), counts, f"{scratch}/q", f"{scratch}/ck"))

    _land(spark, landing, "b0", BATCH_0)
    run()
    assert VersionedTable(spark, counts, SC.COUNTS).read().collect() == []
    _land(spark, landing, "b1", BATCH_1)
    run()
    assert [tuple(r) for r in VersionedTable(spark, counts, SC.COUNTS).read().collect()] == [("en", 7)]
    # A restart on the same checkpoint counts only the new post; a redelivered copy adds nothing.
    _land(spark, landing, "b2", [(10, "en"), (9, "en")])
    run()
    assert [tuple(r) for r in VersionedTable(spark, counts, SC.COUNTS).read().collect()] == [("en", 8)]


def _stores(checkpoint: str) -> list[str]:
    """The state store named in each trigger's entry of a checkpoint."""
    entries = sorted(Path(checkpoint, "offsets").glob("[0-9]*"), key=lambda entry: int(entry.name))
    return [json.loads(entry.read_text().split("\n")[1])["conf"][PROVIDER].rsplit(".", 1)[1] for entry in entries]


def test_language_counts_keep_posts_off_the_heap(spark, scratch):
    """A stream begun with Spark's default store goes on with it; a new one takes RocksDB."""
    landing = f"{scratch}/landing"

    def run(name):
        wait_all(
            SC.language_counts_stream(spark, _stream(spark, landing), f"{scratch}/{name}", f"{scratch}/{name}-q", f"{scratch}/{name}-ck")
        )

    _land(spark, landing, "b0", BATCH_0)
    spark.conf.set(PROVIDER, DEFAULT_STORE)
    try:
        run("old")
    finally:
        spark.conf.unset(PROVIDER)
    _land(spark, landing, "b1", [*BATCH_1, (1, "en")])
    run("old")
    run("new")
    assert set(_stores(f"{scratch}/old-ck/counts")) == {"HDFSBackedStateStoreProvider"}
    assert set(_stores(f"{scratch}/new-ck/counts")) == {"RocksDBStateStoreProvider"}
    for name in ("old", "new"):
        assert [tuple(r) for r in VersionedTable(spark, f"{scratch}/{name}", SC.COUNTS).read().collect()] == [("en", 7)]
    assert spark.conf.get(PROVIDER, None) is None


def test_count_changelog_keeps_posts_off_the_heap(spark, scratch):
    _land(spark, f"{scratch}/in", "b0", BATCH_0)
    paths = [f"{scratch}/{name}" for name in ("log", "n", "q", "ck")]
    wait_all(SC.count_changelog_stream(spark, _stream(spark, f"{scratch}/in"), *paths, topic_path=f"{scratch}/topic"))
    assert set(_stores(f"{scratch}/ck/changelog")) == {"RocksDBStateStoreProvider"}
    assert BatchAppendTable(spark, f"{scratch}/topic").read(SC.COUNT_MESSAGES).count() == len(BATCH_0)


def test_latest_copy_of_a_post_stands_in_all_counts(spark, scratch):
    """Seven posts are first sent with language Unknown and later as en, in one trigger or in several."""
    unknown, known = ([(i, language) for i in range(1, 8)] for language in ("Unknown", "en"))
    later, latest = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    for case, steps in {
        "together": [[("a", unknown, T0), ("b", known, later)]],
        "apart": [[("a", unknown, T0)], [("b", known, later)]],
        "late": [[("b", known, later)], [("a", unknown, T0)]],
        "lost": [[("b", known, later)], [("a", [(1, None)], latest)], [("c", [(1, "en")], latest + dt.timedelta(1))]],
    }.items():
        work = f"{scratch}/{case}"
        for step in steps:
            for name, posts, at in step:
                _land(spark, f"{work}/in", name, posts, at)
            records = _stream(spark, f"{work}/in")
            wait_all(
                SC.language_counts_stream(spark, records, f"{work}/counts", f"{work}/q1", f"{work}/ck1")
                + SC.count_changelog_stream(spark, records, f"{work}/log", f"{work}/n", f"{work}/q2", f"{work}/ck2")
                + SC.hourly_language_counts_stream(spark, records, f"{work}/hourly", f"{work}/ck3")
            )
        assert [tuple(r) for r in VersionedTable(spark, f"{work}/counts", SC.COUNTS).read().collect()] == [("en", 7)], case
        reached = VersionedTable(spark, f"{work}/n", SC.COUNTS).read().where(F.col("count") > 0).collect()
        assert [tuple(r) for r in reached] == [("en", 7)], case
        assert [tuple(r)[1:] for r in SC.read_hourly_counts(spark, f"{work}/hourly").collect()] == [("en", 7)], case


def test_exact_changelog_across_triggers_and_restart(spark, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/changelog"

    def run():
        wait_all(
            SC.count_changelog_stream(spark, _stream(spark, landing), out, f"{scratch}/counts", f"{scratch}/q", f"{scratch}/ck")
        )

    _land(spark, landing, "b0", BATCH_0)
    run()
    _land(spark, landing, "b1", BATCH_1)
    run()
    rows = sorted(tuple(r) for r in BatchAppendTable(spark, out).read().select("id", "language", "count").collect())
    assert rows == [
        (1, "en", None), (2, "en", None), (3, "en", None), (4, "fr", None), (5, "en", None),
        (6, "en", None), (7, "en", 6), (8, "fr", None), (9, "en", 7),
    ]
    _land(spark, landing, "b2", [(10, "en")])
    run()
    rows = BatchAppendTable(spark, out).read().where(F.col("id") == 10).collect()
    assert [(r.language, r["count"]) for r in rows] == [("en", 8)]
    assert BatchAppendTable(spark, out).read().count() == 10


def test_stale_upsert_and_replay(spark):
    schema = "language string, words long, created_at string, pos_timestamp timestamp, pos_partition int, pos_offset long"
    table = spark.createDataFrame([("en", 1, "a", T0, 0, 1), ("fr", 2, "b", T0, 0, 5)], schema)
    batch = spark.createDataFrame([("en", 9, "c", T0, 0, 3), ("fr", 7, "d", T0, 0, 4), ("de", 4, "e", T0, 0, 6)], schema)
    cols = (["language"], ["words", "created_at"], ("pos_timestamp", "pos_partition", "pos_offset"))
    once = upsert_latest(table, batch, *cols)
    assert sorted((r.language, r.words, r.pos_offset) for r in once.collect()) == [("de", 4, 6), ("en", 9, 3), ("fr", 2, 5)]
    twice = upsert_latest(once, batch, *cols)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def _split_log(spark, folder: str, table: str, landing: str, key: str, parts: int) -> None:
    df = read_table(spark, folder, table)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col(key) <= edges[i + 1])
        piece.coalesce(1).write.parquet(f"{landing}/{i:03d}")


def test_stream_matches_batch_on_split_topic(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    # Cut the topic by post id, so records arrive in id order within each language.
    decoded = TL.decode_tweet_log(read_table(spark, folder, "tweet_log"))
    raw = read_table(spark, folder, "tweet_log")
    ordered = raw.withColumn("_id", F.coalesce(decode_tweet_value("value")["id"], F.lit(0)))
    ordered.write.parquet(f"{scratch}/ordered.parquet")
    _split_log(spark, scratch, "ordered", landing, "_id", 4)
    records = read_folder_stream(spark, f"{landing}/*", TOPIC_RECORD, max_files_per_trigger=1)
    wait_all(
        SC.count_changelog_stream(spark, records, f"{scratch}/cl", f"{scratch}/counts", f"{scratch}/q", f"{scratch}/ck")
    )
    streamed = BatchAppendTable(spark, f"{scratch}/cl").read().select("id", "language", "count")
    batch = C.count_changelog(C.countable_posts(decoded))
    assert_same_rows(streamed.collect(), batch.collect())
    records = read_folder_stream(spark, f"{landing}/*", TOPIC_RECORD, max_files_per_trigger=2)
    wait_all(SC.language_counts_stream(spark, records, f"{scratch}/lc", f"{scratch}/q2", f"{scratch}/ck2"))
    assert_same_rows(
        VersionedTable(spark, f"{scratch}/lc", SC.COUNTS).read().collect(),
        C.language_counts(C.countable_posts(decoded)).collect(),
    )


def test_word_count_sink_stream_matches_batch_in_any_arrival_order(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    # Files land newest first: the upsert must still keep each key's latest record.
    log = read_table(spark, folder, "word_count_log").withColumn("_r", -F.unix_micros("timestamp"))
    log.write.parquet(f"{scratch}/log.parquet")
    _split_log(spark, scratch, "log", landing, "_r", 3)
    table = f"{scratch}/word_count"
    SW.seed_word_count_table(spark, table, read_table(spark, folder, "word_count_state"))
    stream = read_folder_stream(spark, f"{landing}/*", TOPIC_RECORD, max_files_per_trigger=1)
    wait_all(SW.word_count_sink_stream(spark, stream, table, f"{scratch}/q", f"{scratch}/ck", panel_path=f"{scratch}/panel"))
    got = VersionedTable(spark, table, SW.WORD_COUNT_TABLE).read().select("language", "words", "created_at")
    want = WC.word_count_sink(read_table(spark, folder, "word_count_state"), read_table(spark, folder, "word_count_log"))
    assert_same_rows(got.collect(), want.select("language", "words", "created_at").collect())
    rejects = BatchAppendTable(spark, f"{scratch}/q").read().count()
    assert rejects == WC.word_count_rejects(read_table(spark, folder, "word_count_log")).count()


def test_posts_are_counted_without_a_python_call_for_each(spark, data_dir):
    records = read_table_stream(spark, f"{data_dir}/sf0.001", "tweet_log", TOPIC_RECORD)
    plan = SC.standing_posts(TL.decode_tweet_log(records))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "PandasWithState" not in plan


def test_changes_joined_with_themselves_are_computed_once(spark, scratch):
    _land(spark, f"{scratch}/in", "b0", BATCH_0 + BATCH_1)
    plans = []

    def handle(batch, epoch, writer):
        sizes = batch.groupBy("language").agg(F.sum("change").alias("size"))
        joined = batch.join(sizes, "language")
        plans.append(joined._jdf.queryExecution().withCachedData().toString())
        assert joined.count() == len(BATCH_0 + BATCH_1)

    changes = SC.standing_posts(TL.decode_tweet_log(_stream(spark, f"{scratch}/in")))
    query = changes.writeStream.outputMode("update").foreachBatch(each_batch(handle))
    wait_all([query.option("checkpointLocation", f"{scratch}/ck").trigger(**AVAILABLE_NOW).start()])
    assert plans and all(plan.count("InMemoryRelation") == 2 for plan in plans)
