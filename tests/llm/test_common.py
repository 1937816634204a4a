"""Stored and checkpointed tables leave no shuffle files behind."""

from __future__ import annotations

import time

import pytest

from postline.llm.common import checkpointed, stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "shuffle_" in f}


@pytest.mark.parametrize("store", [checkpointed, lambda df: stored(df, "released")])
def test_shuffle_files_go_with_their_step(spark, store):
    before = _shuffle_files(spark)
    kept = store(spark.range(1000).selectExpr("id % 5 as k").groupBy("k").count())
    # Spark deletes them in the background.
    deadline = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert sorted(map(tuple, kept.collect())) == [(k, 200) for k in range(5)]
