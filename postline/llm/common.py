"""Helpers shared by the corpus operators: stored intermediate tables and samples for fitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.session import fresh_dir, shared_dir


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action inside as soon as it ends.

    Spark otherwise keeps them until the JVM collects its garbage, so the disk fills with those of every step and round
    that is already stored.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that were running on it.
    """
    path = fresh_dir(df.sparkSession, name)
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python in batches of about `size` bytes at most, however long the texts are.

    Executors that run many jobs keep the memory of their largest batches. The setting stays for the
    session, as a DataFrame runs later than it is planned.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table, removed by Spark when it is no longer used."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    with shuffles_released(spark):
        # Planned anew, so that a plan which `df` keeps is not left without its files.
        return df.select("*").checkpoint()


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed pseudo-random fold of a document, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, max_bytes: int
) -> tuple[list[bytes], list]:
    """Texts and labels of at most `rows` labelled documents, the same ones on every run.

    `labels` has doc_id and the label column; the sample is spread evenly over the ids. Documents
    longer than `max_bytes` are not used for fitting, which bounds the sample's size.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(rows)
    )
    table: pa.Table = (
        documents.select("doc_id", F.col("text").cast("binary").alias("_text"))
        .where(F.octet_length("_text") <= max_bytes)
        .join(F.broadcast(picked), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("_text", "_label")
        .toArrow()
    )
    return table["_text"].to_pylist(), table["_label"].to_pylist()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
