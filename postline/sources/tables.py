"""Reading the stored tables, in batch or as a stream.

A table lives under a folder as `<name>.parquet`, either one Parquet file or a folder of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# A table scanned as fewer splits than the cluster has cores is spread over all cores once it is at
# least this large, so per-row work (regular expressions, decoding) runs in parallel.
SPREAD_MIN_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str, per_row_work: bool = False) -> DataFrame:
    """The table `name` under `folder` (column pruning and filters reach the Parquet scan).

    Large tables are read as many splits and used as they are. With `per_row_work` (the job runs
    regular expressions, decoders or parsers on every row), a table stored as a few large row
    groups, which a few tasks would scan, is redistributed round-robin over the session's cores
    right after the scan.
    """
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    if not per_row_work:
        return df
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a session without a SparkContext of its own (Spark Connect)
        return df
    if splits * 2 > cores:
        return df
    size = _local_size(path)
    if size is None or size < SPREAD_MIN_BYTES:
        return df
    return df.repartition(cores)


def _local_size(path: str) -> int | None:
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" in path or not os.path.exists(local):
        return None
    if os.path.isfile(local):
        return os.path.getsize(local)
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(local) for f in files)


def _is_local_file(path: str) -> bool:
    local = path[len("file:") :] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    per_row_work: bool = False,
) -> DataFrame:
    """The table `name` as a stream of its files, oldest first.

    A folder table streams each new file as it lands; a single-file table streams as one file,
    picked out of its folder by name. `per_row_work` as for `read_table`.
    """
    stream = _table_stream(spark, folder, name, schema, max_files_per_trigger)
    size = _local_size(table_path(folder, name)) if per_row_work else None
    if size is not None and size >= SPREAD_MIN_BYTES:
        return stream.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return stream


def _table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)


def read_folder_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing anywhere under `path` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
