"""Creating the sink tables with their declared columns, leaving existing tables untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.schemas import COUNTS, TWEETS, WORD_COUNT
from postline.sources.posts_table import PostsTable
from postline.sources.versioned import VersionedTable, empty_frame


def sink_tables(spark: SparkSession, warehouse: str) -> dict[str, PostsTable | VersionedTable]:
    """The tables the jobs write to, by name."""
    return {
        "tweets": PostsTable(spark, f"{warehouse}/tweets"),
        "counts": VersionedTable(spark, f"{warehouse}/counts", COUNTS),
        "word_count": VersionedTable(spark, f"{warehouse}/word_count", WORD_COUNT),
    }


def create_sink_tables(spark: SparkSession, warehouse: str) -> None:
    """Create each table under `warehouse` without rows where it is absent; an existing table is not touched."""
    tables = sink_tables(spark, warehouse)
    if not tables["tweets"].batches.exists():
        tables["tweets"].append(empty_frame(spark, TWEETS))
    for name, schema in (("counts", COUNTS), ("word_count", WORD_COUNT)):
        if not tables[name].exists():
            tables[name].write(empty_frame(spark, schema))


def describe_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """(table_name, columns as DDL, rows) of each table under `warehouse`."""
    out = None
    for name, table in sink_tables(spark, warehouse).items():
        df = table.read()
        row = spark.range(1).select(F.lit(name).alias("table_name"), F.lit(df.schema.simpleString()).alias("columns"))
        counted = row.withColumn("rows", df.select(F.count(F.lit(1))).scalar())
        out = counted if out is None else out.unionByName(counted)
    return out
