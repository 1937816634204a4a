"""Connected components of a large graph of links, by alternating large-star and small-star steps.

Each step reconnects a node's neighbours to the smallest id among them. Minima are combined before every
shuffle, so a node with very many links costs no more than its share, and the number of rounds grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.common import checkpointed, shuffles_released


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """edges: (a, b) with a < b."""
    towards = edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    if large:
        towards = towards.union(edges.select(F.col("a").alias("node"), F.col("b").alias("near")))
    least = towards.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = towards.join(least, "node")
    if large:
        moved = joined.where(F.col("near") > F.col("node")).select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = joined.select(F.col("least").alias("a"), F.col("near").alias("b")).union(
            least.select(F.col("least").alias("a"), F.col("node").alias("b"))
        )
    return moved.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (two columns of ids); component is the smallest id reached.

    Links from an id to itself and links with a null end are ignored.
    """
    one, other = (F.col(c) for c in edges.columns)
    edges = checkpointed(
        edges.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
        .where(one.isNotNull() & other.isNotNull() & (one != other))
        .distinct()
    )
    state = None
    while True:
        edges = checkpointed(_star(_star(edges, large=True), large=False))
        with shuffles_released(edges.sparkSession):
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )
