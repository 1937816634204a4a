"""Resharding: even out the shards of a stored corpus while moving the fewest bytes.

Rows move in blocks: the rows of one shard that are about as long as each other. In the flow network every
block leads to the new shards, free of charge to the one where it lies and at its bytes to any other, and
every new shard takes its capacity. As a move costs the same wherever it goes, the cheapest flow keeps
each shard filled up to its capacity and sends away what is over, shortest rows first. Only counts of
blocks reach the Spark driver; the rows find their shards by rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm.common import fresh_dir
from postline.llm.ranks import Plan, ranked

ROW_BYTES = 16
SIZE_CLASSES = 256


def row_size(text: Column) -> Column:
    """Bytes that a row takes: its text in UTF-8 (null: none) and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def cheapest_moves(blocks: dict[tuple[int, int], int], shards: int) -> tuple[Plan, set[int]]:
    """Where the rows of every block go, and the shards that change.

    `blocks` counts rows by (old shard, size class). New shards hold equally many rows, give or take one,
    and the fullest old shards get the larger capacities. Blocks of shards that are given up move whole.
    """
    total, held = sum(blocks.values()), [0] * shards
    for (old, _), rows in blocks.items():
        if old < shards:
            held[old] += rows
    capacity = [total // shards] * shards
    for shard in sorted(range(shards), key=lambda s: (-held[s], s))[: total % shards]:
        capacity[shard] += 1
    plan, changed, filled, over = Plan(step=0), set(), [0] * shards, []
    # Longest rows stay first, so that the shortest are over.
    for (old, size), rows in sorted(blocks.items(), key=lambda b: (b[0][0], -b[0][1])):
        key = old * SIZE_CLASSES + size
        stay = min(rows, capacity[old] - filled[old]) if old < shards else 0
        if stay:
            plan.add(key, 0, old, filled[old])
            filled[old] += stay
        if stay < rows:
            over.append((key, stay, rows - stay))
            changed.add(old)
    target = 0
    for key, rank, rows in over:
        while rows:
            while filled[target] == capacity[target]:
                target += 1
            moved = min(rows, capacity[target] - filled[target])
            plan.add(key, rank, target, filled[target])
            changed.add(target)
            filled[target] += moved
            rank, rows = rank + moved, rows - moved
    return plan, changed


def reshard(documents: DataFrame, current: Column, shards: int) -> tuple[DataFrame, set[int]]:
    """(`documents` with shard and slot, the shards whose files change).

    `current` is the shard (a number from 0) that holds a row now; null stands for a row that no shard
    holds yet. Slots number the rows of a shard from 0 without gaps. Rows that repeat a doc_id, or have
    none, each get a slot of their own.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    size = F.least(F.floor(8 * F.log2(row_size(F.col("text")).cast("double"))), F.lit(SIZE_CLASSES - 1))
    home = F.coalesce(current.cast("long"), F.lit(1 << 40))
    rows = ranked(
        documents.select(key.alias("_key"), (home * SIZE_CLASSES + size).cast("long").alias("_block")), "_block", "blocks"
    )
    counts = rows.groupBy("_block").agg(F.count("*").alias("rows")).collect()
    plan, changed = cheapest_moves({divmod(r["_block"], SIZE_CLASSES): r["rows"] for r in counts}, shards)
    places = rows.select("_key", plan.place(F.col("_block"), F.col("rank")).alias("_place"))
    # Repeated ids are told apart by number; the comparison is no join key, so texts move once, by id.
    places = places.withColumn("_copy", F.expr("row_number() over (partition by _key order by _place)"))
    texts = documents.drop("shard", "slot").withColumn("_id", key)
    texts = texts.withColumn("_number", F.expr("row_number() over (partition by _id order by _id)"))
    joined = texts.join(places, (F.col("_id") == F.col("_key")) & (F.col("_number") - F.col("_copy") == 0))
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    moved = joined.select(
        *columns, F.col("_place.target").cast("int").alias("shard"), F.col("_place.position").alias("slot")
    )
    return moved, changed


def rewrite_shards(resharded: DataFrame, changed: set[int], folder: str | None = None) -> DataFrame:
    """Write the changed shards' files (one folder for each shard) and read them back.

    Shards that keep exactly their rows are not written. Without `folder` a new one is made under the
    cluster's shared folder.
    """
    folder = folder or fresh_dir(resharded.sparkSession, "shards")
    kept = resharded.where(F.col("shard").isin(sorted(changed)))
    kept.write.partitionBy("shard").mode("error").parquet(folder)
    schema = resharded.schema
    return resharded.sparkSession.read.schema(schema).parquet(folder).select(*schema.names)
