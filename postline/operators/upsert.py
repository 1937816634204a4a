"""Latest-value tables: what an upsert keyed on a primary key leaves behind.

Reducing to the latest row per key is a `max_by` aggregate, which combines on each executor
before the shuffle; a key holding many updates costs one partial result per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def latest_by(
    df: DataFrame, key_cols: list[str], order_cols: list[Column | str], value_cols: list[str]
) -> DataFrame:
    """One row per key: the values of the row with the greatest `order_cols` (a total order)."""
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    row = F.struct(*[F.col(c).alias(c) for c in value_cols])
    return df.groupBy(*key_cols).agg(F.max_by(row, order).alias("_latest")).select(*key_cols, "_latest.*")


def record_position(timestamp: str = "timestamp", partition: str = "partition", offset: str = "offset") -> list[Column]:
    """Order of topic records: append time, then partition, then offset. A stored row without a
    position (one that predates the log) sorts before every record."""
    return [
        F.coalesce(F.unix_micros(F.col(timestamp)), F.lit(_LOWEST)),
        F.coalesce(F.col(partition).cast("long"), F.lit(_LOWEST)),
        F.coalesce(F.col(offset), F.lit(_LOWEST)),
    ]


def upsert_latest(
    table: DataFrame,
    updates: DataFrame,
    key_cols: list[str],
    value_cols: list[str],
    position_cols: tuple[str, str, str] = ("pos_timestamp", "pos_partition", "pos_offset"),
) -> DataFrame:
    """Insert or replace rows of `table` by key with `updates`, keeping for each key the row with
    the greatest stored position. Both frames carry the key, value and position columns; an older
    update never overwrites a newer row and replaying updates changes nothing."""
    cols = [*key_cols, *value_cols, *position_cols]
    both = table.select(*cols).unionByName(updates.select(*cols))
    order = record_position(*position_cols)
    return latest_by(both, key_cols, order, [*value_cols, *position_cols])


def newer_rows(
    table: DataFrame,
    updates: DataFrame,
    key: str = "language",
    value_cols: tuple[str, ...] = ("words", "created_at"),
    position_cols: tuple[str, str, str] = ("pos_timestamp", "pos_partition", "pos_offset"),
) -> DataFrame:
    """The rows that upserting `updates` writes: each key's latest update, unless `table` holds it or a later one."""
    order = record_position(*position_cols)
    latest = latest_by(updates, [key], order, [*value_cols, *position_cols]).withColumn("_new", F.struct(*order))
    held = table.select(key, F.struct(*order).alias("_held"))
    return latest.join(held, key, "left").where("_held is null or _new > _held").drop("_new", "_held")
