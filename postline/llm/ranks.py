"""Ranks within groups without gathering a group, and placement of ranked rows by a small plan."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from postline.llm.common import stored


def ranked(df: DataFrame, key: str, name: str) -> DataFrame:
    """`df` with `rank`, the row's number from 0 among all rows with its `key` (a long, 0 or more).

    Every task numbers its own rows, and each (task, key) gets the count of that key in earlier tasks. So a
    key that most rows share is still numbered by all tasks together. The numbered rows are stored before
    they are used, which fixes their order.
    """

    def number(batches):
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            keys = batch[key].to_numpy()
            order = np.argsort(keys, kind="stable")
            names, first, count = np.unique(keys[order], return_index=True, return_counts=True)
            begin = np.array([seen.get(k, 0) for k in names.tolist()], dtype=np.int64)
            nth = np.empty(len(keys), dtype=np.int64)
            nth[order] = np.arange(len(keys)) - np.repeat(first - begin, count)
            seen.update(zip(names.tolist(), (begin + count).tolist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), task, dtype=np.int32)), pa.array(nth)],
                names=[*batch.schema.names, "_task", "_nth"],
            )

    schema = StructType([*df.schema.fields]).add("_task", IntegerType()).add("_nth", LongType())
    rows = stored(df.mapInArrow(number, schema), name)
    earlier = (
        rows.groupBy("_task", key)
        .agg(F.count("*").alias("_count"))
        .withColumn("_before", F.expr(f"sum(_count) over (partition by {key} order by _task) - _count"))
        .drop("_count")
    )
    return rows.join(earlier, ["_task", key]).withColumn("rank", F.col("_nth") + F.col("_before")).drop(
        "_task", "_nth", "_before"
    )


@dataclass
class Plan:
    """Runs of ranks of a key and where they go; kept small by working on counts, never on rows.

    A run's rows go to target + step * k at position + (1 - step) * k, for k = 0, 1, ... along the run.
    """

    step: int
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)

    def add(self, key: int, rank: int, target: int, position: int) -> None:
        self.runs.append((key, rank, target, position))

    def place(self, key: Column, rank: Column) -> Column:
        """struct(target, position) of a ranked row."""
        runs = np.array(sorted(self.runs) or [(0, 0, 0, 0)], dtype=np.int64)
        names, first = np.unique(runs[:, 0], return_index=True)
        last, step = np.append(first[1:], len(runs)), self.step

        @F.arrow_udf("target long, position long")
        def find(keys: pa.Array, ranks: pa.Array) -> pa.Array:
            keys, ranks = keys.to_numpy(), ranks.to_numpy()
            target, position = np.empty((2, len(keys)), dtype=np.int64)
            for name in np.unique(keys):
                k = np.searchsorted(names, name)
                own, rows = runs[first[k] : last[k]], np.flatnonzero(keys == name)
                run = own[np.searchsorted(own[:, 1], ranks[rows], side="right") - 1]
                along = ranks[rows] - run[:, 1]
                target[rows] = run[:, 2] + step * along
                position[rows] = run[:, 3] + (1 - step) * along
            return pa.StructArray.from_arrays([pa.array(target), pa.array(position)], names=["target", "position"])

        return find(key, rank)
