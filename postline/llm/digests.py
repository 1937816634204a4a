"""SHA-256 digests of long ordered lists of ids."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digests_of_ids(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """`keys` and `digest`: the SHA-256 in hex of each group's `value`s, ascending and joined by commas.

    `keys` and `value` are longs without nulls. A digest must read its ids in order. So every task first joins
    the ids of its own range of the sorted rows to texts, which then pass through the digest one by one: a group
    of any size needs the memory of one text.
    """
    columns = [*keys, value]

    def texts(batches):
        for batch in batches:
            ids = batch.column(len(keys)).to_pylist()
            groups = list(zip(*(batch.column(k).to_pylist() for k in range(len(keys)))))
            begins = [k for k in range(len(ids)) if k == 0 or groups[k] != groups[k - 1]]
            spans = list(zip(begins, [*begins[1:], len(ids)]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([groups[a][k] for a, _ in spans], pa.int64()) for k in range(len(keys))),
                    pa.array([ids[a] for a, _ in spans], pa.int64()),
                    pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string()),
                ],
                names=[*columns, "ids"],
            )

    def digests(batches):
        group, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(k).to_pylist() for k in (*range(len(keys)), len(keys) + 1))):
                if key == group:
                    digest.update(b",")
                else:
                    if group is not None:
                        done.append((*group, digest.hexdigest()))
                    group, digest = key, hashlib.sha256()
                digest.update(text.encode())
            yield result(done)
        if group is not None:
            yield result([(*group, digest.hexdigest())])

    def result(done):
        parts = list(zip(*done)) or [()] * (len(keys) + 1)
        kinds = [pa.int64()] * len(keys) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(p, t) for p, t in zip(parts, kinds)], names=[*keys, "digest"])

    schema = ", ".join(f"{c} long" for c in columns)
    ordered = rows.select(*(F.col(c).cast("long") for c in columns)).repartitionByRange(*columns).sortWithinPartitions(*columns)
    joined = ordered.mapInArrow(texts, f"{schema}, ids string").repartition(*keys).sortWithinPartitions(*columns)
    return joined.mapInArrow(digests, ", ".join([*(f"{k} long" for k in keys), "digest string"]))
