"""Document fingerprints by order MinHash, which reflect edit distance rather than shared content alone.

Every k-mer of the text's UTF-8 bytes is numbered by how often it occurred before, so repeats count. Each
k-mer with its number gets a pseudo-random value; the values fall into bins, and every bin selects its
minimal ones, puts them back into text order and hashes that tuple. Two texts agree in a bin only if they
share the selected k-mers in the same order.

Texts shorter than a k-mer count as one k-mer. Empty and null texts share one fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm import hashing

KMER = 16
BINS = 128
SELECTED = 2
_DIGITS = 4
_BYTE_VALUES = hashing.mix(np.arange(256, dtype=np.uint64), seed=9)


def _occurrences(kmers: np.ndarray) -> np.ndarray:
    """How often each k-mer occurred before."""
    number = np.zeros(len(kmers), dtype=np.uint64)
    ordered = np.sort(kmers)
    # Only k-mers that begin like a repeated one are put in order with their positions.
    begins = np.zeros(1 << 16, dtype=bool)
    begins[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(48)] = True
    at = np.flatnonzero(begins[kmers >> np.uint64(48)])
    at = at[np.argsort(kmers[at], kind="stable")]
    new = np.ones(len(at), dtype=bool)
    new[1:] = kmers[at[1:]] != kmers[at[:-1]]
    first = np.flatnonzero(new)
    number[at] = np.arange(len(at)) - first[np.cumsum(new) - 1]
    return number


def _selection(kmers: np.ndarray) -> np.ndarray:
    """One 16-bit value for each bin, 0 for a bin without k-mers.

    A k-mer's value depends on the k-mer and its number alone, not on the text's length.
    """
    n = len(kmers)
    values = hashing.mix(kmers + _occurrences(kmers), seed=21)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    ordered = np.sort(values)
    begin = np.append(np.searchsorted(ordered, np.arange(BINS, dtype=np.uint64) << shift), n)
    filled = begin[:-1] < begin[1:]
    largest = np.zeros(BINS, dtype=np.uint64)
    largest[filled] = ordered[np.minimum(begin[:-1] + SELECTED, begin[1:])[filled] - 1]
    place = np.flatnonzero(values <= largest[(values >> shift).astype(np.int64)])
    place = place[np.argsort(values[place], kind="stable")]
    first = np.searchsorted(values[place] >> shift, np.arange(BINS + 1, dtype=np.uint64))
    chosen = np.full((BINS, SELECTED), n, dtype=np.int64)
    for k in range(SELECTED):
        has = first[:-1] + k < first[1:]
        chosen[has, k] = place[first[:-1][has] + k]
    chosen.sort(axis=1)
    padded = np.append(kmers, np.uint64(1))
    out = np.zeros(BINS, dtype=np.uint64)
    for k in range(SELECTED):
        out = hashing.mix(out + padded[chosen[:, k]], seed=30 + k)
    out = np.maximum(out >> np.uint64(48), np.uint64(1))
    return np.where(filled, out, np.uint64(0)).astype(">u2")


def fingerprint_text(text: bytes | None) -> str:
    data = _BYTE_VALUES[np.frombuffer(text or b"", dtype=np.uint8)]
    if not len(data):
        return "0" * (BINS * _DIGITS)
    return _selection(hashing.window_hashes(data, min(KMER, len(data)))).tobytes().hex()


def order_minhash(text: Column) -> Column:
    """The fingerprint: four hexadecimal digits for each bin."""

    @F.arrow_udf("string")
    def fingerprint(column: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_text, column.to_pylist()), pa.string())

    return fingerprint(F.coalesce(text, F.lit("")).cast("binary"))


def likeness(one: Column, other: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those that either text fills; 1 for two empty ones."""

    @F.arrow_udf("double")
    def share(one: pa.Array, other: pa.Array) -> pa.Array:
        x, y = (
            np.frombuffer("".join(c.to_pylist()).encode(), dtype=f"S{_DIGITS}").reshape(-1, BINS) for c in (one, other)
        )
        empty = (x == b"0" * _DIGITS) & (y == b"0" * _DIGITS)
        filled = (~empty).sum(axis=1)
        same = ((x == y) & ~empty).sum(axis=1)
        return pa.array(np.where(filled > 0, same / np.maximum(filled, 1), 1.0))

    return share(one, other)


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the document with the next larger doc_id.

    The last document is followed by the first. Documents are dealt out by ranges of doc_id; the first of
    every range also goes to the range before it, so neighbours always meet. Of rows that share a doc_id one
    follows the other; rows without one come first.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("at"), "text"
    )
    steps = [k / parts for k in range(1, parts)] or [0.5]
    cuts = rows.agg(F.percentile_approx("at", steps, 10 * parts)).first()[0]
    bounds = np.array(cuts or [], dtype=np.int64)

    @F.arrow_udf("int")
    def span(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, at.to_numpy(), side="left").astype(np.int32))

    rows = rows.withColumn("part", span("at"))
    heads = sorted((r.part, r.at) for r in rows.groupBy("part").agg(F.min("at").alias("at")).collect())
    if not heads:
        return documents.select(F.col("doc_id").cast("long"), "text", F.col("text").alias("next_text"))
    before = [heads[k - 1][0] for k in range(len(heads))]
    again = spark.createDataFrame([(at, part) for (_, at), part in zip(heads, before)], "at long, part int")
    copies = rows.drop("part").join(F.broadcast(again), "at").dropDuplicates(["at"])
    everything = rows.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
    dealt = everything.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "copy", "at")

    def follow(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch if last is None else pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            now, after = batch.slice(0, batch.num_rows - 1), batch.slice(1)
            real = pa.array(~now["copy"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [now["doc_id"], now["text"], after["text"]], names=["doc_id", "text", "next_text"]
            ).filter(real)

    columns = dealt.select("doc_id", "text", "copy")
    return columns.mapInArrow(follow, "doc_id long, text string, next_text string")
