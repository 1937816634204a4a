"""Removal of long passages that an earlier document already has.

Every word covered by a window of `window` words that also occurs in a document with a smaller doc_id is
removed; windows are judged on the texts as given. The search has two steps:

1. Anchors. Short word sequences are hashed only at word positions whose remainder modulo a period lies
   in a difference cover. For any two positions some common shift brings both into the cover, so two
   equal windows always share an anchor, though only about a fifth of the positions are hashed.
2. Extension. Around anchors that occur in several documents, whole windows are compared by 64-bit hash,
   and the smallest doc_id that has a window keeps it.

Before each shuffle a task settles what it can among its own rows and sends one document for each hash,
so a passage that a third of the corpus shares never gathers in one task.

Words are runs of bytes other than ASCII white space, unchanged. A null text stays null and has no words;
texts shorter than a window are kept whole. Rows with a null doc_id are kept whole too. Rows that repeat a
doc_id count as one document and do not remove each other's words.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postline.llm import hashing

PERIOD_SHARE = 0.62


def difference_cover(period: int) -> list[int]:
    """A smallest set of remainders whose pairwise differences are all remainders modulo `period`."""

    def grow(chosen: list[int], missing: set[int], size: int):
        if not missing:
            return chosen
        left = size - len(chosen)
        if left == 0 or len(missing) > 2 * sum(range(len(chosen), size)):
            return None
        for value in range(chosen[-1] + 1, period):
            fresh = {d % period for c in chosen for d in (value - c, c - value)}
            if found := grow([*chosen, value], missing - fresh, size):
                return found
        return None

    return next(filter(None, (grow([0], set(range(1, period)), k) for k in itertools.count(1))))


def _settled(keys, documents, places, keep: str) -> pa.RecordBatch:
    """Rows (key, doc_id, place, settled) of one batch, with what the batch itself decides.

    Among equal keys only the smallest document's rows keep the key. The others are settled: they travel
    under keys of their own, which nothing else has. With `keep` = "all" the smallest document's rows are
    settled as well if another document of the batch has the key.
    """
    order = np.lexsort((documents, keys))
    keys, documents, places = keys[order], documents[order], places[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    later = documents != documents[first][group]
    settled = later
    if keep == "all":
        settled = (np.bincount(group, later, len(first)) > 0)[group]
    own = hashing.mix(documents.astype(np.uint64) + hashing.mix(places.astype(np.uint64), seed=3), seed=4)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.where(later, own, keys).view(np.int64)),
            pa.array(documents),
            pa.array(places.astype(np.int32)),
            pa.array(settled),
        ],
        names=["key", "doc_id", "place", "settled"],
    )


_ROWS = "key long, doc_id long, place int, settled boolean"


def _anchors(documents: DataFrame, window: int, period: int) -> DataFrame:
    length = window - period + 1
    covered = np.zeros(period, dtype=bool)
    covered[difference_cover(period)] = True

    def anchors(batches):
        for batch in batches:
            found = []
            for ids, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), batch["doc_id"].to_pylist()):
                starts, _, words = hashing.word_hashes(data)
                first = np.searchsorted(starts, bounds)
                document = np.repeat(np.arange(len(ids)), np.diff(first))
                hashes = hashing.window_hashes(words, length)
                place = np.arange(len(hashes)) - first[document[: len(hashes)]]
                size = np.diff(first)[document[: len(hashes)]]
                good = np.flatnonzero(covered[place % period] & (place + length <= size) & (size >= window))
                found.append((hashes[good], np.asarray(ids)[document[good]], place[good]))
            if found:
                yield _settled(*map(np.concatenate, zip(*found)), keep="all")

    return documents.mapInArrow(anchors, _ROWS)


def _windows(candidates: DataFrame, window: int, period: int) -> DataFrame:
    def windows(batches):
        for batch in batches:
            found = []
            batch = batch.filter(batch["places"].is_valid())
            rows = list(zip(batch["doc_id"].to_pylist(), batch["places"]))
            for kept, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), rows):
                starts, _, words = hashing.word_hashes(data)
                first = np.searchsorted(starts, bounds)
                # Window starts within reach of an anchor: +1 where a reach begins, -1 after it ends.
                reach = np.zeros(len(words) + 1, dtype=np.int32)
                for (_, places), begin, end in zip(kept, first, first[1:]):
                    places = places.values.to_numpy() + begin
                    places = places[places < end]
                    np.add.at(reach, np.maximum(places - period + 1, begin), 1)
                    np.add.at(reach, places + 1, -1)
                document = np.repeat(np.arange(len(kept)), np.diff(first))
                hashes = hashing.window_hashes(words, window)
                inside = np.arange(len(hashes)) + window <= first[1:][document[: len(hashes)]]
                good = np.flatnonzero((np.cumsum(reach)[: len(hashes)] > 0) & inside)
                ids = np.array([key for key, _ in kept], dtype=np.int64)
                found.append((hashes[good], ids[document[good]], good - first[document[good]]))
            if found:
                yield _settled(*map(np.concatenate, zip(*found)), keep="later")

    return candidates.mapInArrow(windows, _ROWS)


def _cut(text: bytes | None, places, window: int) -> tuple[bytes | None, int, int]:
    """(text without the words that the windows cover, its words before, words removed)."""
    if text is None:
        return None, 0, 0
    starts, ends = hashing.word_bounds(np.frombuffer(text, dtype=np.uint8))
    if places is None:
        return text, len(starts), 0
    cover = np.zeros(len(starts) + window + 1, dtype=np.int32)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + window, -1)
    gone = np.cumsum(cover)[: len(starts)] > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    kept, at = [], 0
    for first, last in zip(edge[::2], edge[1::2]):
        kept.append(text[at : starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]]), len(starts), int(gone.sum())


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """`documents` with their repeated passages cut out of `text`, plus n_words and n_removed.

    All other columns stay as they are; columns named n_words or n_removed are replaced. White space
    around a cut stays, so the words that are left do not run together.
    """
    period = max(1, round(window * PERIOD_SHARE))
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    same = Window.partitionBy("key")
    shared = (
        _anchors(texts, window, period)
        .withColumn("settled", F.col("settled") | (F.min("doc_id").over(same) < F.max("doc_id").over(same)))
        .where("settled")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    # Both joins read the texts the same way, so Spark shuffles them once.
    near = documents.select("doc_id", "text").join(shared, "doc_id", "left")
    near = near.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "places")
    repeated = (
        _windows(near, window, period)
        .withColumn("settled", F.col("settled") | (F.min("doc_id").over(same) < F.col("doc_id")))
        .where("settled")
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("_places"))
    )

    @F.arrow_udf("text binary, n_words long, n_removed long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = [
            _cut(text, found.values.to_numpy() if found.is_valid else None, window)
            for text, found in zip(texts.to_pylist(), places)
        ]
        columns = zip(*rows) if rows else ([], [], [])
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["text", "n_words", "n_removed"]
        )

    joined = documents.join(repeated, "doc_id", "left")
    done = joined.withColumn("_cut", cut(F.col("text").cast("binary"), F.col("_places")))
    others = [F.col(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return done.withColumn("text", F.col("_cut.text").cast("string")).select(
        *others, F.col("_cut.n_words"), F.col("_cut.n_removed")
    )
