"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

A document's set holds its distinct runs of five words (A-Z lower-cased; a shorter text counts as one
run). Documents link when intersection / union reaches the threshold, and the result is each document's
connected component. Filtering by several global token orders finds every link without comparing all
documents:

* Two linked sets must share a token among the first n - ceil(t * n) + 1 of each, whatever the global
  order of tokens. The first order puts tokens by how many documents have them, rarest first. Counts are
  taken for a fixed share of the hash space; tokens outside it come last. Most documents fill their
  prefix with tokens that nobody else has and are done.
* Pairs that meet there must also share prefix tokens under two more orders before whole sets are
  compared.

Inside a group of very many near copies not all pairs are tried. First every document meets a few
neighbours in the group, and the links found merge into components. Components that still share prefix tokens
are then gathered in clusters, each document once, whatever the number of tokens it shares. A task holds one
block of a cluster, or two, and compares the documents of different components: an upper bound from the token
counts by hash part rules out most pairs, the others are verified on the spot, and only links that join two
components leave the task. So no link between components is lost, and what is sent grows with the documents,
not with their pairs.

Texts without words (null or empty) have an empty set and link with nothing. Equal sets always link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm import hashing
from postline.llm.common import checkpointed, stored
from postline.llm.components import connected_components

WORDS = 5
COUNTED_SHARE = 0.4
REACH = 4
PARTS = 256
# Sets of a cluster are compared in blocks of about this size.
BLOCK_BYTES = 16 << 20


def _shingles(data: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of every text."""
    starts, _, words = hashing.word_hashes(data)
    first = np.searchsorted(starts, bounds)
    hashes = hashing.window_hashes(words, length)
    sets = []
    for begin, end in zip(first, first[1:]):
        if end - begin >= length:
            found = np.sort(hashes[begin : end - length + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > begin:
            sets.append(hashing.window_hashes(words[begin:end], int(end - begin)))
        else:
            sets.append(words[:0])
    return sets


def prefix_size(n, percent: int):
    return n - (percent * n + 99) // 100 + 1


def _profiles(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, n (set size), and the tokens whose document counts decide the first order."""
    limit = np.uint64(int(COUNTED_SHARE * 2**64))

    def profile(batches):
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for ids, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), keys, hashing.LOWER_ASCII):
                sets = _shingles(data, bounds, length)
                size = np.array([len(s) for s in sets])
                counted = np.array([np.searchsorted(s, limit) for s in sets])
                # Short sets with few counted tokens are filled up to their prefix.
                taken = np.where(size > 0, np.maximum(counted, prefix_size(size, percent)), 0)
                tokens = np.concatenate([s[:k] for s, k in zip(sets, taken)]).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)),
                    ],
                    names=["doc_id", "n", "tokens"],
                )

    return texts.mapInArrow(profile, "doc_id long, n long, tokens array<long>")


def _rarest(profiles: DataFrame, percent: int) -> DataFrame:
    """(token, doc_id, n) for the prefix of every set that shares prefix tokens."""
    boundary = int(COUNTED_SHARE * 2**64)
    boundary = boundary if boundary < 2**63 else boundary - 2**64
    rows = profiles.select("doc_id", "n", F.size("tokens").alias("taken"), F.explode("tokens").alias("token"))
    rows = rows.withColumn("documents", F.expr("count(*) over (partition by token)"))
    outside = f"(token < 0 or token >= {boundary})" if boundary >= 0 else f"(token < 0 and token >= {boundary})"
    # Tokens outside the counted share come last, in plain hash order, as their counts are not complete.
    rank = F.expr(f"if({outside}, {2**62}, documents)")
    shared = (
        rows.where((F.col("documents") > 1))
        .groupBy("doc_id", "n", "taken")
        .agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "token"))).alias("common"))
    )
    # Tokens of one document only come first and leave this much room. (A set that had to be filled up took
    # no more than its prefix, so all its common tokens have room.)
    room = F.col("n") - F.floor((percent * F.col("n") + 99) / 100) + 1 - (F.col("taken") - F.size("common"))
    return (
        shared.withColumn("room", room)
        .where("room > 0")
        .select(F.explode(F.expr("slice(common, 1, cast(room as int)).token")).alias("token"), "doc_id", "n")
    )


def _sets(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, the set as binary 64-bit hashes, and a signature of equal sets."""

    def build(batches):
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for ids, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), keys, hashing.LOWER_ASCII):
                sets = _shingles(data, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "tokens"],
                )

    return texts.mapInArrow(build, "doc_id long, tokens binary").withColumn("signature", F.sha2("tokens", 256))


def _neighbours(prefixes: DataFrame, percent: int) -> DataFrame:
    """(a, b) pairs of documents that are at most REACH apart among those with a common prefix token."""
    rows = prefixes.select("token", "doc_id", "n").repartition("token").sortWithinPartitions("token", F.xxhash64("doc_id"))

    def pairs(batches):
        kept = None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            old = 0 if kept is None else len(kept[0])
            if kept is not None:
                columns = [np.concatenate(pair) for pair in zip(kept, columns)]
            token, document, size = columns
            out = []
            for k in range(1, min(REACH, len(token) - 1) + 1):
                right = np.arange(max(old, k), len(token))
                left = right - k
                both, small = size[left] + size[right], np.minimum(size[left], size[right])
                good = (token[left] == token[right]) & (100 * small >= percent * (both - small))
                out.append(np.sort(np.stack([document[left[good]], document[right[good]]], axis=1), axis=1))
            if out:
                pair = np.unique(np.concatenate(out), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], names=["a", "b"])
            kept = [c[-REACH:] for c in columns]

    return rows.mapInArrow(pairs, "a long, b long").where("a != b").distinct()


def _clusters(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, component, cluster) of the documents that share a prefix token with another component."""
    rows = prefixes.select("token", "doc_id").join(labels, "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id"))
    tokens = rows.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("_most"))
    apart = rows.join(tokens.where("least < _most"), "token").select("doc_id", "component", "least").distinct()
    apart = stored(apart, "components-apart")
    clusters = connected_components(apart.select("least", "component").distinct())
    clusters = clusters.select(F.col("id").alias("component"), F.col("component").alias("cluster"))
    return apart.select("doc_id", "component").distinct().join(clusters, "component")


def _apart(labels: np.ndarray, side: np.ndarray):
    """Positions of all pairs with a document outside the largest component, in bounded chunks.

    Only pairs across the two blocks are given if there are two.
    """
    m = len(labels)
    _, group = np.unique(labels, return_inverse=True)
    most = np.bincount(group).argmax()
    rest = np.flatnonzero(group != most)
    across = side.any() and not side.all()
    rows = max(1, (1 << 16) // m)
    for at in range(0, len(rest), rows):
        left = np.repeat(rest[at : at + rows], m)
        right = np.tile(np.arange(m), len(left) // m)
        keep = (group[left] != group[right]) & ((group[right] == most) | (left < right))
        if across:
            keep &= side[left] != side[right]
        yield left[keep], right[keep]


def _joins(sets: list[np.ndarray], labels: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between different components, one for every two components that they join."""
    size, shift = np.array([len(s) for s in sets]), np.uint64(64 - PARTS.bit_length() + 1)
    parts = np.zeros((len(sets), PARTS), dtype=np.uint8)
    for row, tokens in zip(parts, sets):
        row[:] = np.minimum(np.bincount((tokens >> shift).astype(np.int64), minlength=PARTS), 255)
    full = parts.max(axis=1, initial=0) == 255
    merged = {}

    def find(label: int) -> int:
        while label in merged:
            label = merged[label]
        return label

    found = []
    for left, right in _apart(labels, side):
        small, both = np.minimum(size[left], size[right]), size[left] + size[right]
        good = 100 * small >= percent * (both - small)
        left, right, both = left[good], right[good], both[good]
        most = np.minimum(parts[left], parts[right]).sum(axis=1, dtype=np.int64)
        # Counts stop at 255, where they bound nothing.
        good = (full[left] & full[right]) | (100 * most >= percent * (both - most))
        for a, b in zip(left[good].tolist(), right[good].tolist()):
            one, other = find(int(labels[a])), find(int(labels[b]))
            if one != other and _reaches(sets[a], sets[b], percent):
                merged[one] = other
                found.append((a, b))
    return found


def _links_between(clusters: DataFrame, sets: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """(a, b) links that join all components of a cluster which any link joins."""
    rows = clusters.join(sets.select("doc_id", "tokens"), "doc_id")
    sizes = clusters.join(sets.select("doc_id", F.octet_length("tokens").alias("_bytes")), "doc_id")
    blocks = sizes.groupBy("cluster").agg(F.ceil(F.sum("_bytes") / block_bytes).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    rows = rows.join(blocks, "cluster").withColumn("block", block).withColumn("_other", other)
    key = F.xxhash64("cluster", F.least("block", "_other"), F.greatest("block", "_other"))
    rows = rows.select(key.alias("work"), "doc_id", "component", (F.col("block") > F.col("_other")).alias("side"), "tokens")
    rows = rows.repartition("work").sortWithinPartitions("work")

    def joins(batches):
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            work = kept["work"].to_numpy()
            begins = [0, *(np.flatnonzero(work[1:] != work[:-1]) + 1).tolist()]
            for begin, end in zip(begins, begins[1:]):
                yield from found(kept.slice(begin, end - begin))
            kept = kept.slice(begins[-1])
        if kept is not None:
            yield from found(kept)

    def found(rows):
        labels = rows["component"].to_numpy()
        if len(labels) < 2 or (labels == labels[0]).all():
            return
        tokens = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in rows["tokens"]]
        pairs = _joins(tokens, labels, rows["side"].to_numpy(), percent)
        ids = rows["doc_id"].to_numpy()
        pairs = ids[np.array(pairs, dtype=np.int64).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return rows.mapInArrow(joins, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("other"))

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["one"], batch["other"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                keep.append(_reaches(x, y, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(verify, "a long, b long")


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    # The sets are sorted by hash: their beginnings and their ends are prefixes under two more orders.
    p, q = prefix_size(len(x), percent), prefix_size(len(y), percent)
    for u, v in ((x[:p], y[:q]), (x[-p:], y[-q:])):
        if not np.isin(u, v, assume_unique=True, kind="sort").any():
            return False
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def near_duplicates(
    documents: DataFrame, percent: int = 75, words: int = WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Rows with a null doc_id are left out; rows that repeat a doc_id give one result each.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    profiles = _profiles(texts, words, percent)
    prefixes = stored(_rarest(profiles, percent), "shingle-prefixes")
    sets = stored(_sets(texts.join(prefixes.select("doc_id").distinct(), "doc_id"), words), "shingle-sets")
    first = sets.groupBy("signature").agg(F.min("doc_id").alias("first"))
    equal = checkpointed(sets.select("doc_id", "signature").distinct().join(first, "signature").select("first", "doc_id"))
    # One document stands for all with the same set.
    alone = equal.where("first = doc_id").select("doc_id")
    prefixes, sets = prefixes.join(alone, "doc_id"), sets.join(alone, "doc_id").dropDuplicates(["doc_id"])
    links = equal.where("first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = checkpointed(_linked(_neighbours(prefixes, percent), sets, percent))
    labels = connected_components(found).withColumnRenamed("id", "doc_id")
    clusters = stored(_clusters(prefixes, labels), "components-apart")
    found = found.union(checkpointed(_links_between(clusters, sets, percent, block_bytes)))
    components = connected_components(links.union(found)).withColumnRenamed("id", "doc_id")
    sizes = profiles.select("doc_id", F.col("n").alias("n_shingles"))
    return sizes.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
