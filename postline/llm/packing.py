"""Packing of tokenized documents into full training sequences by best fit.

Documents and the gaps that are left in open sequences are kept sorted by length. Round by round, the
longest documents that are left go to their successors among the gaps, the smallest that hold them;
documents and gaps of equal length are matched by rank, and the gaps shrink. As equal lengths are
interchangeable, the sorted lists are held as counts for each length (at most the sequence length of
them, however many documents there are), and the rows find their places by their ranks, in parallel.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from contextlib import contextmanager
from pathlib import Path
from threading import Timer
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.ranks import Plan, ranked

CACHED_WORDS = 600_000
IDLE_SECONDS = 5
_CLOSING = ",.;:!?#$%&*|)"


class _Words(dict):
    """Token ids (as bytes) of words; a word is encoded when it is first met.

    Closing punctuation after a letter or digit and ASCII capitals never change the other tokens, so such
    words are put together from known ones. Only the tokenizer's added tokens tell capitals apart, so words that
    hold one in any case are encoded as they are. Once the cache is full it keeps the words it has.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.added = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_CLOSING)
        if stem != word and stem and stem[-1].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word != (lower := word.lower()) and not any(token in lower for token in self.added):
            ids = self[lower]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 40 and len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


@contextmanager
def _known_words(definition: str):
    """The words that this worker process knows, kept from one task to the next.

    If no task needs them for `IDLE_SECONDS` they are forgotten, so that later jobs have the memory.
    """
    from tokenizers import Tokenizer

    process = sys.modules.setdefault("postline_known_words", ModuleType("postline_known_words"))
    known = getattr(process, "known", None)
    if known:
        process.forget.cancel()
    if not known or known[0] != definition:
        known = definition, _Words(Tokenizer.from_str(definition))
    try:
        yield known[1]
    finally:
        process.known = known
        process.forget = Timer(IDLE_SECONDS, setattr, (process, "known", None))
        process.forget.daemon = True
        process.forget.start()


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of every text, ended by `end_id` and cut into pieces of at most `capacity`.

    Gives doc_id, piece (from 0), start (ids of the document before it), length and ids (little-endian
    unsigned 32-bit). A null text is an empty one. The tokenizer must drop white space, lower-case text and
    keep letters, digits and punctuation apart, as word-end vocabularies do; so words are encoded once for each task.
    """
    definition = Path(tokenizer_file).read_text()

    def pieces(batches):
        end = np.array([end_id], dtype="<u4").tobytes()
        with _known_words(definition) as words:
            for batch in batches:
                rows, size = [], 0
                for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = b"".join(map(words.__getitem__, (text.as_py() or "").replace("\n", " ").split(" "))) + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((key, start // (4 * capacity), start // 4, len(piece) // 4, piece))
                    size += len(ids)
                    if size > 1 << 22:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows):
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Where the pieces of every length go, from how many there are of each (target: sequence)."""
    plan, gaps, held, opened = Plan(step=1), [], {}, 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                # No gap holds this length: open as many sequences as its pieces fill.
                new = -(-left // (capacity // length))
                insort(gaps, capacity)
                held[capacity] = [(opened, new)]
                opened += new
                continue
            gap = gaps[at]
            first, size = held[gap].pop()
            used = min(left, size)
            plan.add(length, rank, first, capacity - gap)
            if used < size:
                held[gap].append((first + used, size - used))
            if not held[gap]:
                del held[gap], gaps[at]
            if gap > length:
                if gap - length not in held:
                    insort(gaps, gap - length)
                    held[gap - length] = []
                held[gap - length].append((first, used))
            left, rank = left - used, rank + used
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (any rows with a `length` from 1 to `capacity`) with sequence_id and offset.

    Offsets are gapless from 0 in every sequence. Columns of those names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = ranked(pieces, "length", "pieces")
    lengths = rows.groupBy("length").agg(F.count("*").alias("pieces")).collect()
    place = best_fit({r.length: r.pieces for r in lengths}, capacity).place(F.col("length"), F.col("rank"))
    placed = rows.withColumn("_place", place)
    return placed.select(
        *pieces.columns, F.col("_place.target").alias("sequence_id"), F.col("_place.position").alias("offset")
    )
