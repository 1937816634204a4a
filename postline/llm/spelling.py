"""Groups of spelling variants: words of a corpus that are one edit apart, led by the most frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. Near words agree in
their first half or in their last half, so the vocabulary is dealt into lists of words that share one of the two.
A list is sorted and searched by dynamic programming: the rows of the edit matrix for a beginning are computed
once for all words that share it, only the three cells next to the diagonal are kept, and a stretch of the list
whose shared beginning is already two edits away is skipped as a whole. All words of many lists are looked up
together, one column of characters after the other.

Lists of more than `LIST_CHARACTERS` are dealt again by halves of their halves, and so on down to single
characters, where a list holds at most the words that differ in one place. So no list outgrows a task, and no
near pair is lost.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm import hashing
from postline.llm.common import checkpointed, stored

MIN_LENGTH = 5
MIN_COUNT = 3
LIST_CHARACTERS = 1_000_000
# Words looked up at a time within a task.
LOOKUPS = 10_000
# The columns that name a list.
_LIST = ["pieces", "size", "piece", "begin", "end"]
# Word characters in Latin-1, A-Z already lower-cased.
_OTHER = np.ones(256, dtype=bool)
_OTHER[[*range(97, 123), *range(0xC0, 0x100)]] = False


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): how often each run of the letters A-Z, a-z and U+00C0 to U+00FF occurs, A-Z lower-cased.

    Runs of fewer than `min_length` characters are left out. Null and empty texts have no words.
    """

    def count(batches):
        for batch in batches:
            # Every character outside Latin-1 becomes a question mark, so that characters are bytes.
            texts = ((t.as_py() or "").encode("latin-1", "replace") for t in batch["text"])
            for _, data, _ in hashing.text_blocks(texts, itertools.repeat(None), hashing.LOWER_ASCII):
                starts, ends, hashes = hashing.word_hashes(data, _OTHER)
                long = ends - starts >= min_length
                _, first, n = np.unique(hashes[long], return_index=True, return_counts=True)
                begin, end = starts[long][first].tolist(), ends[long][first].tolist()
                line = data.tobytes().decode("latin-1")
                words = pa.array([line[a:b] for a, b in zip(begin, end)], pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], names=["word", "n"])

    counted = documents.where("text is not null").select(F.col("text").cast("string"))
    return counted.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(words: DataFrame, pieces: Column, piece: Column | None = None) -> DataFrame:
    """A row for each list that a word belongs to: size, piece, begin, end, word, n.

    Words of `size` characters and of one more are compared in `pieces` pieces of a word: a list's words agree
    before the piece (`begin`) and after it (`end`). With `piece` only the pieces within that one are given.
    """
    sizes = F.array(F.col("length"), F.col("length") - 1)
    rows = words.withColumn("size", F.explode(sizes) if piece is None else F.col("size"))
    within = F.sequence(F.lit(0), pieces - 1) if piece is None else F.array(piece * 2, piece * 2 + 1)
    rows = rows.withColumn("piece", F.explode(within)).withColumn("pieces", pieces)
    return (
        rows.withColumn("start", F.expr("cast(size * piece div pieces as int)"))
        .withColumn("stop", F.expr("cast(size * (piece + 1) div pieces as int)"))
        .where("stop > start or piece = pieces - 1")
        .withColumn("begin", F.expr("substring(word, 1, start)"))
        .withColumn("end", F.expr("substring(word, length - (size - stop) + 1, size - stop)"))
    )


def _lists(words: DataFrame, list_characters: int) -> DataFrame:
    """All lists, each of them short enough for a task."""
    words = words.withColumn("length", F.length("word"))
    rows, done = stored(_dealt(words, F.lit(2)), "word-lists"), None
    while True:
        # Pieces of one character can't be cut further, and a few very long words gain nothing by it. There is at
        # most one long list in `list_characters`.
        sizes = rows.groupBy(*_LIST).agg(F.count("*").alias("_words"), F.sum("length").alias("_characters"))
        long = sizes.where((F.col("_characters") > list_characters) & F.expr("_words > 8 and pieces < size")).select(*_LIST)
        long = F.broadcast(stored(long, "long-lists"))
        short = rows.join(long, _LIST, "left_anti")
        done = short if done is None else done.unionByName(short)
        if long.isEmpty():
            return done
        again = rows.join(long, _LIST, "left_semi").select("word", "n", "length", "size", "piece", "pieces")
        rows = stored(_dealt(again, F.col("pieces") * 2, F.col("piece")), "word-lists")


def _near_pairs(codes: np.ndarray, length: np.ndarray, group: np.ndarray):
    """Yields (word, near word, their common beginning) for words of one group that are exactly one edit apart.

    `codes` has a row of characters for each word, filled up with zeros; words are sorted by group and characters.
    """
    m, width = codes.shape
    # The first column in which a word differs from the one before it; -1 where a group begins.
    turn = np.full(m, -1)
    same = np.flatnonzero(group[1:] == group[:-1]) + 1
    turn[same] = (codes[same] != codes[same - 1]).argmax(axis=1)
    begins = np.flatnonzero(turn < 0)
    ends = np.append(begins[1:], m)
    of = np.repeat(np.arange(len(begins)), ends - begins)
    # Where the next stretch begins, for every column: words that differ from the one before up to there.
    edges = [np.append(np.flatnonzero(turn <= column), m) for column in range(width)]
    padded = np.zeros((m, width + 3), dtype=codes.dtype)
    padded[:, 1 : width + 1] = codes
    for at in range(0, m, LOOKUPS):
        # A stretch low..high of the list, looked up for a word, with the row's cells left of, on and right of the
        # diagonal. `common` counts equal first characters.
        word = np.arange(at, min(at + LOOKUPS, m))
        low, high = begins[of[word]], ends[of[word]]
        left, on, right = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
        common = np.zeros(len(word), int)
        for column, edge in enumerate(edges):
            if not len(word):
                break
            first, last = np.searchsorted(edge, low), np.searchsorted(edge, high)
            count = last - first
            again = np.repeat(np.arange(len(word)), count)
            spot = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            low, high, word = edge[spot], edge[spot + 1], word[again]
            left, on, right, common = left[again], on[again], right[again], common[again]
            char, own = codes[low, column], padded[word, column : column + 3]
            # Words that end here are compared as a whole.
            ended = char == 0
            if ended.any():
                gap = length[word[ended]] - column
                cells = np.stack([left[ended], on[ended], right[ended]], axis=1)
                hit = (np.abs(gap) <= 1) & (cells[np.arange(len(gap)), np.clip(gap, -1, 1) + 1] == 1)
                yield word[ended][hit], low[ended][hit], common[ended][hit]
            new_left = np.minimum(left + (char != own[:, 0]), on + 1)
            new_on = np.minimum(np.minimum(on + (char != own[:, 1]), new_left + 1), right + 1)
            new_right = np.minimum(right + (char != own[:, 2]), new_on + 1)
            common = common + ((common == column) & (char == own[:, 1]))
            alive = ~ended & (np.minimum(np.minimum(new_left, new_on), new_right) <= 1)
            low, high, word, common = low[alive], high[alive], word[alive], common[alive]
            left, on, right = new_left[alive], new_on[alive], new_right[alive]


def _found(lists: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for every list and word with near words in it; form is the most frequent."""

    def look_up(batches):
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            names = kept["list"].to_numpy()
            begins = np.flatnonzero(names[1:] != names[:-1]) + 1
            if len(begins):
                # The last list may go on in the next batch.
                yield from by_size(kept.slice(0, begins[-1]))
                kept = kept.slice(begins[-1])
        if kept is not None and kept.num_rows:
            yield from by_size(kept)

    def by_size(rows):
        # One very long word does not widen the matrix of all others.
        size = rows["size"].to_numpy()
        begins = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
        for begin, end in zip(begins, begins[1:]):
            yield near(rows.slice(begin, end - begin))

    def near(rows):
        words = rows["word"].to_pylist()
        length = rows["length"].to_numpy().astype(np.int64)
        codes = np.zeros((len(words), int(length.max()) + 1), dtype=np.uint32)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        codes[np.arange(codes.shape[1]) < length[:, None]] = flat
        count, begin, end = rows["n"].to_numpy(), rows["start"].to_numpy(), rows["stop"].to_numpy()
        size, only = rows["size"].to_numpy(), rows["last"].to_numpy()
        found = [np.empty((2, 0), dtype=np.int64)]
        for word, other, common in _near_pairs(codes, length, rows["list"].to_numpy()):
            # A pair belongs to the list whose piece holds the first difference, and to the shorter word's size.
            inside = (common >= begin[word]) & ((common < end[word]) | only[word])
            good = inside & (np.minimum(length[word], length[other]) == size[word])
            found.append(np.stack([word[good], other[good]]))
        word, other = np.concatenate(found, axis=1)
        # Sorted by word, then by falling count, then by the near word itself (rows are in that order per list).
        order = np.lexsort((other, -count[other], word))
        word, other = word[order], other[order]
        _, first, near_words = np.unique(word, return_index=True, return_counts=True)
        best = other[first]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([words[k] for k in word[first].tolist()], pa.string()),
                pa.array(near_words, pa.int64()),
                pa.array([words[k] for k in best.tolist()], pa.string()),
                pa.array(count[best], pa.int64()),
            ],
            names=["word", "n_near", "form", "form_n"],
        )

    rows = lists.select(
        F.xxhash64(*_LIST).alias("list"), "word", "n", "length", "size", "start", "stop", F.expr("piece = pieces - 1").alias("last")
    )
    rows = rows.repartition("list").sortWithinPartitions("size", "list", "word")
    return rows.mapInArrow(look_up, "word string, n_near long, form string, form_n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of a word lead in the end. Steps double, so few rounds are needed."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = checkpointed(roots.join(further, "root", "left"))
        if joined.where("_next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(counts: DataFrame, list_characters: int = LIST_CHARACTERS) -> DataFrame:
    """The words of `counts` (word, n: distinct words without nulls) with the spelling that each is a variant of.

    word, form, root, n, n_near (near words) and form_n: `form` is the near word of largest n (of several the first
    in code-point order) if it is at least twice as frequent as the word, else null, and form_n its count. `root`
    is where following the forms ends, the word itself if it has none. All words must have 2 characters or more.
    """
    counts = stored(counts.select("word", F.col("n").cast("long")), "vocabulary")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    near = _found(_lists(counts, list_characters)).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best"))
    strong = F.col("_best.form_n") >= 2 * F.col("n")
    words = counts.join(near, "word", "left").select(
        "word",
        F.when(strong, F.col("_best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("_best.form_n")).alias("form_n"),
    )
    words = stored(words, "spelling-forms")
    roots = _with_roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
