"""Toxicity by multiple-instance learning: a document is a bag of sentences.

Every sentence gets the probability sigmoid(bias + sum of its features' weights) of being toxic, and the
document's score is the noisy-or 1 - prod(1 - p) of its sentences. Only document labels are needed for
fitting; the fitted sentence scores then point at the offending sentences.

Features are the words and their beginnings, ends and inner runs of a few bytes, so inflected and compound
words that were never seen whole still count by what they share with known ones. Words are runs of letters,
A-Z lower-cased, so punctuation and shouting do not hide a word. A null or empty text has no sentence and
scores 0.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm import hashing
from postline.llm.common import labelled_sample

SAMPLE_DOCUMENTS = 4000
SAMPLE_TEXT_BYTES = 100_000
FEATURES = 1 << 20
RUNS = (5, 6, 7)
# Texts are read in pieces of this size; features take about a hundred times as much memory.
PIECE_BYTES = 1 << 17
PENALTY = 0.2
STANDS_OUT = 5.0
_BYTE_VALUES = hashing.mix(np.arange(256, dtype=np.uint64), seed=41)
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 33, 46, 63]] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Begins of the words in a piece of text, and their features: (feature, word) arrays, one kind at a time."""
    starts, ends, hashes = hashing.word_hashes(data, hashing.NOT_LETTER)

    def kinds():
        yield (hashes % np.uint64(FEATURES)).astype(np.int64), np.arange(len(starts))
        # Every word with one blank on each side: runs that hold a blank are the word's beginning or end.
        sizes = ends - starts + 2
        last = np.cumsum(sizes)
        letters = np.full(last[-1] if len(last) else 0, 32, dtype=np.uint8)
        inside = np.ones(len(letters), dtype=bool)
        inside[last - 1] = inside[last - sizes] = False
        letters[inside] = data[~hashing.NOT_LETTER[data]]
        of = np.repeat(np.arange(len(starts)), sizes)
        left = np.repeat(last, sizes) - np.arange(len(letters))
        values = _BYTE_VALUES[letters]
        for length in RUNS:
            whole = np.flatnonzero(left >= length)
            runs = hashing.window_hashes(values, length)[whole]
            yield (runs % np.uint64(FEATURES)).astype(np.int64), of[whole]

    return starts, kinds()


def _sentences(data: np.ndarray, bounds: np.ndarray):
    """Features, each feature's sentence, and each sentence's document, for a block to fit on."""
    starts, kinds = _features(data)
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])[starts]
    new = np.ones(len(stops), dtype=bool)
    new[1:] = stops[1:] != stops[:-1]
    sentence = np.cumsum(new) - 1
    features, words = map(np.concatenate, zip(*kinds))
    return features, sentence[words], np.searchsorted(bounds, starts[new], side="right") - 1


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of at most PIECE_BYTES that end between words. A longer word is read as several."""
    begin = 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        gaps = np.flatnonzero(hashing.NOT_LETTER[data[begin:end]])
        if end < len(data) and len(gaps):
            end = begin + int(gaps[-1]) + 1
        yield begin, end
        begin = end


def _sentence_scores(data: np.ndarray, bounds: np.ndarray, model: ToxicityModel):
    """Score, document and begin of every sentence with words.

    Features are added up piece by piece and kind by kind, so that long texts take no more memory than short ones.
    """
    begins, numbers, sums, passed = [], [], [], 0
    for begin, end in _pieces(data):
        piece = data[begin:end]
        starts, kinds = _features(piece)
        stops = np.cumsum(_STOP[piece], dtype=np.int32)
        if len(starts):
            score = np.zeros(len(starts))
            for feature, word in kinds:
                score += np.bincount(word, model.weights[feature], len(starts))
            # The byte at a word's begin is a letter, so it counts no stop of its own.
            number = stops[starts]
            first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
            begins.append(starts[first] + begin)
            numbers.append(number[first] + passed)
            sums.append(np.add.reduceat(score, first))
        passed += int(stops[-1])
    if not begins:
        return np.empty(0), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    begins, numbers, sums = map(np.concatenate, (begins, numbers, sums))
    # A sentence may go on in the next piece.
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    begins, z = begins[first], np.add.reduceat(sums, first)
    return _sigmoid(model.bias + z), np.searchsorted(bounds, begins, side="right") - 1, begins


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def _noisy_or(p: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    missed = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), documents)
    return np.abs(np.expm1(missed))


def fit_toxicity(texts: list[bytes], labels: list[int], steps: int = 80) -> ToxicityModel:
    """Fit feature weights by gradient ascent on the documents' noisy-or likelihood.

    Only features whose share of toxic documents stands out (by `STANDS_OUT` standard errors, and in at least
    three toxic documents) carry weight, so rare words of clean documents never count as toxic. Equal
    texts count once.
    """
    distinct = dict(zip(texts, labels))
    texts, y = list(distinct), np.asarray(list(distinct.values()), dtype=np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(FEATURES), 40.0 if len(y) and y.min() == 1 else -40.0)
    toxic, clean = np.zeros((2, FEATURES))
    for keys, data, bounds in hashing.text_blocks(texts, y, hashing.LOWER_ASCII, PIECE_BYTES):
        feature, sentence, document = _sentences(data, bounds)
        seen_in, seen = np.divmod(np.unique(document[sentence] * FEATURES + feature), FEATURES)
        toxic += np.bincount(seen, np.asarray(keys)[seen_in], FEATURES)
        clean += np.bincount(seen, 1 - np.asarray(keys)[seen_in], FEATURES)
    n_toxic, n_clean = y.sum(), (1 - y).sum()
    share = (toxic + clean + 1) / (len(y) + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    telling = (toxic >= 3) & (toxic / n_toxic - clean / n_clean > STANDS_OUT * error)
    # The texts are read again, as all features of all texts at once would take much memory.
    words, sentences, documents, first, total = [], [], [], 0, 0
    for keys, data, bounds in hashing.text_blocks(texts, texts, hashing.LOWER_ASCII, PIECE_BYTES):
        feature, sentence, document = _sentences(data, bounds)
        kept = telling[feature]
        words.append(feature[kept])
        sentences.append(sentence[kept] + total)
        documents.append(document + first)
        first += len(keys)
        total += len(document)
    word, sentence, document = map(np.concatenate, (words, sentences, documents))
    weights, bias, speed, bias_speed = np.zeros(FEATURES), -6.0, np.full(FEATURES, 1e-8), 1e-8
    for _ in range(steps):
        p = _sigmoid(bias + np.bincount(sentence, weights[word], total))
        bag = np.clip(_noisy_or(p, document, len(y)), 1e-9, 1 - 1e-9)
        pull = p * np.where(y == 1, (1 - bag) / bag, -1.0)[document]
        gradient = np.bincount(word, pull[sentence], FEATURES)
        speed += gradient**2
        rate = 0.7 / np.sqrt(speed)
        weights += rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * PENALTY, 0)
        bias_speed += pull.sum() ** 2
        bias = min(bias + 0.5 * pull.sum() / np.sqrt(bias_speed), -6.0)
    return ToxicityModel(weights, bias)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents (`labels`: doc_id, toxic)."""
    return fit_toxicity(*labelled_sample(documents, labels, "toxic", rows, SAMPLE_TEXT_BYTES))


def _scores(texts: Iterable[bytes | None], model: ToxicityModel) -> np.ndarray:
    out = []
    for keys, data, bounds in hashing.text_blocks(texts, itertools.count(), hashing.LOWER_ASCII):
        p, document, _ = _sentence_scores(data, bounds, model)
        # A sentence without any telling word says nothing, however many of them a long text has.
        p[p <= _sigmoid(np.array(model.bias + 1e-9))] = 0.0
        out.append(_noisy_or(p, document, len(keys)))
    return np.concatenate(out) if out else np.empty(0)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The document's probability of being toxic, 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(_scores((text.as_py() for text in column), model), pa.float64())

    return score(text.cast("binary"))


def toxic_sentences(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """One row per offending sentence: doc_id, start and end (byte offsets in the text), score."""

    def locate(batches):
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for ids, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), keys, hashing.LOWER_ASCII):
                p, document, begin = _sentence_scores(data, bounds, model)
                ends = np.append(np.flatnonzero(_STOP[data]), len(data))
                finish = ends[np.searchsorted(ends, begin)]
                hit = np.flatnonzero(p >= threshold)
                base = bounds[document[hit]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[k] for k in document[hit]], pa.int64()),
                        pa.array(begin[hit] - base, pa.int64()),
                        pa.array(finish[hit] - base, pa.int64()),
                        pa.array(p[hit], pa.float64()),
                    ],
                    names=["doc_id", "start", "end", "score"],
                )

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(locate, "doc_id long, start long, end long, score double")
