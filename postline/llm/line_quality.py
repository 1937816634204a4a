"""Document quality from a linear-chain conditional random field over its lines.

Every line is labelled good or bad from its own features and those of the lines before and after it;
forward-backward marginals, weighted by line length, are averaged into the document's quality. Lines are
fitted with the label of their document.

A null or empty text is one empty line and gets the score of an empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm import hashing
from postline.llm.common import labelled_sample
from postline.llm.crf import Ascent, forward_backward, observed_transitions

SAMPLE_DOCUMENTS = 4000
SAMPLE_TEXT_BYTES = 100_000


def _class(*members) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    for member in members:
        table[np.frombuffer(member, dtype=np.uint8) if isinstance(member, bytes) else list(member)] = 1
    return table


_CLASSES = np.stack([
    _class(range(97, 123)),
    _class(range(65, 91)),
    _class(range(48, 58)),
    _class(b" \t"),
    _class(b".,;:'-?\"()"),
    _class(b"!"),
    _class(b"#$%&*+/<=>@[\\]^_`{|}~"),
    _class(range(128, 256)),
])


@dataclass
class QualityModel:
    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def _line_features(data: np.ndarray, bounds: np.ndarray):
    """(features of each line, first line of each document and the total, line lengths)."""
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    columns = []
    for table in _CLASSES:
        total = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(table[data], out=total[1:], dtype=np.int32)
        columns.append((total[ends] - total[starts]) / np.maximum(size, 1))
    first, last, words = hashing.word_hashes(data)
    line = np.searchsorted(ends, first)
    count = np.bincount(line, minlength=len(ends))
    repeated = np.zeros(len(words))
    repeated[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    # A word whose last letter and what follows it are a symbol reads as padded with junk.
    padded = _CLASSES[6][data[last - 1]] if len(words) else repeated
    columns.append(np.bincount(line, repeated, len(ends)) / np.maximum(count, 1))
    columns.append(np.bincount(line, padded, len(ends)) / np.maximum(count, 1))
    columns.append(np.minimum(size / np.maximum(count, 1), 20) / 20)
    columns.append(np.minimum(np.log1p(count), 8) / 8)
    own = np.stack(columns, axis=1)
    own = np.concatenate([own, np.sqrt(own), own > 0], axis=1)
    lines = np.searchsorted(starts, bounds)
    inside = np.ones(len(ends), dtype=bool)
    inside[lines[:-1]] = False
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * inside[1:, None]
    after[:-1] = own[1:] * inside[1:, None]
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lines, size + 1


def _document_scores(features, lines, size, model: QualityModel) -> np.ndarray:
    good = features @ model.weights
    marginals, _ = forward_backward(np.stack([-good / 2, good / 2], axis=1), lines, model.transitions)
    mean = np.add.reduceat(marginals[:, 1] * size, lines[:-1]) / np.add.reduceat(size, lines[:-1])
    return 1 / (1 + np.exp(-(model.slope * (2 * mean - 1) + model.shift)))


def fit_quality(texts: list[bytes], labels: list[int], steps: int = 60) -> QualityModel:
    distinct = dict(zip(texts, labels))
    texts, y = list(distinct), np.asarray(list(distinct.values()), dtype=np.int64)
    blocks = [
        (_line_features(data, bounds), np.asarray(keys))
        for keys, data, bounds in hashing.text_blocks(texts, y)
    ]
    if not blocks:
        return QualityModel(np.zeros(3 * 3 * (len(_CLASSES) + 4) + 1), np.zeros((2, 2)))
    weights, transitions = Ascent(blocks[0][0][0].shape[1], 0.15), Ascent((2, 2), 0.15)
    for _ in range(steps):
        up, pairs = np.zeros_like(weights.weights), np.zeros((2, 2))
        for (features, lines, _), label in blocks:
            truth = np.repeat(label, np.diff(lines))
            good = features @ weights.weights
            marginals, expected = forward_backward(
                np.stack([-good / 2, good / 2], axis=1), lines, transitions.weights, count_pairs=True
            )
            up += features.T @ (truth - marginals[:, 1])
            pairs += observed_transitions(truth, lines, 2) - expected
        weights.move(up - 0.5 * weights.weights)
        transitions.move(pairs - 0.5 * transitions.weights)
    model = QualityModel(weights.weights, transitions.weights)
    # Map the mean marginal to a probability for documents.
    mean = np.concatenate([_document_scores(*block, model) for block, _ in blocks])
    mean, fit = np.log(mean / (1 - mean)), Ascent(2, 0.5)
    for _ in range(300):
        gap = y - 1 / (1 + np.exp(-(fit.weights[0] * mean + fit.weights[1])))
        fit.move(np.array([gap @ mean, gap.sum()]) - 0.01 * fit.weights)
    model.slope, model.shift = fit.weights
    return model


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on at most `rows` labelled documents (`labels`: doc_id, quality)."""
    return fit_quality(*labelled_sample(documents, labels, "quality", rows, SAMPLE_TEXT_BYTES))


def _scores(texts: list[bytes | None], model: QualityModel) -> np.ndarray:
    out = [
        _document_scores(*_line_features(data, bounds), model)
        for _, data, bounds in hashing.text_blocks(texts, texts)
    ]
    return np.concatenate(out) if out else np.empty(0)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The document's probability of being of good quality, 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(_scores(column.to_pylist(), model), pa.float64())

    return score(text.cast("binary"))
