"""Word-level language identification with a linear-chain conditional random field.

Every word is scored by its affixes, its character trigrams and a lexicon of whole words (all hashed into
one table of weights per language); learned transitions carry the language from word to word, so
code-switched text is labelled span by span. Forward-backward marginals, weighted by word length, give
the language of the whole text.

Words are runs of letters, A-Z lower-cased. A null text, or one without any letter, is `und` with score 0,
and so is every text if no language was learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm import hashing
from postline.llm.crf import Ascent, forward_backward, observed_transitions

SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 5_000
TABLE = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _three(data: np.ndarray, at: np.ndarray | None, seed: int) -> np.ndarray:
    """Table slots of the three bytes beginning at each of the given places (everywhere if None)."""
    a, b, c = (data[k : len(data) - 2 + k] if at is None else data[at + k] for k in range(3))
    value = a.astype(np.uint32) * np.uint32(0x9E3779B1) + b.astype(np.uint32) * np.uint32(0x85EBCA77)
    value = (value + c.astype(np.uint32) * np.uint32(0xC2B2AE3D)) ^ np.uint32(seed * 0x27D4EB2F & 0xFFFFFFFF)
    return (value >> np.uint32(15) ^ value) & np.uint32(TABLE - 1)


def _word_features(data: np.ndarray, bounds: np.ndarray):
    """Slots of all trigrams and of the words' own features, and how words and texts cut them up.

    The data is padded so that the byte before the first and after the last word exists. A word's trigrams
    are those centred on its letters, so the first and the last hold its edges.
    """
    data = np.where(hashing.NOT_LETTER[data], np.uint8(32), data)
    starts, ends, hashes = hashing.word_hashes(data)
    padded = np.concatenate([[32, 32], data, [32, 32, 32]]).astype(np.uint8)
    trigrams = _three(padded[1:], None, 1)[: len(data) + 1]
    own = np.stack(
        [
            (hashes & np.uint64(TABLE - 1)).astype(np.uint32),
            _three(padded, starts + 2, 2),
            _three(padded, ends - 1, 3),
        ]
    )
    return trigrams, own, starts, ends, np.searchsorted(starts, bounds)


def _emissions(weights: np.ndarray, trigrams, own, starts, ends) -> np.ndarray:
    if not len(starts):
        return np.empty((0, weights.shape[1]), dtype=weights.dtype)
    cuts = np.stack([starts, ends], axis=1).ravel()
    out = np.add.reduceat(np.take(weights, trigrams, axis=0), cuts, axis=0)[::2]
    for slots in own:
        out += np.take(weights, slots, axis=0)
    return out


def _switched_texts(texts: list[bytes], labels: np.ndarray, seed: int = 11):
    """Training sequences that change language: spans of 5 to 40 words of different texts, in random order."""
    random = np.random.default_rng(seed)
    spans = []
    for text, label in zip(texts, labels):
        words, at = text.split(), 0
        while at < len(words):
            size = int(random.integers(5, 41))
            spans.append((b" ".join(words[at : at + size]), label))
            at += size
    order = random.permutation(len(spans))
    return [[spans[k] for k in order[at : at + 8]] for at in range(0, len(order), 8)]


def fit_languages(texts: list[bytes], languages: list[str], steps: int = 6) -> LanguageModel:
    names = sorted(set(languages)) or [UNKNOWN]
    count = len(names)
    labels = np.array([names.index(x) for x in languages], dtype=np.int64)
    blocks = []
    spans = [(span, label) for sequence in _switched_texts(texts, labels) for span, label in [*sequence, (None, -1)]]
    for keys, data, bounds in hashing.text_blocks([s for s, _ in spans], [k for _, k in spans], hashing.LOWER_ASCII):
        trigrams, own, starts, ends, words = _word_features(data, bounds)
        keys = np.asarray(keys)
        truth = np.repeat(keys, np.diff(words))
        # A null span ends a sequence.
        sequences = np.unique(np.concatenate([[0], words[1:][keys == -1], [len(starts)]]))
        blocks.append((trigrams, own, starts, ends, sequences, truth))
    weights, transitions = Ascent((TABLE, count), 0.3), Ascent((count, count), 0.3)
    for _ in range(steps if count > 1 else 0):
        for trigrams, own, starts, ends, sequences, truth in blocks:
            if not len(truth):
                continue
            scores = _emissions(weights.weights, trigrams, own, starts, ends)
            marginals, expected = forward_backward(scores, sequences, transitions.weights, count_pairs=True)
            gap = -marginals
            gap[np.arange(len(truth)), truth] += 1
            slots = np.concatenate([trigrams[_inside(starts, ends)], *own])
            spread = np.repeat(np.arange(len(truth)), ends - starts)
            spread = np.concatenate([spread, *[np.arange(len(truth))] * len(own)])
            gradient = np.stack([np.bincount(slots, gap[spread, k], TABLE) for k in range(count)], axis=1)
            weights.move(gradient - 0.02 * weights.weights)
            transitions.move(observed_transitions(truth, sequences, count) - expected)
    return LanguageModel(names, weights.weights.astype(np.float32), transitions.weights)


def _inside(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())


def train_languages(documents: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on at most `rows` documents of every known language (columns doc_id, text, lang).

    The same ones are drawn on every run. Of long documents the first `SAMPLE_CHARACTERS` from a letter on count.
    """
    known = documents.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= rows)
    span = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, SAMPLE_CHARACTERS)
    sample = (
        known.join(F.broadcast(picked.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
        .groupBy("doc_id", "lang")
        .agg(F.min(span).cast("binary").alias("_span"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "lang")
        .select("_span", "lang")
        .toArrow()
    )
    return fit_languages(sample["_span"].to_pylist(), sample["lang"].to_pylist())


def _guesses(texts: list[bytes | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    best, score = [], []
    for keys, data, bounds in hashing.text_blocks(texts, texts, hashing.LOWER_ASCII):
        trigrams, own, starts, ends, words = _word_features(data, bounds)
        marginals, _ = forward_backward(_emissions(model.weights, trigrams, own, starts, ends), words, model.transitions)
        total = np.zeros((len(marginals) + 1, len(model.languages)))
        np.cumsum(marginals * (ends - starts)[:, None], axis=0, out=total[1:])
        share = total[words[1:]] - total[words[:-1]]
        letters = share.sum(axis=1)
        best.append(np.where(letters > 0, share.argmax(axis=1), -1))
        score.append(share.max(axis=1) / np.maximum(letters, 1e-12))
    if not best:
        return np.empty(0, dtype=np.int64), np.empty(0)
    return np.concatenate(best), np.clip(np.concatenate(score), 0, 1)


def language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score): the text's main language and its share of the text's letters."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.arrow_udf("lang string, score double")
    def guess(column: pa.Array) -> pa.Array:
        best, score = _guesses(column.to_pylist(), model)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score, pa.float64())], names=["lang", "score"]
        )

    found = guess(text.cast("binary"))
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model.languages == [UNKNOWN]:
        return none
    return F.when(text.rlike(r"\p{L}"), found).otherwise(none)


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Runs of words in one language: doc_id, start and end (byte offsets in the text), lang."""
    names = model.languages

    def spans(batches):
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for ids, data, bounds in hashing.text_blocks(batch["text"].to_pylist(), keys, hashing.LOWER_ASCII):
                trigrams, own, starts, ends, words = _word_features(data, bounds)
                scores = _emissions(model.weights, trigrams, own, starts, ends)
                label = forward_backward(scores, words, model.transitions)[0].argmax(axis=1)
                document = np.searchsorted(bounds, starts, side="right") - 1
                new = np.ones(len(label), dtype=bool)
                new[1:] = (label[1:] != label[:-1]) | (document[1:] != document[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(label))[: len(first)] - 1
                base = bounds[document[first]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[k] for k in document[first]], pa.int64()),
                        pa.array(starts[first] - base, pa.int64()),
                        pa.array(ends[last] - base, pa.int64()),
                        pa.array([names[k] for k in label[first]], pa.string()),
                    ],
                    names=["doc_id", "start", "end", "lang"],
                )

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(spans, "doc_id long, start long, end long, lang string")
