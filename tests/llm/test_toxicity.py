"""Toxicity of words that were never seen whole, and of very long texts. All texts are made up for the test."""

import random
import tracemalloc

import numpy as np

from postline.llm import toxicity
from postline.llm.toxicity import FEATURES, ToxicityModel, _scores, fit_toxicity, toxic_sentences


def test_inflected_words_count_by_what_they_share():
    draw = random.Random(5)

    def word(stem=""):
        return stem + "".join(draw.choices("abcdefghijklmnoprstuvw", k=6))

    def text(toxic):
        sentences = [[word() for _ in range(8)] for _ in range(4)]
        if toxic:
            sentences[2][3:5] = word("grobian"), word("grobian")
        return ". ".join(map(" ".join, sentences)).encode()

    labels = [k % 5 == 0 for k in range(400)]
    model = fit_toxicity([text(toxic) for toxic in labels], [int(toxic) for toxic in labels])
    assert min(_scores([text(True) for _ in range(50)], model)) >= 0.5
    assert max(_scores([text(False) for _ in range(50)] + [b"", None, b"..."], model)) < 0.5


def made_up_model():
    return ToxicityModel(np.random.default_rng(2).normal(0, 0.4, FEATURES), -6.0)


def test_pieces_of_a_text_add_up(monkeypatch):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 9))) + draw.choice([" ", " ", " ", ". ", "\n"]) for _ in range(3000)]
    texts = ["".join(words[k : k + 500]).encode() for k in range(0, 3000, 500)] + [b"", None, b"." * 500]
    whole = _scores(texts, made_up_model())
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 100)
    np.testing.assert_allclose(_scores(texts, made_up_model()), whole, rtol=1e-9)
    assert 0 < np.median(whole[:6]) < 1


def test_memory_does_not_grow_with_the_features_of_a_text():
    text, model = b"some words of a long text go on " * (1 << 19), made_up_model()
    tracemalloc.start()
    try:
        _scores([text], model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # The text has 16 MB; its copies take most of this.
    assert peak < 8 * len(text)


def test_offending_sentences_are_located(spark):
    weights = np.zeros(FEATURES)
    feature, _ = next(toxicity._features(np.frombuffer(b"grobian", dtype=np.uint8))[1])
    weights[feature] = 20.0
    text = "Ein Satz. Du Grobian bist da! Noch einer"
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "Grobian", "x"), (4, "Grobian", "x")]
    given = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = toxic_sentences(given, ToxicityModel(weights, -6.0)).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in got) == [(1, 10, 28), (4, 0, 7), (4, 0, 7)]
