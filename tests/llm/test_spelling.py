"""Spelling variants against a comparison of all pairs of words. All words are made up for the test."""

import random
from collections import Counter

import pytest

from postline.llm.queries import spelling_of_words
from postline.llm.spelling import spelling_variants, word_counts


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute(counts):
    form, around = {}, {}
    for word, n in counts.items():
        around[word] = [other for other in counts if near(word, other)]
        best = min(around[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n, len(around[word]), counts.get(form[word])))
    return out


def made_up_words(seed):
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(200)}
    words |= {"shared" + "".join(draw.choices("xyz", k=draw.randint(2, 4))) for _ in range(60)}
    words |= {"".join(draw.choices("xyz", k=draw.randint(2, 4))) + "ending" for _ in range(60)}
    words |= {"aaaaa"[:k] for k in range(2, 6)} | {"zz", "zzz", "\U0001f600abcd", "\U0001f601abcd", "x" * 30_000, "x" * 29_999}
    return {word: draw.choice([1, 2, 3, 5, 8, 20, 50, 120]) for word in sorted(words)}


@pytest.mark.parametrize("list_characters", [1_000_000, 90])
def test_equals_comparison_of_all_pairs(spark, list_characters):
    counts = made_up_words(list_characters)
    given = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling_variants(given, list_characters).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == brute(counts)


def test_words_of_documents(spark):
    texts = [None, "", "Straße STRASSE x1word über_Über ÜBER", "don't ωmega łódź naïve\nnaïve " + "q" * 70]
    rows = [(k, text, 1) for k, text in enumerate(texts * 2)]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "doc_id long, text string, n long"), 1).collect()}
    words = ["straße", "strasse", "x", "word", "über", "Über", "Über", "don", "t", "mega", "ód", "naïve", "naïve", "q" * 70]
    assert got == {word: 2 * n for word, n in Counter(words).items()}


def test_empty_table(spark):
    assert spelling_of_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []
