"""Near-duplicate components against a comparison of all pairs. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from postline.llm.components import connected_components
from postline.llm.ngram_join import _joins, near_duplicates


def brute(rows):
    sets = {}
    for key, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {k: (len(sets[k]), root(k)) for k in keys}


@pytest.mark.parametrize("block_bytes", [1 << 24, 9000])
def test_equals_all_pairs(spark, block_bytes):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, key = [], 0
    for group in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([3, 8, 30, 120, 200]))]
        for _ in range(draw.choice([1, 2, 5, 25])):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            key += draw.randint(1, 9)
            rows.append((key, " ".join(words).upper() if draw.random() < 0.1 else " ".join(words)))
    rows += [(9001, None), (9002, ""), (9003, " \n"), (9004, "one"), (9005, "ONE"), (9006, "a " * 500), (9007, "a " * 9)]
    draw.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(300, 340)] + [(5, 320), (5, 5), (None, 5)]
    got = connected_components(spark.createDataFrame(chain + star, "x long, y long"))
    want = {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, 7, *range(300, 340)]}
    assert {r.id: r.component for r in got.collect()} == want


def test_components_are_joined_by_one_link_each():
    draw = np.random.default_rng(1)
    base = np.sort(draw.integers(0, 2**63, 400).astype(np.uint64))
    for copies in (20, 100):
        # Every copy lacks a few tokens of its own, and all of them link with each other.
        sets = [np.delete(base, draw.integers(0, 400, 10)) for _ in range(copies)]
        assert len(_joins(sets, np.arange(copies), np.zeros(copies, bool), 75)) == copies - 1
