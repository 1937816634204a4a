"""Order MinHash behaviour, and linked vectors against all pairs. All rows are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from postline.llm import embedding_dedup
from postline.llm.order_minhash import KMER, fingerprint_text, likeness, order_minhash, with_next_text


def test_likeness_follows_edits_and_order(spark):
    draw = random.Random(4)
    words = [f"{draw.randrange(10**6)}" for _ in range(400)]
    base, some, swapped = " ".join(words), list(words), " ".join(words[200:] + words[:200])
    for k in range(0, 400, 40):
        some[k] = "changed"
    texts = [base, base, " ".join(some), swapped, "other " * 300, "", None, "ab"]
    rows = spark.createDataFrame([(k, t, base) for k, t in enumerate(texts)], "id int, text string, base string")
    prints = rows.select("id", order_minhash(F.col("text")).alias("a"), order_minhash(F.col("base")).alias("b"))
    near = {r.id: r.near for r in prints.select("id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[0] == near[1] == 1.0 > near[2] > near[3] > near[4]
    assert near[4] == near[5] == near[6] == 0.0
    assert [r.n for r in prints.select(likeness(F.col("a"), F.col("a")).alias("n")).collect()] == [1.0] * 8


def test_one_more_letter_changes_little_at_any_length():
    draw = random.Random(12)
    text = bytes(draw.choices(range(97, 123), k=8300))
    for kmers in (255, 1023, 4094, 4095, 4096, 8191):
        short, longer = (fingerprint_text(text[: kmers + KMER - 1 + more]) for more in (0, 1))
        same = sum(short[k : k + 4] == longer[k : k + 4] for k in range(0, len(short), 4))
        assert same >= 0.95 * len(short) / 4, kmers


def test_next_text(spark):
    ids = random.Random(6).sample(range(-500, 5000), 200)
    rows = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.text, r.next_text) for r in with_next_text(rows).collect()}
    ids.sort()
    assert got == {k: (f"text {k}", f"text {n}") for k, n in zip(ids, ids[1:] + ids[:1])}
    one = rows.where(f"doc_id = {ids[3]}")
    assert [(r.text, r.next_text) for r in with_next_text(one).collect()] == [(f"text {ids[3]}",) * 2]
    assert with_next_text(rows.limit(0)).collect() == []


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    random_ = np.random.default_rng(8)
    rows = []
    for group in range(60):
        base = random_.normal(size=12)
        for _ in range(random_.choice([1, 1, 2, 5, 60 if group < 3 else 1])):
            rows.append(base * random_.uniform(0.1, 9) + random_.normal(size=12) * random_.uniform(0, 0.4))
    rows = [r.tolist() for r in rows] + [[1e300] * 12, [1e-300] * 12]
    units = np.array(rows) / np.abs(rows).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    reach = near.copy()
    while ((step := (reach.astype(int) @ near) > 0) != reach).any():
        reach = step
    want = {k: (int(near[k].sum()) - 1, int(np.flatnonzero(reach[k])[0])) for k in range(len(rows))}
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3]
    rows += odd
    want |= {k: (0, k) for k in range(len(rows) - len(odd), len(rows))}
    given = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.linked_vectors(given).collect()}
    assert got == want
    assert embedding_dedup.linked_vectors(given.limit(0)).collect() == []
