"""The trie of conversations against a direct construction. All turns are made up for the test."""

import hashlib
import random

import pytest

from postline.llm.prefix_trie import turn_sequences
from postline.llm.queries import trie_with_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(rows):
    talks = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(len(o) == len(n) + 1 and o[: len(n)] == n for o in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(talks[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add(
            (min(inside), len(node), parent, len(inside), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_equals_direct_construction(spark, partitions):
    draw = random.Random(partitions)
    rows = []
    for conv in draw.sample(range(1, 1000), 60):
        # Few different turns, so that beginnings are shared, many conversations are equal, and some end early.
        for turn in range(draw.choice([1, 1, 2, 4, 7])):
            text = draw.choice(["a", "a", "a", "bé", "", None])
            rows.append((conv, turn or None, draw.choice(["user", "user", None]), text, "x"))
    rows += [(2000 + k, 1, "user", "the same", "x") for k in range(30)]
    rows += [(3000, 1, "u", "x", "x"), (3000, 1, "u", "x", "x"), (3000, 1, "u", "w", "x"), (None, 1, "u", "x", "x")]
    draw.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = trie_with_digests(turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute(rows)


def test_conversation_without_turns_ends_in_the_root(spark):
    given = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<binary>")
    (root,) = trie_with_digests(given).collect()
    assert tuple(root)[:7] == (3, 0, None, 2, 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"3,5").hexdigest()


def test_empty_table(spark):
    assert trie_with_digests(turn_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
