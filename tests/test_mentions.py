"""Mention links and ranks against a direct solution of the rank equations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from postline.operators.mentions import mention_links, mention_rank
from postline.schemas import CSV_RECORDS

LINKS = "author string, mentioned string"


def _exact(links: set[tuple[str, str]]) -> dict[str, tuple[int, float]]:
    names = sorted({h for link in links for h in link})
    place = {h: i for i, h in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for a, b in links:
        moves[place[b], place[a]] = 1
    into, out = moves.sum(axis=1), moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(names))
    rank = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return {h: (int(into[i]), rank[i]) for h, i in place.items()}


def _check(rows, links):
    want = _exact(links)
    assert sorted(r.handle for r in rows) == sorted(want)
    for r in rows:
        assert r.mentioned_by == want[r.handle][0]
        assert r["rank"] == pytest.approx(want[r.handle][1], rel=1e-3), r.handle
    assert sum(r["rank"] for r in rows) == pytest.approx(1)


def test_ranks_equal_the_exact_solution(spark):
    rng = random.Random(5)
    crowd = {(f"@u{rng.randrange(60)}", f"@u{int(60 * rng.random() ** 3)}") for _ in range(300)}
    ring = {("@a", "@b"), ("@b", "@a"), ("@c", "@a")}
    chain = {(f"@c{i}", f"@c{i + 1}") for i in range(12)}
    star = {(f"@s{i}", "@hub") for i in range(40)} | {("@hub", "@friend"), ("@friend", "@hub")}
    for links in ({(a, b) for a, b in crowd if a != b}, ring | chain | star):
        _check(mention_rank(spark.createDataFrame(sorted(links), LINKS)).collect(), links)


def test_no_links(spark):
    assert mention_rank(spark.createDataFrame([], LINKS)).collect() == []


def test_handles_in_records(spark):
    # Landed records made up for the test: number, author, text, and how many fields the record has.
    made_up = [
        (0, "@head", "@er", 12),
        (1, "@Ann", "hi @BOB, @bob and mail@example @ann é@cy_1 @@dan @", 12),
        (1, "@Ann", "@bob", 13),
        (2, "Ann", "@eve", 12),
        (3, "@ann @x", "@eve", 12),
        (4, "@ann\n", "@eve", 12),
        (5, "@ann", "@eve", 11),
        (6, None, "@eve", 12),
        (7, "@ann", None, 12),
    ]
    rows = [("f", n, (["", "", a, t] + [""] * 9)[:size]) for n, a, t, size in made_up]
    got = mention_links(spark.createDataFrame(rows, CSV_RECORDS)).collect()
    assert sorted(map(tuple, got)) == [("@ann", "@bob"), ("@ann", "@cy_1"), ("@ann", "@dan")]
