"""Forward-backward against the sum over all labellings."""

import itertools

import numpy as np

from postline.llm import crf


def brute(emissions, transitions):
    n, labels = emissions.shape
    marginals, pairs = np.zeros((n, labels)), np.zeros((labels, labels))
    total = 0.0
    for path in itertools.product(range(labels), repeat=n):
        weight = np.exp(
            sum(emissions[k, y] for k, y in enumerate(path))
            + sum(transitions[a, b] for a, b in zip(path, path[1:]))
        )
        total += weight
        for k, y in enumerate(path):
            marginals[k, y] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    return marginals / total, pairs / total


def test_marginals_and_transition_counts(monkeypatch):
    monkeypatch.setattr(crf, "PIECE", 3)
    random = np.random.default_rng(1)
    lengths = [7, 1, 0, 3, 4, 8]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    emissions, transitions = random.normal(size=(bounds[-1], 3)), random.normal(size=(3, 3))
    marginals, pairs = crf.forward_backward(emissions, bounds, transitions, count_pairs=True)
    want = [brute(emissions[a:b], transitions) for a, b in zip(bounds, bounds[1:]) if b > a]
    np.testing.assert_allclose(marginals, np.concatenate([m for m, _ in want]))
    np.testing.assert_allclose(pairs, sum(p for _, p in want))


def test_no_positions():
    marginals, pairs = crf.forward_backward(np.empty((0, 2)), np.zeros(3, dtype=int), np.zeros((2, 2)), count_pairs=True)
    assert marginals.shape == (0, 2) and not pairs.any()
