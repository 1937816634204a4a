"""Linear-chain conditional random fields over many sequences at once.

Sequences lie one after another in flat arrays; `bounds` holds where each begins, and the total at the
end. Long sequences are cut into pieces, and the recursions advance all pieces together, one position at a
time, so the number of steps does not grow with the longest sequence.
"""

from __future__ import annotations

import numpy as np


PIECE = 256


def _cut(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of pieces of at most PIECE positions, and the number of pieces before each sequence."""
    count = -(-np.diff(bounds) // PIECE)
    before = np.concatenate([[0], np.cumsum(count)])
    nth = np.arange(before[-1]) - np.repeat(before[:-1], count)
    return np.append(np.repeat(bounds[:-1], count) + nth * PIECE, bounds[-1]), before


def _unit(states: np.ndarray) -> np.ndarray:
    return states / states.sum(axis=tuple(range(1, states.ndim)), keepdims=True)


def _edges(local: np.ndarray, step: np.ndarray, pieces: np.ndarray, before: np.ndarray):
    """What enters each piece from its left and its right neighbours.

    The pieces' transfer matrices are built together; only the walk from piece to piece is sequential.
    """
    labels = len(step)
    enter, leave = np.ones((2, len(pieces) - 1, labels))
    count = np.diff(before)
    if not len(count) or count.max() < 2:
        return enter, leave
    part = np.flatnonzero(np.repeat(count > 1, count))
    row = np.zeros(len(pieces) - 1, dtype=np.int64)
    row[part] = np.arange(len(part))
    starts, sizes = pieces[part], pieces[part + 1] - pieces[part]
    matrix = np.eye(labels) * local[starts][:, None, :]
    for t in range(1, sizes.max()):
        on = np.flatnonzero(sizes > t)
        matrix[on] = _unit((matrix[on] @ step) * local[starts[on] + t][:, None, :])
    for k in range(1, count.max()):
        at = before[:-1][count > k] + k
        enter[at] = _unit(np.einsum("na,nab->nb", enter[at - 1], matrix[row[at - 1]]) @ step)
        at = before[1:][count > k] - k - 1
        leave[at] = _unit(np.einsum("nab,nb->na", matrix[row[at + 1]], leave[at + 1]) @ step.T)
    return enter, leave


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray, count_pairs: bool = False
):
    """Marginal label probabilities of every position, and the expected transition counts if asked for.

    `emissions` (positions x labels) and `transitions` (from x to) are log-scores.
    """
    n, labels = emissions.shape
    if not n:
        return np.empty((0, labels)), np.zeros((labels, labels)) if count_pairs else None
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    step = np.exp(transitions - transitions.max())
    pieces, before = _cut(bounds)
    enter, leave = _edges(local, step, pieces, before)
    order = np.argsort(-np.diff(pieces), kind="stable")
    starts, lengths = pieces[:-1][order], np.diff(pieces)[order]
    # active[t]: how many of the pieces, longest first, have a position t. The arrays below hold these
    # positions side by side, labels first, so that every step works on contiguous memory.
    active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="left")
    at = np.concatenate([[0], np.cumsum(active)])
    place = np.repeat(np.arange(len(active)), active) + starts[np.arange(n) - np.repeat(at[:-1], active)]
    local_t = np.ascontiguousarray(local[place].T)
    forward, backward = np.empty_like(local_t), np.empty_like(local_t)
    backward[:, at[lengths - 1] + np.arange(len(lengths))] = leave[order].T
    state = enter[order].T * local_t[:, : at[1]]
    forward[:, : at[1]] = state = state / state.sum(axis=0)
    for t in range(1, lengths[0]):
        state = (step.T @ state[:, : active[t]]) * local_t[:, at[t] : at[t + 1]]
        state /= state.sum(axis=0)
        forward[:, at[t] : at[t + 1]] = state
    for t in range(lengths[0] - 2, -1, -1):
        after = slice(at[t + 1], at[t + 2])
        state = step @ (local_t[:, after] * backward[:, after])
        backward[:, at[t] : at[t] + active[t + 1]] = state / state.sum(axis=0)
    both = forward * backward
    marginals = np.empty_like(local)
    marginals[place] = (both / both.sum(axis=0)).T
    if not count_pairs:
        return marginals, None
    first, ahead = np.empty_like(local), np.empty_like(local)
    first[place], ahead[place] = forward.T, (local_t * backward).T
    inner = np.ones(n, dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    right = np.flatnonzero(inner)
    norm = ((first[right - 1] @ step) * ahead[right]).sum(axis=1)
    return marginals, step * (first[right - 1].T @ (ahead[right] / norm[:, None]))


def observed_transitions(labels: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    right = np.flatnonzero(inner)
    return np.bincount(labels[right - 1] * count + labels[right], minlength=count * count).reshape(count, count)


class Ascent:
    """Gradient ascent with a step size for each weight, shrinking with its past gradients."""

    def __init__(self, shape, rate: float):
        self.weights, self.past, self.rate = np.zeros(shape), np.full(shape, 1e-6), rate

    def move(self, gradient: np.ndarray) -> None:
        self.past += gradient**2
        self.weights += self.rate * gradient / np.sqrt(self.past)
