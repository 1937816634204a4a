"""Vectorized hashing of words and word windows, for use inside Spark tasks.

Words are maximal runs of bytes other than the ASCII white space (space and 0x09-0x0D) of UTF-8
text. All hashes are 64-bit and depend only on the words themselves, so every executor computes the
same values. Two different word sequences share a hash with probability about 2**-64.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = 0xD1342543DE82EF95
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; a different `seed` gives an unrelated scrambling."""
    with np.errstate(over="ignore"):
        z = values + _GOLDEN * np.uint64(2 * seed + 1)
        z = (z ^ (z >> np.uint64(30))) * _MIX_A
        z = (z ^ (z >> np.uint64(27))) * _MIX_B
        return z ^ (z >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=77)


class _Powers:
    """Powers of the step and of its inverse modulo 2**64, computed once per task."""

    def __init__(self):
        self.tables = None

    def __getstate__(self):
        return {"tables": None}

    def get(self) -> tuple[np.ndarray, np.ndarray]:
        if self.tables is None:
            up = np.full(BLOCK_BYTES + 1, _STEP, dtype=np.uint64)
            down = np.full(BLOCK_BYTES + 1, pow(_STEP, -1, 1 << 64), dtype=np.uint64)
            up[0] = down[0] = 1
            with np.errstate(over="ignore"):
                self.tables = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.tables


_POWERS = _Powers()


def word_bounds(data: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    edge = np.ones(len(data) + 2, dtype=bool)
    edge[1:-1] = separators[data]
    change = np.flatnonzero(edge[1:] != edge[:-1])
    return change[::2], change[1::2]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _POWERS.get()
    with np.errstate(over="ignore"):
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
        raw = (total[ends] - total[starts]) * down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def _hash_long_word(data: np.ndarray) -> np.uint64:
    """A word longer than a block: its blocks' hashes are chained."""
    value = np.zeros(1, dtype=np.uint64)
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES]
        value = mix(value + _hash_block(part, np.array([0]), np.array([len(part)])), seed=5)
    return value[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ascending spans that don't overlap; temporary arrays stay at the size of a block."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right"))
        if last == first:
            out[first] = _hash_long_word(data[begin : ends[first]])
            first += 1
            continue
        out[first:last] = _hash_block(data[begin : ends[last - 1]], starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return out


def word_hashes(
    data: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of the words."""
    starts, ends = word_bounds(data, separators)
    return starts, ends, span_hashes(data, starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words starting at each position (one value per full window).

    Windows are built by doubling: the hashes of 1, 2, 4, ... words are combined by the binary digits
    of `length`, so the work is a few array operations whatever the length.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    power, size, done, out = words, 1, 0, None
    while True:
        if length & size:
            piece = power[done : done + n]
            out = piece.copy() if out is None else _join(out, piece, size)
            done += size
        if done == length:
            return mix(out, seed=length)
        power = _join(power[:-size], power[size:], size)
        size *= 2


def _join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (left ^ (left >> np.uint64(29))) * _MIX_B + right * np.uint64(2 * size + 1)
        return z ^ (z >> np.uint64(32))


def text_blocks(texts, keys, table: bytes | None = None, limit: int = 2 * BLOCK_BYTES):
    """Group (text bytes or None, key) rows into joined blocks of about `limit` bytes.

    Yields (keys, data, bounds): text k is data[bounds[k] : bounds[k + 1]] and ends in a line feed, so no
    word crosses texts. A null text is an empty one. `table` maps bytes, as `bytes.translate` does.
    """
    parts, kept, size = [], [], 0
    for text, key in zip(texts, keys):
        parts.append(text or b"")
        kept.append(key)
        size += len(parts[-1]) + 1
        if size >= limit:
            yield kept, *_joined(parts, table)
            parts, kept, size = [], [], 0
    if parts:
        yield kept, *_joined(parts, table)


def _joined(parts: list[bytes], table: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=bounds[1:])
    joined = b"\n".join([*parts, b""])
    return np.frombuffer(joined.translate(table) if table else joined, dtype=np.uint8), bounds
