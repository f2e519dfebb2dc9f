"""Hashes of byte spans and word shingles, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

# Odd 64-bit constants: a multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
WORD_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Longer texts are hashed in pieces, so that the arrays stay small.
PIECE_BYTES = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_POWERS, _INVERSES = (_powers(base, PIECE_BYTES + 1) for base in (BASE, INVERSE))


def word_spans(data: np.ndarray, outside: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words (runs without the bytes ``outside``, by default ASCII
    white space) start and end."""
    edges = np.flatnonzero(np.diff(outside[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of bytes, equal for equal spans anywhere.

    Both ends ascend.  Differences of one running sum give every span's
    polynomial; the inverse powers move it to a common origin.
    """
    if len(data) > PIECE_BYTES and len(starts) and starts[-1] - starts[0] >= PIECE_BYTES // 2:
        cuts = np.flatnonzero(np.diff(starts // (PIECE_BYTES // 2), prepend=-1))
        pieces = zip(np.split(starts, cuts[1:]), np.split(ends, cuts[1:]))
        return np.concatenate([span_hashes(data[a[0] : b[-1]], a - a[0], b - a[0]) for a, b in pieces])
    size = len(data)
    powers, inverses = _POWERS, _INVERSES
    if size > PIECE_BYTES:
        powers, inverses = _powers(BASE, size), _powers(INVERSE, size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``size`` words, with A-Z
    lower-cased.  A text of fewer words is one shingle; one without words has
    none."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = span_hashes(data, starts, ends)
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * WORD_FACTORS[i]
    return np.unique(mixed(total))
