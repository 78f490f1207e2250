"""Vectorized 64-bit hashes of the words and word shingles of a text.

A word is a maximal run of bytes other than ASCII white space; A-Z count as
a-z. One pass over the UTF-8 bytes hashes all words of a text at once: the
hash of a word is a difference of prefix sums of a polynomial in an odd base,
which can be divided out again modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[space] = 0
    return values, space


_VALUES, _SPACE = _byte_values()
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for later calls."""
    table = _powers[base]
    if len(table) < n:
        size = 1 << max(12, (n - 1).bit_length())
        table = np.cumprod(np.concatenate(
            [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    turn = np.diff(space)
    return np.flatnonzero(turn == -1), np.flatnonzero(turn == 1)


def word_hashes(data: bytes, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hashes of all words in order, then of each word's first n bytes for
    every n in ``prefixes`` (a shorter word hashes as a whole)."""
    starts, ends = word_spans(data)
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * _power_table(_BASE, n), out=sums[1:])
    back = _power_table(_INVERSE, n + 1)[starts]
    return [mix((sums[stop] - sums[starts]) * back)
            for stop in (ends, *(np.minimum(ends, starts + p) for p in prefixes))]


_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def polynomial_sums(data: bytes) -> np.ndarray:
    """Prefix sums from which span_hashes gets the hash of any part of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to its end."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting (faster here than np.unique)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole
    sequence when it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = h * _STEP + words[i:len(words) - size + 1 + i]
    return sorted_distinct(mix(h))
