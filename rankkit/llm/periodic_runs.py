"""Find passages that repeat themselves, such as a phrase said over and over.

A run is a stretch of words in which every word equals the one ``period``
places before it, at least twice as long as its period and as long as it can be.
Runs are found with a dictionary of basic factors: all stretches whose length is
a power of two get a number, equal stretches the same one. The occurrences of a
stretch within twice its length form arithmetic progressions, whose distances may
be periods. Each proposal is extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are numbered together, unless one text alone has more.
BATCH_WORDS = 500_000

RUN_TYPE = "struct<start long, length long, period long>"


def _repeated(keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the stretches that start at ``at`` and have equal ``keys``.

    Returns the numbers by position, a negative one of its own for every stretch
    that occurs once, and each repeated stretch with its next occurrence."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    same = keys[1:] == keys[:-1]
    names = -1 - np.arange(size, dtype=np.int64)
    number = np.concatenate([[0], np.cumsum(~same)])
    again = np.zeros(len(at), bool)
    again[1:] |= same
    again[:-1] |= same
    names[at[again]] = number[again]
    return names, at[:-1][same], at[1:][same]


def basic_factors(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ... the numbered stretches of ``symbols``, as long as
    any occurs twice. The last position is an end mark that equals nothing."""
    size = len(symbols) + 1
    if len(symbols):
        names, first, then = _repeated(symbols, np.arange(len(symbols)), size)
        length = 1
        while len(first):
            yield names, first, then
            at = np.flatnonzero(names[:size - length] >= 0)
            at = at[names[at + length] >= 0]
            names, first, then = _repeated(names[at] * size + names[at + length], at, size)
            length *= 2


def _proposals(at: np.ndarray, then: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches recur within ``limit``, with the distance.

    ``at`` and ``then`` link each occurrence of a stretch to the next. Those at equal
    distances form a progression. The distance to the next occurrence is
    proposed, and that to the first one after the progression."""
    gap = then - at
    linked = at[1:] == then[:-1]
    last = np.flatnonzero(np.append(~linked | (np.diff(gap) != 0), True))
    own = last[np.searchsorted(last, np.arange(len(at)))]
    beyond = np.flatnonzero(np.append(linked, False)[own])
    at = np.concatenate([at, at[beyond]])
    gap = np.concatenate([gap, then[own[beyond] + 1] - at[len(gap):]])
    at, gap = at[gap <= limit], gap[gap <= limit]
    order = np.lexsort((at, gap))
    at, gap = at[order], gap[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(gap) != 0)
    return at[new], gap[new]


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """All runs of at least ``min_length`` as rows start, end, period, by start and period."""
    levels, first, period = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for names, at, then in basic_factors(symbols):
        levels.append(names)
        start, gap = _proposals(at, then, 1 << len(levels))
        first.append(start)
        period.append(gap)
    first, period = np.concatenate(first), np.concatenate(period)
    left, right = first.copy(), first + period
    for level in reversed(range(len(levels))):
        names, length = levels[level], 1 << level
        right += length * (names[right - period] == names[right])
        start = left - length
        left -= length * ((start >= 0) & (names[start] == names[start + period]))
    found = np.stack([left, right, period], axis=1)[right - left >= np.maximum(min_length, 2 * period)]
    found = found[np.lexsort(found.T[::-1])]
    # Multiples of a period give the same stretch; the smallest comes first.
    found = found[np.concatenate([[True], (np.diff(found[:, :2], axis=0) != 0).any(axis=1)])[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: list[bytes], min_length: int) -> Iterator[tuple[list[dict], str]]:
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    codes = np.asarray(pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices, np.int64)
    # Words are numbered by text, so no stretch recurs in another, and an end
    # mark separates the texts.
    text = np.repeat(np.arange(len(words)), sizes)
    symbols = -1 - np.arange(len(codes) + len(words), dtype=np.int64)
    symbols[np.arange(len(codes)) + text] = codes + text * (len(codes) + 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    runs = find_runs(symbols, min_length)
    of_text = np.searchsorted(runs[:, 0], np.append(starts, len(symbols)))
    for i, own in enumerate(words):
        found = runs[of_text[i]:of_text[i + 1]] - [starts[i], starts[i], 0]
        repeats = np.zeros(len(own) + 1, np.int64)
        np.add.at(repeats, found[:, 0] + found[:, 2], 1)
        np.add.at(repeats, found[:, 1], -1)
        yield ([{"start": s, "length": e - s, "period": p} for s, e, p in found.tolist()],
               b" ".join(compress(own, np.cumsum(repeats) == 0)).decode())


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with each run cut to one period.

    Words are separated by ASCII white space. ``runs`` lists start (number of the
    first word), length and smallest period of every run of ``min_length`` words
    or more, by start, then period. ``collapsed`` holds the words that are in no
    run after its first period, joined by one space. Null and empty texts have no
    runs and collapse to an empty text. A text is worked on whole, with memory in
    proportion to its words times the logarithm of its longest repeat.
    """
    def collapse(texts: pa.Array) -> pa.Array:
        rows, held, size = [], [], 0
        for text in texts.cast(pa.large_binary()):
            held.append(text.as_py() or b"")
            size += len(held[-1]) // 4
            if size >= BATCH_WORDS:
                rows.extend(_collapse(held, min_length))
                held, size = [], 0
        rows.extend(_collapse(held, min_length))
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.list_(run)),
                                           pa.array([r[1] for r in rows], pa.string())], ["runs", "collapsed"])

    found = docs.withColumn("_found", F.arrow_udf(
        collapse, f"struct<runs array<{RUN_TYPE}>, collapsed string>")(text_col))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")
