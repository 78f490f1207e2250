"""Toxicity classifier that neutral mentions of groups of people do not sway.

A linear model over the distinct words of a text and their first letters.
Training texts that mention an identity term are fitted together with a
counterfactual copy in which each term is swapped for another of its kind, and
the difference between the two scores is penalized, so the model cannot lean
on who is mentioned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.llm.hashing import word_hashes
from rankkit.llm.tables import stored, utf8

#: Identity terms by kind; a term is swapped for the next one in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrant", "citizen", "refugee"), ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)
_SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(r"(?<![^\s.,;:!?\"'()-])(?:" + "|".join(_SWAP) + r")(?![^\s.,;:!?\"'()-])", re.I)

BITS = 20
#: Labelled rows that a feature must occur in to get a weight.
MIN_ROWS = 3
#: Bytes of a word that make its second feature, for inflected forms.
STEM = 5


def swap_identities(text: str) -> str:
    """The text with each identity term replaced by another of its kind."""
    return _TERM.sub(lambda m: _SWAP[m[0].lower()], text)


def features(text: bytes) -> np.ndarray:
    """Feature numbers, below ``2**BITS``, of all words and word beginnings."""
    word, stem = word_hashes(text, (STEM,))
    return (np.concatenate([word, stem + np.uint64(1)]) >> np.uint64(64 - BITS)).astype(np.int32)


def training_features(texts: pa.Array) -> pa.Array:
    own, swapped = [], []
    for text in texts.to_pylist():
        text = text or ""
        own.append(np.unique(features(text.encode())))
        other = swap_identities(text)
        swapped.append(None if other == text else np.unique(features(other.encode())))
    return pa.StructArray.from_arrays(
        [pa.array(x, pa.list_(pa.int32())) for x in (own, swapped)], ["own", "swapped"])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter; all others weigh nothing."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add the probability, 0 to 1, that the whole text is toxic. Null and
        empty texts get the score of a text without known words."""
        order = np.argsort(self.feature)
        known, weight, bias = self.feature[order], self.weight[order], self.bias

        def score(texts: pa.Array) -> pa.Array:
            seen = np.zeros(1 << BITS, bool)
            seen[known] = True
            logits = np.empty(len(texts))
            for i, text in enumerate(utf8(texts)):
                found = features(text)
                found = np.unique(found[seen[found]])
                logits[i] = bias + weight[np.searchsorted(known, found)].sum()
            return pa.array(_sigmoid(logits))

        return docs.withColumn(score_col, F.arrow_udf(score, "double")(text_col))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _sums(into: np.ndarray, values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size`` the sum of ``values[at]`` where ``into`` is that
    number. Worked out piece by piece, as the whole would need much memory."""
    total, piece = np.zeros(size), 1 << 18
    for i in range(0, len(into), piece):
        total += np.bincount(into[i:i + piece], values[at[i:i + piece]], size)
    return total


class _Rows:
    """Ragged feature lists as one flat array."""

    def __init__(self, lists: pa.Array, width: int):
        self.n, self.width = len(lists), width
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), np.asarray(pc.list_value_length(lists)))
        self.feature = np.asarray(lists.flatten())

    def logits(self, weight: np.ndarray) -> np.ndarray:
        return _sums(self.row, weight, self.feature, self.n)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return _sums(self.feature, errors, self.row, self.width)

    def only(self, keep: np.ndarray) -> None:
        kept = keep[self.feature]
        self.row, self.feature = self.row[kept], self.feature[kept]


def fit_weights(own: pa.Array, swapped: pa.Array, toxic: np.ndarray, width: int,
                sparsity: float = 0.06, fairness: float = 1.0,
                steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive gradient steps: first with an L1 penalty
    of ``sparsity / sqrt(rows)`` that picks the features, then on those alone to
    undo its shrinking. Both add ``fairness`` times the mean squared score
    change under the swap. ``swapped`` is null where nothing was swapped. Features
    are numbered below ``width``."""
    pairs = pc.is_valid(swapped)
    rows, before, after = (_Rows(lists, width) for lists in (own, own.filter(pairs), swapped.filter(pairs)))
    usable = np.ones(width, bool)
    weight, n = np.zeros(width), max(1, rows.n)
    bias = float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    for shrink in (sparsity / n ** 0.5, 0.0):
        if not usable.all():
            for part in (rows, before, after):
                part.only(usable)
        scale, bias_scale = np.full(width, 1e-8), 1e-8
        for _ in range(steps):
            error = (_sigmoid(rows.logits(weight) + bias) - toxic) / n
            slope = rows.gradient(error) + (0 if shrink else 1e-5) * weight
            if before.n:
                change = 2 * fairness * (before.logits(weight) - after.logits(weight)) / n
                slope += before.gradient(change) - after.gradient(change)
            scale += slope ** 2
            step = 0.5 / np.sqrt(scale)
            weight -= step * slope * usable
            weight = np.sign(weight) * np.maximum(0, np.abs(weight) - step * shrink)
            bias_scale += error.sum() ** 2
            bias -= 0.5 * error.sum() / np.sqrt(bias_scale)
        usable = weight != 0
    return weight, bias


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Fit a model on the texts that ``labels`` (id, 0 or 1) marks.

    At most ``max_rows`` labelled rows are used, those with the lowest hash of
    their id. Only features found in :data:`MIN_ROWS` of them or more count; the others
    are dropped before the rows reach the driver. Rows without an id or label
    are left out, and an id labelled twice takes the higher label. Without any
    labelled text every score is 0.5.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(id_col).agg(F.max(label_col).cast("double").alias("_toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    rows = stored(docs.sparkSession, docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
                  .select("_toxic", F.arrow_udf(
                      training_features, "struct<own array<int>, swapped array<int>>")(text_col).alias("_f"))
                  .select("_toxic", "_f.own", "_f.swapped"), "toxicity-features")
    common = np.sort(rows.select(F.explode("own").alias("f")).groupBy("f").count()
                     .where(F.col("count") >= MIN_ROWS).select("f").toArrow()["f"].to_numpy())

    def renumber(lists: pa.Array) -> pa.Array:
        number = np.full(1 << BITS, -1, np.int32)
        number[common] = np.arange(len(common))
        kept = (number[x.values.to_numpy()] if x.is_valid else None for x in lists)
        return pa.array([None if n is None else n[n >= 0] for n in kept], pa.list_(pa.int32()))

    short = F.arrow_udf(renumber, "array<int>")
    table = rows.select("_toxic", short("own").alias("own"), short("swapped").alias("swapped")).toArrow()
    own, swapped = (table[c].combine_chunks() for c in ("own", "swapped"))
    toxic = table["_toxic"].to_numpy()
    del table
    weight, bias = fit_weights(own, swapped, toxic, len(common))
    found = np.flatnonzero(weight)
    return ToxicityModel(common[found].astype(np.int32), weight[found], bias)
