"""Whitening of embedding vectors: uncorrelated components of equal variance.

The components come from a QR factorization of the centred vectors by repeated
Cholesky steps. Each pass over the table sums the products of the columns,
factorizes that small matrix and divides the vectors by the factor, which leaves
them closer to orthogonal. A shift keeps the first factorization possible where
columns nearly depend on each other. The product of the factors holds the
components, without the loss of digits of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared length, after the first factorization, below which a direction holds
#: rounding errors only. All others have one near 1 unless they vary very little.
NOTHING = 1e-12


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row of doubles for each vector of the same length."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors (column ``_v``) of ``part``, an array with rows of
    ``width`` numbers. Tasks add up their own vectors, and Spark then adds these
    sums number by number."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(matrix(batch.column(0)))
        for i, row in enumerate(np.reshape(total, (-1, width)) if np.ndim(total) else ()):
            yield pa.record_batch([pa.array([i] * width, pa.int32()), pa.array(range(width), pa.int32()),
                                   pa.array(row)], ["i", "j", "x"])

    cells = (vectors.mapInArrow(sums, "i int, j int, x double").groupBy("i", "j")
             .agg(F.sum("x").alias("x")).toPandas())
    out = np.zeros((cells["i"].max() + 1, width))
    out[cells["i"], cells["j"]] = cells["x"]
    return out


def usable(vector_col: str) -> Column:
    """True for vectors that hold numbers only, and at least one."""
    numbers = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(numbers, F.lit(False)) & (F.size(vector_col) > 0)


def _vectors(table: DataFrame, vector_col: str) -> DataFrame:
    return table.where(usable(vector_col)).select(F.col(vector_col).cast("array<double>").alias("_v"))


@dataclass(frozen=True)
class Whitening:
    """A transform fitted on ``n`` vectors with sum ``total``.

    Centred vectors become orthogonal by division by each of ``factors``; after the first,
    ``axes`` leaves out directions in which nothing varies. ``turn`` leads on to the
    components, and ``explained`` is the share of the variance that each holds."""

    n: int
    total: np.ndarray
    factors: tuple[np.ndarray, ...] = ()
    axes: np.ndarray | None = None
    turn: np.ndarray | None = None
    explained: np.ndarray | None = None

    def centre(self, rows: np.ndarray) -> np.ndarray:
        # The mean is taken off in two parts, so that whole numbers lose no digits.
        near = np.rint(self.total / self.n)
        return (rows - near) - (self.total - self.n * near) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The components of ``rows``, as far as the transform is fitted."""
        rows = self.centre(rows)
        for i, factor in enumerate(self.factors):
            rows = divide(rows, factor)
            if i == 0 and self.axes is not None:
                rows = rows @ self.axes
        return rows if self.turn is None else rows @ self.turn


def _products(vectors: DataFrame, model: Whitening, width: int) -> np.ndarray:
    """Sums of products between the columns that ``model`` turns ``vectors`` into."""
    return _summed(vectors, width, lambda rows: (q := model.apply(rows)).T @ q)


def fit(table: DataFrame, vector_col: str = "embedding", components: int | None = None) -> Whitening:
    """Fit on every usable vector of ``table``.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out; all others must have one length. Repeated rows count each time. The
    ``components`` of the largest variance are kept, all without a number. A
    direction in which nothing varies is no component, so there may be fewer, and
    none without usable vectors.
    """
    vectors = _vectors(table, vector_col)
    n, width, longest = vectors.agg(F.count("*"), F.min(F.size("_v")), F.max(F.size("_v"))).first()
    if width != longest:
        raise ValueError(f"vectors of {width} to {longest} entries cannot be whitened together")
    nothing = {"turn": np.zeros((width or 0, 0)), "explained": np.zeros(0)}
    if not n:
        return Whitening(0, np.zeros(0), **nothing)
    model = Whitening(n, _summed(vectors, width, lambda rows: rows.sum(axis=0))[0])
    products = _products(vectors, model, width)
    variance = np.trace(products)
    if not variance:
        return replace(model, **nothing)
    shift = 11 * width * (n + width + 1) * np.finfo(float).eps * np.linalg.norm(products, 2)
    upper = np.linalg.cholesky(products + shift * np.eye(width)).T
    model = replace(model, factors=(upper,))
    size, axes = np.linalg.eigh(_products(vectors, model, width))
    axes = axes[:, size > NOTHING]
    model, upper, products = replace(model, axes=axes), axes.T @ upper, np.diag(size[size > NOTHING])
    for _ in range(2):
        factor = np.linalg.cholesky(products).T
        model, upper = replace(model, factors=(*model.factors, factor)), factor @ upper
        products = _products(vectors, model, len(factor))
    left, spread, _ = np.linalg.svd(upper, full_matrices=False)
    return replace(model, turn=left[:, :components] * n ** 0.5, explained=(spread ** 2 / variance)[:components])


def whiten(table: DataFrame, model: Whitening, vector_col: str = "embedding",
           out_col: str = "whitened") -> DataFrame:
    """The rows with usable vectors, with their whitened components in ``out_col``."""
    def apply(vectors: pa.Array) -> pa.Array:
        rows = model.apply(matrix(vectors)) if len(vectors) else np.zeros((0, model.turn.shape[1]))
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(ends, rows.ravel())

    return table.where(usable(vector_col)).withColumn(
        out_col, F.arrow_udf(apply, "array<double>")(F.col(vector_col).cast("array<double>")))


def identity_error(table: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the
    identity. It is near zero for the ``table`` that ``model`` was fitted on."""
    width = model.turn.shape[1]
    if not width:
        return 0.0
    return float(np.abs(_products(_vectors(table, vector_col), model, width) / model.n - np.eye(width)).max())
