"""Whitening against an eigendecomposition of the covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankkit.llm import whitening


def fitted(spark, rows, **kwargs):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    model = whitening.fit(df.repartition(3), **kwargs)
    found = {r.vec_id: r.whitened for r in whitening.whiten(df, model).collect()}
    return df, model, found


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 1, 1e-3, 1e-5]) @ rng.normal(size=(6, 6)) + 1000
    df, model, found = fitted(spark, rows.tolist(), components=5)
    centred = rows - rows.mean(axis=0)
    left, spread, axes = np.linalg.svd(centred, full_matrices=False)
    want = left[:, :5] * len(rows) ** 0.5
    got = np.array([found[i] for i in range(len(rows))])
    got *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-4
    assert np.allclose(got[:, :4], want[:, :4], atol=1e-9)
    assert np.allclose(model.explained, (spread ** 2 / (spread ** 2).sum())[:5], rtol=1e-6)
    assert whitening.identity_error(df, model) < 1e-9


def test_dependent_and_constant_columns_are_no_components(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 1000, size=(50, 3))
    rows = np.column_stack([rows, rows[:, 0] + rows[:, 1], np.full(50, 7)])
    df, model, found = fitted(spark, rows.astype(float).tolist())
    assert {len(v) for v in found.values()} == {3}
    assert whitening.identity_error(df, model) < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [3.0, 1.0], [3.0, 1.0], [0.0, 0.0]]
    _, model, found = fitted(spark, rows)
    assert model.n == 4 and set(found) == {0, 6, 7, 8}
    assert np.allclose(found[6], found[7])
    _, model, found = fitted(spark, [None, []])
    assert model.n == 0 and found == {}
    _, model, found = fitted(spark, [[5.0, 5.0]] * 3)
    assert found == {0: [], 1: [], 2: []}
    with pytest.raises(ValueError, match="2 to 3 entries"):
        fitted(spark, [[1.0, 2.0], [1.0, 2.0, 3.0]])


def test_query_reports_exact_distances(spark, tmp_path):
    from rankkit.llm import queries
    rng = np.random.default_rng(3)
    rows = [(i, r.tolist(), "x") for i, r in enumerate(rng.normal(size=(40, 10)))] + [(40, None, "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(np.array([r[1] for r in rows[:40]], np.float32).astype(float) * 1024).astype(int) + 100_000
    want = ((40 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 40 * 8
    assert all(r.deviation == want[r.vec_id] and r.n == 40 for r in got)
    size, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    first = {r.vec_id: r.whitened for r in got if r.component == 1}
    want = (x - x.mean(axis=0)) @ axes[:, -1] / size[-1] ** 0.5
    assert np.allclose(np.abs([first[i] for i in range(40)]), np.abs(want), atol=1e-9)
    assert {round(r.explained, 9) for r in got if r.component == 2} == {round(size[-2] / size.sum(), 9)}
    assert max(r.identity_error for r in got) < 1e-9
    assert got[0].asDict().keys() == {"vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"}
