"""Whitened vectors against a full eigendecomposition."""

import numpy as np
import pytest

from ledgerlens.llm.whitening import leading_eigenpairs, whiten

ROWS = "id bigint, n string, embedding array<float>"


def test_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 24)) * np.linspace(3, 0.2, 24)).astype(np.float32)
    x[200:] = x[0]  # a third are copies, which count once
    rows = [(i, "kept?", v.tolist()) for i, v in enumerate(x)]
    rows += [(900, "", None), (901, "", [1.0] * 23 + [None]), (902, "", [1.0] * 23 + [float("nan")]), (903, "", [float("inf")] * 24)]
    got = whiten(spark.createDataFrame(rows, ROWS), components=5, origin=1000).orderBy("id").toPandas()
    assert got.id.tolist() == list(range(300))
    grid = np.floor(x.astype(float) * 64).astype(int) + 1000
    fit = np.unique(grid, axis=0)
    n, sums, mean = len(fit), fit.sum(axis=0), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    want = (grid - mean) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = np.stack(got.whitened)
    sign = np.sign((found * want).sum(axis=0))
    assert np.allclose(found * sign, want, atol=1e-8)
    assert np.allclose(got.explained[0], values[::-1][:5] / values.sum(), rtol=1e-10)
    assert (got.n == n).all() and [int(d) for d in got.deviation] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors, found", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_as_many_components_as_the_vectors_span(spark, vectors, found):
    got = whiten(spark.createDataFrame([(i, "", v) for i, v in enumerate(vectors)], ROWS)).collect()
    assert len(got) == len(vectors) and all(len(r.whitened) == len(r.explained) == found for r in got)


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.linspace(1, 0.9, 90)
    got, vectors = leading_eigenpairs(lambda b: turn @ (values[:, None] * (turn.T @ b)), 90, 6)
    assert np.allclose(got, values[:6], rtol=1e-12) and np.allclose(np.abs((vectors * turn[:, :6]).sum(axis=0)), 1, atol=1e-9)
