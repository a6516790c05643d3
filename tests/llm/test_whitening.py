"""Whitening against a direct eigendecomposition, on small vectors made up here."""

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, whitened string"


def table(spark, vectors, first=0):
    """Two more columns have the names of outputs."""
    return spark.createDataFrame([(first + i, v, "clash", "clash") for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    made = (draw.standard_normal((300, 12)) * np.linspace(1, 3, 12)).tolist()
    odd = [None, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12]
    rows, fit, error = whitening.whiten_vectors(table(spark, [*made, *made[:50], made[0], *odd]), components=12)
    x = np.floor(256 * np.array(made))
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    got = {r.vec_id: r for r in rows.collect()}
    assert len(got) == 351 and fit.n == n and error < 1e-10
    assert fit.variances == pytest.approx(values[::-1]) and fit.total == pytest.approx(values.sum())
    expected = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert np.abs([got[i].whitened for i in range(n)]) == pytest.approx(np.abs(expected))
    assert all(int(got[i].deviation) == int(((n * x[i] - sums) ** 2).sum()) for i in range(n))
    assert got[300].whitened == got[0].whitened


def test_equal_eigenvalues_and_missing_variance():
    for matrix in (np.eye(7), np.diag([3.0] * 4 + [1.0] * 5), np.zeros((4, 4)), np.ones((6, 6)), np.array([[2.0]])):
        values, vectors = whitening.principal_components(matrix, len(matrix))
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=1e-12)
        assert vectors.T @ vectors == pytest.approx(np.eye(len(matrix)), abs=1e-12)
        assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_few_vectors_and_none(spark):
    rows, fit, error = whitening.whiten_vectors(table(spark, [[1.0, 2.0]] * 3))
    assert [r.whitened for r in rows.collect()] == [[None, None]] * 3 and fit.n == 1 and error is None
    rows, fit, error = whitening.whiten_vectors(table(spark, [[1.0, 2.0], [1.0], [3.0, 0.0, 0.0]]))
    assert fit.n == 3 and [[v is None for v in r.whitened] for r in rows.collect()] == [[False, False, True]] * 3
    for nothing in ([], [None], [[]]):
        assert not any(r.whitened for r in whitening.whiten_vectors(table(spark, nothing))[0].collect())
