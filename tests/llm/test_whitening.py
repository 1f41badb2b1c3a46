"""Whitening against NumPy's eigenvectors and exact integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from ordercast.llm.whitening import deviations, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize(("rows", "size"), [(5, 1), (2, 3), (300, 17), (20, 40)])
def test_components_are_eigenvectors(rows, size):
    x = np.random.default_rng(size).normal(size=(rows, size)) * np.linspace(1, 50, size)
    covariance = np.cov(x.T, bias=True).reshape(size, size)
    components, variances = principal_components(covariance, 5)
    assert len(variances) == min(5, size, rows - 1)
    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:len(variances)], rtol=1e-9)
    assert np.allclose(covariance @ components, components * variances, atol=1e-9 * variances[0])


def test_deviations_beyond_a_long_are_exact():
    x = np.array([[10**9 + 7, -5], [3, 4]])
    assert [int(v) for v in deviations(x, 3, np.array([10, 20])).to_pylist()] == [(3 * (10**9 + 7) - 10) ** 2 + 35**2, 1 + 64]
    assert int(deviations(x, 10**8, np.array([0, 0]))[0].as_py()) == 10**16 * ((10**9 + 7) ** 2 + 25)


def test_whitened_vectors(spark):
    x = np.random.default_rng(3).normal(size=(200, 4)).astype(np.float32) @ np.diag([1, .5, .2, .1]).astype(np.float32)
    odd = [None, [], [None, 1., 1., 1.], [float("nan")] * 4, [1., 2., float("inf"), 1.], [1e30] * 4, [1., 2.]]
    rows = [*enumerate(x.tolist()), *((500 + k, v) for k, v in enumerate(odd)), (None, x[0].tolist()), (0, x[0].tolist())]
    result = whiten(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), most=3).toPandas()
    fitted = np.floor(1024 * np.vstack([x, x[:1], x[:1]]).astype(float)).astype(int) + 100000
    n, sums = len(fitted), fitted.sum(axis=0)
    assert len(result) == 3 * n and set(result["n"]) == {n}
    assert result["identity_error"].max() < 1e-9
    found = result[result["vec_id"] == 7].sort_values("component")
    assert int(found["deviation"].iloc[0]) == ((n * fitted[7] - sums) ** 2).sum()
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (fitted[7] - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(found["whitened"]), np.abs(expected))
    assert np.allclose(found["explained"], values[::-1][:3] / values.sum())


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1., 2.], "x"), (2, [1., 2.], "x")], SCHEMA)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
