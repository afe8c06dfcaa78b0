"""Whitened vectors against numpy, and the eigenvector solver on difficult matrices."""

import numpy as np
import pytest

from barlake.llm.symmetric_eigen import leading_eigenpairs
from barlake.llm.vector_whitening import whitened

SCHEMA = "vec_id long, vector array<long>, n int, component string"


def rotated(values):
    axes, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))
    return axes @ np.diag(np.array(values, float)) @ axes.T


@pytest.mark.parametrize(
    "matrix",
    [
        rotated(range(1, 65)),
        rotated([5] * 10 + [3] * 20 + [1] * 4),
        rotated([1e6, 5, 5, 5, 5 - 1e-9, 1e-3, 0, 0, 0]),
        np.eye(20),
        np.zeros((5, 5)),
        np.array([[2.5]]),
        np.array([[2.0, 1.0], [1.0, 2.0]]),
        np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1),
    ],
)
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 16)
    exact = np.linalg.eigvalsh(matrix)[::-1][:16]
    size = max(abs(exact).max(), 1)
    assert np.abs(values - exact).max() <= 1e-14 * size
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-13


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(1, 9, 20) * 50).astype(np.int64) + 10**9
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    # Copies of one vector don't move the mean.
    rows += [(1000 + i, vectors[0].tolist(), 1, "x") for i in range(300)]
    rows += [(1, None, 1, "x"), (2, [1, None] * 10, 1, "x"), (3, [1, 2], 1, "x"), (4, [], 1, "x")]
    found = whitened(spark.createDataFrame(rows, SCHEMA), 6).orderBy("vec_id", "component").toPandas()
    assert len(found) == 700 * 6
    away = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / 400)
    values, axes = values[::-1], axes[:, ::-1]
    exact = (away @ axes / np.sqrt(values))[:, :6]
    got = found["whitened"].to_numpy().reshape(-1, 6)
    assert np.allclose(np.abs(got[:400]), np.abs(exact), atol=1e-9)
    assert (got[400:] == got[0]).all()
    assert np.allclose(found["explained"][:6], values[:6] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-9
    deviation = ((vectors * 400 - vectors.sum(axis=0)) ** 2).sum(axis=1)
    assert (found["deviation"].to_numpy().reshape(-1, 6)[:400] == deviation[:, None]).all()


def test_directions_without_variance_have_no_component(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 7], 1, "x") for i in range(5)], SCHEMA)
    found = whitened(line).toPandas()
    assert set(found["component"]) == {1}
    assert np.isclose((found["whitened"] ** 2).mean(), 1)
    assert whitened(line.filter("vec_id = 1")).collect() == []
    assert whitened(line.filter("vec_id < 0")).collect() == []
