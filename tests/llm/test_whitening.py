"""Whitening against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import whitening


@pytest.mark.parametrize("kind", ["spread", "equal", "flat"])
@pytest.mark.parametrize("width", [1, 2, 7, 60])
def test_eigenpairs_match_numpys(kind, width):
    draw = np.random.default_rng(width)
    base = draw.standard_normal((width, width))
    if kind == "equal":  # all eigenvalues but the first are the same
        turn = np.linalg.qr(base)[0]
        matrix = turn @ np.diag([3.0] + [1.0] * (width - 1)) @ turn.T
    else:  # with "flat", all but two are zero
        matrix = base[:, : 2 if kind == "flat" else width] @ base[:, : 2 if kind == "flat" else width].T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want[want > 1e-12 * want[0]], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * np.trace(matrix)) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_match_a_direct_computation(spark):
    draw = np.random.default_rng(3)
    good = (draw.standard_normal((200, 6)) * [3, 2, 1, 1, 0.5, 0.1]).tolist()
    good += good[:40] * 2 + [[0.0] * 6]
    odd = [None, [], [float("nan")] * 6, [float("-inf")] + [1.0] * 5, [None] + [1.0] * 5, [5.0, 5.0]]
    rows = [(i, v, 7, "clash") for i, v in enumerate(good + odd)]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, x string")).toPandas()
    assert set(got["vec_id"]) == set(range(len(good)))  # a lone short vector has no variance of its own

    x = np.floor(np.array(good) * 256).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    covariance = np.cov(once.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = got.sort_values(["vec_id", "component"])
    found = table["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert [int(d) for d in table["deviation"][::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(table["explained"][:4], values[::-1][:4] / np.trace(covariance)) and (table["n"] == n).all()
    assert table["identity_error"].max() < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
