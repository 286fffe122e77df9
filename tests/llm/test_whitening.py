"""Whitening equals numpy's on small tables, exactly where it must, and takes odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.llm import polynomial, whitening


def _table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def _whole(spark, vectors):
    return whitening.whole_vectors(_table(spark, vectors), "embedding")


def test_polynomial_of_a_matrix_with_repeated_roots():
    matrix = np.diag([5, 5, 3, 3, 3, 0, 1]).astype(object)
    matrix[0, 6] = matrix[6, 0] = 0
    primes = polynomial.primes_beyond(2 * polynomial.coefficient_bound(20, 7))
    found = polynomial.combine(polynomial.remainders(matrix, primes).tolist(), primes)
    assert np.allclose(np.array(found[::-1], float), np.poly(matrix.astype(float)))
    assert [(r / 2**40, n) for r, n in polynomial.largest_roots(found, 9, 40)] == [(5, 2), (3, 3), (1, 1)]


@pytest.mark.parametrize("most", [3, 16])
def test_whitening_equals_numpy(spark, most):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(90, 6)) * [5, 3, 3, 2, 1, 0.5]).astype(np.float32)
    table = [*vectors.tolist(), vectors[0].tolist(), vectors[0].tolist()]  # copies count once
    rows = _whole(spark, table)
    model, different = whitening.fit(rows, most)
    x = np.unique(np.floor(64 * vectors.astype(float)), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    assert model.n == len(x)
    assert np.allclose(model.variances, values, rtol=1e-12)
    assert np.allclose(model.explained, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-12)
    got = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert len(got) == 92
    for i, v in enumerate(table):
        apart = np.floor(64 * np.array(v)) - x.mean(0)
        assert np.allclose(np.abs(got[i].whitened), np.abs(apart @ axes / np.sqrt(values)), atol=1e-9)
        assert int(got[i].deviation) == sum(int(k) ** 2 for k in len(x) * np.floor(64 * np.array(v)) - x.sum(0))
    assert whitening.identity_error(different, model) < 1e-9


def test_equal_variances_give_orthogonal_components(spark):
    # The corners of an octahedron vary alike in every direction.
    corners = [[s * float(i == j) for j in range(3)] for i in range(3) for s in (1, -1)]
    model, different = whitening.fit(_whole(spark, corners))
    assert np.allclose(model.components.T @ model.components, np.eye(3), atol=1e-14)
    assert whitening.identity_error(different, model) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [-inf, 1.0], [1.0, 2.0, 3.0]]
    rows = _whole(spark, [[1.0, 2.0], [3.0, 2.5], [-3.0, 7.0], *odd])
    model, _ = whitening.fit(rows)
    assert model.n == 3
    assert sorted(r.vec_id for r in whitening.whiten(rows, model).collect()) == [0, 1, 2]
    # One vector alone, or none, has no component.
    for few in ([[1.0, 2.0]] * 3, []):
        rows = _whole(spark, few)
        model, different = whitening.fit(rows)
        assert len(model.variances) == 0 and whitening.identity_error(different, model) == 0
        assert [list(r.whitened) for r in whitening.whiten(rows, model).collect()] == [[]] * len(few)


def test_large_entries_stay_exact():
    y = np.array([[2**40 + 1, -3], [-(2**41), 7], [5, -(2**21)]])
    assert (whitening._scatter(y) == sum(np.outer(r.astype(object), r.astype(object)) for r in y)).all()
