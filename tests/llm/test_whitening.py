"""Whitened components against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightlens.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def rows_of(vectors, first=0):
    return [(first + i, v, "x", 0) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("length", [1, 3, 12, 80])
def test_components_equal_the_eigenvectors_of_the_covariance(spark, length):
    rng = np.random.default_rng(length)
    good = (rng.standard_normal((300, length)) @ rng.standard_normal((length, length))).tolist()
    good += good[:40] + [good[0]] * 100
    odd = [None, [], [None] + good[0][1:], [math.nan] * length, [math.inf] + good[0][1:], [1.0] * (length + 1), [1e30] * length]
    table = spark.createDataFrame(rows_of(good) + rows_of(odd, 10_000), SCHEMA).repartition(5)
    found = wh.whiten(table, wh.fit_whitening(table)).toPandas()

    x = np.floor(256 * np.array(good)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(fit.T.astype(float), bias=True)))
    parts = min(4, length)
    assert len(found) == parts * len(good) and set(found["vec_id"]) == set(range(len(good)))
    assert (found["n"] == n).all() and (found["identity_error"] < 1e-10).all()
    for k in range(1, parts + 1):
        own = found[found["component"] == k].sort_values("vec_id")
        expected = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * own["whitened"].to_numpy()[0])
        assert np.allclose(own["whitened"], sign * expected, rtol=0, atol=1e-9)
        assert np.allclose(own["explained"], values[-k] / values.sum(), rtol=1e-12)
        assert own["deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_close_and_equal_eigenvalues():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.r_[5, 5, 4.999, 4.998, np.linspace(4.99, 0, 86)]
    matrix = turn * values @ turn.T
    found, vectors = wh.leading_eigenvectors(lambda u: matrix @ u, 90, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_tables_without_spread(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        table = spark.createDataFrame(rows_of(vectors), SCHEMA)
        assert wh.whiten(table, wh.fit_whitening(table)).collect() == []
    table = spark.createDataFrame([(None, [0.0, 1.0], "", 0), (3, [1.0, 1.0], "", 0), (3, [1.0, 1.0], "", 0)], SCHEMA)
    found = wh.whiten(table, wh.fit_whitening(table)).collect()
    assert sorted((r.vec_id or -1, r.component, round(abs(r.whitened), 9)) for r in found) == [(-1, 1, 1.0), (3, 1, 1.0), (3, 1, 1.0)]
