"""Whitening against plain NumPy on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from fieldwork.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    x = (random.normal(size=(400, 7)) * [3, 2, 1.5, 1, 0.8, 0.5, 0] + 1000).round(2)
    nan, inf = float("nan"), float("inf")
    odd = [None, [None] + [1.0] * 6, [nan] + [1.0] * 6, [inf] * 7, [], [1.0] * 3]
    return [(k % 390, v.tolist(), "x") for k, v in enumerate(x)] + [(900 + k, x[5].tolist(), None) for k in range(300)] + [
        (None, x[6].tolist(), "x")
    ], [(2000 + k, v, "x") for k, v in enumerate(odd)]


def test_whitened_vectors(spark, rows):
    good, odd = rows
    found = whitening.whiten(spark.createDataFrame(good + odd, SCHEMA), components=16).toPandas()
    cells = np.floor(64 * np.array([v for _, v, _ in good], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(cells, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:6]  # the last dimension is constant
    assert len(found) == 6 * len(good) and (found.n == len(fit)).all() and found.identity_error.max() < 1e-8
    assert sorted(found.deviation[found.component == 1]) == sorted(((len(fit) * cells - fit.sum(axis=0)) ** 2).sum(axis=1))
    for k, own in found.groupby("component"):
        axis = order[k - 1]
        assert np.allclose(own.explained, values[axis] / values.sum(), rtol=1e-9)
        expected = np.abs((cells - fit.mean(axis=0)) @ axes[:, axis] / np.sqrt(values[axis]))
        assert np.allclose(np.sort(np.abs(own.whitened)), np.sort(expected), atol=1e-7)


def test_tables_without_components(spark, rows):
    table = spark.createDataFrame(rows[0] + rows[1], SCHEMA)
    assert whitening.whiten(table.where("false")).count() == 0
    assert whitening.whiten(table.where("vec_id > 900 AND vec_id < 1000")).count() == 0  # copies of one vector
    assert whitening.whiten(table.where("vec_id = 2000")).count() == 0  # null only


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3, 1, 0, 0], [1e6] + [1] * 40, [2] * 30, list(range(1, 90)), [4], [1e-9, 1e-10]])
def test_components_of_known_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for most in (1, 4, 60):
        found, axes = whitening.leading_components(matrix, most)
        wanted = sorted((v for v in values if v), reverse=True)[:most]
        assert np.allclose(found, wanted, rtol=1e-9)
        assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-9)
        assert np.abs(matrix @ axes - axes * found).max() < 1e-11 * max(values)
