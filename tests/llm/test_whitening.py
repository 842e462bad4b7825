"""Whitening against exact fractions and a plain double-precision solution."""

import numpy as np
import pytest

from sensorlake.llm.queries import table, whitened_vectors
from sensorlake.llm.whitening import refined_eigenvectors, whiten
from tests.conftest import data_dir


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", -1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, component string, n int")


def test_eigenvectors_of_clustered_eigenvalues():
    random = np.random.default_rng(5)
    basis = np.linalg.qr(random.standard_normal((40, 40)))[0]
    values = np.r_[np.full(5, 9.0), 9 + 1e-9 * np.arange(1, 6), np.linspace(1, 5, 20), np.zeros(10)]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_agrees_with_a_plain_solution(spark, dataset):
    rows = [(r.vec_id, r.embedding) for r in table(spark, data_dir(dataset), "embeddings").collect()]
    kept = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in kept], dtype=np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    found = whitened_vectors(spark, data_dir(dataset)).collect()
    count = min(32, int((values > 1e-9).sum()))
    assert len(found) == n * count
    whitened = {(r.vec_id, r.component): r for r in found}
    expected = (x - total / n) @ vectors[:, :count] / np.sqrt(values[:count])
    signs = {}
    for row, (i, _) in enumerate(kept):
        for c in range(count):
            r = whitened[i, c + 1]
            assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[row] - total)
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-8) and r.identity_error < 1e-9
            if c not in signs and abs(expected[row, c]) > 0.1:
                signs[c] = np.sign(r.whitened * expected[row, c])
            assert r.whitened == pytest.approx(signs.get(c, 1) * expected[row, c], abs=1e-6 if c in signs else 0.3)


def test_odd_vectors(spark):
    vectors = [[0.0, 1.0], [1.0, 0.5], [1.0, 0.5], [2.0, 3.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [1.0], [1e30, 0.0]]
    found = whiten(frame(spark, vectors)).collect()
    assert {r.vec_id for r in found} == {0, 1, 2, 3, 10} and len(found) == 10
    assert found[0].identity_error < 1e-6


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whiten(frame(spark, vectors)).count() == 0
