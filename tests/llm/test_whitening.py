"""Whitened vectors against numpy's own eigenvalues."""

import math

import numpy as np
import pytest

from eventmarts.llm.whitening import count_above, top_components, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_components_and_counts_equal_numpy():
    rng = np.random.default_rng(4)
    for size, values in ((1, [3]), (5, [4, 4, 4, 4, 4]), (8, [9, 5, 5, 5, 5, 5, 1, 0]), (30, range(30)), (12, [1e4] + [1] * 11),
                         (64, 1 + 1e-5 * np.arange(64)), (10, [7, 0, 0, 0, 0, 0, 0, 0, 0, 0])):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        matrix = turn * np.array(values, float) @ turn.T
        matrix = (matrix + matrix.T) / 2
        true = np.sort(np.array(values, float))[::-1]
        for cut in (-1, true[0] * 0.51, true[0] * 2):
            assert count_above(*tridiagonal(matrix), cut) == (true > cut).sum()
        strength, axes = top_components(matrix, 4)
        assert len(strength) == min(4, (true > 1e-12 * true[0]).sum())
        assert np.allclose(strength, true[: len(strength)], rtol=1e-10)
        assert np.allclose(matrix @ axes, axes * strength, atol=1e-13 * true[0])
        assert np.allclose(axes.T @ axes, np.eye(len(strength)), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(3, 0.1, 12) + 100).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), 1), (None, vectors[4].tolist(), 2)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [math.nan] * 12, 1), (903, [math.inf] * 12, 1), (904, [], 1), (905, [1.0], 1)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n}
    for row in found:
        own = x[4 if row.vec_id is None else row.vec_id]
        assert row.deviation == sum(int(d) ** 2 for d in n * own - total)
        expected = (own - total / n) @ axes[:, -row.component] / math.sqrt(values[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_far_vectors_and_none(spark):
    far = [(i, [1e6 * i, 1.0, -1.0 * i], 1) for i in range(40)] + [(50, [3e38, 0.0, 0.0], 1)]
    found = whiten(spark.createDataFrame(far, SCHEMA)).collect()
    assert any(r.deviation is None for r in found) and all(math.isfinite(r.whitened) for r in found)
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
