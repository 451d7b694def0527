"""Whitened embeddings against numpy's covariance on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from barlytics.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, places string, x int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_scatter_is_exact():
    rng = np.random.default_rng(1)
    for high in (1, 2, 300, 2**40):
        x = rng.integers(-high, high, (70, 5))
        ones = np.column_stack([x, np.ones(70, np.int64)]).astype(object)
        assert (scatter(x) == ones.T @ ones).all()


def test_whiten(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32)
    vectors = [*good.tolist(), *[good[0].tolist()] * 50]
    broken = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = whiten(frame(spark, [*vectors, *broken])).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 4 * len(vectors)

    x = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    places = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = rows.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign(got[0]), places * np.sign(places[0]), atol=1e-9)
    assert (rows.n == n).all()
    assert (rows.deviation.to_numpy().reshape(-1, 4)[:, 0] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(rows.explained[:4], values[::-1][:4] / values.sum())
    assert rows.identity_error.max() < 1e-9


def test_vectors_without_variance(spark):
    same = whiten(frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in same} == {(1, 0, None, 0.0)}
    line = whiten(frame(spark, [[1.0, 2.0], [2.0, 4.0], [4.0, 8.0]])).collect()
    assert {r.component: r.whitened is None for r in line} == {1: False, 2: True}


def test_huge_entries_count_as_the_largest(spark):
    rows = whiten(frame(spark, [[3e38, 0.0], [1e30, 0.0], [0.0, 1.0]])).collect()
    assert {r.n for r in rows} == {2} and {r.deviation for r in rows} == {None}


def test_no_vectors_and_mixed_lengths(spark):
    nothing = whiten(frame(spark, [None]))
    assert nothing.count() == 0 and nothing.columns == whiten(frame(spark, [[1.0]])).columns
    with pytest.raises(ValueError, match="different lengths"):
        whiten(frame(spark, [[1.0], [1.0, 2.0]]))
