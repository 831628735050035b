"""Whitening against a direct computation. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, component int"


def made_up(rows: int, dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(rows, dimensions)) @ rng.normal(size=(dimensions, dimensions)) + 5
    vectors[rows // 2 :] = vectors[0]  # half of all rows are copies of one vector
    return [(i, v.tolist(), 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_equal_a_direct_computation(spark, by_count):
    rows = made_up(300, 6)
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, by_count).collect()
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows], np.int64)
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(found) == 300 * 4
    for r in found:
        e, direction = variances[-r.component], directions[:, -r.component]
        want = (x[r.vec_id] - sums / n) @ direction / np.sqrt(e)
        assert abs(abs(r.whitened) - abs(want)) < 1e-6
        assert r.n == n and int(r.deviation) == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert r.explained == pytest.approx(e / variances.sum()) and r.identity_error < 1e-8


def test_odd_vectors(spark):
    odd = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 1), (5, [], 1), (6, [1.0, 2.0, 3.0], 1), (7, [1e300, 1.0], 1)]
    good = [(10, [0.0, 1.0], 1), (11, [1.0, 0.5], 1), (11, [1.0, 0.5], 1), (None, [2.0, 3.0], 1)]
    found = whiten(spark.createDataFrame(odd + good, SCHEMA))
    assert sorted((r.vec_id or 0, r.component) for r in found.collect()) == [(0, 1), (0, 2), (10, 1), (10, 2), (11, 1), (11, 1), (11, 2), (11, 2)]
    for none in (odd[:5], good[:1], []):
        assert whiten(spark.createDataFrame(none, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 1) for i in range(9)], SCHEMA))
    assert line.select(F.max("component")).first()[0] == 1  # the vectors span one dimension
