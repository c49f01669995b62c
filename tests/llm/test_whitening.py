"""Whitened vectors against a dense eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillbook.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def whole(vectors: list[list[float]]) -> np.ndarray:
    return np.floor(256 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64)


def test_equals_a_dense_eigendecomposition(spark):
    random = np.random.RandomState(1)
    vectors = (random.standard_normal((400, 7)) * [3, 2.5, 2, 1.5, 1, 0.1, 0]) @ np.linalg.qr(random.standard_normal((7, 7)))[0]
    vectors = vectors.astype(np.float32).tolist()
    odd = [None, [1.0] * 6 + [None], [math.nan] + [0.0] * 6, [math.inf] + [0.0] * 6, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:30] * 5)] + [(9000 + i, v, None) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()

    entries = np.unique(whole(vectors), axis=0)
    count, sums = len(entries), entries.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(entries.T.astype(float), bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert sorted((row.vec_id, row.component) for row in found) == [(i, k) for i in range(550) for k in (1, 2, 3, 4)]
    sign = {}
    for row in found:
        vector, k = whole([rows[row.vec_id][1]])[0], row.component - 1
        expected = float((vector - sums / count) @ directions[:, k]) / math.sqrt(values[k])
        sign.setdefault(k, np.sign(expected * row.whitened))
        assert row.whitened == pytest.approx(sign[k] * expected, abs=1e-9)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert (row.n, row.deviation) == (count, int(((count * vector - sums) ** 2).sum()))
        assert row.identity_error < 1e-9


def test_equal_variances_and_missing_directions(spark):
    corners = [[x, y, 0.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    found = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(corners)], SCHEMA)).collect()
    assert {row.component for row in found} == {1, 2}
    assert all(row.explained == pytest.approx(0.5) and row.identity_error < 1e-9 for row in found)


def test_nothing_to_whiten(spark):
    alike = spark.createDataFrame([(1, [0.5, 0.25], ""), (None, [0.5, 0.25], "")], SCHEMA)
    assert whiten(alike).count() == 0
    assert whiten(alike.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, ""), (2, [None], "")], SCHEMA)).count() == 0
