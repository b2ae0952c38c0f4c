"""Whitened embeddings against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np

from neighbourly.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def _expected(rows):
    """Exact deviations and the covariance, in plain Python and numpy."""
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in rows], object)
    n, total = len(x), x.sum(0)
    distance = n * x - total
    return (distance**2).sum(1), (distance.T @ distance / n**3).astype(float), (distance / n).astype(float)


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    mixed = (rng.normal(size=(300, 5)) * [9, 4, 2, 1, 0.5]) @ rng.normal(size=(5, 7)) + 50
    good = [np.float32(v).tolist() for v in [*mixed, *mixed[:3]]]  # a few repeated vectors
    rows = [(i, v, 1, "x") for i, v in enumerate(good)] + [(5, good[5], 1, "x")]
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] + [1.0] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = whitening.whiten(table, components=4).collect()
    deviations, covariance, centred = _expected([r[1] for r in rows])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {len(rows)}
    assert {r.vec_id for r in got} == set(range(len(good)))
    assert max(r.identity_error for r in got) < 1e-9
    by_row = {(r.vec_id, r.component): r for r in got}
    for k in range(4):
        column = np.array([by_row[r[0], k + 1].whitened for r in rows])
        direct = centred @ vectors[:, k] / np.sqrt(values[k])
        assert np.allclose(column, direct * np.sign(column @ direct), atol=1e-9)
        assert np.isclose(by_row[0, k + 1].explained, values[k] / values.sum(), rtol=1e-9)
    assert [by_row[r[0], 1].deviation for r in rows] == deviations.tolist()


def test_rank_bounds_the_components(spark):
    line = [(i, [float(i), 2.0 * i, 7.0], None, None) for i in range(40)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    same = [(i, [1.0, 2.0], None, None) for i in range(5)]
    assert whitening.whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_eigenvalues_stay_accurate():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    values = np.logspace(0, -9, 20)
    matrix = (basis * values) @ basis.T
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky((matrix + matrix.T) / 2))
    assert np.allclose((columns**2).sum(0), values, rtol=1e-5)
    assert np.allclose(columns @ columns.T, matrix, atol=1e-15)
