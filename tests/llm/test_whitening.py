"""Whitened vectors against numpy's eigenvalues, and exact deviations."""

from __future__ import annotations

import numpy as np
import pytest

from earshot.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_factor_and_rotation():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(9, 5)) * [100, 1, 1, 0.01, 1e-5]
    a = a @ a.T
    factor = pivoted_cholesky(a)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, a, rtol=1e-12, atol=1e-9)
    columns = orthogonal_columns(factor)
    gram = columns.T @ columns
    scale = np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    assert (np.abs(gram / scale - np.eye(5)) < 1e-13).all()


def test_components_equal_eigenvectors():
    rng = np.random.default_rng(2)
    a = np.cov(rng.normal(size=(300, 24)) * np.arange(1, 25), rowvar=False)
    values, units = principal_components(a)
    expected, vectors = np.linalg.eigh(a)
    assert np.allclose(values, expected[::-1], rtol=1e-12)
    assert np.allclose(np.abs((units * vectors[:, ::-1]).sum(axis=0)), 1, atol=1e-12)


def test_whitens_and_counts_copies_once(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 1] + 4).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(200)]  # copies carry no weight
    odd = [(1, None, "x"), (2, [None] + [1.0] * 5, "x"), (3, [float("nan")] * 6, "x"), (4, [float("inf")] * 6, "x"), (5, [1.0], "x"), (6, [], "x")]
    out = whiten(spark.createDataFrame(rows + odd + [(None, rows[1][1], "x")], SCHEMA)).toPandas()
    assert len(out) == 4 * 601 and out.vec_id.isna().sum() == 4
    x = np.floor(256 * data.astype(float)).astype(int)
    x = np.unique(x, axis=0)
    values = np.linalg.eigvalsh(np.cov(x, rowvar=False, bias=True))[::-1]
    assert (out.n == len(x)).all() and out.identity_error.max() < 1e-9
    for component, part in out.groupby("component"):
        assert np.allclose(part.explained, values[component - 1] / values.sum())
        assert part[part.vec_id < 400].whitened.std(ddof=0) == pytest.approx(1, abs=0.01)
    own = np.floor(256 * np.array(rows[7][1])).astype(int)
    far = sum((len(x) * int(a) - int(s))**2 for a, s in zip(own, x.sum(axis=0)))
    assert set(out[out.vec_id == 7].deviation) == {far}


def test_equal_few_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whiten(frame([])).count() == 0
    assert whiten(frame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])).count() == 0
    assert whiten(frame([(1, [], None)])).count() == 0
    line = whiten(frame([(1, [1.0, 2.0], None), (2, [2.0, 4.0], None)])).collect()
    assert {(r.vec_id, r.component) for r in line} == {(1, 1), (2, 1)} and all(abs(abs(r.whitened) - 1) < 1e-12 for r in line)
