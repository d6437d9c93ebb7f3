"""Whitening against a full eigendecomposition, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from threadlens.llm.whitening import fit_whitening, leading_eigenpairs, usable_rows, whitened


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.9, 120), 0.5 ** np.arange(120), np.r_[1e6, np.linspace(1, 0.5, 119)],
                                      np.r_[np.ones(3), np.full(117, 0.2)]])
def test_eigenpairs_match_a_full_decomposition(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((120, 120)))[0]
    matrix = (basis * spectrum) @ basis.T
    values, vectors = leading_eigenpairs(lambda q: matrix @ q, 120)
    np.testing.assert_allclose(values, spectrum[:8], rtol=1e-9, atol=1e-12 * spectrum[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * spectrum[0]
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)


def test_whitened_rows_match_plain_numpy(spark):
    rng = np.random.default_rng(5)
    plain = np.floor(1024 * rng.standard_normal((700, 40)) * np.linspace(3, 1, 40)) + 100_000
    odd = [(1000, None, 0), (1001, [1.0, None] * 20, 0), (1002, [float("nan")] * 40, 0), (1003, [float("inf")] * 40, 0),
           (1004, [], 0), (1005, [1.0, 2.0], 0)]
    rows = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(plain)] + odd,
                                 "vec_id long, embedding array<double>, whitened int").repartition(5)
    good = usable_rows(rows)
    model = fit_whitening(good)
    assert model.n == 700 and (model.sums == plain.sum(axis=0)).all() and model.identity_error < 1e-9
    centred = plain - plain.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    np.testing.assert_allclose(model.variances, values[::-1][:8], rtol=1e-10)
    np.testing.assert_allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-10)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = {r.vec_id: r.whitened for r in whitened(good, model).collect()}
    got = np.array([got[i] for i in range(700)])
    sign = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got * sign, want, atol=1e-7)


@pytest.mark.parametrize("rows,components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0),
                                             ([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]], 1)])
def test_tables_without_variance(spark, rows, components):
    df = usable_rows(spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>"))
    model = fit_whitening(df)
    assert len(model.variances) == components
    assert [len(r.whitened) for r in whitened(df, model).collect()] == [components] * len(rows)
