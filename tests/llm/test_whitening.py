"""Whitening against a plain eigendecomposition, with clustered eigenvalues and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from snapreport.llm import jobs
from snapreport.llm.whitening import fit_whitening, identity_error, refined_eigenvectors, whiten


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(3, 1, 24),
        np.repeat([5.0, 2.0, 1.0], 8),
        np.concatenate([1 + 1e-9 * np.arange(12), np.linspace(0.1, 0.5, 12)]),
        np.concatenate([[1e6], np.linspace(1e-3, 1, 23)]),
        np.zeros(24),
    ],
)
def test_eigenvectors_to_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(24, 24)))[0]
    a = basis @ np.diag(values) @ basis.T
    a = (a + a.T) / 2
    found, vectors = refined_eigenvectors(a)
    scale = max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-12
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * scale


def test_whitened_vectors_are_uncorrelated_and_odd_rows_are_left_out(spark):
    data = np.random.default_rng(5).normal(size=(300, 5)) @ np.diag([4, 3, 2, 1, 0]) + 1e4
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(1, rows[1][1], "again"), (-1, None, ""), (-2, [], ""), (-3, [1.0, None, 2.0, 3.0, 4.0], ""), (-4, [1.0, float("nan"), 2.0, 3.0, 4.0], "")]
    odd += [(-5, [1.0, float("inf"), 2.0, 3.0, 4.0], ""), (-6, [1.0, 2.0], "")]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>, whitened string").repartition(5)
    fit = fit_whitening(df, "v")
    assert fit.n == 301 and len(fit.values) == 4  # one direction has no variance
    found = whiten(df, fit, "v")
    got = {r["id"]: r["whitened"] for r in found.collect()}
    assert set(got) == set(range(300)) and found.count() == 301 and identity_error(found) < 1e-9
    fitted = np.vstack([data, data[1]])
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (data - fitted.mean(axis=0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    have = np.array([got[i] for i in range(300)])
    assert np.abs(np.abs(want) - np.abs(have)).max() < 1e-8
    empty = df.where("id < -9")
    assert fit_whitening(empty, "v") is None and whiten(empty, None, "v").count() == 0


def test_deviation_is_exact(spark, tmp_path):
    data = np.random.default_rng(6).normal(size=(50, 4)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    x = [[int(np.floor(float(c) * 64)) + 1_000_000 for c in v] for v in data]
    sums = [sum(c) for c in zip(*x)]
    want = {i: sum((50 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    rows = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 200 and {r["vec_id"]: r["deviation"] for r in rows} == want
    assert sum(r["explained"] for r in rows if r["vec_id"] == 0) == pytest.approx(1)
    assert rows[0]["identity_error"] < 1e-9
