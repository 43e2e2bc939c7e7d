"""Whitened vectors against numpy in double precision, and refined eigenvectors of hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import whitening


def expected(vectors):
    """n, deviations and whitened values by plain numpy, for vectors of one length."""
    x = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    whitened = (x - sums / n) @ axes[:, order] / np.sqrt(values[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), whitened, values[order] / values.sum()


def check(rows, ids, vectors):
    n, deviation, whitened, explained = expected(vectors)
    at = {vec_id: k for k, vec_id in enumerate(ids)}
    assert len(rows) == 4 * len(ids)
    signs = {}
    for r in rows:
        k, want = at[r.vec_id], whitened[at[r.vec_id], r.component - 1]
        assert (r.n, r.deviation) == (n, deviation[k])
        if abs(want) > 1e-3:
            sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
            assert r.whitened * sign == pytest.approx(want, rel=1e-7, abs=1e-9)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_embeddings(spark, sf_medium):
    rows = spark.read.parquet(f"{sf_medium}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    got = whitening.whitened_embeddings(spark, sf_medium).collect()
    check(got, [r.vec_id for r in rows], [r.embedding for r in rows])


def test_odd_rows(spark):
    pick = np.random.default_rng(2)
    good = (pick.normal(size=(60, 5)) * [5, 3, 2, 1, 0.5] + 1000).tolist()
    rows = [(i, v) for i, v in enumerate(good)] + [(60 + i, good[0]) for i in range(30)]
    bad = [None, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4]
    other = [(200, [1.0, 2.0]), (201, [2.0, 4.0]), (202, []), (203, [7.0])]
    table = [(i, v, 0, 0) for i, v in rows + [(100 + i, v) for i, v in enumerate(bad)] + other]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, n int, dims int")
    out = whitening.whiten(df).collect()
    check([r for r in out if r.vec_id < 100], [i for i, _ in rows], [v for _, v in rows])
    pair = sorted((r.vec_id, r.component, r.n, abs(r.whitened)) for r in out if r.vec_id >= 100)
    assert pair == [(200, 1, 2, pytest.approx(1)), (201, 1, 2, pytest.approx(1))]
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id BETWEEN 60 AND 70")).count() == 0


def test_sums_stay_exact_beyond_double_precision():
    rows = np.array([[3_000_000_019, 7], [3_000_000_021, 9]], np.int64)
    assert whitening._products(rows)[0, 0] == 3_000_000_019**2 + 3_000_000_021**2


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1 - 1e-7, 1 - 2e-7, 0.5, 1e-6], [1, 1, 1, 0.2, 0.2], [1, 1 - 1e-13, 0.3, 0, 0]])
def test_refinement_reaches_the_precision_of_the_matrix(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    basis = basis.astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (1.5 * np.eye(5) - 0.5 * basis.T @ basis)
    matrix = basis @ np.diag(np.array(values, np.longdouble)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    _, start = np.linalg.eigh(matrix.astype(np.float32))
    found, vectors = whitening.refine_eigenvectors(matrix, start)
    assert np.abs(found - np.array(values)).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16
