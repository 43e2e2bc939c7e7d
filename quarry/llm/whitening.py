"""Whitened embeddings: principal components from exact moments, refined beyond double precision."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import stored
from quarry.session import read_table

STEPS = 256
EXACT = 1 << 53
LEAST_SHARE = 1e-12


def _products(vectors: np.ndarray) -> np.ndarray:
    """Sums of all pairwise products of the columns, exact: float64 holds integers up to 2**53."""
    largest = int(np.abs(vectors).max(initial=1)) ** 2
    if largest * len(vectors) < EXACT:
        floats = vectors.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    whole = vectors.astype(object)
    return whole.T @ whole


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A column of ones beside the vectors makes their number and their sums part of the products.
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        for dims in np.unique(lengths).tolist():
            rows = values[starts[lengths == dims][:, None] + np.arange(dims)]
            products = _products(np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
            totals[dims] = totals[dims] + products if dims in totals else products
    for dims, products in totals.items():
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_pydict(
            {
                "dims": np.full(len(i), dims, np.int32),
                "i": i.astype(np.int32),
                "j": j.astype(np.int32),
                "total": pa.array([Decimal(int(v)) for v in products[i, j]], pa.decimal128(38, 0)),
            }
        )


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix from approximate ones, in the matrix's precision.

    Each round corrects all vectors by a few matrix products (Ogita and Aishima) and about
    doubles their correct digits. Eigenvalues too close for that form a cluster: the matrix,
    seen from the cluster's own vectors and with the shared part taken out, is solved
    apart and turns them into place.
    """
    vectors = vectors.astype(matrix.dtype)
    unit, size = np.eye(len(matrix), dtype=matrix.dtype), np.sqrt((matrix**2).sum())
    smallest = np.finfo(matrix.dtype).eps * size * len(matrix)
    for _ in range(rounds):
        skew = unit - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        values = np.diag(seen) / (1 - np.diag(skew))
        apart = values[None, :] - values[:, None]
        off = seen - np.diag(values)
        close = 2 * (np.sqrt((off**2).sum()) + size * np.sqrt((skew**2).sum())) + smallest
        safe = np.abs(apart) > close
        step = np.where(safe, (seen + values[None, :] * skew) / np.where(safe, apart, 1), skew / 2)
        # What one half says of a pair's angle, the other half completes: rounding can't tilt close pairs.
        upper = np.triu(step, 1)
        step = np.triu(step) + np.tril(skew, -1) - upper.T
        vectors = vectors + vectors @ step
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        cuts = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for own in np.split(np.arange(len(values)), cuts):
            if len(own) > 1:
                middle = values[own].mean()
                inside = vectors[:, own].T @ (matrix @ vectors[:, own] - middle * vectors[:, own])
                scale = np.abs(inside).max()
                if scale > smallest:
                    _, turn = np.linalg.eigh(((inside + inside.T) / (2 * scale)).astype(np.float64))
                    vectors[:, own] = vectors[:, own] @ turn[:, ::-1].astype(matrix.dtype)
        if np.abs(step).max() < np.finfo(matrix.dtype).eps * len(matrix) * 4:
            break
    # Close eigenvalues magnify rounding errors in the last step; one more brings right angles back.
    vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    values = np.diag(vectors.T @ matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _divided(number: int, by: int) -> np.longdouble:
    high = number / by
    return np.longdouble(high) + np.longdouble(float(Fraction(number, by) - Fraction(high)))


def _solver(components: int):
    def solve(moments: pd.DataFrame) -> pd.DataFrame:
        dims = int(moments["dims"].iloc[0])
        total = {(int(i), int(j)): int(v) for i, j, v in zip(moments["i"], moments["j"], moments["total"], strict=True)}
        n, sums = total[dims, dims], [total[i, dims] for i in range(dims)]
        covariance = np.zeros((dims, dims), np.longdouble)
        for i in range(dims):
            for j in range(i, dims):
                # n * sum(x * y) - sum(x) * sum(y), in whole numbers: centring loses no digit.
                covariance[i, j] = covariance[j, i] = _divided(n * total[i, j] - sums[i] * sums[j], n * n)
        trace = np.trace(covariance)
        rows = []
        if trace > 0:
            scaled = covariance / trace
            _, start = np.linalg.eigh(scaled.astype(np.float32))
            values, vectors = refine_eigenvectors(scaled, start)
            kept = [k for k in range(min(components, dims)) if values[k] > LEAST_SHARE]
            axes = (vectors[:, kept] / np.sqrt(values[kept] * trace)).astype(np.float64)
            spread = axes.T.astype(np.longdouble) @ covariance @ axes
            error = float(np.abs(spread - np.eye(len(kept))).max()) if kept else 0.0
            rows = [(k + 1, axes[:, k].tolist(), float(values[k])) for k in kept]
        return pd.DataFrame(
            {
                "dims": dims,
                "n": n,
                "sums": [sums],
                "axes": [[{"component": c, "axis": axis, "explained": share} for c, axis, share in rows]],
                "identity_error": error if rows else 0.0,
            }
        )

    return solve


MODEL = (
    "dims int, n bigint, sums array<bigint>, "
    "axes array<struct<component:int,axis:array<double>,explained:double>>, identity_error double"
)


def grid_vectors(vector: Column, steps: int = STEPS) -> Column:
    """Each entry as a whole number of ``1 / steps``, rounded down; NULL without a finite vector."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * F.lit(float(steps)))))


def whitening_models(grid: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector length: count and sums of the distinct vectors, and their leading axes.

    ``grid`` has one column ``x`` of whole-number vectors. Repeated vectors count once.
    Every task sums the products of its vectors, so only these sums are shuffled further:
    one number for each pair of dimensions.
    """
    distinct = grid.distinct()
    parts = distinct.mapInArrow(_moments, "dims int, i int, j int, total decimal(38,0)")
    sums = parts.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    return stored(sums.groupBy("dims").applyInPandas(_solver(components), MODEL))


def whiten(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 4,
    steps: int = STEPS,
) -> DataFrame:
    """Every vector on the leading principal components, each scaled to variance 1.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (n squared times the squared distance from the mean, exact; NULL beyond
    64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Entries are rounded down to whole ``1 / steps`` first, so all sums are exact however
    the table is split. Rows whose vector is NULL or has a NULL or non-finite entry are
    left out. Vectors of another length have components of their own. Components without
    variance are left out, so equal or empty vectors alone give no rows.
    """
    rows = vectors.select(F.col(id_column).alias("_id"), grid_vectors(F.col(vector_column), steps).alias("x"))
    rows = rows.where(F.col("x").isNotNull())
    model = whitening_models(rows.select("x"), components)
    off = F.zip_with("x", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s))
    squares = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    centred = F.zip_with("x", "sums", lambda x, s: x - s / F.col("n"))
    placed = rows.withColumn("dims", F.size("x")).join(model, "dims")
    placed = placed.select("_id", "n", squares.alias("deviation"), centred.alias("_c"), "identity_error", F.explode("axes").alias("_a"))
    along = F.aggregate(F.zip_with("_c", "_a.axis", lambda c, a: c * a), F.lit(0.0), lambda total, part: total + part)
    return placed.select(
        F.col("_id").alias(id_column),
        "_a.component",
        "n",
        "deviation",
        along.alias("whitened"),
        "_a.explained",
        "identity_error",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
