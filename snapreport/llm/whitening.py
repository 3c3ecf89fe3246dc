"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed up where the vectors lie; only a matrix of dimension times dimension
reaches the driver. Its eigenvectors come from a fast solver in single precision. A few steps
of matrix products in double precision then correct them (Ogita and Aishima's iteration).
Where eigenvalues are too close for a step to tell apart, a small problem within their own
subspace is solved instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
MAX_STEPS = 20


@dataclass
class Whitening:
    n: int
    sums: np.ndarray  # of each dimension, whole numbers for whole input
    values: np.ndarray  # variance along each component, falling
    vectors: np.ndarray  # one unit column for each component
    total: float  # variance of all dimensions

    @property
    def explained(self) -> np.ndarray:
        return self.values / self.total


def is_complete(vector: Column) -> Column:
    """Whether a vector has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _added_up(rows: DataFrame, vector: str, dimension: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Entry-wise sum of ``part`` over all batches of vectors."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0), dimension)).reshape(-1)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "v"])

    summed = rows.select(vector).mapInArrow(parts, f"at long, v {kind}").groupBy("at").agg(F.sum("v").alias("v"))
    return np.array([r["v"] for r in summed.orderBy("at").collect()])


def covariance(rows: DataFrame, vector: str, dimension: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Covariance, sums and number of vectors; each vector is centred before it is multiplied."""
    kind = rows.schema[vector].dataType.elementType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    sums = _added_up(
        rows,
        vector,
        dimension,
        lambda m: np.append(m.sum(axis=0, dtype=np.int64 if whole else np.float64), len(m)),
        "long" if whole else "double",
    )
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return centred.T @ centred

    return _added_up(rows, vector, dimension, products, "double").reshape(dimension, dimension) / n, sums, n


def _clusters(values: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Positions of eigenvalues that follow each other at no more than ``width``."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(group) > 1:
            yield group


def refined_eigenvectors(a: np.ndarray, steps: int = MAX_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to double precision."""
    scale = np.abs(a).max() or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm, before = np.linalg.norm(a, 2), np.inf
    for _ in range(steps):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        width = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(r))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= width
        change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = x + x @ change
        for group in _clusters(values, width):
            inner = x[:, group]
            middle = values[group].mean()
            small = inner.T @ (a @ inner - middle * inner)
            x[:, group] = inner @ np.linalg.eigh((small + small.T) / 2)[1]
        size = np.abs(change).max()
        if size >= before / 2 and size < 1e-8:
            break
        before = size
    x += x @ (np.eye(len(a)) - x.T @ x) / 2
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order] * scale, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])


def common_dimension(rows: DataFrame, vector: str) -> int | None:
    """The commonest length of the vectors, of equally common ones the least; none without vectors."""
    row = rows.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return row["d"] if row else None


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all complete vectors of the commonest length; none if there is no such vector.

    Directions without variance are no components, so fewer than ``components`` may be found.
    """
    rows = rows.where(is_complete(F.col(vector)))
    dimension = common_dimension(rows, vector)
    if dimension is None:
        return None
    v, sums, n = covariance(rows.where(F.size(vector) == dimension), vector, dimension)
    values, vectors = refined_eigenvectors(v)
    found = int((values[:components] > max(values[0], 0) * 1e-13 * dimension).sum())
    return Whitening(n, sums, values[:found], vectors[:, :found], float(np.trace(v)))


def whiten(rows: DataFrame, fit: Whitening | None, vector: str, into: str = "whitened") -> DataFrame:
    """The rows of ``rows`` whose vector is complete and of the fitted length, with the column ``into``.

    ``into`` holds one number for each component; a column of that name is replaced. Rows whose
    vector is null, empty or holds a null, NaN or infinite entry are left out. Repeated rows
    count and stay; without a fit the result is empty.
    """
    kept = rows.where(is_complete(F.col(vector)) & (F.size(vector) == (len(fit.sums) if fit else -1)))
    others = [c for c in rows.columns if c != into]
    if fit is None:
        return kept.select(*[F.col(f"`{c}`") for c in others], F.array().cast("array<double>").alias(into))
    mean, weights = fit.sums / fit.n, fit.vectors / np.sqrt(fit.values)
    dimension, n = weights.shape

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (_matrix(batch, dimension) - mean) @ weights
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * n, found.reshape(-1))

    return kept.select(*[F.col(f"`{c}`") for c in others], F.arrow_udf(project, "array<double>")(vector).alias(into))


def identity_error(whitened: DataFrame, into: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry; 0 without any."""
    row = whitened.select(F.size(into).alias("d")).first()
    if row is None or row["d"] == 0:
        return 0.0
    return float(np.abs(covariance(whitened, into, row["d"])[0] - np.eye(row["d"])).max())
