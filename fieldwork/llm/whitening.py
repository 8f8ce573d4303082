"""Whiten vectors along the leading components of their covariance.

Spark reduces all vectors to one small covariance matrix. Its largest eigenvalues are
found interval by interval with contour integrals: complex shifted solves on a circle
around an interval project a few random vectors onto the eigenvectors inside it, and a
Rayleigh-Ritz step separates them. The matrix's inertia at both ends of an interval
says how many eigenvalues it holds, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from fieldwork.llm.tables import in_task, stored

GRID = 64
"""Entries are rounded down to this many steps a unit."""
NODES = 8
"""Points of the quadrature on the upper half of a circle."""
TOGETHER = 24
"""Eigenvalues that one circle encloses at most, unless they are too close to part."""


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        size = v @ v
        if size:
            a[k + 1 :, k:] -= np.outer(v, v @ a[k + 1 :, k:]) * (2 / size)
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, v) * (2 / size)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    count, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0, beside)):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def intervals(diagonal: np.ndarray, beside: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """Intervals, highest first, that hold the ``most`` largest eigenvalues, and how many each holds.

    An interval ends where the count is right, so between two eigenvalues. Where equal
    ones don't allow that it holds more.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = (diagonal - reach).min(), (diagonal + reach).max()
    margin = 1e-3 * max(high - low, abs(high), np.finfo(float).tiny)
    low, high = low - margin, high + margin
    found, passed = [], 0
    while passed < most:
        wanted = min(most, passed + TOGETHER)
        bottom, top = low, high  # more than wanted above the first, fewer above the second
        count = len(diagonal)
        while count != wanted and top - bottom > 1e-12 * (high - low + abs(high)):
            middle = (bottom + top) / 2
            here = above(diagonal, beside, middle)
            if here < wanted:
                top = middle
            else:
                bottom, count = middle, here
        found.append((bottom, found[-1][0] if found else high, count - passed))
        passed = count
    return found


def enclosed(matrix: np.ndarray, low: float, high: float, count: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors.

    Every round filters the vectors found so far by the contour integral of the
    resolvent. It ends when the interval holds as many as its inertia says and none
    gets more exact.
    """
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (points + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    shifted = (centre + radius * turn)[:, None, None] * np.eye(size) - matrix
    basis = np.random.default_rng(0).normal(size=(size, min(size, count + count // 2 + 4)))
    scale, before = np.abs(matrix).sum(axis=1).max(), np.inf
    for _ in range(rounds):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (NODES, *basis.shape)))
        basis = np.einsum("k,kij->ij", weights * radius * turn / 2, solved).real
        basis, _ = np.linalg.qr(basis)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0) / scale
        if inside.sum() == count and error < 1e-12 and error >= before / 4:
            return values[inside][::-1], basis[:, inside][:, ::-1]
        before = error
    raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues between {low} and {high} found, error {error}")


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    size = len(matrix)
    if not size or not np.abs(matrix).max():
        return np.empty(0), np.empty((size, 0))
    found = [enclosed(matrix, *part) for part in intervals(*tridiagonal(matrix), min(most, size))]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    keep = np.flatnonzero(values > 1e-12 * np.trace(matrix))[:most]
    return values[keep], vectors[:, keep]


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``count`` vectors with sums ``sums``, and per component its axis and variance."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``, in whole numbers."""
        return self.count * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.count) @ self.axes / np.sqrt(self.variances)


def rows_of(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(cells: DataFrame, value: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``value`` makes of a batch, one number per place.

    Each task adds up its own batches first, so what is shuffled is one small array a task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + value(rows_of(batch.column(0))).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = cells.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


def grid_vectors(vectors: DataFrame, key: str, column: str, grid: int = GRID) -> DataFrame:
    """``key`` and ``cells``, the vector in whole steps of 1/grid; see :func:`whiten` for what is left out."""
    entry = F.col(column).cast("array<double>")
    fine = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    cells = F.transform(entry, lambda c: F.floor(c * grid).cast("long")).alias("cells")
    clean = vectors.where(F.col(column).isNotNull() & fine).select(key, cells)
    sizes = clean.groupBy(F.size("cells").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return clean.where(F.size("cells") == (common["size"] if common else 0))


def fit_whitening(points: DataFrame, components: int) -> Whitening:
    """Fit on the column ``cells`` of distinct vectors, which are read more than once."""
    count = points.count()
    if not count:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    sums = totals(points, lambda x: x.sum(axis=0), "long")
    if not len(sums):
        return Whitening(count, sums, np.empty((0, 0)), np.empty(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (count * x - sums) / count
        return centred.T @ centred

    covariance = totals(points, products).reshape(len(sums), -1) / count
    covariance = (covariance + covariance.T) / 2
    variances, axes = in_task(points.sparkSession, lambda: leading_components(covariance, components))
    return Whitening(count, sums, axes, variances, float(np.trace(covariance)))


def identity_error(points: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened ``points`` is from the identity, at its worst entry."""
    width = len(fit.variances)
    if not width:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = fit.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = totals(points, moments).reshape(width + 1, width) / fit.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector along the leading components, scaled to unit variance, one row per component.

    Vectors are read in steps of 1/64. Equal ones count once in the fit, so that copies
    don't bend the components. Returns ``key``, ``component`` (1 has the largest
    variance), ``n`` (vectors in the fit), ``deviation`` (the vector's squared distance
    from their mean times n squared, a whole number; null if it exceeds a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the fit's whitened covariance is from the identity).

    Left out are vectors that are null, hold a null or non-finite entry, or are not as
    long as most. Components without variance are left out too: a table that is empty or
    holds one distinct vector gives no rows. Repeated rows and null keys are kept, other
    columns are not.
    """
    cells = grid_vectors(vectors, key, column)
    points = stored(cells.select("cells").distinct(), "whitening")
    fit = fit_whitening(points, components)
    error, width = identity_error(points, fit), len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not width or not batch.num_rows:
                continue
            x = rows_of(batch.column(1))
            centred = fit.centred(x)
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63
            rows = np.repeat(np.arange(len(x)), width)
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fit.count)),
                pa.array((centred**2).sum(axis=1)[rows], mask=~fits[rows]),
                pa.array(fit.apply(x).ravel()),
                pa.array(np.tile(fit.variances / fit.total, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    new = {"component": IntegerType(), "n": LongType(), "deviation": LongType()}
    new |= dict.fromkeys(["whitened", "explained", "identity_error"], DoubleType())
    schema = StructType([cells.schema[0], *(StructField(name, kind) for name, kind in new.items())])
    return cells.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
