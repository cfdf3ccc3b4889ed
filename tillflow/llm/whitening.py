"""Whiten vectors: turn them so that components are uncorrelated, and scale these to unit variance.

The scatter of all vectors around their mean is a small square matrix.  Its Cholesky
factor, taken with pivots, has as many columns as the scatter has dimensions.  One-sided
Jacobi rotations make these columns orthogonal; then their lengths are the roots of
the eigenvalues and their directions the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.stored import stored
from tillflow.llm.vectors import arrays, matrix, summed, usual_length, whole_numbers
from tillflow.sources.tables import read_table

#: Share of the largest variance below which a direction counts as empty.
NO_VARIANCE = 1e-13
_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, one column per dimension that the scatter really has.

    Its rows are in the given order; in the order of the pivots it is triangular.
    """
    rest, columns = scatter.copy(), []
    least = NO_VARIANCE * max(0.0, rest.diagonal().max(initial=0))
    for _ in range(len(rest)):
        pivot = rest.diagonal().argmax()
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first.

    In each step every column is in one pair; after a sweep each has met all others.
    """
    size = factor.shape[1]
    columns = np.concatenate([factor, np.zeros((len(factor), size % 2))], axis=1)
    order = np.arange(columns.shape[1])
    for _ in range(_SWEEPS):
        largest = 0.0
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            left, right = columns[:, a], columns[:, b]
            aa, bb, ab = (left**2).sum(axis=0), (right**2).sum(axis=0), (left * right).sum(axis=0)
            meeting = np.abs(ab) > 1e-300
            largest = max(largest, (np.abs(ab[meeting]) / np.sqrt(aa[meeting] * bb[meeting])).max(initial=0))
            slope = np.where(meeting, (bb - aa) / np.where(meeting, 2 * ab, 1), 0)
            tangent = np.where(meeting, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (tangent * left + right)
            order = np.concatenate((order[:1], np.roll(order[1:], 1)))
        if largest < 1e-15 * len(factor):
            break
    lengths = np.linalg.norm(columns, axis=0)
    return columns[:, np.argsort(-lengths, kind="stable")[:size]]


@dataclass(frozen=True)
class Whitening:
    """A fit: number of vectors, their sums per dimension, unit components (rows), their variances and the total variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fit_whitening(vectors: DataFrame, column: str, length: int) -> Whitening:
    """Fit on all rows of an array column of finite numbers, each ``length`` long.

    Directions without variance are no component; without rows there is none at all.
    """
    first = summed(vectors, column, length, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(first):
        return Whitening(0, np.zeros(length), np.zeros((0, length)), np.zeros(0), 0.0)
    sums, count = first[:-1], int(first[-1])
    mean = sums / count

    def scatter(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        return np.concatenate((rows.T @ rows, rows.sum(axis=0)[None]))

    second = summed(vectors, column, length, scatter).reshape(-1, length)
    covariance = second[:-1] / count - np.outer(second[-1], second[-1]) / count**2  # the second term only mends the rounding of the mean
    columns = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))
    lengths = np.linalg.norm(columns, axis=0)
    return Whitening(count, sums, (columns / lengths).T, lengths**2, float(covariance.trace()))


def whitened(fit: Whitening, vector: Column, most: int) -> Column:
    """The vector along the first ``most`` components, each with mean 0 and variance 1 over the fitted vectors."""
    turn = (fit.components[:most] / np.sqrt(fit.variances[:most, None])).T
    mean = fit.sums / max(1, fit.count)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return arrays((matrix(vectors, len(mean)) - mean) @ turn, pa.float64())

    return project(vector)


def squared_deviation(fit: Whitening, vector: Column) -> Column:
    """Sum over dimensions of (count * component - sum)², exact for whole numbers; null if no long holds it."""
    below = np.floor(fit.sums / max(1, fit.count)).astype(np.int64)
    rest = fit.sums.astype(np.int64) - below * fit.count

    @F.arrow_udf("bigint")
    def squared(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors, len(below)) - below
        size = ((rows * fit.count - rest) ** 2).sum(axis=1)
        apart = rows.astype(np.int64) * fit.count - rest
        return pa.array((apart * apart).sum(axis=1), mask=size > 0.999 * 2**63)

    return squared(vector)


def run_whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """All embeddings along their strongest components, one row for each, and how white the result is.

    The components of an embedding are rounded down to 1024ths first, so that sums
    over any number of rows are exact.  ``identity_error`` is measured on the rows
    themselves: how far their covariance is from the identity matrix.
    """
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    length = usual_length(table, "embedding")
    rows = table.select("vec_id", whole_numbers(F.col("embedding"), length, 1024, 100_000).alias("vector"))
    rows = stored(rows.where("vector IS NOT NULL"), "whole-vectors")
    fit = fit_whitening(rows, "vector", length)
    found = rows.select("vec_id", squared_deviation(fit, F.col("vector")).alias("deviation"), whitened(fit, F.col("vector"), components).alias("whitened"))
    found = stored(found, "whitened")

    size = min(components, len(fit.components))
    sums = summed(found, "whitened", size, lambda rows: np.concatenate((rows.T @ rows, rows.sum(axis=0)[None]))).reshape(-1, size) if size else np.zeros((1, 0))
    mean = sums[-1] / max(1, fit.count)
    error = np.abs(sums[:-1] / max(1, fit.count) - np.outer(mean, mean) - np.eye(size)).max(initial=0)
    explained = F.lit([float(v / fit.total) for v in fit.variances[:size]]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
