"""Whitening of embeddings by shifted CholeskyQR.

Eigenvectors of a covariance matrix lose half their digits when variances differ
much. Here the centred rows are orthogonalised instead: one pass adds up their Gram
matrix, its Cholesky factor turns the rows into nearly orthogonal ones by a triangular
solve, and two more passes do the same to what is left. The product R of the factors
then has the singular values and right vectors of all rows, however many there are.

Tasks return only sums of the size of one matrix; no vector leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.vectors import as_lists, as_matrix, common_length

PASSES = 3


class Whitening(NamedTuple):
    """A fitted transform; row i of ``components`` has the i-th largest variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components.T / np.sqrt(self.variances)


def _summed(vectors: DataFrame, column: str, length: int, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of ``part``, which maps a matrix of rows to ``width`` numbers."""
    def add(batches):
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += part(as_matrix(batch.column(0), length))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["place", "value"])

    sums = vectors.select(column).mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(width)
    for r in sums.collect():
        out[r.place] = r.value
    return out


def _gram(vectors: DataFrame, column: str, length: int, step: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram matrix and column sums of the rows that ``step`` makes."""
    def part(rows: np.ndarray) -> np.ndarray:
        made = step(rows)
        return np.concatenate([(made.T @ made).ravel(), made.sum(axis=0)])

    sums = _summed(vectors, column, length, part, width * width + width)
    return sums[:-width].reshape(width, width), sums[-width:]


def _factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor; the shift keeps it defined when rounding, or a missing direction, would not."""
    size = len(gram)
    shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, column: str = "vector", most: int | None = None) -> Whitening:
    """Fit on every row of ``vectors``, which must hold equally long vectors of finite numbers.

    Keeps the ``most`` components of largest variance (all if None). Directions in
    which the rows do not vary are no components: a single row, equal rows or an empty
    table give none.
    """
    length = common_length(vectors, column)
    sums = _summed(vectors, column, length, lambda rows: np.append(rows.sum(axis=0), len(rows)), length + 1)
    count = int(sums[-1])
    if not count:
        return Whitening(0, np.zeros(length), np.zeros((0, length)), np.zeros(0), np.zeros(0))
    mean, factors = sums[:-1] / count, []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = (rows - mean).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    total = 0.0
    for number in range(PASSES):
        gram, _ = _gram(vectors, column, length, orthogonalised, length)
        total = total or np.trace(gram)
        if not total:
            return Whitening(count, mean, np.zeros((0, length)), np.zeros(0), np.zeros(0))
        factors.append(_factor(gram, count, shifted=number == 0))
    joint = np.eye(length)
    for factor in factors:
        joint = factor @ joint
    left, singular, right = np.linalg.svd(joint)
    # Rows have length one along a direction they vary in, and none along one that only the shifts made.
    rest = np.linalg.solve(factors[-1].T, np.linalg.solve(factors[-1].T, gram).T)
    real = np.flatnonzero(np.einsum("ij,ik,kj->j", left, rest, left) > 0.5)[:most]
    variances = singular[real] ** 2 / count
    return Whitening(count, mean, right[real], variances, variances * count / total)


def whitened(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``column`` replaced by its whitened components."""
    names = [c for c in vectors.columns if c != column]

    def transform(batches):
        for batch in batches:
            rows = fitted.apply(as_matrix(batch.column(column), len(fitted.mean)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), as_lists(rows)], names=[*names, column])

    kept = vectors.select(*names, column)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != column)
    return kept.mapInArrow(transform, f"{types}, `{column}` array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> float:
    """Largest difference between the covariance of all whitened rows and the identity."""
    width = len(fitted.components)
    if not width:
        return 0.0
    gram, sums = _gram(vectors, column, len(fitted.mean), fitted.apply, width)
    mean = sums / fitted.count
    return float(np.abs(gram / fitted.count - np.outer(mean, mean) - np.eye(width)).max())
