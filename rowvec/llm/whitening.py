"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of centred rows X are found from products with X and its
transpose alone. Each step is one distributed pass: tasks multiply their rows with a
direction, and the results with their rows again. Only vectors as long as a row reach the
driver. The long left vectors are never stored: each is X times a short vector that the driver
keeps, so a lost machine loses nothing. Both families of vectors are fully reorthogonalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvec.llm.common import text_workers
from rowvec.session import cut_lineage

ROUNDING = 1e-12  # deviations below this part of the whole are taken for rounding errors

TASK_BYTES = 32 << 20  # vectors that one task multiplies


@dataclass
class Whitening:
    """Fitted components: unit directions in rows, with the deviation of the data along each."""

    n: int
    sums: list  # of each dimension, whole numbers if the vectors hold such
    variance: float  # over all dimensions
    components: np.ndarray
    deviations: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return centre(rows, self.sums, self.n)

    def transform(self, vector: Column) -> Column:
        """Whitened values of a vector column, one per component; null for null."""

        @F.pandas_udf("array<double>")
        def whiten(vectors: pd.Series) -> pd.Series:
            known = vectors.dropna()
            if known.empty:
                return vectors
            rows = self.centred(np.stack(known.to_numpy())) @ self.components.T / self.deviations
            return pd.Series(list(rows), index=known.index, dtype=object).reindex(vectors.index)

        return whiten(vector)


def centre(rows: np.ndarray, sums: list, n: int) -> np.ndarray:
    """Rows less their mean. Its whole part is taken off first, which costs whole numbers no digits."""
    whole = [int(s // n) for s in sums]
    rest = np.array([float((s - n * w) / n) for s, w in zip(sums, whole)])
    return (rows - np.array(whole, dtype=rows.dtype)).astype(np.float64) - rest


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part, length: int) -> np.ndarray:
    """Sum over all rows of what ``part`` makes of a matrix of rows: ``length`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(total)], ["at", "value"])

    sums = rows.select("vector").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(length)
    for at, value in sums.collect():  # as many rows as asked for
        out[at] = value
    return out


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` that stands at right angles to ``basis``; done twice against rounding."""
    b = np.array(basis)
    for _ in range(2):
        vector = vector - b.T @ (b @ vector)
    return vector


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 16, steps: int | None = None,
                  seed: int = 0) -> Whitening | None:
    """Leading principal components of the rows of ``vector``; None for an empty table.

    All vectors must be filled and of one length. There is one pass for each dimension, which gives
    exact components, or ``steps`` passes. Directions without any deviation give no component.
    """
    text_workers(vectors.sparkSession)
    rows = vectors.select(F.col(vector).alias("vector"))
    size = rows.agg(F.sum(F.size("vector") * 8)).first()[0] or 0
    rows = cut_lineage(rows.coalesce(1 + size // TASK_BYTES))  # few tasks, as each pass adds up one result of each
    totals = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos")
    sums = [r.total for r in totals.collect()]  # one row per dimension
    n, width = rows.count(), len(sums)
    if not n:
        return None
    variance = float(_total(rows, lambda m: np.array([(centre(m, sums, n) ** 2).sum()]), 1)[0]) / n

    def both_products(direction: np.ndarray) -> np.ndarray:
        """X transposed times (X times ``direction``)."""

        def part(m: np.ndarray) -> np.ndarray:
            m = centre(m, sums, n)
            return m.T @ (m @ direction)

        return _total(rows, part, width)

    rng = np.random.default_rng(seed)
    least = ROUNDING * np.sqrt(variance * n)
    right: list[np.ndarray] = []  # orthonormal v
    left: list[np.ndarray] = []  # w such that the left vectors X w are orthonormal
    back: list[np.ndarray] = []  # X transposed times these left vectors
    alphas: list[float] = []
    betas: list[float] = []  # betas[j] couples steps j and j + 1
    v, beta = rng.standard_normal(width), 0.0
    while variance > 0 and len(right) < min(width, steps or width):
        right.append(v / np.linalg.norm(v))
        w = right[-1] - beta * left[-1] if beta else right[-1]
        product = both_products(w)
        for _ in range(2 if left else 0):  # the products of earlier left vectors are known, so this takes no pass
            overlap = np.array(left) @ product
            w, product = w - overlap @ np.array(left), product - overlap @ np.array(back)
        alpha = float(np.sqrt(max(w @ product, 0.0)))
        scale = 1 / alpha if alpha > least else 0.0
        left.append(w * scale)
        back.append(product * scale)
        alphas.append(alpha)
        v = _orthogonal(back[-1] - alpha * right[-1], right)
        beta = float(np.linalg.norm(v))
        if beta <= least:  # the directions so far lead to no other: start again outside them
            v, beta = _orthogonal(rng.standard_normal(width), right), 0.0
        betas.append(beta)
    if not right:
        return Whitening(n, sums, variance, np.zeros((0, width)), np.zeros(0))
    _, values, outer = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    k = int((values[:components] > least).sum())
    directions = outer[:k] @ np.array(right)
    return Whitening(n, sums, variance, directions / np.linalg.norm(directions, axis=1, keepdims=True), values[:k] / np.sqrt(n))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """How far the covariance of whitened ``vectors`` is from the identity, at its worst entry."""
    k = len(model.components)

    def part(m: np.ndarray) -> np.ndarray:
        white = model.centred(m) @ model.components.T / model.deviations
        return (white.T @ white).ravel()

    covariance = _total(vectors.select(F.col(vector).alias("vector")), part, k * k).reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max()) if k else 0.0
