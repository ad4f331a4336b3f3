"""Whitening of vectors: their main directions, each scaled to variance one.

The covariance is summed over all rows in parallel. Its eigenvectors are found in single precision
and then corrected in extended precision by matrix products alone, after Ogita and Aishima: each
round about doubles the number of right digits. Directions whose eigenvalues lie too close together
for such a correction form a cluster and are separated by an eigenproblem of the cluster's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from repolens.llm.vectors import matrix

MOST_ROUNDS = 10
SAFETY = 100  # eigenvalues closer than this many times the remaining error are a cluster


class Whitening(NamedTuple):
    """``components`` has a unit direction per row, by falling variance; ``total`` is the variance of all directions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def covariance(rows: DataFrame, column: str = "vector") -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n) of the vectors of a column, all of one length.

    Vectors are centred before they are multiplied. Every task sends one row for each pair of
    dimensions. Sums of whole numbers are exact up to 2 ** 53.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = np.append(matrix(batch.column(0)), np.ones((len(batch), 1)), 1)  # the last sum counts rows
                total = x.sum(0) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    vectors = rows.select(column)
    sums = vectors.mapInArrow(add, "i int, value double").groupBy("i").agg(F.sum("value")).orderBy("i").collect()
    sums = np.array([r[1] for r in sums])
    if not len(sums):
        return 0, np.zeros(0), np.zeros((0, 0), np.longdouble)
    n, sums = int(sums[-1]), sums[:-1]
    centre = (sums / n).astype(np.float32).astype(np.float64)  # with few digits, differences are exact
    i, j = np.array(np.triu_indices(len(sums)), np.int32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0)) - centre
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    products = vectors.mapInArrow(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((len(sums), len(sums)), np.longdouble)
    out[products["i"].to_numpy(), products["j"].to_numpy()] = products["value"].to_numpy()
    out = out + np.triu(out, 1).T
    left = sums.astype(np.longdouble) / n - centre
    return n, sums, out / n - np.outer(left, left)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    a = a.astype(np.longdouble)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one, limit = np.eye(len(a), dtype=np.longdouble), 8 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(MOST_ROUNDS):
        skew = one - x.T @ x
        seen = x.T @ (a @ x)
        values = np.diag(seen) / (1 - np.diag(skew))
        order = np.argsort(-values)
        x, values, skew, seen = x[:, order], values[order], skew[order][:, order], seen[order][:, order]
        near = SAFETY * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(skew))
        cluster = np.cumsum(np.append(False, values[:-1] - values[1:] > near))
        apart = cluster[:, None] != cluster
        gap = values - values[:, None]
        turn = np.where(apart, (seen + (values + values[:, None]) / 2 * skew) / np.where(apart, gap, 1), 0)
        change = skew / 2 + (turn - turn.T) / 2  # a turn and its reverse cancel, which keeps the directions orthogonal
        x = x + x @ change
        for group in np.split(np.arange(len(a)), np.flatnonzero(np.diff(cluster)) + 1):
            if len(group) > 1:  # the shift by the mean leaves only the cluster's own differences to be resolved
                part = x[:, group]
                inner = part.T @ (a @ part - values[group].mean() * part)
                x[:, group] = part @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1]
        if np.abs(change).max() <= limit:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return (values[order] * scale).astype(np.float64), (x[:, order] / np.linalg.norm(x[:, order], axis=0)).astype(np.float64)


def fit(rows: DataFrame, components: int = 8, column: str = "vector") -> Whitening:
    """The directions in which the vectors vary most, at most ``components``.

    Directions without variance beyond rounding errors are left out, so that equal vectors, or
    fewer vectors than components, give fewer of them, and no vectors give none.
    """
    n, sums, spread = covariance(rows, column)
    values, directions = eigenvectors(spread)
    total = float(np.trace(spread))
    kept = np.flatnonzero(values[:components] > 1e-12 * total)
    return Whitening(n, sums, directions.T[kept], values[kept], total)


def whiten(rows: DataFrame, model: Whitening, column: str = "vector", keep: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns to ``keep`` and ``whitened``: each vector's value along every component.

    Over the fitted rows these values have mean zero, variance one and no correlation.
    """
    mean = (model.sums.astype(np.longdouble) / max(model.n, 1)).astype(np.float64)
    weights = model.components.T / np.sqrt(model.variances)
    kept = rows.select("id", *keep)
    schema = StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (matrix(batch.column(len(keep) + 1)) - mean) @ weights if len(batch) else np.zeros((0, len(model.variances)))
            ends = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
            white = pa.ListArray.from_arrays(ends, pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep) + 1], white], schema.names)

    return rows.select("id", *keep, column).mapInArrow(project, schema)
