"""Whitening of embeddings: decorrelated components of unit variance.

The covariance is taken over the distinct vectors, so copies of one vector do not
weigh more.  Its eigenvectors come from spectral divide and conquer: the polar factor
of the shifted covariance, found by QR-based dynamically weighted Halley steps, gives
the projector on the eigenvectors above the shift.  That splits the space in two
invariant subspaces, and each is split again until single components are left.  Only
the matrix, as wide as a vector is long, comes to the driver; the few components are
then sent to all tasks.

Rows whose vector is null, or holds a null or non-finite entry, are left out, and so
are those whose length is not the most frequent one (the longest of several).
Directions without variance are no components, so fewer may be returned than asked for.
An empty table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import read, store

EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / 4  # all singular values of x lie between low and 1
    for _ in range(20):
        gap = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + gap)
        p = root + np.sqrt(8 - 4 * gap + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        step, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if 1 - low < 4 * EPS and step < 1e-8 * np.sqrt(n):
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a shift near the mean eigenvalue; None if all are equal."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    start = np.random.default_rng(n).standard_normal((n, n))
    for part in (0, 0.13, -0.17, 0.29, -0.31, 0.43, -0.47):  # another shift if an eigenvalue lies on this one
        above = (polar_factor(a - (mean + part * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if not 0 < k < n or np.linalg.norm(above @ above - above) > 1e-10 * n:
            continue
        basis, _ = np.linalg.qr(above @ start[:, :k])
        both, _ = np.linalg.qr(np.hstack([above @ basis, start[:, k:]]))
        upper, lower = both[:, :k], both[:, k:]
        if np.linalg.norm(upper.T @ a @ lower) <= 1e-11 * n * np.linalg.norm(a):
            return upper, lower
    raise ArithmeticError("the covariance could not be split")


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns."""
    if len(a) == 1 or most <= 0:
        return np.diag(a)[:most], np.eye(len(a))[:, :max(0, most)]
    halves = split(a)
    if halves is None:
        return np.diag(a)[:most], np.eye(len(a))[:, :most]
    values, vectors = [], []
    for half in halves:
        inner = half.T @ a @ half
        e, v = leading_components((inner + inner.T) / 2, min(len(inner), most - sum(map(len, values))))
        values.append(e)
        vectors.append(half @ v)
    return np.concatenate(values), np.hstack(vectors)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(rows: DataFrame, column: str, width: int, out_rows: int, out_width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part``, a function of a block of vectors that gives an ``out_rows`` x ``out_width`` matrix.

    Each task sends its sum once, row by row; Spark adds them up.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((out_rows, out_width))
        for batch in batches:
            total += part(_matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(range(out_rows), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "v"])

    parts = rows.select(column).mapInArrow(sums, "i int, v array<double>")
    added = parts.groupBy("i").agg(F.array(*[F.sum(F.get("v", F.lit(j))) for j in range(out_width)]).alias("v"))
    return np.array([r.v for r in added.orderBy("i").collect()])  # as large as one matrix


class Whitening(NamedTuple):
    """What the distinct vectors tell: their number, sums, mean, components and the error of the whitened covariance."""

    n: int
    sums: list[int]
    origin: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, column: str, most: int = 16) -> Whitening | None:
    """Learn from the distinct ``vectors``, arrays of whole numbers of one length without nulls; None without variance."""
    distinct = store(vectors.select(F.col(column).alias("x")).distinct(), "distinct-vectors")
    first = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = first.n, first.width
    if n < 2 or not width:
        return None
    sums = [int(s) for s in distinct.agg(*[F.sum(F.get("x", F.lit(j)).cast("decimal(38,0)")) for j in range(width)]).first()]
    # Whole numbers near the mean keep all products exact; what is left of the mean is below one half.
    origin = np.array([(2 * s + n) // (2 * n) for s in sums])
    mean = np.array([(s - n * int(o)) / n for s, o in zip(sums, origin)])

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - origin).astype(float)
        return near.T @ near

    covariance = _summed(distinct, "x", width, width, width, products) / n - np.outer(mean, mean)
    variances, components = leading_components((covariance + covariance.T) / 2, min(most, width))
    total = np.trace(covariance)
    kept = variances > total * width * EPS
    if not kept.any():
        return None
    order = np.argsort(-variances[kept], kind="stable")
    variances, components = variances[kept][order], components[:, kept][:, order]

    def whitened(x: np.ndarray) -> np.ndarray:
        w = ((x - origin) - mean) @ components / np.sqrt(variances)
        return np.vstack([w.T @ w, w.sum(0)])

    k = len(variances)
    found = _summed(distinct, "x", width, k + 1, k, whitened) / n
    error = np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max()
    return Whitening(n, sums, origin, mean, components, variances, variances / total, float(error))


def _deviations(x: np.ndarray, n: int, sums: list[int], origin: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - sum) ** 2 for each row; null if beyond 64 bits."""
    rest = [s - n * int(o) for s, o in zip(sums, origin)]
    near = x - origin
    largest = n * int(np.abs(near).max(initial=0)) + n
    if largest**2 * x.shape[1] < 1 << 63:
        return ((n * near - np.array(rest)) ** 2).sum(1).tolist()
    exact = (sum((n * v - r) ** 2 for v, r in zip(row, rest)) for row in near.tolist())
    return [d if d < 1 << 63 else None for d in exact]


def whiten(rows: DataFrame, id_col: str, column: str, model: Whitening | None) -> DataFrame:
    """One row for each vector and component: id, component (from 1), deviation and whitened value.

    ``deviation`` is the squared distance from the mean, times the square of the number of distinct vectors.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, deviation long, whitened double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a few vectors

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.variances)
        for batch in batches:
            x = _matrix(batch.column(1), len(m.sums))
            made = ((x - m.origin) - m.mean) @ m.components / np.sqrt(m.variances)
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(_deviations(x, m.n, m.sums, m.origin), pa.int64()).take(pa.array(row)), pa.array(made.ravel())],
                [id_col, "component", "deviation", "whitened"])

    return rows.select(id_col, column).mapInArrow(project, schema)


def usable(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is complete, finite and of the most frequent length."""
    whole = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & whole & (F.size(column) > 0))
    widths = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(column) == (widths.width if widths else 0))


def in_64ths(vector: Column) -> Column:
    """Each entry as a whole number of 64ths, above 1,000,000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)


def whitened_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed embeddings in up to 16 whitened components, with figures of the fit."""
    rows = usable(read(spark, root, "embeddings"), "embedding").select("vec_id", in_64ths(F.col("embedding")).alias("x"))
    model = fit(rows, "x", 16)
    explained = F.array(*[F.lit(float(e)) for e in (model.explained if model else [])]).cast("array<double>")
    return whiten(rows, "vec_id", "x", model).select(
        "vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))
