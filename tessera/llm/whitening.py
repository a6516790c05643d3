"""Whitening of embedding vectors: principal components with unit variance, whatever the table's size.

Spark sums counts, means and the covariance of the distinct quantised vectors; the matrix that reaches the driver
is as large as a vector is long, squared. There, polar decompositions of the shifted covariance (QR-based
dynamically weighted Halley steps) split the space into invariant subspaces, again and again, until each is one
component. The components go to all tasks, which project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import read, stored
from tessera.session import ship_package

ROWS_AT_ONCE = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with eigenvalues 1 and -1 by sign."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = np.finfo(float).eps / n  # a lower bound of the singular values; a smaller one is as good as zero
    for _ in range(60):
        if 1 - low < 1e-15:
            break
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    for _ in range(2):  # Newton-Schulz steps remove what rounding has left
        x = x @ (3 * np.eye(n) - x @ x) / 2
    return x


def split_space(a: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; none if all eigenvalues are equal."""
    n = len(a)
    shift, spread = np.trace(a) / n, np.linalg.norm(a)
    if np.linalg.norm(a - shift * np.eye(n)) <= 4 * n * np.finfo(float).eps * spread:
        return None
    gap = np.linalg.norm(a - shift * np.eye(n)) / n
    for move in (0.0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):  # a shift that hits an eigenvalue gives no projector
        upper = (polar_factor(a - (shift + move * gap) * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(upper)))
        if 0 < rank < n and np.abs(upper @ upper - upper).max() < 1e-8:
            above = np.linalg.qr(upper @ draw.standard_normal((n, rank)))[0]
            above = np.linalg.qr(upper @ above)[0]
            below = draw.standard_normal((n, n - rank))
            for _ in range(2):
                below = np.linalg.qr(below - above @ (above.T @ below))[0]
            return above, below
    return None


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    draw, found = np.random.default_rng(0), []
    spaces = [np.eye(len(covariance))]
    while spaces and len(found) < wanted:
        basis = spaces.pop()
        own = basis.T @ covariance @ basis
        parts = split_space((own + own.T) / 2, draw) if basis.shape[1] > 1 else None
        if parts is None:  # one direction, or several of one variance, of which any basis will do
            found += list(basis.T)
        else:
            spaces += [basis @ parts[1], basis @ parts[0]]
    vectors = np.array(found).T
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1, 1)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitening needs: the distinct vectors' number and sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float

    @property
    def varied(self) -> np.ndarray:
        """Which components have a variance beyond rounding."""
        return self.variances > len(self.sums) * np.finfo(float).eps * self.total

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance; NaN along components without variance."""
        scale = np.sqrt(np.where(self.varied, self.variances, np.nan))
        return (rows - self.sums / self.n) @ self.components / scale


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def quantised(vector: Column, scale: int) -> Column:
    """Whole numbers ``floor(scale * c)``; null if the vector is null or holds a null or non-finite number."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c * scale)))


def same_length(vectors: DataFrame, column: str) -> DataFrame:
    """Let shorter vectors end in zeros, so that all are as long as the longest."""
    sizes = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if sizes[0] == sizes[1]:
        return vectors
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[1]) - F.size(column))
    return vectors.withColumn(column, F.concat(column, zeros))


def covariance_of(unique: DataFrame, n: int, centred: list[np.ndarray] | Whitening) -> np.ndarray:
    """Covariance of the rows less their mean, or of the whitened rows, summed by tasks and then by cell."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = matrix_of(batch.column(0).slice(at, ROWS_AT_ONCE)).astype(float)
                rows = centred.apply(rows) if isinstance(centred, Whitening) else rows - centred[0]
                total = total + rows.T @ rows
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    cells = unique.mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    cells = cells.toPandas()
    size = int(cells["i"].max()) + 1 if len(cells) else 0
    out = np.zeros((size, size))
    out[cells["i"], cells["j"]] = out[cells["j"], cells["i"]] = cells["value"] / n
    return out


def learn_whitening(unique: DataFrame, components: int) -> Whitening:
    """Fit to a stored table whose one column holds the distinct vectors, all of one length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + matrix_of(batch.column(0)).sum(axis=0)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    n = unique.count()
    sums = unique.mapInArrow(partial, "i long, value long").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i")
    sums = sums.toPandas()["value"].to_numpy(dtype=np.int64)
    covariance = covariance_of(unique, n, [sums / max(n, 1)])
    values, vectors = principal_components(covariance, components) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whiten_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256
) -> tuple[DataFrame, Whitening, float | None]:
    """Project vectors on their first principal components, each scaled to unit variance.

    Components become whole numbers ``floor(scale * c)``, so that counts and sums are exact, and each distinct
    vector counts once in the fit, however often it is repeated. Returns the rows (``vec_id``, ``deviation``
    as the exact sum over dimensions of ``(n * x - sum) ** 2``, and ``whitened`` as an array), the fit, and the largest
    entry of the whitened vectors' covariance less the identity. Vectors that are null or hold a null or a number
    that isn't finite are left out; a vector shorter than others counts as ending in zeros. Along a component
    without variance (all vectors equal, or fewer vectors than dimensions), values are null. An empty table gives no
    rows. Rows that repeat an id are all returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), quantised(F.col(vector_col), scale).alias("x")).where("x is not null")
    rows = same_length(rows, "x")
    unique = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = learn_whitening(unique, components)
    error = None
    if fit.varied.any():
        off = covariance_of(unique, fit.n, fit) - np.eye(len(fit.varied))
        error = float(np.abs(off[np.ix_(fit.varied, fit.varied)]).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if len(fit.sums) else 0, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                x = matrix_of(part.column(1))
                found = texts.lists(list(fit.apply(x)), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array((x * x).sum(axis=1)), pa.array(x @ fit.sums), found], ["vec_id", "square", "cross", "whitened"]
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    out = rows.mapInArrow(project, f"vec_id {kind}, square long, cross long, whitened array<double>")
    n, whole = F.lit(fit.n).cast("decimal(20,0)"), "decimal(38,0)"
    square = F.lit(str(sum(int(s) ** 2 for s in fit.sums))).cast(whole)
    deviation = n * n.cast("decimal(18,0)") * F.col("square") - n * 2 * F.col("cross") + square
    whitened = F.transform("whitened", lambda v: F.nanvl(v, F.lit(None).cast("double")))
    return out.select("vec_id", deviation.cast(whole).alias("deviation"), whitened.alias("whitened")), fit, error


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all vectors, a row for each, with the share of variance they explain."""
    rows, fit, error = whiten_vectors(read(spark, folder, "embeddings"))
    shares = F.array(*(F.lit(float(v / fit.total) if fit.total else None).cast("double") for v in fit.variances))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
