"""Whiten embeddings: project them on the main directions of their spread, each scaled to variance 1.

Vectors become whole numbers first, so copies are recognised exactly and sums have no rounding.
Every task adds up the products of its centred vectors, which leaves one small square matrix.  Its
Cholesky factor, taken with the largest remaining variance first, is rotated from the right until
its columns are orthogonal (one-sided Jacobi).  The squared column norms are then the eigenvalues
and the columns, scaled to length 1, the components.  Working on the factor keeps small eigenvalues
accurate, because no entry is ever squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import saved

SCALE = 256  # steps of a whole-number vector to 1.0
MOST_DIMENSIONS = 4096  # a square matrix of this size fits the driver


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor f of a positive semidefinite matrix with as many columns as its rank: f @ f.T equals ``a``.

    Its rows are in the matrix's order; in the order the pivots were chosen, it is lower triangular.
    """
    n = len(a)
    factor, rest, open_rows = np.zeros((n, n)), np.diag(a).astype(float), np.ones(n, bool)
    least = n * np.finfo(float).eps * rest.max(initial=0)
    for k in range(n):
        pivot = int(np.argmax(np.where(open_rows, rest, -np.inf)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = a[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = np.where(open_rows, column, 0) / np.sqrt(rest[pivot])
        factor[pivot, k] = np.sqrt(rest[pivot])
        open_rows[pivot] = False
        rest = rest - factor[:, k]**2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` rotated from the right until its columns are orthogonal.

    Each round rotates pairs that share no column, all at once; a sweep meets every pair.
    """
    f, n = factor.copy(), factor.shape[1] + factor.shape[1] % 2
    if n > factor.shape[1]:
        f = np.column_stack([f, np.zeros(len(f))])
    ring = np.arange(n)
    for _ in range(sweeps):
        turned = False
        for _ in range(n - 1):
            i, j = ring[:n // 2], ring[:n // 2 - 1:-1]
            x, y = f[:, i], f[:, j]
            a, b, c = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(c) > 4 * np.finfo(float).eps * np.sqrt(a * b)
            if skew.any():
                turned = True
                i, j, x, y, a, b, c = i[skew], j[skew], x[:, skew], y[:, skew], a[skew], b[skew], c[skew]
                slope = (b - a) / (2 * c)
                t = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cos = 1 / np.hypot(1, t)
                f[:, i], f[:, j] = cos * (x - t * y), cos * (y + t * x)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not turned:
            break
    return f[:, :factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors as columns; the largest entry of each is positive."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    order = order[norms[order] > 0]
    if not len(order):
        return np.zeros(0), np.zeros((len(covariance), 0))
    units = columns[:, order] / norms[order]
    return norms[order]**2, units * np.sign(units[np.abs(units).argmax(0), np.arange(len(order))])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def scatter(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all changed vectors with themselves; ``vectors`` has one array column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = change(_matrix(batch.column(0), size))
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "x": total.ravel()})

    cells = vectors.mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toArrow()
    width = int(round(len(cells) ** 0.5))
    out = np.zeros(width * width)
    out[cells["cell"].to_numpy()] = cells["x"].to_numpy()
    return out.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's place along the main components: vec_id, component, n, deviation, whitened, explained, identity_error.

    The components are fitted on the distinct vectors, ``n`` of them, so copies carry no extra
    weight; every row is projected.  ``deviation`` (decimal) is the squared distance from the mean
    in whole numbers, times n squared.  ``explained`` is the component's share of the variance.
    ``identity_error`` measures the result: the largest difference between the covariance of
    ``whitened`` over the fitted vectors and the identity matrix.

    Left out are null vectors, vectors with a null or non-finite entry, and those whose length isn't
    the table's most frequent one.  Repeated rows and null ids stay.  Fewer components are returned
    if the vectors span fewer directions, and no rows if all of them are equal.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * float(SCALE))).alias("x"))
    size = rows.agg(F.mode(F.size("x"), True)).first()[0] or 0
    if size > MOST_DIMENSIONS:
        raise ValueError(f"vectors have {size} entries; at most {MOST_DIMENSIONS} are supported")
    rows = rows.filter(F.size("x") == size)
    fitted = saved(rows.select("x").distinct(), "distinct-vectors")
    sums = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").toArrow()
    n, total = (sums["n"][0].as_py() if size and len(sums) else 0), sums["total"].to_numpy()
    mean = total / max(n, 1)
    covariance = scatter(fitted, size, lambda x: x - mean) / n if n else np.zeros((0, 0))
    values, units = principal_components(covariance)
    basis = (units / np.sqrt(values))[:, :components]
    width, share, error = basis.shape[1], values[:components] / max(np.trace(covariance), 1e-300), 0.0
    if width:
        offset = scatter(fitted, size, lambda x: np.column_stack([np.ones(len(x)), (x - mean) @ basis]))[0, 1:] / n
        error = float(np.abs(scatter(fitted, size, lambda x: (x - mean) @ basis - offset) / n - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if width else ():
            x = _matrix(batch.column(1), size)
            far = ((x.astype(object) * n - total.astype(object))**2).sum(axis=1)  # Python integers never overflow
            row = np.repeat(np.arange(len(x)), width)
            far = pa.array([Decimal(int(v)) for v in far], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), far.take(pa.array(row)), pa.array(((x - mean) @ basis).ravel()),
                 pa.array(np.tile(share, len(x))), pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation decimal(38,0), "
                                    "whitened double, explained double, identity_error double")
