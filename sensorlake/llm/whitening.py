"""Whitening vectors: uncorrelated components of unit variance, by falling variance.

The covariance is summed up over all vectors in whole numbers, so it is exact.  Its
eigenvectors are found in single precision first.  A few steps of iterative refinement by
matrix products (Ogita and Aishima) then correct them in extended precision.  Eigenvalues
that lie too close together for that are separated by solving for their subspace alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, slices

SCALE, SHIFT = 64, 1_000_000
# Scaled components end here, so that sums over a batch are exact in doubles.
LARGEST = 2.0**20
ROWS = 4096
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
# Components with a smaller share of the variance have none but for rounding.
NO_VARIANCE = 1e-12


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the rows of finite vectors and these as scaled whole numbers (doubles), unshifted."""
    column = column.cast(pa.list_(pa.float64()))
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    widths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        vectors = flat[offsets[rows][:, None] + np.arange(width)]  # nulls have become NaN
        finite = np.isfinite(vectors).all(axis=1)
        if finite.any():
            yield rows[finite], np.clip(np.floor(SCALE * vectors[finite]), -LARGEST, LARGEST)


def summed_cells(embeddings: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: type) -> DataFrame:
    """``width, cell, total``: what ``add`` gives for all vectors of each length, summed cell by cell.

    Each task sends one row per cell, however many vectors it reads.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in slices(batches, ROWS):
            for _, vectors in whole_vectors(batch.column("embedding")):
                width = vectors.shape[1]
                totals[width] = totals.get(width, 0) + add(vectors).astype(kind)
        for width, cells in totals.items():
            columns = [np.full(len(cells), width), np.arange(len(cells)), cells]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["width", "cell", "total"])

    total = "long" if kind is np.int64 else "double"
    parts = bounded_batches(embeddings.select("embedding")).mapInArrow(work, f"width long, cell long, total {total}")
    exact = F.col("total").cast("decimal(38,0)") if kind is np.int64 else F.col("total")
    return parts.groupBy("width", "cell").agg(F.sum(exact).alias("total"))


def cells_of(summed: DataFrame) -> np.ndarray:
    """The totals in the order of their cells; their number depends on the vectors' length alone."""
    return np.array([row.total for row in summed.orderBy("cell").collect()])


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    largest = np.abs(matrix).max() or 1.0
    a = (matrix / largest).astype(np.longdouble)
    x = np.linalg.eigh((matrix / largest).astype(np.float32))[1].astype(np.longdouble)
    identity, previous = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(20):
        r, s = identity - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        # Eigenvalues closer than the error so far can't be told apart yet.
        error = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((a**2).sum() * (r**2).sum()))
        order = np.argsort(values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        gaps = values[None, :] - values[:, None]
        cluster = np.cumsum(np.r_[True, np.diff(values) > error])
        close = cluster[:, None] == cluster[None, :]
        # Half of r makes the columns orthogonal again, and the rest turns them towards the eigenvectors.
        turn = (s + r * (values[None, :] + values[:, None]) / 2) / np.where(close, 1, gaps)
        step = r / 2 + np.where(close, 0, (turn - turn.T) / 2)
        x = x + x @ step
        for number in np.flatnonzero(np.bincount(cluster) > 1):
            # Within a cluster, only its spread around the mean is left to solve.
            at = np.flatnonzero(cluster == number)
            inner = x[:, at].T @ a @ x[:, at] - values[at].mean() * np.eye(len(at))
            x[:, at] = x[:, at] @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1]
        size = np.abs(step).max()
        if size < 1e-16 or previous / 2 < size < 1e-8:
            break
        previous = size
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values)
    return (values[order] * largest).astype(np.float64), (x / np.sqrt((x**2).sum(axis=0)))[:, order].astype(np.float64)


def whiten(embeddings: DataFrame, *, components: int = 32) -> DataFrame:
    """Whiten the vectors of ``embeddings`` (``vec_id, embedding``).

    Each entry c counts as ``floor(64 * c) + 1000000``.  Returns for each vector and each of
    the first ``components``: the number ``n`` of vectors; ``deviation``, the squared
    distance of the vector from the mean times n², which stays at the largest long if it
    would exceed it; the ``whitened`` value; the component's share of the variance; and how
    far the covariance of all whitened values is from the identity.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do
    vectors of another length than the commonest one.  Components without variance are left
    out, so equal vectors, or a single one, give no rows; nor does an empty table.  Repeated
    rows count and appear each time.  Scaled entries beyond 2^20 count as 2^20.
    """
    sums = summed_cells(embeddings, lambda v: np.r_[len(v), v.sum(axis=0)], np.int64)
    commonest = sums.where("cell = 0").orderBy(F.desc("total"), F.desc("width")).first()
    if commonest is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    width = commonest.width
    n, *totals = (int(total) for total in cells_of(sums.where(F.col("width") == width)))
    centre = np.array([round(total / n) for total in totals], dtype=np.float64)
    rest = np.array([total - n * int(c) for total, c in zip(totals, centre, strict=True)], dtype=object)

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = vectors - centre if vectors.shape[1] == width else vectors[:, :0]
        return (centred.T @ centred).ravel()

    squares = cells_of(summed_cells(embeddings, products, np.int64).where(F.col("width") == width))
    squares = np.array([int(total) for total in squares], dtype=object).reshape(width, width)
    covariance = ((n * squares - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    values, vectors = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    some = np.flatnonzero(values > NO_VARIANCE * trace)[:components]
    if not len(some):
        return embeddings.sparkSession.createDataFrame([], RESULT)
    explained, projection = values[some] / trace, vectors[:, some] / np.sqrt(values[some])
    mean = centre + (rest / n).astype(np.float64)

    def moments(vectors: np.ndarray) -> np.ndarray:
        whitened = (vectors - mean) @ projection if vectors.shape[1] == width else vectors[:, :0]
        return np.r_[whitened.sum(axis=0), (whitened.T @ whitened).ravel()]

    found = cells_of(summed_cells(embeddings, moments, np.float64).where(F.col("width") == width)) / n
    means, second = found[: len(some)], found[len(some) :].reshape(len(some), len(some))
    identity_error = float(np.abs(second - np.outer(means, means) - np.eye(len(some))).max())

    def deviations(centred: np.ndarray) -> np.ndarray:
        off = n * np.abs(centred).max(initial=0) + float(abs(rest).max())
        if width * off**2 < 2**62:
            return ((n * centred.astype(np.int64) - rest.astype(np.int64)) ** 2).sum(axis=1)
        exact = ((n * centred.astype(np.int64).astype(object) - rest) ** 2).sum(axis=1)
        return np.minimum(exact, 2**63 - 1).astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            for rows, vectors in whole_vectors(batch.column("embedding")):
                if vectors.shape[1] != width:
                    continue
                size, each = len(rows), len(some)
                columns = [
                    np.repeat(batch.column("vec_id").to_numpy()[rows], each),
                    np.tile(np.arange(1, each + 1, dtype=np.int32), size),
                    np.full(size * each, n),
                    np.repeat(deviations(vectors - centre), each),
                    ((vectors - mean) @ projection).ravel(),
                    np.tile(explained, size),
                    np.full(size * each, identity_error),
                ]
                names = [field.split()[0] for field in RESULT.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return bounded_batches(embeddings.select("vec_id", "embedding")).mapInArrow(project, RESULT)
