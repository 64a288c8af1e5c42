"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix. Each pass over them sums the
Gram matrix of what the triangular factors found so far leave of the rows; its
Cholesky factor, shifted a little so that it always exists, is the next one.
The product of the factors has the singular values and directions of the whole
matrix, so only matrices of the vectors' width ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries count as whole steps, so many to 1.
STEPS = 64
#: Entries beyond this many steps count as this many, so that sums stay exact.
LARGEST = 1 << 40
#: Most passes that orthogonalise, and how near to the identity is near enough.
PASSES, NEAR = 4, 1e-8
#: Components whose variance is below this share of the largest have none.
FLAT = 1e-12


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int | None) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of the vectors that have no null or non-finite
    entry, and their width. Unless ``width`` is given it is the most common
    length (of equally common ones, the largest); vectors of others are left out."""
    whole = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vector is not null").where(whole)
    if width is None:
        lengths = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
        top = lengths.orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
        width = top[0].width if top else 0
    return rows.where(F.size("vector") == width), width


def steps_of(column: pa.Array, width: int, largest: int = LARGEST) -> np.ndarray:
    """The vectors of a batch as rows of whole steps."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.clip(np.floor(STEPS * values), -largest, largest).astype(np.int64)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, exact: bool = False) -> np.ndarray:
    """Add up ``part(steps)``, a flat array, over all batches."""
    kind, arrow = ("decimal(38,0)", pa.int64()) if exact else ("double", pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = part(steps_of(batch.column("vector"), width))
                yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values, arrow)], names=["at", "value"])

    sums = rows.mapInArrow(run, f"at long, value {'long' if exact else 'double'}").groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return np.array([int(r.value) if exact else r.value for r in sums.orderBy("at").collect()])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32, width: int | None = None) -> DataFrame:
    """Every vector on the leading components of all vectors, scaled to variance 1.

    An entry c counts as the whole number x = floor(64 * c), give or take a
    constant, which changes no result. Returns
    for each vector and component, up to ``most``, numbered from 1 by falling
    variance: ``id_col``, ``component``, ``n`` (vectors), ``deviation`` (the sum
    over dimensions of (n * x - S)^2 for column sums S, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest entry by which the covariance of
    ``whitened`` differs from the identity).

    Vectors that are null, or hold null or non-finite entries, are left out, as
    are those of another length than ``width`` (see ``finite_vectors``).
    Repeated rows count each. Components without variance are not returned:
    equal vectors, a single one or an empty table give no rows.
    """
    rows, width = finite_vectors(vectors, id_col, vector_col, width)
    session = vectors.sparkSession
    schema = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sums = _added(rows, lambda x: np.append(x.sum(0), len(x)), width, exact=True) if width else []
    if not len(sums):
        return session.createDataFrame([], schema)
    n, total = int(sums[-1]), [int(s) for s in sums[:-1]]
    whole = np.array([s // n for s in total])
    rest = np.array([s % n / n for s in total])

    def centred(x: np.ndarray) -> np.ndarray:
        """Rows less their mean: whole parts first, so that no digits are lost."""
        return (x - whole) - rest

    def gram(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            q = of(centred(x))
            return (q.T @ q).ravel()

        sums = _added(rows, part, width)
        return sums.reshape(math.isqrt(len(sums)), -1)

    factor, left = np.eye(width), gram(lambda x: x)  # the product of all triangular factors, and what is left to do
    if not np.trace(left):
        return session.createDataFrame([], schema)
    for _ in range(PASSES):
        shift = 11 * width * (width + 1) * np.finfo(float).eps * np.trace(left)
        factor = np.linalg.cholesky(left + shift * np.eye(width)).T @ factor
        left = gram(lambda x, r=factor: np.linalg.solve(r.T, x.T).T)
        if np.abs(left - np.eye(width)).max() < NEAR:
            break
    # What the last pass left is close to the identity, or to a projection where
    # directions have no variance; its root makes the factor exact in both cases.
    values, turn = np.linalg.eigh(left)
    _, size, axes = np.linalg.svd((turn * np.sqrt(np.maximum(values, 0))).T @ factor)
    variance = size**2 / n
    kept = int(np.sum(variance[:most] > FLAT * variance[0]))
    axes = axes[:kept]
    axes = axes * np.sign(axes[np.arange(kept), np.abs(axes).argmax(1)])[:, None]
    onto = axes.T / np.sqrt(variance[:kept])
    error = float(np.abs(gram(lambda x: x @ onto) / n - np.eye(kept)).max())
    share = variance[:kept] / variance.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = steps_of(batch.column("vector"), width)
            m = len(x)
            cells = [
                batch.column("id").take(pa.array(np.repeat(np.arange(m), kept))),
                pa.array(np.tile(np.arange(1, kept + 1), m), pa.int32()),
                pa.array(np.full(m * kept, n), pa.int64()),
                _deviations(x, n, total).take(pa.array(np.repeat(np.arange(m), kept))),
                pa.array((centred(x) @ onto).ravel()),
                pa.array(np.tile(share, m)),
                pa.array(np.full(m * kept, error)),
            ]
            yield pa.record_batch(cells, names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def _deviations(x: np.ndarray, n: int, total: list[int]) -> pa.Array:
    """The exact sum of (n * x - S)^2 of every row: in 64 bits where that fits."""
    low, high = (x.min(0), x.max(0)) if len(x) else (np.zeros(1), np.zeros(1))
    most = sum(max(abs(n * int(a) - s), abs(n * int(b) - s)) ** 2 for a, b, s in zip(low, high, total, strict=False))
    if most < 1 << 62:
        values = ((n * x - np.array(total)) ** 2).sum(1)
        return pa.array(values, pa.int64()).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - np.array(total, object)) ** 2).sum(1)
    return pa.array([min(v, 10**38 - 1) for v in exact], pa.decimal128(38, 0))
