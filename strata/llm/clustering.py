"""Exact k-means over dictionary-encoded vectors.

Vectors of whole numbers are cut into blocks of a few dimensions. Every chunk
of rows keeps the distinct subvectors of each block once and the rows as codes.
In a round, the distances of the distinct subvectors to the centroids' blocks
are computed once, and a row's distance is the sum of those at its codes; the
sums that make the next centroids are counts of codes times subvectors. All of
it is whole-number arithmetic, so results do not depend on the order of rows.

A chunk has a dictionary of its own: it is as large as the chunk at most, so
no table that grows with the data is shared, and no row leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.whitening import finite_vectors, steps_of
from strata.session import stage

#: Dimensions in one block.
BLOCK = 2
#: Steps beyond which an entry counts as this many, so that distances fit 64 bits.
LARGEST = 1 << 26
#: Rows that share a dictionary.
CHUNK = 1 << 16


def _encode(x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct subvectors of each block, and every row's codes."""
    books, codes = [], np.empty((-(-x.shape[1] // BLOCK), len(x)), np.int32)
    for b in range(len(codes)):
        own = x[:, b * BLOCK : (b + 1) * BLOCK]
        key = own[:, 0] * (4 * LARGEST) + (own[:, 1] if own.shape[1] > 1 else 0)
        _, first, codes[b] = np.unique(key, return_index=True, return_inverse=True)
        books.append(own[first])
    return books, codes


def encoded(rows: DataFrame, width: int) -> DataFrame:
    """Chunks of ``id`` and ``vector`` rows: their ids, the dictionaries' sizes
    and subvectors, and the codes, block by block."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            books, codes = _encode(steps_of(table.column("vector").combine_chunks(), width, LARGEST))
            ids = table.column("id").combine_chunks()
            cells = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
            parts = (np.array([len(b) for b in books], np.int32), np.concatenate(books, None).astype(np.int32), codes)
            yield pa.record_batch([*cells, *[pa.array([p.tobytes()], pa.binary()) for p in parts]], names=["ids", "sizes", "entries", "codes"])

    return rows.mapInArrow(run, f"ids array<{rows.schema['id'].dataType.simpleString()}>, sizes binary, entries binary, codes binary")


def _nearest(sizes: bytes, entries: bytes, codes: bytes, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Of one chunk: each row's nearest centroid and squared distance, and the
    dictionaries and codes. Of equally near centroids the first is taken."""
    width, ends = centres.shape[1], np.cumsum(np.frombuffer(sizes, np.int32))
    rows = np.frombuffer(codes, np.int32).reshape(len(ends), -1)
    flat, at, books = np.frombuffer(entries, np.int32).astype(np.int64), 0, []
    total = np.zeros((rows.shape[1], len(centres)), np.int64)
    for b, (size, own) in enumerate(zip(np.diff(ends, prepend=0), rows, strict=True)):
        block = centres[:, b * BLOCK : min((b + 1) * BLOCK, width)]
        books.append(flat[at : at + size * block.shape[1]].reshape(size, -1))
        at += size * block.shape[1]
        total += ((books[b][:, None, :] - block) ** 2).sum(2)[own]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster], books, rows


def _totals(chunks: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Of each cluster: its number of vectors, their sums, and its inertia."""
    k, width = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in zip(*[batch.column(c).to_pylist() for c in ("sizes", "entries", "codes")], strict=True):
                cluster, distance, books, rows = _nearest(*chunk, centres)
                sums = [np.bincount(cluster * len(book) + own, minlength=k * len(book)).reshape(k, -1) @ book for book, own in zip(books, rows, strict=True)]
                count = np.bincount(cluster, minlength=k)
                inertia = [sum(distance[cluster == c].tolist()) for c in range(k)]
                values = np.column_stack([count, *sums]).ravel().tolist()
                yield pa.record_batch([pa.array(range(k * (width + 2))), pa.array([*values, *inertia], pa.decimal128(38, 0))], names=["at", "value"])

    sums = chunks.mapInArrow(run, "at long, value decimal(38,0)").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    values = [int(r.value) for r in sums]
    table = np.array(values[: k * (width + 1)], object).reshape(k, -1)
    return table[:, 0], table[:, 1:], values[k * (width + 1) :]


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` clusters.

    Entries count in steps of 1/64, rounded down. Centroids start as the ``k``
    vectors whose ids hash lowest (SHA-256 of ``1:<id>``); each round assigns
    all vectors to the nearest centroid, the first of equally near ones, and
    moves every centroid that has vectors to their mean, rounded down.

    Returns for each vector ``id_col``, ``cluster``, ``distance`` (squared, in
    steps), ``cluster_inertia`` and ``inertia`` (the sums over its cluster and
    over all) and ``centroid`` (the entries in steps). Vectors that are null or
    hold null or non-finite entries, or have another length than ``width`` (by
    default the most common), are left out. Repeated rows count each. With
    fewer than ``k`` vectors there are as many clusters as vectors; an empty
    table gives no rows.
    """
    rows, width = finite_vectors(vectors, id_col, vector_col, width)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>"
    draw = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(draw, "vector").limit(k).select("vector").collect() if width else []
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centres = steps_of(pa.array([r.vector for r in first], pa.list_(pa.float64())), width, LARGEST)
    chunks = stage(encoded(rows, width))
    for _ in range(rounds):
        count, sums, _ = _totals(chunks, centres)
        some = count > 0
        centres = centres.copy()
        centres[some] = (sums[some] // count[some, None]).astype(np.int64)
    inertia = _totals(chunks, centres)[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = sum(inertia)
        for batch in batches:
            for i, chunk in enumerate(zip(*[batch.column(c).to_pylist() for c in ("sizes", "entries", "codes")], strict=True)):
                own, distance, _, _ = _nearest(*chunk, centres)
                at = pa.array(own)
                cells = [
                    batch.column("ids").slice(i, 1).flatten(), pa.array(own, pa.int32()), pa.array(distance),
                    pa.array(inertia, pa.decimal128(38, 0)).take(at), pa.array([whole] * len(own), pa.decimal128(38, 0)),
                    pa.array(centres.tolist(), pa.list_(pa.int64())).take(at),
                ]
                yield pa.record_batch(cells, names=[id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return chunks.mapInArrow(assign, schema)
