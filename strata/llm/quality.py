"""A quality classifier over document statistics.

Each text becomes a short vector of statistics. Random Fourier features turn
it into an approximation of a Gaussian kernel's feature space, where a ridge
regression is fitted from normal equations that every partition sums for its
own rows. Isotonic calibration maps the regression's output to the rate of
good documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays

#: Bytes of text measured at once.
STRETCH = 1 << 20

#: Bins of regression output that calibration counts labels in.
BINS = 512

BYTE = np.arange(256)
CLASSES = np.stack(
    [
        (BYTE >= 65) & (BYTE <= 90),
        (BYTE >= 97) & (BYTE <= 122),
        (BYTE >= 48) & (BYTE <= 57),
        BYTE >= 128,
        np.isin(BYTE, list(b".,;:?!'\"-()")),
        (BYTE > 32) & (BYTE < 127) & ~np.isin(BYTE, list(b".,;:?!'\"-()")) & ~((BYTE >= 48) & (BYTE <= 57)) & ~((BYTE >= 65) & (BYTE <= 90)) & ~((BYTE >= 97) & (BYTE <= 122)),
        BYTE == 10,
        BYTE == ord("!"),
    ]
).astype(np.float64)


def statistics(texts: arrays.Texts) -> np.ndarray:
    """A row of statistics for each text: shares of byte classes, word lengths,
    repeated words and word pairs, and the shares of words in capitals, with
    symbols and ending in punctuation. Texts without words get zeros there."""
    n = len(texts.ids)
    size = np.diff(texts.starts)
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * 256 + texts.data, minlength=n * 256).reshape(n, 256).astype(np.float64) @ CLASSES.T
    found = arrays.words(texts, fold=arrays.LOWER)
    count = np.diff(found.first)
    length = (found.end - found.begin).astype(np.float64)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(found.doc, values, minlength=n) / np.maximum(count, 1)

    def distinct(k: int) -> np.ndarray:
        at, hashes = arrays.windows(found, k)
        of = found.doc[at]
        order = np.lexsort((hashes, of))
        new = np.ones(len(at), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
        return np.bincount(of[order][new], minlength=n) / np.maximum(np.bincount(of, minlength=n), 1)

    def inside(kind: int) -> np.ndarray:
        """How many bytes of each word are of a class."""
        so_far = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(CLASSES[kind].astype(np.int8)[texts.data], out=so_far[1:])
        return so_far[found.end] - so_far[found.begin]

    average = mean(length)
    return np.column_stack(
        [
            kinds / np.maximum(size, 1)[:, None],
            np.log1p(size),
            np.log1p(count),
            average,
            np.sqrt(np.maximum(mean(length**2) - average**2, 0)),
            distinct(1),
            distinct(2),
            mean(inside(0) > 0.6 * length),
            mean(inside(5) > 0),
            mean(inside(4) > 0),
            mean(length == 1),
        ]
    )


class Model(NamedTuple):
    """Standardisation, Fourier projection, ridge weights and the calibration
    curve (outputs ``knots`` and their ``rates``)."""

    centre: np.ndarray
    scale: np.ndarray
    project: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -5, 5)
        waves = np.cos(x @ self.project + self.shift) * np.sqrt(2 / len(self.shift))
        return np.column_stack([waves, np.ones(len(x))])

    def output(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.output(stats), self.knots, self.rates)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: adjacent groups whose
    means fall are pooled until none does."""
    groups: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        groups.append([value, weight, 1])
        while len(groups) > 1 and groups[-2][0] >= groups[-1][0]:
            mean, mass, n = groups.pop()
            last = groups[-1]
            last[0] = (last[0] * last[1] + mean * mass) / (last[1] + mass)
            last[1] += mass
            last[2] += n
    return np.repeat([g[0] for g in groups], [int(g[2]) for g in groups])


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id0"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("row"), F.col(text_col).alias("text"))


def _summed(labelled: DataFrame, width: int, sums) -> np.ndarray:
    """Add up ``sums(stats, labels)`` over all partitions of (stats, label) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                stats = np.stack(batch.column("stats").to_numpy(zero_copy_only=False))
                part = sums(stats, batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    total = np.zeros(width)
    for at, value in labelled.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    return total


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every text: ``id_col`` and ``stats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in arrays.slices(batches, STRETCH):
            stats = statistics(texts)
            offsets = np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]
            yield pa.record_batch([batch.column("id0"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(stats.ravel()))], names=[id_col, "stats"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, stats array<double>"
    return _measured(docs, id_col, text_col).mapInArrow(run, schema)


def fit(labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 11) -> Model:
    """Fit the classifier to rows of ``stats`` (see ``measure``) and ``label`` (0 or 1).

    Only sums of fixed size reach the driver. Rows with a null label are left
    out. Without any labelled row every document scores 0.5.
    """
    labelled = labelled.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    k = len(statistics(arrays.Texts(np.zeros(1), np.zeros(1), np.empty(0, np.uint8), np.zeros(2, np.int64)))[0])
    moments = _summed(labelled, 2 * k + 1, lambda x, _: np.concatenate([x.sum(0), (x**2).sum(0), [len(x)]]))
    n = max(moments[-1], 1)
    centre = moments[:k] / n
    scale = np.sqrt(np.maximum(moments[k : 2 * k] / n - centre**2, 0))
    dice = np.random.default_rng(seed)
    model = Model(
        centre, np.where(scale > 1e-9, scale, 1.0), dice.normal(size=(k, waves)) / width, dice.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.array([0.0]), np.array([0.5]),
    )
    if not moments[-1]:
        return model
    d = waves + 1

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = _summed(labelled, d * d + d, equations)
    model = model._replace(weights=np.linalg.solve(sums[: d * d].reshape(d, d) + ridge * n * np.eye(d) / d, sums[d * d :]))

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = model.output(x)
        at = np.clip((out + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(at, w, BINS) for w in (np.ones(len(y)), y, out)])

    count, good, out = _summed(labelled, 3 * BINS, binned).reshape(3, BINS)
    some = count > 0
    rates = isotonic(good[some] / count[some], count[some])
    return model._replace(knots=out[some] / count[some], rates=np.clip(rates, 0, 1))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document from 0 to 1, higher where a good label is likelier:
    ``id_col`` and ``score``. Null and empty texts are scored as texts without
    bytes; repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for texts, batch in arrays.slices(batches, STRETCH):
            yield pa.record_batch([batch.column("id0"), pa.array(own.scores(statistics(texts)))], names=[id_col, "score"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    return _measured(docs, id_col, text_col).mapInArrow(run, schema)


def good_documents(docs: DataFrame, model: Model, least: float, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    zero = F.lit(0).cast("long")
    packed = docs.select(zero.alias("id"), zero.alias("row"), F.col(text_col).alias("text"), F.struct("*").alias("all"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for texts, batch in arrays.slices(batches, STRETCH):
            good = own.scores(statistics(texts)) >= least
            yield pa.record_batch([batch.column("all").filter(pa.array(good))], names=["all"])

    return packed.mapInArrow(run, packed.select("all").schema).select("all.*")
