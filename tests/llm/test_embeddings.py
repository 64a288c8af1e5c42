"""Whitening against numpy's eigenvectors and clusters against plain loops."""

import hashlib

import numpy as np
import pytest

from strata.llm.clustering import cluster
from strata.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)


def _random(n, width, seed=0):
    dice = np.random.default_rng(seed)
    return (dice.normal(size=(n, width)) @ dice.normal(size=(width, width)) * 0.3).astype(np.float32)


def test_whitening_equals_the_covariance_eigenvectors(spark):
    x = _random(700, 40)
    odd = [(-1, None), (-2, [1.0, None] * 20), (-3, [NAN] * 40), (-4, [INF] * 40), (-5, [1.0] * 3), (-6, [])]
    got = whiten(_vectors(spark, [*enumerate(x.tolist()), *odd])).toPandas()
    steps = np.floor(64 * x.astype(float)).astype(int)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 700 * 32 and set(got.n) == {700} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    brute = (steps - steps.mean(0)) @ axes[:, :32] / np.sqrt(values[:32])
    assert np.allclose(np.abs(table), np.abs(brute), atol=1e-7)
    assert np.allclose(got.groupby("component").explained.first(), values[:32] / values.sum())
    deviations = ((700 * steps - steps.sum(0)) ** 2).sum(1)
    assert got.groupby("vec_id").deviation.first().astype(int).tolist() == deviations.tolist()


def test_directions_without_variance_have_no_component(spark):
    x = _random(60, 3)
    flat = np.column_stack([x, np.full((60, 1), 5e4), x[:, :1]]).tolist()
    got = whiten(_vectors(spark, enumerate(flat))).toPandas()
    assert set(got.component) == {1, 2, 3} and got.identity_error.max() < 1e-6
    assert whiten(_vectors(spark, [(1, [1.0, 2.0])] * 4)).count() == 0
    assert whiten(_vectors(spark, [(1, [1.0, 2.0])])).count() == 0
    assert whiten(_vectors(spark, [(1, None)])).count() == 0


def test_very_large_entries_do_not_overflow(spark):
    got = whiten(_vectors(spark, [(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 2.0])])).toPandas()
    assert len(got) and (got.deviation > 2**70).any()
    assert cluster(_vectors(spark, [(1, [3e38, 0.0]), (2, [-3e38, 1.0])]), k=1).count() == 2


def _brute(rows, k, rounds):
    x = {i: [int(np.floor(64 * float(np.float32(c)))) for c in v] for i, v in rows}
    centres = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in x.items()}
        for n in range(len(centres)):
            members = [x[i] for i in x if own[i] == n]
            if members:
                centres[n] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    return {i: (nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in x.items()}


@pytest.mark.parametrize("width", [5, 8])
def test_clusters_equal_plain_loops(spark, width):
    x = [*_random(300, width, 1).tolist(), *[[0.25] * width] * 40]
    rows = list(enumerate(x))
    got = cluster(_vectors(spark, [*rows, (-1, None), (-2, [NAN] * width), (-3, [1.0])]), k=7, rounds=3, width=width).collect()
    want = _brute(rows, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
    total = sum(d for _, d, _ in want.values())
    assert {r.inertia for r in got} == {total}
    assert all(r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster) for r in got[:20])


def test_few_vectors_and_none(spark):
    got = cluster(_vectors(spark, [(1, [1.0, 2.0]), (2, [5.0, 2.0])])).collect()
    assert sorted(r.cluster for r in got) == [0, 1] and {r.distance for r in got} == {0}
    assert cluster(_vectors(spark, [(1, None)])).count() == 0
    assert cluster(_vectors(spark, [(1, None)]), width=64).count() == 0
