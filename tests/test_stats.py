"""Distributed exact percentiles and modes against Python."""

from __future__ import annotations

import random
import statistics

from strata.operators.stats import exact_percentiles, modes


def interpolated(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_python(spark):
    rnd = random.Random(3)
    a = [rnd.choice([1.0, 2.0, 2.0, 5.5]) for _ in range(300)] + [rnd.uniform(-50, 50) for _ in range(300)]
    b = [float(i % 17) for i in range(101)] + [1000.0] * 250
    rows = [(a[i] if i < len(a) else None, b[i] if i < len(b) else None) for i in range(max(len(a), len(b)))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r["column_name"], r["p"]): r["value"] for r in exact_percentiles(df, ["a", "b"], probs, buckets=6).collect()}
    for col, values in (("a", a), ("b", b)):
        for p in probs:
            assert abs(got[(col, p)] - interpolated(values, p)) < 1e-9, (col, p)
    assert abs(got[("a", 0.5)] - statistics.median(a)) < 1e-9


def test_percentile_example_from_three_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "x double")
    assert exact_percentiles(df, ["x"], [0.95]).first()["value"] == 9.2


def test_modes_lowest_wins_a_tie(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("b", None), ("a", None), (None, None)], "c string, d string")
    assert {r["column_name"]: r["value"] for r in modes(df, ["c", "d"]).collect()} == {"c": "a", "d": "x"}
