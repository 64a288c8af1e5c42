"""Cleaning and profiling operators against hand-checked and brute-force results."""

from __future__ import annotations

import statistics

from strata.operators.cleaning import cap_outliers, first_per_key, impute_mean


def test_first_per_key_latest_then_highest_nulls_last(spark):
    rows = [(1, "2023-01-05", 10, "a"), (1, "2023-02-01", 11, "b"), (1, None, 12, "c"),
            (2, None, 20, "d"), (2, None, 21, "e"), (3, "2022-01-01", 30, "f"), (3, "2022-01-01", 31, "g")]
    df = spark.createDataFrame(rows, "k int, d string, t int, v string").selectExpr("k", "to_date(d) d", "t", "v")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [("d", True), ("t", True)]).collect()}
    assert got == {1: "b", 2: "e", 3: "g"}
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [("t", False)]).collect()}
    assert first == {1: "a", 2: "d", 3: "f"}


def test_first_per_key_shuffles_each_column_once_if_the_order_covers_the_row(spark):
    rows = [(1, "2023-01-05", "b", 1.0), (1, "2023-01-05", "c", None), (1, None, "z", 9.0), (1, "2023-01-05", "c", None),
            (2, None, None, None), (2, None, None, 5.0), (None, "2022-01-01", "n", 1.0), (None, None, "o", 2.0), (3, None, None, None)]
    df = spark.createDataFrame(rows, "k int, d string, v string, x double").selectExpr("v", "k", "to_date(d) d", "x")
    order = [("d", True), ("k", True), ("v", True), ("x", True)]
    found = first_per_key(df, ["k"], order)
    assert {tuple(map(str, r)) for r in found.collect()} == {
        ("c", "1", "2023-01-05", "None"), ("None", "2", "None", "5.0"), ("n", "None", "2022-01-01", "1.0"), ("None", "3", "None", "None")}
    assert found.columns == df.columns and first_per_key(df.limit(0), ["k"], order).isEmpty()
    assert "max_by" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_impute_mean_uses_every_row(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (3.0,)], "x double")
    assert sorted(r["x"] for r in impute_mean(df, ["x"]).collect()) == [1.0, 7 / 3, 3.0, 3.0]


def test_cap_outliers_clips_and_keeps_rows(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0, -50.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clipped, report = cap_outliers(df, ["x"])
    q1, _, q3 = statistics.quantiles([v for v in values if v is not None], n=4, method="inclusive")
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    r = report.first()
    assert (r["q1"], r["q3"], r["lower"], r["upper"], r["clipped_count"]) == (q1, q3, lo, hi, 2)
    out = [row["x"] for row in clipped.collect()]
    assert len(out) == len(values) and out.count(None) == 1
    assert max(v for v in out if v is not None) == hi and min(v for v in out if v is not None) == lo


def test_choose_date_order(spark):
    import datetime

    from strata.operators.cleaning import choose_date_order
    day_first = spark.createDataFrame([("13/01/2024",), ("02/03/2024",), ("31/02/2024",), ("2024-05-06",)], "d string")
    got = {r["d_text"]: (r["reading"], r["d"]) for r in choose_date_order(day_first, "d").collect()}
    assert got["02/03/2024"] == ("day_first", datetime.date(2024, 3, 2))
    assert got["31/02/2024"] == ("day_first", None)
    assert got["2024-05-06"][1] == datetime.date(2024, 5, 6)
    month_first = spark.createDataFrame([("12/25/2024",), ("02/03/2024",), ("12/31/2024",)], "d string")
    got = {r["d_text"]: (r["reading"], r["d"]) for r in choose_date_order(month_first, "d").collect()}
    assert got["02/03/2024"] == ("month_first", datetime.date(2024, 2, 3))
    tie = spark.createDataFrame([("02/03/2024",)], "d string")
    assert choose_date_order(tie, "d").first()["reading"] == "day_first"


def test_infer_types_and_median_mode(spark):
    import datetime

    from strata.operators.cleaning import impute_median_mode, infer_types
    rows = [("2024-01-05", "$1,200.50", "x", 1.0), ("3/7/2024", "12", "y", None), (None, None, "y", 5.0),
            ("07-03-2024", "7", None, 4.0)]
    df = spark.createDataFrame(rows, "d string, money string, label string, v double")
    typed, kinds = infer_types(df)
    assert kinds == {"d": "timestamp", "money": "double"}
    out = typed.collect()
    assert out[0]["d"] == datetime.datetime(2024, 1, 5) and out[3]["d"] == datetime.datetime(2024, 3, 7)
    assert [r["money"] for r in out] == [1200.5, 12.0, None, 7.0]
    filled = impute_median_mode(typed).collect()
    assert [r["money"] for r in filled] == [1200.5, 12.0, 12.0, 7.0]
    assert [r["label"] for r in filled] == ["x", "y", "y", "y"]
    assert [r["v"] for r in filled] == [1.0, 4.0, 5.0, 4.0]
