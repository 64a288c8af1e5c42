"""Baskets and cohorts of made-up order lines, worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from strata.plans.shoppers import basket_affinity, cohort_retention


def test_pairs_are_counted_once_per_order(spark):
    rows = [("1", "pen"), ("1", "ink"), ("1", "ink"), ("2", "pen"), ("2", "ink"), ("3", "pen"), ("4", "cup"), ("4", None), ("5", None)]
    got = basket_affinity(spark.createDataFrame(rows, "o string, item string"), "o", "item").collect()
    assert [tuple(r)[:5] for r in got] == [("ink", "pen", 2, 3, 2)]
    assert tuple(got[0])[5:] == pytest.approx((2 / 4, 1.0, 2 / 3, (2 / 4) / (2 / 4 * 3 / 4)))


def test_cohorts_run_to_the_latest_month(spark):
    d = datetime.date
    rows = [("ann", d(2023, 12, 31), "5"), ("ann", d(2024, 2, 1), "7"), ("ann", d(2024, 2, 2), None), ("bob", d(2023, 12, 1), None),
            ("cy", d(2024, 2, 29), "1"), (None, d(2024, 5, 1), "9"), ("ann", None, "9")]
    df = spark.createDataFrame([(n, day, a and Decimal(a)) for n, day, a in rows], "name string, day date, amount decimal(10,2)")
    got = sorted(tuple(r) for r in cohort_retention(df, "name", "day", "amount").collect())
    first, last = d(2023, 12, 1), d(2024, 2, 1)
    assert got == [(first, 0, 2, 2, 1.0, 5), (first, 1, 2, 0, 0.0, 0), (first, 2, 2, 1, 0.5, 7), (last, 0, 1, 1, 1.0, 1)]
    assert cohort_retention(df.limit(0), "name", "day", "amount").count() == 0
