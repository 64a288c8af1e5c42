"""Keyed loads: upsert laws, change detection, rejects and cascading deletes."""

from __future__ import annotations


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_totals_accept_and_merge(spark):
    from strata.operators.reports import order_totals
    # Made-up shop inventory and order lines.
    inv = spark.createDataFrame([("p1", 2.5, 5), ("p2", 10.0, 1)], "product_id string, price double, stock int")
    lines = spark.createDataFrame([(1, "p1", 2), (1, "p1", 3), (1, "p2", 2), (1, "zz", 1), (2, "p2", 1), (2, "p1", 0)],
                                  "order_id int, product_id string, quantity int")
    totals, checked = order_totals(lines, inv)
    assert rows(totals) == [(1, 12.5, 5), (2, 10.0, 1)]
    assert sorted(r["reason"] for r in checked.collect()) == [
        "accepted", "accepted", "accepted", "bad_quantity", "insufficient_stock", "unknown_product"]


def test_lookup_surrogate_counts_misses_and_rejects_repeats(spark):
    import pytest

    from strata.operators.joins import lookup_surrogate
    facts = spark.createDataFrame([("a", 0), ("b", 0), ("z", 0), (None, 0)], "code string, code_sk int")
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "code string, code_sk int")
    out, misses = lookup_surrogate(facts, dim, "code", "code_sk")
    assert sorted((r["code"], r["code_sk"]) for r in out.collect() if r["code"]) == [("a", 1), ("b", 2), ("z", None)]
    assert misses.first()["misses"] == 1
    with pytest.raises(ValueError):
        lookup_surrogate(facts, dim.unionByName(dim), "code", "code_sk")
