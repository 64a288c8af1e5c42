"""Shop orders against a replay of the rules, one order after another."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from strata.plans.shop import place_orders, shop_order_totals
from strata.sources.sinks import read_written
from strata.sources.tables import read_table


def replay(lines, inventory):
    stock = {r["product_id"]: r["stock"] for r in inventory}
    price = {r["product_id"]: r["price"] for r in inventory}
    orders, totals = defaultdict(list), {}
    for r in lines:
        orders[r["order_id"]].append((r["product_id"], r["quantity"]))
    for order in sorted(orders):
        fine = [(p, q) for p, q in orders[order]
                if price.get(p) is not None and stock[p] is not None and q is not None and 0 < q <= stock[p]]
        for p, q in fine:
            stock[p] -= q
        totals[order] = (len(fine), len(orders[order]) - len(fine), sum(q for _, q in fine),
                         sum((price[p] * q for p, q in fine), Decimal(0)))
    return totals, stock


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_and_stock_equal_a_replay(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    inventory = read_table(spark, path, "shop_inventory").collect()
    totals, stock = replay(read_table(spark, path, "shop_order_lines").collect(), inventory)
    got = {r[0]: tuple(r[1:]) for r in shop_order_totals(spark, path, scratch).collect()}
    assert got == totals
    left = {r["product_id"]: r["stock_left"] for r in read_written(spark, f"{scratch}/stock_left").collect()}
    assert left == stock


def test_lines_of_one_order_share_the_stock(spark):
    inventory = spark.createDataFrame([(1, "a", Decimal("2.00"), 5), (2, "b", None, 5)], "product_id long, name string, price decimal(10,2), stock int")
    lines = spark.createDataFrame([(2, 1, 1), (1, 1, 4), (1, 1, 4), (1, 2, 1), (1, 3, 1), (1, None, 1), (3, 1, 0)],
                                  "order_id long, product_id long, quantity int")
    got = sorted((r["order_id"], r["product_id"] or 0, r["reason"] or "") for r in place_orders(lines, inventory).collect())
    assert got == [(1, 0, "unknown_product"), (1, 1, ""), (1, 1, ""), (1, 2, "no_price"), (1, 3, "unknown_product"),
                   (2, 1, "insufficient_stock"), (3, 1, "bad_quantity")]
