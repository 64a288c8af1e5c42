"""Declared constraints and link discovery on small made-up tables."""

import pytest
from strata.operators.links import discover_links, find_keys
from strata.plans.integrity import table_link_discovery


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "item": spark.createDataFrame([(1, 10, 5), (2, 11, 5), (3, 12, 6), (4, None, 6), (5, 99, 6), (6, 10, 7)], "id int, order_id int, product_id int"),
        "order": spark.createDataFrame([(10, 1, 5.0), (11, 2, 5.0), (12, 3, -1.0), (12, 3, 2.0), (None, 1, None)], "id int, customer_id int, total double"),
        "customer": spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, name string"),
        "product": spark.createDataFrame([(5,), (6,), (6,)], "id int"),
    }


def test_links_are_found_by_name_and_value(spark):
    tables = {
        "client": spark.createDataFrame([("x", 5, 1), ("y", 5, 2), ("z", 5, 3)], "name string, size int, C_ClientKey long"),
        "sale": spark.createDataFrame([(1, 1), (1, 9), (2, 9), (2, None)], "day int, s_clientkey int"),
        "visit": spark.createDataFrame([(3,), (2,)], "clientkey int"),
    }
    assert find_keys(tables) == {"client": "C_ClientKey", "sale": None, "visit": "clientkey"}
    links, keys = discover_links(tables)
    got = {(r.table_name, r.target_table): tuple(r)[4:] for r in links.collect()}
    assert got == {
        ("sale", "client"): (2, 1, 2, 1, False), ("visit", "client"): (2, 0, 0, 0, True),
        ("sale", "visit"): (2, 2, 3, 1, False), ("client", "visit"): (3, 1, 1, 0, False),
    }
    assert {r.table_name for r in keys.where("key_column is null").collect()} == {"sale"}


def test_order_lines_point_to_orders_and_parts(spark, small):
    links = {(r.table_name, r.column_name): r.target_table for r in table_link_discovery(spark, small).where("is_link").collect()}
    assert links[("lineitem", "l_orderkey")] == "orders" and links[("orders", "o_custkey")] == "customer"
