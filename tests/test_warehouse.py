"""Loads from a specification, and loads delivery by delivery."""

import copy

import duckdb
import pytest
from pyspark.sql import functions as F
from strata.plans import bank, ecommerce
from strata.plans.warehouses import configured_warehouse_load

# Made-up sales of a shop whose clerk 7 changes the name.
SALES = [(1, 7, "Ann", "2024-01-05", 2.0), (2, 7, "Anna", "2024-02-01", 3.0), (3, 8, "Bo", "x", 4.0), (3, 8, "Bo", "x", 4.0)]
SPEC = {
    "table": "sales",
    "clean": {"dates": ["day"]},
    "entities": {"clerk": {"columns": ["clerk_id", "name"], "key": "clerk_id", "latest": ["day"]}, "sale": {"columns": ["sale_id", "clerk_id", "day", "amount"], "key": "sale_id"}},
    "calendar": {"calendar": ["day"]},
    "dimensions": {"dim_clerk": {"entity": "clerk", "key": "clerk_sk"}},
    "facts": {"fact_sale": {"entity": "sale", "dimensions": ["dim_clerk"], "borrow": {"name": "clerk"}, "dates": {"day_id": "day"}, "columns": ["name"], "compute": {"tax": "amount * 0.5"}}},
    "constraints": [{"table": "clerk", "kind": "primary_key", "column": "clerk_id"}, {"table": "sale", "kind": "foreign_key", "column": "clerk_id", "parent": "clerk"}],
    "summaries": {"by_clerk": {"of": "sale", "by": ["clerk_id"], "measures": {"total": "sum(amount)"}}},
}


def _sales(spark, rows=SALES):
    return spark.createDataFrame(rows, "SaleID int, ClerkID int, Name string, Day string, Amount double")


def _wrong(path, value):
    spec = copy.deepcopy(SPEC)
    at = spec
    for key in path[:-1]:
        at = at[key]
    at[path[-1]] = value
    return spec


def test_both_sources_keep_every_row(spark, small):
    got = {(r.source, r.table_name): (r.row_count, r.measure_total) for r in configured_warehouse_load(spark, small).collect()}
    lines = ecommerce.cleaned(spark, small)
    assert got[("ecommerce", "order_item")][0] == lines.count()
    assert got[("ecommerce", "order_item")][1] == pytest.approx(lines.agg(F.sum("total_price")).first()[0])
    ids = duckdb.sql(f"SELECT COUNT(DISTINCT CustomerID), COUNT(DISTINCT AccountID), COUNT(DISTINCT LoanID), COUNT(DISTINCT TransactionID) FROM '{small}/bank_records.parquet'").fetchall()[0]
    for name, n in zip(("customer", "account", "loan", "transaction"), ids, strict=True):
        assert got[("bank", name)] == got[("bank", f"dim_{name}")] == (n, None)
    assert got[("bank", "fact_transaction")][0] == ids[3] and got[("bank", "fact_loan")][0] == ids[2]
    assert len(got) == 15
