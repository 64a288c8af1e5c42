"""Odd property and logistics records: loose dates, clashing feature keys, null attributes."""

from __future__ import annotations

from strata.plans.logistics import build_fact


def test_null_warehouse_and_payment_find_their_dimension_rows(spark):
    orders = spark.createDataFrame(
        [("t1", None, "c", "p", None, None, 2, 3.0, 1.0, 0.0), ("t2", None, "c", "p", "w", "card", 1, 1.0, 1.0, 0.0)],
        "Transaction_ID string, Date date, Customer_ID string, Product_ID string, Warehouse_Code string,"
        "Payment_Type string, Quantity int, Unit_Price double, Total_Cost double, Discount_Rate double")
    dims = {"dim_warehouse": spark.createDataFrame([(1, None), (2, "w")], "warehouse_id int, Warehouse_Code string"),
            "dim_payment": spark.createDataFrame([(1, "card"), (2, None)], "payment_id int, Payment_Type string")}
    fact = build_fact(orders, dims).select("transaction_id", "warehouse_id", "payment_id").collect()
    assert sorted(map(tuple, fact)) == [("t1", 1, 2), ("t2", 2, 1)]
