"""Loads whose keys are chosen by the job: non-key columns against reference
SQL, and keys checked for consistency with the attributes they stand for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.plans import bank, food


def test_food_model_keys_match_attributes(spark, small, scratch):
    tx = food.food_retail_model_load(spark, small, out_dir=scratch)
    product = spark.read.parquet(os.path.join(scratch, "model", "product"))
    assert sorted(r[0] for r in product.select("product_id").collect()) == list(range(product.count()))
    joined = tx.join(product, "product_id")
    assert joined.where(F.col("product_name") != F.col("ProductName")).count() == 0
    assert joined.where(~F.col("unit_price").eqNullSafe(F.col("UnitPrice"))).count() == 0
    assert sorted(r[0] for r in tx.select("transaction_id").collect()) == list(range(tx.count()))
    assert tx.count() == spark.read.parquet(os.path.join(small, "food_sales.parquet")).dropDuplicates().count()


def test_bank_warehouse_rows_and_keys(spark, small, scratch):
    out = bank.bank_warehouse_load(spark, small, out_dir=scratch)
    clean = bank.cleaned(spark, small)
    assert out.count() == clean.select("transaction_id").distinct().count()
    per_customer = out.groupBy("customer_id").agg(F.count_distinct("customer_sk").alias("n"))
    assert per_customer.where("n <> 1").count() == 0
    assert out.where("transaction_date IS NULL AND date_id IS NOT NULL").count() == 0
