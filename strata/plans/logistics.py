"""Logistics orders: imputation, six dimensions and a fact with revenue measures.

Missing prices and costs take their column means (one aggregate, broadcast
back), missing rates 0.0 and missing return reasons 'Unknown'. Customer,
product, warehouse and order dimensions keep the first row by transaction id
per key (a ``min_by`` aggregate, combined map-side for popular products);
payment and date dimensions are distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.numeric import revenue_measures, round_binary_even
from strata.operators.cleaning import fill_constants, impute_mean
from strata.operators.modeling import attach_keys, build_dimension
from strata.session import stage, work_path
from strata.sources.sinks import load_star, publish_zones, read_written
from strata.sources.tables import read_table

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MM-yyyy")

CUSTOMER = ["Customer_ID", "Customer_Name", "Customer_Phone", "Customer_Email", "Customer_Address", "Region", "Country"]
PRODUCT = ["Product_ID", "Product_List_Title"]
WAREHOUSE = ["Warehouse_Code", "Ship_Mode"]
ORDER = ["Transaction_ID", "Delivery_Status", "Sales_Channel", "Order_Priority", "Taxable", "Item_Returned",
         "Return_Reason", "Customer_Satisfaction"]


def clean_orders(raw: DataFrame) -> DataFrame:
    """Mean-impute prices and costs over all rows, default rates and return
    reasons, parse dates."""
    df = impute_mean(raw, ["Unit_Price", "Total_Cost"])
    df = fill_constants(df, {"Discount_Rate": 0.0, "Return_Reason": "Unknown"})
    return df.withColumn("Date", parse_date("Date", DATE_FORMATS))


def first_by_transaction(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The row with the smallest Transaction_ID per ``key``."""
    others = [c for c in cols if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col("Transaction_ID")).alias("_r"))
    return picked.select(key, *[F.col("_r").getField(c).alias(c) for c in others])


def build_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_customer": first_by_transaction(clean, "Customer_ID", CUSTOMER),
        "dim_product": first_by_transaction(clean, "Product_ID", PRODUCT),
        "dim_warehouse": build_dimension(first_by_transaction(clean, "Warehouse_Code", WAREHOUSE),
                                         ["Warehouse_Code"], "warehouse_id"),
        "dim_order": first_by_transaction(clean, "Transaction_ID", ORDER),
        "dim_payment": build_dimension(clean, ["Payment_Type"], "payment_id"),
        "dim_date": build_dimension(clean.where(F.col("Date").isNotNull()), ["Date"], "date_key"),
    }


def build_fact(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per input row with warehouse and payment keys and the
    revenue measures, each rounded once at the end."""
    m = revenue_measures("Quantity", "Unit_Price", "Discount_Rate", "Total_Cost")
    fact = attach_keys(clean, [(dims["dim_warehouse"], ["Warehouse_Code"], "warehouse_id"),
                               (dims["dim_payment"], ["Payment_Type"], "payment_id")])
    r2 = round_binary_even
    return fact.select(
        F.col("Transaction_ID").alias("transaction_id"), F.col("Date").alias("date"),
        F.col("Customer_ID").alias("customer_id"), F.col("Product_ID").alias("product_id"),
        "warehouse_id", "payment_id", F.col("Quantity").alias("quantity"),
        r2(F.col("Unit_Price")).alias("unit_price"), r2(F.col("Total_Cost")).alias("total_cost"),
        *[r2(m[n]).alias(n) for n in ("revenue", "discount_amount", "net_revenue", "profit")],
    )


def logistics_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impute and clean, write the six dimensions and the fact, publish the
    raw and cleaned zones, and return the fact read back."""
    raw = read_table(spark, data_dir, "logistics_orders")
    clean = stage(clean_orders(raw))
    root = (out_dir or work_path(spark, "logistics")).rstrip("/")
    paths = load_star(spark, f"{root}/star", build_dimensions(clean),
                      lambda stored: {"fact_sales": build_fact(clean, stored)})
    publish_zones(spark, {"rawdata": {"logistics_orders": raw}, "cleaneddata": {"logistics_orders": clean}},
                  f"{root}/zones")
    return read_written(spark, paths["fact_sales"])


def logistics_returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned orders and items and the revenue lost with them, per return
    reason and warehouse. A repeated transaction counts once; missing prices
    take the mean of all rows."""
    raw = read_table(spark, data_dir, "logistics_orders",
                     ["Transaction_ID", "Warehouse_Code", "Item_Returned", "Return_Reason", "Quantity", "Unit_Price",
                      "Discount_Rate"])
    df = fill_constants(impute_mean(raw, ["Unit_Price"]), {"Discount_Rate": 0.0, "Return_Reason": "Unknown"})
    returned = df.where("Item_Returned").dropDuplicates(["Transaction_ID"])
    lost = F.col("Quantity") * F.col("Unit_Price")
    return returned.groupBy(F.col("Return_Reason").alias("return_reason"), F.col("Warehouse_Code").alias("warehouse_code")).agg(
        F.count(F.lit(1)).alias("returned_orders"), F.sum("Quantity").alias("returned_items"),
        F.sum(lost).alias("lost_revenue"), F.sum(lost * (1 - F.col("Discount_Rate"))).alias("lost_net_revenue"))


# Reference SQL (DuckDB dialect) for the fact without its surrogate keys,
# over a view ``logistics_orders`` of the raw table.
LOGISTICS_FACT_MEASURES_SQL = """
WITH m AS (SELECT AVG(Unit_Price) AS up, AVG(Total_Cost) AS tc FROM logistics_orders),
c AS (SELECT Transaction_ID, Date, Customer_ID, Product_ID, Quantity,
             coalesce(Unit_Price, (SELECT up FROM m)) AS unit_price, coalesce(Total_Cost, (SELECT tc FROM m)) AS total_cost,
             coalesce(Discount_Rate, 0.0) AS rate FROM logistics_orders)
SELECT Transaction_ID AS transaction_id,
       CAST(COALESCE(try_strptime(Date, '%Y-%m-%d'), try_strptime(Date, '%m/%d/%Y'), try_strptime(Date, '%d-%m-%Y')) AS DATE) AS date,
       Customer_ID AS customer_id, Product_ID AS product_id, Quantity AS quantity,
       round_even(unit_price * 100, 0) / 100 AS unit_price, round_even(total_cost * 100, 0) / 100 AS total_cost,
       round_even(Quantity * unit_price * 100, 0) / 100 AS revenue,
       round_even(Quantity * unit_price * rate * 100, 0) / 100 AS discount_amount,
       round_even((Quantity * unit_price - Quantity * unit_price * rate) * 100, 0) / 100 AS net_revenue,
       round_even((Quantity * unit_price - Quantity * unit_price * rate - total_cost) * 100, 0) / 100 AS profit
FROM c
"""

LOGISTICS_RETURNS_BY_REASON_SQL = """
WITH one AS (SELECT DISTINCT ON (Transaction_ID) * FROM logistics_orders),
c AS (SELECT coalesce(Return_Reason, 'Unknown') AS return_reason, Warehouse_Code AS warehouse_code, Quantity AS quantity,
             Quantity * coalesce(Unit_Price, (SELECT AVG(Unit_Price) FROM logistics_orders)) AS lost,
             1 - coalesce(Discount_Rate, 0.0) AS paid FROM one WHERE Item_Returned)
SELECT return_reason, warehouse_code, COUNT(*) AS returned_orders, CAST(SUM(quantity) AS BIGINT) AS returned_items,
       SUM(lost) AS lost_revenue, SUM(lost * paid) AS lost_net_revenue
FROM c GROUP BY 1, 2
"""
