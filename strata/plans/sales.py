"""The sales of all shops in one table with common columns.

Each source is described by a mapping alone: the common column, and the column
of the source that fills it. A new shop is a new mapping.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.text import trim_ws
from strata.plans.sql_common import date_sql, trim_sql
from strata.session import work_path
from strata.sources.sinks import observed, read_written, write_partitioned, write_table
from strata.sources.tables import read_table

TEXTS = ("product", "category", "customer", "payment")
#: ``total`` is one column, or two that are multiplied.
SOURCES = {
    "retail": {"table": "retail_lines", "sale_date": "order_date", "product": "sub_category", "category": "category", "customer": "customer_name",
               "payment": "payment_mode", "quantity": "quantity", "total": ["amount"]},
    "food": {"table": "food_sales", "sale_date": "Date", "product": "ProductName", "customer": "CustomerName",
             "payment": "PaymentType", "quantity": "Quantity", "unit_price": "UnitPrice", "total": ["TotalSales"]},
    "ecommerce": {"table": "ecommerce_orders", "sale_date": "Order_Date", "product": "Product_Name", "category": "Category", "customer": "Customer_Name",
                  "payment": "Payment_Method", "quantity": "Quantity", "unit_price": "Price", "total": ["Total_Price"]},
    "logistics": {"table": "logistics_orders", "sale_date": "Date", "product": "Product_List_Title", "customer": "Customer_Name",
                  "payment": "Payment_Type", "quantity": "Quantity", "unit_price": "Unit_Price", "total": ["Quantity", "Unit_Price"]},
}


def conformed(raw: DataFrame, mapping: Mapping) -> DataFrame:
    """Rows of one source in the common columns. Missing texts are 'unknown',
    missing numbers null. Raises ValueError for columns the source lacks."""
    used = [c for name, value in mapping.items() if name != "table" for c in (value if isinstance(value, list) else [value])]
    unknown = sorted(set(used) - set(raw.columns))
    if unknown:
        raise ValueError(f"{mapping['table']} has no columns {', '.join(unknown)}")

    def text(name: str) -> Column:
        value = trim_ws(mapping[name]) if name in mapping else F.lit(None)
        return F.when(value != "", value).otherwise("unknown").alias(name)

    price = F.col(mapping["unit_price"]) if "unit_price" in mapping else F.lit(None)
    total = reduce(lambda a, b: a * b, [F.col(c).cast("double") for c in mapping["total"]])
    return raw.select(parse_date(mapping["sale_date"]).alias("sale_date"), *[text(t) for t in TEXTS],
                      F.col(mapping["quantity"]).cast("int").alias("quantity"), price.cast("double").alias("unit_price"), total.alias("total"))


def conformed_sales_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales of every source, exact repeats dropped, as one table with
    a folder for each source, and return it. How many rows of each were read,
    repeated and written is stored as the table ``load_counts``."""
    parts, seen = [], {}
    for source, mapping in SOURCES.items():
        raw, rows = observed(read_table(spark, data_dir, mapping["table"]), n=F.count(F.lit(1)))
        kept, left = observed(raw.dropDuplicates(), n=F.count(F.lit(1)))
        parts.append(conformed(kept, mapping).select(F.lit(source).alias("source"), "*"))
        seen[source] = rows, left
    root = out_dir or work_path(spark, "conformed_sales")
    path = write_partitioned(reduce(DataFrame.unionByName, parts), f"{root}/sales", "source")
    counts = [(source, *[o.get.get("n") or 0 for o in pair]) for source, pair in seen.items()]
    counts = [(source, read, read - written, written) for source, read, written in counts]
    write_table(spark.createDataFrame(counts, "source string, rows_read long, rows_repeated long, rows_written long"), f"{root}/load_counts")
    return read_written(spark, path).select("source", "sale_date", *TEXTS, "quantity", "unit_price", "total")


def _source_sql(source: str, mapping: Mapping) -> str:
    texts = [f"COALESCE(NULLIF({trim_sql(mapping[t])}, ''), 'unknown') AS {t}" if t in mapping else f"'unknown' AS {t}" for t in TEXTS]
    total = " * ".join(f"CAST({c} AS DOUBLE)" for c in mapping["total"])
    return f"""SELECT '{source}' AS source, {date_sql(mapping['sale_date'])} AS sale_date, {', '.join(texts)}, {mapping['quantity']} AS quantity,
  CAST({mapping.get('unit_price', 'NULL')} AS DOUBLE) AS unit_price, {total} AS total FROM (SELECT DISTINCT * FROM {mapping['table']})"""


CONFORMED_SALES_LOAD_SQL = "\nUNION ALL ".join(_source_sql(s, m) for s, m in SOURCES.items())
