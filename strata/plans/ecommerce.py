"""E-commerce orders: normalised entities and order, customer and product reports.

The wide extract has one row per order line. Id texts become integers
('123' and '123.0' give 123), lines without an order, customer or product id
are dropped, exact repeats removed, text trimmed and dates parsed. Reports
then aggregate, rank and tier the cleaned lines.

Global ranks (customers, products, order lines) use ``rank_by``, which ranks
inside value buckets in parallel instead of in one ordered partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.numeric import line_total
from strata.operators.cleaning import choose_date_order, coerce_keys, normalize_names, trim_text
from strata.operators.joins import attach_scalars
from strata.operators.keys import rank_by
from strata.operators.merge import change_rows
from strata.operators.windows import running_sum
from strata.operators.quality import profile_storage_types
from strata.operators.shaping import labelled_matches
from strata.plans.sql_common import date_sql, trim_sql
from strata.session import stage, work_path
from strata.sources.files import file_type, read_landed
from strata.sources.sinks import read_written, write_tables
from strata.sources.tables import read_table

ID_COLUMNS = ["order_id", "customer_id", "product_id"]
# Money values summed exactly before ranking.
EXACT = "decimal(38,10)"


def clean_lines(raw: DataFrame) -> DataFrame:
    """Integer ids, lines with all three ids, exact repeats dropped, text
    trimmed, category lower-cased, order_date parsed; line_value added."""
    df = coerce_keys(normalize_names(raw), ID_COLUMNS)
    df = df.na.drop(how="any", subset=ID_COLUMNS).dropDuplicates()
    df = trim_text(df)
    df = df.withColumns({"category": F.lower("category"), "order_date": parse_date("order_date")})
    return df.withColumn("line_value", F.col("price") * F.col("quantity"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "ecommerce_orders"))


def _r2(c) -> F.Column:
    return F.round(c, 2)


#: The order tables as data (see ``operators.warehouse``).
WAREHOUSE = {
    "table": "ecommerce_orders",
    "clean": {"integer_keys": ID_COLUMNS, "required": ID_COLUMNS, "dates": ["order_date"]},
    "entities": {
        "customer": {"key": "customer_id", "columns": ["customer_id", "customer_name", "email", "phone_number"], "latest": ["order_date", "order_id"]},
        "product": {"key": "product_id", "columns": ["product_id", "product_name", "category", "brand", "price"], "latest": ["order_date", "order_id"]},
        "order": {"key": "order_id", "columns": ["order_id", "customer_id", "order_date", "payment_method", "transaction_status"], "latest": ["order_date"]},
        "order_item": {"columns": ["order_id", "product_id", "price", "quantity", "total_price"]},
    },
    "constraints": [
        {"table": "customer", "kind": "primary_key", "column": "customer_id"},
        {"table": "product", "kind": "primary_key", "column": "product_id"},
        {"table": "order", "kind": "primary_key", "column": "order_id"},
        {"table": "order", "kind": "foreign_key", "column": "customer_id", "parent": "customer"},
        {"table": "order_item", "kind": "foreign_key", "column": "order_id", "parent": "order"},
        {"table": "order_item", "kind": "foreign_key", "column": "product_id", "parent": "product"},
    ],
    "summaries": {"product_totals": {"of": "order_item", "by": ["product_id"], "measures": {"units": "sum(quantity)", "total_price": "sum(total_price)"}}},
}


# Landed files -------------------------------------------------------------------

LANDED_SCHEMA = """Order_ID string, Customer_ID string, Customer_Name string, Email string, Phone_Number string,
  Product_ID string, Product_Name string, Brand string, Category string, Price double, Quantity int, Total_Price double,
  Order_Date string, Shipping_Address string, State string, Postal_Code string, Country string, Payment_Method string,
  Transaction_Status string"""


def landed_orders(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """Order lines from landed CSV and JSON files, damaged records included.

    The extension of each path chooses its reader; unknown ones are refused
    before anything is read. Good and damaged records are written as tables of
    their own, with the counts of both per file type beside them.
    """
    kinds = {path: file_type(path) for path in paths}
    parts = [read_landed(spark, path, LANDED_SCHEMA, kind).select(F.lit(kind).alias("file_type"), "*") for path, kind in kinds.items()]
    rows = stage(reduce(DataFrame.unionByName, parts))
    damaged = F.col("error").isNotNull()
    counts = rows.groupBy("file_type").agg(F.count_if(~damaged).alias("good"), F.count_if(damaged).alias("damaged"))
    write_tables({"orders": rows.where(~damaged).drop("error", "raw_record"), "damaged": rows.where(damaged).select("file_type", "error", "raw_record"), "counts": counts},
                 out_dir or work_path(spark, "landed_orders"))
    columns = ["order_id", "customer_id", "product_id", "product_name", "shipping_address", "price", "quantity", "total_price", "order_date"]
    return rows.select("file_type", *[F.col(c).alias(c) for c in columns], "error", "raw_record")


# Entities ---------------------------------------------------------------------

def build_entities(raw: DataFrame) -> dict[str, DataFrame]:
    """Customer, product, order and order-item tables with integer keys.

    A product's category and brand are the smallest non-null values among its
    lines; an order's date and customer the earliest date and smallest
    customer id among its lines. Text case is kept.
    """
    df = coerce_keys(normalize_names(raw), ID_COLUMNS)
    df = df.na.drop(how="any", subset=ID_COLUMNS).dropDuplicates()
    df = trim_text(df).withColumn("order_date", parse_date("order_date"))
    customers = df.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"), F.min("email").alias("email"),
        F.min("phone_number").alias("phone_number"))
    products = df.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category"),
        F.min("brand").alias("brand"), F.max("price").alias("price"))
    orders = df.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("customer_id").alias("customer_id"))
    items = df.select("order_id", "product_id", "price", "quantity",
                      line_total("price", "quantity").alias("line_total"), "total_price")
    return {"customer": customers, "product": products, "order": orders, "order_item": items}


def ecommerce_entities_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four entity tables (parents first) and return each order
    item with its order's date and customer and its product's category and
    brand, read back from storage."""
    ents = build_entities(read_table(spark, data_dir, "ecommerce_orders"))
    paths = write_tables(ents, out_dir or work_path(spark, "ecommerce"))
    t = {n: read_written(spark, p) for n, p in paths.items()}
    out = (t["order_item"].join(t["order"], "order_id", "left")
           .join(t["product"].select("product_id", "category", "brand"), "product_id", "left"))
    return out.select("order_id", "customer_id", "product_id", "order_date", "category", "brand", "price",
                      "quantity", "line_total", "total_price")


# Ranks ------------------------------------------------------------------------

def _products(lines: DataFrame) -> DataFrame:
    """Per product: the highest non-null price and the smallest category."""
    return lines.groupBy("product_id").agg(F.max("price").alias("price"), F.min("category").alias("category"))


def product_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by price within their category (ties share, gaps left;
    a null price ranks first)."""
    ranked = rank_by(stage(_products(cleaned(spark, data_dir))), "price", out="price_rank", partition=["category"],
                     descending=True, nulls_first=True)
    return ranked.select("category", "product_id", _r2(F.col("price")).alias("price"), "price_rank")


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by the unrounded sum of their stated totals."""
    # Exact decimal sums: the ranking of equal totals must not depend on the
    # order in which floating-point values were added.
    g = cleaned(spark, data_dir).groupBy("customer_id").agg(F.sum(F.col("total_price").cast(EXACT)).alias("_spent"))
    ranked = rank_by(stage(g), "_spent", out="spending_rank", descending=True, nulls_first=True)
    return ranked.select("customer_id", _r2(F.col("_spent")).cast("double").alias("total_spent"), "spending_rank")


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the unrounded sum of price times quantity (a null sum first)."""
    lines = cleaned(spark, data_dir)
    value = F.col("price").cast("decimal(27,10)") * F.col("quantity").cast("decimal(10,0)")  # keeps all ten decimals
    g = lines.groupBy("product_id").agg(F.sum(value).alias("_sales"))
    ranked = rank_by(stage(g), "_sales", out="sales_rank", descending=True, nulls_first=True)
    return ranked.select("product_id", _r2(F.col("_sales")).cast("double").alias("total_sales"), "sales_rank")


def order_total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every order line by its stated total across the whole table."""
    lines = stage(cleaned(spark, data_dir).select("order_id", "total_price"))
    ranked = rank_by(lines, "total_price", out="price_rank", descending=True, nulls_first=True)
    return ranked.select("order_id", _r2(F.col("total_price")).alias("total_price"),
                         F.col("price_rank").cast("long").alias("price_rank"))


# Lookups and row changes ----------------------------------------------------------

def saved_lookups(spark: SparkSession, data_dir: str, lookups: dict[str, F.Column] | None = None) -> DataFrame:
    """All order lines matching a user's saved lookups, labelled by lookup."""
    lookups = lookups or {
        "key": F.col("product_id") == 10002,
        "wildcard": F.col("email").ilike("%@inbox%"),
        "regex": F.col("product_name").rlike("(?i)lamp|kettle"),
    }
    return labelled_matches(cleaned(spark, data_dir), lookups).select(
        "lookup", "order_id", "customer_id", "product_id", "product_name", "email")


def stored_products(raw: DataFrame) -> DataFrame:
    """One row per product id: smallest name and category, highest price."""
    df = trim_text(coerce_keys(normalize_names(raw), ["product_id"]), ["product_name", "category"])
    return df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.min(F.lower("category")).alias("category"),
        F.max("price").alias("price"))


def product_row_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert, update and delete rows of the product table, write its new
    version beside a report of the rows each change touched, and return it."""
    products = stage(stored_products(read_table(spark, data_dir, "ecommerce_orders", ["Product_ID", "Product_Name", "Category", "Price"])))
    new = spark.createDataFrame([(i, "Laptop", "electronics", 729.99) for i in (10001, 20001)], products.schema)
    product_id = F.col("product_id")
    changed, report = change_rows(products, "product_id", [
        ("insert", new),
        ("update", product_id == 10002, {"product_name": F.lit("The Meditation"), "price": F.lit(39.99)}),
        ("delete", product_id == 10004),
        ("delete", F.col("category") == "toys"),
    ])
    paths = write_tables({"product": changed, "changes": report}, out_dir or work_path(spark, "product_changes"))
    return read_written(spark, paths["product"])


# Line reports -------------------------------------------------------------------

def orders_in_date_range(spark: SparkSession, data_dir: str, lo: str = "2023-01-01", hi: str = "2023-12-31") -> DataFrame:
    """Cleaned lines placed between ``lo`` and ``hi`` inclusive."""
    lines = cleaned(spark, data_dir)
    inside = F.col("order_date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    return lines.where(inside).select("order_id", "customer_id", "order_date", "total_price")


def customer_search(spark: SparkSession, data_dir: str, term: str = "mer") -> DataFrame:
    """Lines whose customer name, email or shipping address contains
    ``term``, ignoring case."""
    t = F.lower(F.lit(term))
    lines = cleaned(spark, data_dir)
    hit = (F.coalesce(F.lower("customer_name").contains(t), F.lit(False))
           | F.coalesce(F.lower("email").contains(t), F.lit(False))
           | F.coalesce(F.lower("shipping_address").contains(t), F.lit(False)))
    return lines.where(hit).select("order_id", "customer_id", "customer_name", "email", "shipping_address")


def order_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with unit price, stated order total and computed product total."""
    lines = cleaned(spark, data_dir)
    return lines.select("order_id", "product_id", "product_name", "quantity",
                        F.col("total_price").alias("order_total"), F.col("price").alias("unit_price"),
                        _r2(F.col("line_value")).alias("product_total"))


def order_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of stated line totals within each order, in date order."""
    lines = cleaned(spark, data_dir).select("order_id", "order_date", "product_id", "quantity", "total_price")
    order = [F.col(c).asc_nulls_first() for c in ("order_date", "product_id", "quantity", "total_price")]
    summed = running_sum(lines, ["order_id"], order, "total_price", "_running")
    return summed.select("order_id", "product_id", "quantity", "total_price",
                         _r2(F.col("_running")).alias("running_total"))


def order_value_tiers(spark: SparkSession, data_dir: str, high: float = 1000, medium: float = 500) -> DataFrame:
    """Each line tiered High, Medium or Low Value by its stated total."""
    lines = cleaned(spark, data_dir)
    tier = (F.when(F.col("total_price") >= high, "High Value")
            .when(F.col("total_price") >= medium, "Medium Value").otherwise("Low Value"))
    return lines.select("order_id", _r2(F.col("total_price")).alias("total_price"), "payment_method",
                        tier.alias("order_category"))


def customer_segments(spark: SparkSession, data_dir: str, frequent: int = 5, regular: int = 2) -> DataFrame:
    """Customers labelled Frequent, Regular or New by their line count."""
    g = cleaned(spark, data_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    seg = (F.when(F.col("order_count") >= frequent, "Frequent Customer")
           .when(F.col("order_count") >= regular, "Regular Customer").otherwise("New Customer"))
    return g.select("customer_id", "order_count", seg.alias("customer_category"))


def product_price_tiers(spark: SparkSession, data_dir: str, premium: float = 100, mid: float = 50) -> DataFrame:
    """Products labelled Premium, Mid-Range or Budget by price."""
    p = _products(cleaned(spark, data_dir))
    tier = F.when(F.col("price") >= premium, "Premium").when(F.col("price") >= mid, "Mid-Range").otherwise("Budget")
    return p.select("product_id", "category", _r2(F.col("price")).alias("price"), tier.alias("price_category"))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales value per category."""
    g = cleaned(spark, data_dir).groupBy("category").agg(_r2(F.sum("line_value")).alias("total_sales"))
    return g


def categories_over_threshold(spark: SparkSession, data_dir: str, min_sales: float = 1000) -> DataFrame:
    """Categories whose rounded sales exceed ``min_sales``, with line counts."""
    g = cleaned(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"), _r2(F.sum("line_value")).alias("total_sales"))
    return g.where(F.col("total_sales") > min_sales)


def frequent_buyers(spark: SparkSession, data_dir: str, min_lines: int = 20) -> DataFrame:
    """Customers with more than ``min_lines`` lines, with their spend."""
    g = cleaned(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), _r2(F.sum("line_value")).alias("total_spent"))
    return g.where(F.col("order_count") > min_lines)


def popular_products(spark: SparkSession, data_dir: str, min_times: int = 10) -> DataFrame:
    """Products ordered more than ``min_times`` times, with units and revenue."""
    g = cleaned(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("times_ordered"), F.sum("quantity").cast("long").alias("total_quantity"),
        _r2(F.sum("line_value")).alias("total_revenue"))
    return g.where(F.col("times_ordered") > min_times)


def categories_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose rounded mean line value beats the rounded overall mean."""
    lines = cleaned(spark, data_dir)
    g = lines.groupBy("category").agg(F.count_distinct("order_id").alias("number_of_orders"),
                                      _r2(F.avg("line_value")).alias("avg_order_value"))
    overall = lines.agg(_r2(F.avg("line_value")).alias("_overall"))
    return attach_scalars(g, overall).where(F.col("avg_order_value") > F.col("_overall")).drop("_overall")


# Column-level -------------------------------------------------------------------

def date_order_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the day/month order of the order dates and parse them that way."""
    raw = read_table(spark, data_dir, "ecommerce_orders", ["Order_Date"]).withColumnRenamed("Order_Date", "order_date")
    return choose_date_order(raw, "order_date")


def storage_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested database column types of the raw e-commerce extract."""
    return profile_storage_types(read_table(spark, data_dir, "ecommerce_orders"))


# Reference SQL (DuckDB dialect) over a view ``ecommerce_orders`` of the raw table.

def _id_sql(col: str) -> str:
    t = trim_sql(col)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.0+)?$') "
            f"THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS BIGINT) END")


def _lines_sql(lower_category: bool = True) -> str:
    t = trim_sql
    cat = f"lower({t('category')})" if lower_category else t("category")
    return f"""
WITH ids AS (
  SELECT {_id_sql('Order_ID')} AS order_id, {_id_sql('Customer_ID')} AS customer_id, Customer_Name AS customer_name,
         Email AS email, Phone_Number AS phone_number, {_id_sql('Product_ID')} AS product_id, Product_Name AS product_name,
         Brand AS brand, Category AS category, Price AS price, Quantity AS quantity, Total_Price AS total_price,
         Order_Date AS order_date, Shipping_Address AS shipping_address, State AS state, Postal_Code AS postal_code,
         Country AS country, Payment_Method AS payment_method, Transaction_Status AS transaction_status
  FROM ecommerce_orders),
kept AS (SELECT DISTINCT * FROM ids WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
lines AS (
  SELECT order_id, customer_id, {t('customer_name')} AS customer_name, {t('email')} AS email,
         product_id, {t('product_name')} AS product_name, {t('brand')} AS brand, {cat} AS category,
         price, quantity, total_price, {date_sql('order_date')} AS order_date,
         {t('shipping_address')} AS shipping_address, {t('payment_method')} AS payment_method,
         price * quantity AS line_value
  FROM kept)
"""


PRODUCT_PRICE_RANK_SQL = _lines_sql() + """
, p AS (SELECT product_id, MAX(price) AS price, MIN(category) AS category FROM lines GROUP BY 1)
SELECT category, product_id, ROUND(price, 2) AS price,
       CAST(RANK() OVER (PARTITION BY category ORDER BY price DESC NULLS FIRST) AS INT) AS price_rank FROM p
"""

CUSTOMER_SPEND_RANK_SQL = _lines_sql() + """
, c AS (SELECT customer_id, SUM(CAST(total_price AS DECIMAL(38,10))) AS s FROM lines GROUP BY 1)
SELECT customer_id, CAST(ROUND(s, 2) AS DOUBLE) AS total_spent, CAST(RANK() OVER (ORDER BY s DESC NULLS FIRST) AS INT) AS spending_rank FROM c
"""

PRODUCT_SALES_RANK_SQL = _lines_sql() + """
, p AS (SELECT product_id, SUM(CAST(price AS DECIMAL(38,10)) * CAST(quantity AS DECIMAL(38,10))) AS s FROM lines GROUP BY 1)
SELECT product_id, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, CAST(RANK() OVER (ORDER BY s DESC NULLS FIRST) AS INT) AS sales_rank FROM p
"""

ORDER_TOTAL_RANK_SQL = _lines_sql() + """
SELECT order_id, ROUND(total_price, 2) AS total_price, CAST(RANK() OVER (ORDER BY total_price DESC NULLS FIRST) AS BIGINT) AS price_rank
FROM lines
"""

ORDERS_IN_DATE_RANGE_SQL = _lines_sql() + """
SELECT order_id, customer_id, order_date, total_price FROM lines
WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

CUSTOMER_SEARCH_SQL = _lines_sql() + """
SELECT order_id, customer_id, customer_name, email, shipping_address FROM lines
WHERE coalesce(contains(lower(customer_name), 'mer'), false) OR coalesce(contains(lower(email), 'mer'), false)
   OR coalesce(contains(lower(shipping_address), 'mer'), false)
"""

ORDER_LINE_VALUES_SQL = _lines_sql() + """
SELECT order_id, product_id, product_name, quantity, total_price AS order_total, price AS unit_price,
       ROUND(line_value, 2) AS product_total FROM lines
"""

ORDER_RUNNING_TOTAL_SQL = _lines_sql() + """
SELECT order_id, product_id, quantity, total_price,
       ROUND(SUM(total_price) OVER (PARTITION BY order_id ORDER BY order_date NULLS FIRST, product_id NULLS FIRST,
             quantity NULLS FIRST, total_price NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS running_total
FROM lines
"""

ORDER_VALUE_TIERS_SQL = _lines_sql() + """
SELECT order_id, ROUND(total_price, 2) AS total_price, payment_method,
       CASE WHEN total_price >= 1000 THEN 'High Value' WHEN total_price >= 500 THEN 'Medium Value' ELSE 'Low Value' END AS order_category
FROM lines
"""

CUSTOMER_SEGMENTS_SQL = _lines_sql() + """
SELECT customer_id, COUNT(*) AS order_count,
       CASE WHEN COUNT(*) >= 5 THEN 'Frequent Customer' WHEN COUNT(*) >= 2 THEN 'Regular Customer' ELSE 'New Customer' END AS customer_category
FROM lines GROUP BY 1
"""

PRODUCT_PRICE_TIERS_SQL = _lines_sql() + """
, p AS (SELECT product_id, MAX(price) AS price, MIN(category) AS category FROM lines GROUP BY 1)
SELECT product_id, category, ROUND(price, 2) AS price,
       CASE WHEN price >= 100 THEN 'Premium' WHEN price >= 50 THEN 'Mid-Range' ELSE 'Budget' END AS price_category FROM p
"""

CATEGORY_SALES_SQL = _lines_sql() + """
SELECT category, ROUND(SUM(line_value), 2) AS total_sales FROM lines GROUP BY 1
"""

CATEGORIES_OVER_THRESHOLD_SQL = _lines_sql() + """
SELECT category, COUNT(*) AS total_orders, ROUND(SUM(line_value), 2) AS total_sales FROM lines GROUP BY 1
HAVING ROUND(SUM(line_value), 2) > 1000
"""

FREQUENT_BUYERS_SQL = _lines_sql() + """
SELECT customer_id, COUNT(*) AS order_count, ROUND(SUM(line_value), 2) AS total_spent FROM lines GROUP BY 1 HAVING COUNT(*) > 20
"""

POPULAR_PRODUCTS_SQL = _lines_sql() + """
SELECT product_id, COUNT(*) AS times_ordered, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       ROUND(SUM(line_value), 2) AS total_revenue FROM lines GROUP BY 1 HAVING COUNT(*) > 10
"""

CATEGORIES_ABOVE_AVERAGE_SQL = _lines_sql() + """
SELECT category, COUNT(DISTINCT order_id) AS number_of_orders, ROUND(AVG(line_value), 2) AS avg_order_value
FROM lines GROUP BY 1 HAVING ROUND(AVG(line_value), 2) > (SELECT ROUND(AVG(line_value), 2) FROM lines)
"""

ECOMMERCE_ENTITIES_LOAD_SQL = _lines_sql(lower_category=False) + """
, o AS (SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id FROM lines GROUP BY 1),
p AS (SELECT product_id, MIN(category) AS category, MIN(brand) AS brand FROM lines GROUP BY 1)
SELECT l.order_id, o.customer_id, l.product_id, o.order_date, p.category, p.brand, l.price, l.quantity,
       ROUND(l.price * l.quantity, 2) AS line_total, l.total_price
FROM lines l JOIN o USING (order_id) JOIN p USING (product_id)
"""

_DAY_FIRST_SQL = ("%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S", "%B %d, %Y")
_MONTH_FIRST_SQL = ("%m/%d/%Y", "%m-%d-%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S", "%B %d, %Y")

DATE_ORDER_CHOICE_SQL = f"""
WITH v AS (SELECT {trim_sql('Order_Date')} AS t FROM ecommerce_orders WHERE Order_Date IS NOT NULL),
c AS (SELECT COUNT({date_sql('t', _DAY_FIRST_SQL)}) AS d, COUNT({date_sql('t', _MONTH_FIRST_SQL)}) AS m FROM v),
r AS (SELECT CASE WHEN d >= m THEN 'day_first' ELSE 'month_first' END AS reading FROM c)
SELECT t AS order_date_text, reading,
       CASE WHEN reading = 'day_first' THEN {date_sql('t', _DAY_FIRST_SQL)} ELSE {date_sql('t', _MONTH_FIRST_SQL)} END AS order_date
FROM (SELECT DISTINCT t FROM v), r
"""

SAVED_LOOKUPS_SQL = _lines_sql() + """
, hits AS (SELECT 'key' AS lookup, * FROM lines WHERE product_id = 10002
           UNION ALL SELECT 'wildcard', * FROM lines WHERE email ILIKE '%@inbox%'
           UNION ALL SELECT 'regex', * FROM lines WHERE regexp_matches(product_name, 'lamp|kettle', 'i'))
SELECT lookup, order_id, customer_id, product_id, product_name, email FROM hits
"""

PRODUCT_ROW_CHANGES_SQL = f"""
WITH p AS (SELECT {_id_sql('Product_ID')} AS product_id, MIN({trim_sql('Product_Name')}) AS product_name,
                  MIN(lower({trim_sql('Category')})) AS category, MAX(Price) AS price
           FROM ecommerce_orders GROUP BY 1 HAVING product_id IS NOT NULL),
n AS (SELECT * FROM p UNION ALL
      SELECT id, 'Laptop', 'electronics', 729.99 FROM (VALUES (10001), (20001)) AS t(id) WHERE id NOT IN (SELECT product_id FROM p))
SELECT product_id, CASE WHEN product_id = 10002 THEN 'The Meditation' ELSE product_name END AS product_name, category,
       CASE WHEN product_id = 10002 THEN 39.99 ELSE price END AS price
FROM n WHERE product_id <> 10004 AND category IS DISTINCT FROM 'toys'
"""
