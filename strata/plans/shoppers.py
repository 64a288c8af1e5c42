"""How retail customers behave: what they buy together and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import trim_ws
from strata.plans.retail import cleaned
from strata.plans.sql_common import date_sql, trim_sql
from strata.sources.tables import read_table


def basket_affinity(lines: DataFrame, order: str, item: str) -> DataFrame:
    """Pairs of items found together in an order, with support, confidence and lift.

    Orders with the same set of items are counted first, so pairs are formed
    once per different basket and not once per order. Null items are left out;
    repeated lines change nothing.
    """
    baskets = (
        lines.where(F.col(item).isNotNull())
        .groupBy(order).agg(F.array_sort(F.collect_set(item)).alias("items"))
        .groupBy("items").agg(F.count("*").alias("orders"))
    )
    single = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    both = baskets.select(F.explode(pairs).alias("pair"), "orders").groupBy("pair").agg(F.sum("orders").alias("orders_both"))
    everything = baskets.agg(F.sum("orders").alias("orders_all"))
    support, share_a, share_b = (F.col(c) / F.col("orders_all") for c in ("orders_both", "orders_a", "orders_b"))
    return (
        both.select("pair.*", "orders_both")
        .join(single.select(F.col("item").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("item").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .withColumn("orders_all", everything.scalar())
        .select(
            "product_a", "product_b", "orders_a", "orders_b", "orders_both",
            support.alias("support"),
            (F.col("orders_both") / F.col("orders_a")).alias("confidence_ab"),
            (F.col("orders_both") / F.col("orders_b")).alias("confidence_ba"),
            (support / (share_a * share_b)).alias("lift"),
        )
    )


def cohort_retention(lines: DataFrame, customer: str, day: str, amount: str) -> DataFrame:
    """Customers by the month of their first line, followed to the latest month.

    Lines are summed per customer and month before anything else, so a customer
    with very many lines is a few rows. Months without purchases are included.
    Lines without customer or date are left out.
    """
    months = (
        lines.where(F.col(customer).isNotNull() & F.col(day).isNotNull())
        .groupBy(F.col(customer).alias("customer"), F.trunc(day, "month").alias("month"))
        .agg(F.sum(amount).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    )
    number = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", number.alias("month_number")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"), F.max("month").alias("month"))
    latest = F.max(F.max("month")).over(Window.partitionBy())
    cohorts = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).alias("cohort_size"), latest.alias("latest"))
    span = F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))
    seen = F.coalesce("active_customers", F.lit(0))
    return (
        cohorts.select("cohort_month", "cohort_size", F.explode(span).alias("month_number"))
        .join(active.drop("month"), ["cohort_month", "month_number"], "left")
        .select(
            "cohort_month", "month_number", "cohort_size", seen.alias("active_customers"),
            (seen / F.col("cohort_size")).alias("retention"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"),
        )
    )


def retail_basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories bought together, and how much more often than by chance."""
    lines = read_table(spark, data_dir, "retail_lines", ["order_id", "sub_category"])
    return basket_affinity(lines.withColumn("sub_category", F.lower(trim_ws("sub_category"))), "order_id", "sub_category")


def retail_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back in each month after their first, and what they spend."""
    return cohort_retention(cleaned(spark, data_dir), "customer_name", "order_date", "amount")


RETAIL_BASKET_AFFINITY_SQL = f"""
WITH bought AS (
  SELECT DISTINCT order_id, lower({trim_sql('sub_category')}) AS item FROM retail_lines WHERE sub_category IS NOT NULL),
single AS (SELECT item, count(*) AS orders FROM bought GROUP BY item),
total AS (SELECT count(DISTINCT order_id) AS orders FROM bought),
pairs AS (
  SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders_both
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, orders_both,
  orders_both / total.orders AS support, orders_both / a.orders AS confidence_ab, orders_both / b.orders AS confidence_ba,
  (orders_both / total.orders) / ((a.orders / total.orders) * (b.orders / total.orders)) AS lift
FROM pairs JOIN single a ON a.item = product_a JOIN single b ON b.item = product_b CROSS JOIN total
"""

RETAIL_CUSTOMER_RETENTION_SQL = f"""
WITH lines AS (
  SELECT lower({trim_sql('customer_name')}) AS customer, date_trunc('month', {date_sql('order_date')}) AS month, amount
  FROM (SELECT DISTINCT * FROM retail_lines)),
kept AS (SELECT * FROM lines WHERE customer IS NOT NULL AND month IS NOT NULL),
firsts AS (SELECT customer, min(month) AS cohort FROM kept GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (
  SELECT cohort, cohort_size, unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM kept)) + 1)) AS n FROM sizes)
SELECT CAST(m.cohort AS DATE) AS cohort_month, CAST(n AS INT) AS month_number, cohort_size,
  count(DISTINCT k.customer) AS active_customers, count(DISTINCT k.customer) / cohort_size AS retention,
  CAST(coalesce(sum(k.amount), 0) AS DECIMAL(25,2)) AS revenue
FROM months m JOIN firsts f ON f.cohort = m.cohort
LEFT JOIN kept k ON k.customer = f.customer AND datediff('month', m.cohort, k.month) = n
GROUP BY m.cohort, n, cohort_size
"""
