"""Food retail: deduplicate, impute and split sales into keyed tables, an
automated cleaning run with its report, zone publishing, and feedback text
normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.text import strip_symbols
from strata.operators.cleaning import (
    cap_outliers,
    fill_by_rule,
    fill_constants,
    impute_mean,
    impute_median_mode,
    infer_types,
    numeric_columns,
)
from strata.operators.modeling import attach_keys, build_dimension
from strata.operators.keys import add_dense_key
from strata.operators.quality import cleaning_audit
from strata.plans.sql_common import WS
from strata.session import stage, work_path
from strata.sources.sinks import load_star, publish_zones, read_written, write_tables
from strata.sources.tables import read_table

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MM-yyyy")
PRODUCT = ["ProductName", "UnitPrice"]
CUSTOMER = ["CustomerName", "CustomerAddress", "Customer_PhoneNumber", "CustomerEmail"]
STAFF = ["Staff_Name", "Staff_Email"]


def clean_sales(raw: DataFrame) -> DataFrame:
    """Exact repeats dropped first, then numeric nulls take the column mean
    and text nulls 'Unknown' (booleans stay null); Date parsed."""
    df = raw.dropDuplicates()
    df = impute_mean(df, numeric_columns(df))
    df = fill_by_rule(df, by_type={"string": "Unknown"})
    return df.withColumn("Date", parse_date("Date", DATE_FORMATS))


def build_entities(clean: DataFrame) -> dict[str, DataFrame]:
    """Product, customer and staff tables, each keyed from 0."""
    return {
        "product": build_dimension(clean, PRODUCT, "product_id", start=0),
        "customer": build_dimension(clean, CUSTOMER, "customer_id", start=0),
        "staff": build_dimension(clean, STAFF, "staff_id", start=0),
    }


def build_transactions(clean: DataFrame, ents: dict[str, DataFrame]) -> DataFrame:
    """One transaction per cleaned row, keyed from 0, with the entity keys
    found by matching all their attributes (null matches null)."""
    rows = add_dense_key(clean, clean.columns, "transaction_id", start=0)
    keyed = attach_keys(rows, [(ents["product"], PRODUCT, "product_id"), (ents["customer"], CUSTOMER, "customer_id"),
                               (ents["staff"], STAFF, "staff_id")])
    tx = keyed.select("transaction_id", F.col("Date").alias("date"), "product_id", "customer_id", "staff_id",
                      F.col("ProductName").alias("product_name"), F.col("Quantity").alias("quantity"),
                      F.col("UnitPrice").alias("unit_price"), F.col("TotalSales").alias("total_sales"))
    return tx


def build_model(clean: DataFrame) -> dict[str, DataFrame]:
    """Product, customer, staff and transaction tables (lazy)."""
    ents = build_entities(clean)
    return {**ents, "transaction": build_transactions(clean, ents)}


def food_retail_model_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the four tables, write them (a file set per table, parents
    first), publish raw and cleaned zones, and return the transactions read
    back."""
    raw = read_table(spark, data_dir, "food_sales")
    clean = stage(clean_sales(raw))
    root = (out_dir or work_path(spark, "food")).rstrip("/")
    paths = load_star(spark, f"{root}/model", build_entities(clean),
                      lambda stored: {"transaction": build_transactions(clean, stored)})
    stored = {name: read_written(spark, path) for name, path in paths.items()}
    publish_zones(spark, {"rawdata": {"food_sales": raw}, "cleaneddata": stored}, f"{root}/zones")
    return read_written(spark, paths["transaction"])


def food_zone_publish(spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    """Write the raw sales to the raw zone and the four model tables to the
    cleaned zone (overwriting) and return the manifest counted from storage."""
    raw = read_table(spark, data_dir, "food_sales")
    tables = build_model(stage(clean_sales(raw)))
    root = out_dir or work_path(spark, "food_zones")
    return publish_zones(spark, {"rawdata": {"food_sales": raw}, "cleaneddata": tables}, root, fmt)


# Automated cleaning ------------------------------------------------------------

def _per_column(one_row: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Turn a one-row aggregate with a column per input column into rows
    ``(column_name, <name>)``."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias(name)) for c in cols
    ])).alias("r")).select("r.*")


def auto_clean(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Infer types, impute (median, mode), clip numeric outliers to IQR
    fences. Returns (cleaned rows, per-column report, audit)."""
    typed, _ = infer_types(df)
    typed = stage(typed)
    imputed = impute_median_mode(typed)
    nums = numeric_columns(imputed)
    clipped, bounds = cap_outliers(imputed, nums)
    # The cleaned rows feed the report, the audit and the caller's write.
    clipped = stage(clipped)
    cols = clipped.columns
    nulls_before = _per_column(typed.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]), cols, "nb")
    nulls_after = _per_column(clipped.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]), cols, "na")
    types = clipped.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in clipped.schema.fields], "column_name string, final_type string")
    report = (types.join(nulls_before, "column_name").join(nulls_after, "column_name")
              .join(bounds, "column_name", "left")
              .select("column_name", "final_type", (F.col("nb") - F.col("na")).cast("long").alias("nulls_filled"),
                      F.coalesce(F.col("clipped_count"), F.when(F.col("column_name").isin(*nums), F.lit(0)))
                      .cast("long").alias("values_clipped"),
                      F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound")))
    audit = cleaning_audit(df, clipped)
    return clipped, report, audit


def food_sales_auto_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile, infer types, impute, cap outliers and audit the food sales;
    the cleaned rows and the audit are written, the per-column report returned."""
    raw = read_table(spark, data_dir, "food_sales")
    clean, report, audit = auto_clean(raw)
    write_tables({"cleaned": clean, "audit": audit}, out_dir or work_path(spark, "food_auto_clean"))
    return report


def food_sales_by_store_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store location and weather. Missing quantities and totals take
    their column's mean, missing locations and weathers are 'Unknown'."""
    df = impute_mean(read_table(spark, data_dir, "food_sales").dropDuplicates(), ["Quantity", "TotalSales"])
    df = fill_constants(df, {"StoreLocation": "Unknown", "Weather": "Unknown"})
    return df.groupBy(F.col("StoreLocation").alias("store_location"), F.col("Weather").alias("weather")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("Quantity").alias("units"),
        F.sum("TotalSales").alias("total_sales"), F.avg("TotalSales").alias("avg_sale"))


def feedback_symbol_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text feedback trimmed, lower-cased and stripped to letters,
    digits and whitespace."""
    raw = read_table(spark, data_dir, "food_sales", ["CustomerName", "CustomerFeedback"])
    return raw.where(F.col("CustomerFeedback").isNotNull()).select(
        F.col("CustomerName").alias("customer_name"), strip_symbols("CustomerFeedback").alias("feedback"))


FEEDBACK_SYMBOL_STRIP_SQL = f"""
SELECT CustomerName AS customer_name,
       regexp_replace(lower(regexp_replace(CustomerFeedback, '^{WS}+|{WS}+$', '', 'g')),
                      '[^\\p{{L}}\\p{{N}}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{{85}}\\p{{Z}}]', '', 'g') AS feedback
FROM food_sales WHERE CustomerFeedback IS NOT NULL
"""

FOOD_SALES_BY_STORE_WEATHER_SQL = """
WITH d AS (SELECT DISTINCT * FROM food_sales),
m AS (SELECT AVG(Quantity) AS q, AVG(TotalSales) AS t FROM d)
SELECT coalesce(StoreLocation, 'Unknown') AS store_location, coalesce(Weather, 'Unknown') AS weather,
       COUNT(*) AS sales_count, SUM(coalesce(Quantity, q)) AS units, SUM(coalesce(TotalSales, t)) AS total_sales,
       SUM(coalesce(TotalSales, t)) / COUNT(*) AS avg_sale
FROM d, m GROUP BY 1, 2
"""
