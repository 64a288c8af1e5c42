"""Profiling jobs over the raw inputs: nulls, statistics, distinct values,
frequent values, table quality, outliers, column names and SQL export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import snake_case
from strata.operators.cleaning import cap_outliers, string_columns
from strata.operators.quality import describe_columns, distinct_profile as profile_distinct, null_counts
from strata.operators.quality import quality_summary as table_quality
from strata.operators.quality import top_values
from strata.session import work_path
from strata.sources.sinks import write_table
from strata.sources.tables import read_table

FLAT_TABLES = ["retail_lines", "bank_records", "card_txns", "logistics_orders", "food_sales", "ecommerce_orders",
               "stock_movements"]
ALL_TABLES = FLAT_TABLES + ["movie_pages", "property_records", "listings", "web_pages"]


def null_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the card transactions, in one pass."""
    return null_counts(read_table(spark, data_dir, "card_txns"))


LOGISTICS_NUMERIC = ["Quantity", "Unit_Price", "Total_Cost", "Discount_Rate"]


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric
    logistics column."""
    return describe_columns(read_table(spark, data_dir, "logistics_orders"), LOGISTICS_NUMERIC)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and null counts of every text column of the raw retail lines."""
    raw = read_table(spark, data_dir, "retail_lines")
    return profile_distinct(raw, string_columns(raw))


RETAIL_CATEGORICAL = ["category", "sub_category", "payment_mode", "state", "city"]


def top_values_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent values of each categorical retail column."""
    return top_values(read_table(spark, data_dir, "retail_lines"), RETAIL_CATEGORICAL, k)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing cells and surplus duplicate rows of each flat input."""
    parts = [table_quality(read_table(spark, data_dir, t), t) for t in FLAT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outlier_capping(spark: SparkSession, data_dir: str, k: float = 1.5, out_dir: str | None = None) -> DataFrame:
    """Clip logistics prices and costs to the interquartile fences (no row is
    removed); the clipped table is written and the per-column report returned."""
    raw = read_table(spark, data_dir, "logistics_orders")
    clipped, report = cap_outliers(raw, ["Unit_Price", "Total_Cost"], k)
    write_table(clipped, out_dir or work_path(spark, "logistics_clipped"))
    return report


def column_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input column name beside its snake_case name, flagging names
    that collide within a table."""
    rows = []
    for t in ALL_TABLES:
        names = read_table(spark, data_dir, t).columns
        targets = [snake_case(n) for n in names]
        rows += [(t, n, s, targets.count(s) > 1) for n, s in zip(names, targets)]
    return spark.createDataFrame(rows, "table_name string, source_name string, target_name string, collides boolean")


# SQL script export -------------------------------------------------------------

def _sql_literal(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        frac = F.date_format(c, "SSSSSS")
        text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                        F.when(frac != "000000", F.concat(F.lit("."), F.regexp_replace(frac, "0+$", ""))).otherwise(F.lit("")))
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        text = _shortest_double(c)
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted, F.lit("NULL"))


def _shortest_double(c: F.Column) -> F.Column:
    """Shortest round-trip text of a double (Spark's string form); an
    exponent form is written in plain decimal digits instead."""
    s = c.cast("string")
    form = r"(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)"
    sign, first, rest, power = (F.regexp_extract(s, form, k) for k in (1, 2, 3, 4))
    digits = F.concat(first, F.regexp_replace(rest, "^0$", ""))
    power = F.when(power != "", power.cast("int"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    after = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(after == "", "0").otherwise(after))
    return F.when(s.rlike("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def export_inserts(df: DataFrame, table: str) -> DataFrame:
    """One ``INSERT INTO table (...) VALUES (...);`` statement per row; values
    quoted with ' doubled, null written as NULL."""
    cols = ", ".join(df.columns)
    values = F.concat_ws(", ", *[_sql_literal(f) for f in df.schema.fields])
    stmt = F.concat(F.lit(f"INSERT INTO {table} ({cols}) VALUES ("), values, F.lit(");"))
    return df.select(stmt.alias("statement"))


def insert_script_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the library movement log as a SQL script (written as text)."""
    script = export_inserts(read_table(spark, data_dir, "stock_movements"), "library.stock_movements")
    script.write.mode("overwrite").text(out_dir or work_path(spark, "stock_movements_sql"))
    return script


# Reference SQL (DuckDB dialect) over views named like the raw tables.

def _null_counts_sql(columns, dtypes) -> str:
    parts = []
    for c, t in zip(columns, dtypes):
        cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if t in ("DOUBLE", "FLOAT") else "")
        parts.append(f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {cond}) AS null_count, COUNT(*) AS total_rows FROM card_txns")
    return "\nUNION ALL ".join(parts)


CARD_COLUMNS = ["Transaction_Date", "Amount", "Transaction_Type", "Customer_Name", "Customer_Address", "Customer_City",
                "Customer_State", "Customer_Country", "Company", "Job_Title", "Email", "Phone_Number",
                "Credit_Card_Number", "IBAN", "Currency_Code", "Random_Number", "Category", "Group", "Is_Active",
                "Last_Updated", "Description", "Gender", "Marital_Status"]
CARD_TYPES = ["TIMESTAMP", "DOUBLE"] + ["VARCHAR"] * 10 + ["BIGINT", "VARCHAR", "VARCHAR", "DOUBLE"] + ["VARCHAR"] * 3 + \
    ["TIMESTAMP"] + ["VARCHAR"] * 3

NULL_COUNTS_REPORT_SQL = _null_counts_sql(CARD_COLUMNS, CARD_TYPES)

COLUMN_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max "
    f"FROM logistics_orders" for c in LOGISTICS_NUMERIC)

RETAIL_TEXT = ["order_id", "category", "sub_category", "payment_mode", "order_date", "customer_name", "state", "city",
               "year_month"]

DISTINCT_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM retail_lines" for c in RETAIL_TEXT)

TOP_VALUES_REPORT_SQL = "SELECT column_name, CAST(rank AS INT) AS rank, value, frequency FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, row_number() OVER (ORDER BY COUNT(*) DESC, {c} COLLATE \"C\" ASC) AS rank, {c} AS value, "
    f"COUNT(*) AS frequency FROM retail_lines WHERE {c} IS NOT NULL GROUP BY {c}" for c in RETAIL_CATEGORICAL) + ") WHERE rank <= 10"

QUALITY_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT CAST(list_sum(list_value(*COLUMNS(*))) AS BIGINT) FROM (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM {t})) AS missing_cells, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in FLAT_TABLES)

OUTLIER_CAPPING_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT COUNT(*) FROM logistics_orders WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS clipped_count "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM logistics_orders)"
    for c in ["Unit_Price", "Total_Cost"])


def _sql_text(expr: str) -> str:
    """DuckDB: a value as a quoted SQL literal with ' doubled, or NULL."""
    return f"coalesce('''' || replace(CAST({expr} AS VARCHAR), '''', '''''') || '''', 'NULL')"


_TS_TEXT = ("strftime(\"date\", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(\"date\") % 1000000 <> 0 "
            "THEN '.' || rtrim(lpad(CAST(epoch_us(\"date\") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END")

INSERT_SCRIPT_EXPORT_SQL = (
    "SELECT 'INSERT INTO library.stock_movements (type, user, book_id, date, copies, notes, rent) VALUES (' || "
    "concat_ws(', ', " + ", ".join(_sql_text(e) for e in ['"type"', '"user"', "book_id", _TS_TEXT, "copies", "notes", "rent"])
    + ") || ');' AS statement FROM stock_movements"
)
