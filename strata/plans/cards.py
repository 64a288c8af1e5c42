"""Card transactions: fixed-default cleaning and a three-dimension star.

Nulls are filled with per-column constants, rows without an update time are
dropped, column names are lower-cased, and transaction, customer and employee
dimensions (distinct attribute tuples with dense keys) surround a fact with
one row per kept input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import fill_constants
from strata.operators.modeling import attach_keys, build_dimension
from strata.operators.quality import null_counts
from strata.session import stage, work_path
from strata.sources.sinks import load_star, read_written
from strata.sources.tables import read_table

# Column defaults for missing values.
CARD_DEFAULTS = {
    "Customer_Name": "Unknown", "Customer_Address": "Unknown", "Customer_City": "Unknown",
    "Customer_State": "Unknown", "Customer_Country": "Unknown", "Phone_Number": "Unknown", "IBAN": "Unknown",
    "Is_Active": "Unknown", "Email": "unknown@example.com", "Company": "Undisclosed", "Job_Title": "Unemployed",
    "Currency_Code": "N/A", "Category": "N/A", "Group": "N/A", "Description": "No description provided",
    "Gender": "Unspecified", "Marital_Status": "Unspecified", "Random_Number": -1.0, "Credit_Card_Number": 0,
}

TRANSACTION = ["transaction_date", "amount", "transaction_type", "description"]
CUSTOMER = ["customer_name", "customer_address", "customer_city", "customer_state", "customer_country"]
EMPLOYEE = ["company", "job_title", "email", "phone_number", "gender", "marital_status"]
FACT_MEASURES = ["amount", "credit_card_number", "iban", "currency_code", "random_number", "category", "group",
                 "is_active", "last_updated"]


def clean_cards(raw: DataFrame) -> DataFrame:
    """Constant fills, rows without Last_Updated dropped, names lower-cased."""
    df = fill_constants(raw, CARD_DEFAULTS).where(F.col("Last_Updated").isNotNull())
    return df.toDF(*[c.lower() for c in df.columns])


def build_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_transaction": build_dimension(clean, TRANSACTION, "transaction_id"),
        "dim_customer": build_dimension(clean, CUSTOMER, "customer_id"),
        "dim_employee": build_dimension(clean, EMPLOYEE, "employee_id"),
    }


def build_fact(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per cleaned row with the three dimension keys."""
    keyed = attach_keys(clean, [
        (dims["dim_transaction"], TRANSACTION, "transaction_id"),
        (dims["dim_customer"], CUSTOMER, "customer_id"),
        (dims["dim_employee"], EMPLOYEE, "employee_id"),
    ])
    return keyed.select("transaction_id", "customer_id", "employee_id", *[F.col(f"`{c}`") for c in FACT_MEASURES])


def card_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the card transactions, write the three dimensions and then the
    fact, and return the fact read back. The null counts after filling are
    written beside the tables."""
    clean = stage(clean_cards(read_table(spark, data_dir, "card_txns")))
    root = out_dir or work_path(spark, "card_star")
    dims = {**build_dimensions(clean), "null_counts_after_fill": null_counts(clean)}
    paths = load_star(spark, root, dims, lambda stored: {"fact_transaction": build_fact(clean, stored)})
    return read_written(spark, paths["fact_transaction"])


# Reference SQL (DuckDB dialect) for the fact without its surrogate keys,
# over a view ``card_txns`` of the raw table.
CARD_FACT_MEASURES_SQL = """
SELECT Amount AS amount, coalesce(Credit_Card_Number, 0) AS credit_card_number, coalesce(IBAN, 'Unknown') AS iban,
       coalesce(Currency_Code, 'N/A') AS currency_code, coalesce(Random_Number, -1.0) AS random_number,
       coalesce(Category, 'N/A') AS category, coalesce("Group", 'N/A') AS "group",
       coalesce(Is_Active, 'Unknown') AS is_active, Last_Updated AS last_updated
FROM card_txns WHERE Last_Updated IS NOT NULL
"""
