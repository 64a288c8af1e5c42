"""Warehouses loaded from their specifications alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.warehouse import load_warehouse
from strata.plans import bank, ecommerce
from strata.session import work_path
from strata.sources.sinks import read_written
from strata.sources.tables import read_table

#: Each source's specification, and the measure that is summed per table.
SOURCES = {
    "bank": (bank.warehouse_specification("date_dim"), {"fact_transaction": "amount", "fact_loan": "loan_amount"}),
    "ecommerce": (ecommerce.WAREHOUSE, {"order_item": "total_price"}),
}


def configured_warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every source and return the rows and summed measure of each table."""
    root, rows = out_dir or work_path(spark, "warehouses"), []
    for source, (spec, measures) in SOURCES.items():
        version = load_warehouse(read_table(spark, data_dir, spec["table"]), spec, f"{root}/{source}")
        for part in ("entities", "calendar", "dimensions", "facts"):
            for name in spec.get(part, {}):
                total = F.sum(measures[name]) if name in measures else F.lit(None)
                counted = read_written(spark, version.paths[name]).agg(F.count(F.lit(1)).alias("row_count"), total.cast("double").alias("measure_total"))
                rows.append(counted.select(F.lit(source).alias("source"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, rows)
