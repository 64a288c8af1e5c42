"""Sales of several shops in common columns."""

import datetime

import pytest

from strata.plans import sales


def test_a_mapping_describes_a_source(spark):
    # Made-up till receipts.
    raw = spark.createDataFrame([("3/4/2024", " Tea ", 2, 1.5), ("x", " ", None, 2.0)], "day string, item string, n int, price double")
    mapping = {"table": "till", "sale_date": "day", "product": "item", "quantity": "n", "unit_price": "price", "total": ["n", "price"]}
    got = [tuple(r) for r in sales.conformed(raw, mapping).collect()]
    assert got == [(datetime.date(2024, 3, 4), "Tea", "unknown", "unknown", "unknown", 2, 1.5, 3.0), (None, "unknown", "unknown", "unknown", "unknown", None, 2.0, None)]
    with pytest.raises(ValueError, match="till has no columns colour"):
        sales.conformed(raw, mapping | {"category": "colour"})


def test_counts_add_up(spark, small, scratch):
    written = {r.source: r["count"] for r in sales.conformed_sales_load(spark, small, scratch).groupBy("source").count().collect()}
    counts = {r.source: r for r in spark.read.parquet(f"{scratch}/load_counts").collect()}
    assert {s: r.rows_written for s, r in counts.items()} == written and len(written) == 4
    for source, r in counts.items():
        table = spark.read.parquet(f"{small}/{sales.SOURCES[source]['table']}.parquet")
        assert r.rows_read == table.count() and r.rows_repeated == r.rows_read - r.rows_written > 0
