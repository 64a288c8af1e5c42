"""Shaping helpers and file sources: nested text, conformance, filters,
round trips through CSV, JSON and Parquet, and zone publishing."""

from __future__ import annotations

import datetime
import os

import pytest
from strata.sources.sinks import publish_zones


def test_publish_zones_counts_from_storage(spark, scratch):
    a = spark.range(5)
    b = spark.range(3)
    manifest = publish_zones(spark, {"rawdata": {"a": a}, "cleaneddata": {"b": b}}, scratch, "csv")
    again = publish_zones(spark, {"rawdata": {"a": a}, "cleaneddata": {"b": b}}, scratch, "csv")
    assert sorted(tuple(r) for r in manifest.collect()) == [("cleaneddata", "b", 3), ("rawdata", "a", 5)]
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in manifest.collect())


def test_insert_script_values(spark):
    from strata.plans.profiling import export_inserts
    # Made-up rows: a quote in text, nulls, fractional seconds, large and small doubles.
    rows = [("O'Neil", 3, datetime.datetime(2024, 1, 2, 3, 4, 5, 120000), 2.5),
            (None, None, datetime.datetime(2024, 1, 2, 3, 4, 5), 1e16)]
    df = spark.createDataFrame(rows, "t string, n int, ts timestamp_ntz, x double")
    got = [r[0] for r in export_inserts(df, "s.t").collect()]
    assert got == [
        "INSERT INTO s.t (t, n, ts, x) VALUES ('O''Neil', '3', '2024-01-02 03:04:05.12', '2.5');",
        "INSERT INTO s.t (t, n, ts, x) VALUES (NULL, NULL, '2024-01-02 03:04:05', '10000000000000000.0');",
    ]
