"""Readers and writers: Parquet tables, CSV, JSON, JDBC, zones and SQL scripts."""

from strata.sources.tables import read_table

__all__ = ["read_table"]
