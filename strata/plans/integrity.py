"""Are the order tables fit for loading? Their links and declared constraints.

The tables come as extracts without a database behind them. One job finds out
which columns refer to which tables; the other checks the constraints that the
warehouse relies on and sets offending rows aside, with all that hangs on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.constraints import Constraint, enforce
from strata.operators.links import discover_links
from strata.session import stage, work_path
from strata.sources.sinks import write_table, write_tables
from strata.sources.tables import read_table

CONSTRAINTS = [
    Constraint("region", "primary_key", "r_regionkey"),
    Constraint("nation", "primary_key", "n_nationkey"),
    Constraint("customer", "primary_key", "c_custkey"),
    Constraint("supplier", "primary_key", "s_suppkey"),
    Constraint("part", "primary_key", "p_partkey"),
    Constraint("orders", "primary_key", "o_orderkey"),
    Constraint("orders", "not_null", "o_custkey"),
    Constraint("lineitem", "not_null", "l_partkey"),
    Constraint("lineitem", "not_null", "l_suppkey"),
    Constraint("customer", "check", "c_acctbal", rule="c_acctbal >= 0"),
    Constraint("supplier", "check", "s_acctbal", rule="s_acctbal >= 0"),
    Constraint("nation", "foreign_key", "n_regionkey", parent="region"),
    Constraint("customer", "foreign_key", "c_nationkey", parent="nation"),
    Constraint("supplier", "foreign_key", "s_nationkey", parent="nation"),
    Constraint("orders", "foreign_key", "o_custkey", parent="customer"),
    Constraint("lineitem", "foreign_key", "l_orderkey", parent="orders"),
    Constraint("lineitem", "foreign_key", "l_partkey", parent="part"),
    Constraint("lineitem", "foreign_key", "l_suppkey", parent="supplier"),
]

LINKED_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region", "documents", "labels", "shop_inventory", "shop_order_lines")


def declared_constraint_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the order tables and write what remains below ``kept`` and the
    removed rows, with the constraints they break, below ``removed``."""
    tables = {name: read_table(spark, data_dir, name) for name in dict.fromkeys(c.table for c in CONSTRAINTS)}
    checked = enforce(tables, CONSTRAINTS)
    root = out_dir or work_path(spark, "order_tables")
    write_tables(checked.kept, f"{root}/kept")
    write_tables(checked.removed, f"{root}/removed")
    return checked.report


def table_link_discovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The columns that point, or seem to point, to another table's key. The
    key found for each table, or its lack, is written as the table ``keys``."""
    links, keys = discover_links({name: read_table(spark, data_dir, name) for name in LINKED_TABLES})
    write_table(keys, f"{out_dir or work_path(spark, 'table_links')}/keys")
    return stage(links)


DECLARED_CONSTRAINT_CLEANUP_SQL = """
WITH r AS (SELECT *, r_regionkey IS NULL OR COUNT(*) OVER (PARTITION BY r_regionkey) > 1 AS pk FROM region),
n0 AS (SELECT *, n_nationkey IS NULL OR COUNT(*) OVER (PARTITION BY n_nationkey) > 1 AS pk,
  n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM r WHERE r_regionkey IS NOT NULL) AS fk,
  n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM r WHERE NOT pk) AS fk_gone FROM nation),
c0 AS (SELECT *, c_custkey IS NULL OR COUNT(*) OVER (PARTITION BY c_custkey) > 1 AS pk, COALESCE(c_acctbal < 0, FALSE) AS ck,
  c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM n0 WHERE n_nationkey IS NOT NULL) AS fk,
  c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM n0 WHERE NOT pk AND NOT fk_gone) AS fk_gone FROM customer),
s0 AS (SELECT *, s_suppkey IS NULL OR COUNT(*) OVER (PARTITION BY s_suppkey) > 1 AS pk, COALESCE(s_acctbal < 0, FALSE) AS ck,
  s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM n0 WHERE n_nationkey IS NOT NULL) AS fk,
  s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM n0 WHERE NOT pk AND NOT fk_gone) AS fk_gone FROM supplier),
p0 AS (SELECT *, p_partkey IS NULL OR COUNT(*) OVER (PARTITION BY p_partkey) > 1 AS pk FROM part),
o0 AS (SELECT *, o_orderkey IS NULL OR COUNT(*) OVER (PARTITION BY o_orderkey) > 1 AS pk, o_custkey IS NULL AS nn,
  o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM c0 WHERE c_custkey IS NOT NULL) AS fk,
  o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM c0 WHERE NOT pk AND NOT ck AND NOT fk_gone) AS fk_gone FROM orders),
l0 AS (SELECT *, l_partkey IS NULL AS nn_part, l_suppkey IS NULL AS nn_supp,
  l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM o0 WHERE o_orderkey IS NOT NULL) AS fk_o,
  l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM o0 WHERE NOT pk AND NOT nn AND NOT fk_gone) AS fk_o_gone,
  l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM p0 WHERE p_partkey IS NOT NULL) AS fk_p,
  l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM p0 WHERE NOT pk) AS fk_p_gone,
  l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM s0 WHERE s_suppkey IS NOT NULL) AS fk_s,
  l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM s0 WHERE NOT pk AND NOT ck AND NOT fk_gone) AS fk_s_gone FROM lineitem)
SELECT 'region' AS table_name, 'primary_key' AS constraint_type, 'r_regionkey' AS column_name, COUNT(*) FILTER (pk) AS violations, COUNT(*) FILTER (pk) AS removed FROM r
UNION ALL SELECT 'region', 'any', '', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM r
UNION ALL SELECT 'nation', 'primary_key', 'n_nationkey', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM n0
UNION ALL SELECT 'nation', 'foreign_key', 'n_regionkey', COUNT(*) FILTER (fk), COUNT(*) FILTER (fk_gone) FROM n0
UNION ALL SELECT 'nation', 'any', '', COUNT(*) FILTER (pk OR fk), COUNT(*) FILTER (pk OR fk_gone) FROM n0
UNION ALL SELECT 'customer', 'primary_key', 'c_custkey', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM c0
UNION ALL SELECT 'customer', 'check', 'c_acctbal', COUNT(*) FILTER (ck), COUNT(*) FILTER (ck) FROM c0
UNION ALL SELECT 'customer', 'foreign_key', 'c_nationkey', COUNT(*) FILTER (fk), COUNT(*) FILTER (fk_gone) FROM c0
UNION ALL SELECT 'customer', 'any', '', COUNT(*) FILTER (pk OR ck OR fk), COUNT(*) FILTER (pk OR ck OR fk_gone) FROM c0
UNION ALL SELECT 'supplier', 'primary_key', 's_suppkey', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM s0
UNION ALL SELECT 'supplier', 'check', 's_acctbal', COUNT(*) FILTER (ck), COUNT(*) FILTER (ck) FROM s0
UNION ALL SELECT 'supplier', 'foreign_key', 's_nationkey', COUNT(*) FILTER (fk), COUNT(*) FILTER (fk_gone) FROM s0
UNION ALL SELECT 'supplier', 'any', '', COUNT(*) FILTER (pk OR ck OR fk), COUNT(*) FILTER (pk OR ck OR fk_gone) FROM s0
UNION ALL SELECT 'part', 'primary_key', 'p_partkey', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM p0
UNION ALL SELECT 'part', 'any', '', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM p0
UNION ALL SELECT 'orders', 'primary_key', 'o_orderkey', COUNT(*) FILTER (pk), COUNT(*) FILTER (pk) FROM o0
UNION ALL SELECT 'orders', 'not_null', 'o_custkey', COUNT(*) FILTER (nn), COUNT(*) FILTER (nn) FROM o0
UNION ALL SELECT 'orders', 'foreign_key', 'o_custkey', COUNT(*) FILTER (fk), COUNT(*) FILTER (fk_gone) FROM o0
UNION ALL SELECT 'orders', 'any', '', COUNT(*) FILTER (pk OR nn OR fk), COUNT(*) FILTER (pk OR nn OR fk_gone) FROM o0
UNION ALL SELECT 'lineitem', 'not_null', 'l_partkey', COUNT(*) FILTER (nn_part), COUNT(*) FILTER (nn_part) FROM l0
UNION ALL SELECT 'lineitem', 'not_null', 'l_suppkey', COUNT(*) FILTER (nn_supp), COUNT(*) FILTER (nn_supp) FROM l0
UNION ALL SELECT 'lineitem', 'foreign_key', 'l_orderkey', COUNT(*) FILTER (fk_o), COUNT(*) FILTER (fk_o_gone) FROM l0
UNION ALL SELECT 'lineitem', 'foreign_key', 'l_partkey', COUNT(*) FILTER (fk_p), COUNT(*) FILTER (fk_p_gone) FROM l0
UNION ALL SELECT 'lineitem', 'foreign_key', 'l_suppkey', COUNT(*) FILTER (fk_s), COUNT(*) FILTER (fk_s_gone) FROM l0
UNION ALL SELECT 'lineitem', 'any', '', COUNT(*) FILTER (nn_part OR nn_supp OR fk_o OR fk_p OR fk_s),
  COUNT(*) FILTER (nn_part OR nn_supp OR fk_o_gone OR fk_p_gone OR fk_s_gone) FROM l0
"""
