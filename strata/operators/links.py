"""Find out how the tables of an unknown database hang together.

A sketch of every column's distinct values, taken in one pass per table, rules
out the columns that can't be keys; the few left are checked exactly. Columns
named like another table's key are then compared with it, value by value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGERS = ("tinyint", "smallint", "int", "bigint")
#: Relative error of the sketches. A column is ruled out as a key only if its
#: sketch shows fewer distinct values than rows by many times that error.
ERROR, RULED_OUT = 0.02, 0.8


def plain_name(column: str) -> str:
    """A column's name in lower case without a leading table letter: o_custkey gives custkey."""
    return re.sub(r"^[a-z]_(?=.)", "", column.lower())


def find_keys(tables: Mapping[str, DataFrame]) -> dict[str, str | None]:
    """Each table's key: its first integer column without nulls or repeated
    values, or None. Any column qualifies in an empty table."""
    keys: dict[str, str | None] = {}
    for name, df in tables.items():
        columns = [c for c, kind in df.dtypes if kind in INTEGERS]
        counts = df.agg(F.count(F.lit(1)), *[f(F.col(f"`{c}`")) for c in columns for f in (F.count, lambda c: F.approx_count_distinct(c, ERROR))]).first()
        likely = [c for i, c in enumerate(columns) if counts[2 * i + 1] == counts[0] and counts[2 * i + 2] >= RULED_OUT * counts[0]]
        keys[name] = next((c for c in likely if df.groupBy(f"`{c}`").count().where("count > 1").isEmpty()), None)
    return keys


def discover_links(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Columns that may point to another table's key, and the keys found.

    The first result has a row for each integer column named like the key of
    another table (see ``plain_name``): ``distinct_values`` of the column, how
    many of them are ``missing_values`` in the target, the ``orphan_rows`` that
    hold one, ``null_rows``, and ``is_link`` where none is missing. The second
    has each table's ``key_column``, null for tables without one.
    """
    session = next(iter(tables.values())).sparkSession
    keys = find_keys(tables)
    links = session.createDataFrame([], "table_name string, column_name string, target_table string, target_column string, distinct_values long, missing_values long, orphan_rows long, null_rows long, is_link boolean")
    for name, df in tables.items():
        for column in [c for c, kind in df.dtypes if kind in INTEGERS]:
            for target, key in keys.items():
                if key is None or target == name or plain_name(column) != plain_name(key):
                    continue
                values = df.groupBy(F.col(f"`{column}`").cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                held = tables[target].select(F.col(f"`{key}`").cast("long").alias("value"), F.lit(True).alias("held"))
                some, missing = F.col("value").isNotNull(), F.col("value").isNotNull() & F.col("held").isNull()
                counted = values.join(held, "value", "left").agg(
                    F.count_if(some).alias("distinct_values"), F.count_if(missing).alias("missing_values"),
                    F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                    F.coalesce(F.sum(F.when(~some, F.col("n"))), F.lit(0)).alias("null_rows"))
                names = [F.lit(x).alias(c) for x, c in zip((name, column, target, key), links.columns, strict=False)]
                links = links.unionByName(counted.select(*names, "*", (F.col("missing_values") == 0).alias("is_link")))
    return links, session.createDataFrame(list(keys.items()), "table_name string, key_column string")
