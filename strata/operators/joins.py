"""Join helpers: null-safe attribute lookups, surrogate lookups and orphans.

Join strategy is left to Catalyst and AQE: a side below the broadcast
threshold (a size Spark checks from statistics) is broadcast, larger sides
shuffle, and skewed partitions are split by AQE's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where null matches null; keeps one copy of ``cols``."""
    cols = list(cols)
    if not cols:
        raise ValueError("null_safe_join needs at least one column")
    r = right.select(*[F.col(c).alias(f"_r_{i}") for i, c in enumerate(cols)],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for i, c in enumerate(cols):
        e = left[c].eqNullSafe(r[f"_r_{i}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*[f"_r_{i}" for i in range(len(cols))])


def lookup_by_attributes(df: DataFrame, dim: DataFrame, cols: Sequence[str], key: str,
                         how: str = "left", drop_attributes: bool = False) -> DataFrame:
    """Attach a dimension key by matching all ``cols`` null-safely."""
    out = null_safe_join(df, dim.select(*cols, key), cols, how)
    return out.drop(*cols) if drop_attributes else out


def orphan_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key finds no dimension row; a null key is an orphan."""
    dim_key = dim_key or fact_key
    keys = dim.select(F.col(dim_key).alias("_dk")).distinct()
    return fact.join(keys, fact[fact_key] == keys["_dk"], "left_anti")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (means, bounds, totals) to
    every row as an uncorrelated scalar subquery: it runs once, its single row
    is shipped to the tasks, and no join or driver round trip is planned."""
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_s")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def lookup_surrogate(df: DataFrame, dim: DataFrame, natural: str, sk: str) -> tuple[DataFrame, DataFrame]:
    """Many-to-one lookup: replace ``sk`` on ``df`` with the dimension's key
    for its natural key. Raises if the dimension repeats a natural key;
    returns the joined rows and a one-row count of misses."""
    dupes = dim.groupBy(natural).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"dimension repeats natural key {natural}")
    base = df.drop(sk) if sk in df.columns else df
    out = base.join(dim.select(natural, sk), natural, "left")
    misses = out.agg(F.count_if(F.col(natural).isNotNull() & F.col(sk).isNull()).alias("misses"))
    return out, misses
