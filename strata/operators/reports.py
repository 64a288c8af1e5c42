"""Report building blocks: top-k with tie-breaks, shares, percentiles.

Top-k is ``orderBy().limit(k)``, which Spark plans as a per-partition top-k
followed by a merge of at most ``k`` rows per partition
(``TakeOrderedAndProject``); ranks are then numbered over those ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import attach_scalars


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which should end in a unique
    tie-break), numbered 1..k in ``rank_col``."""
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    # At most k rows reach this window.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(df: DataFrame, by: str, measure: Column, name: str, k: int,
               rank_col: str = "rank") -> DataFrame:
    """Group by ``by``, aggregate ``measure`` as ``name``, keep the top ``k``:
    highest measure first (nulls last), ties by the group key ascending (nulls
    last)."""
    g = df.groupBy(by).agg(measure.alias(name))
    ranked = top_k(g, [F.col(name).desc_nulls_last(), F.col(by).asc_nulls_last()], k, rank_col)
    return ranked.select(rank_col, by, name)


def with_max_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum, however many tie."""
    top = df.agg(F.max(value).alias("_max"))
    return attach_scalars(df, top).where(F.col(value) == F.col("_max")).drop("_max")


def percentile_cutoff(df: DataFrame, value: str, p: float) -> DataFrame:
    """One-row table with the exact, linearly interpolated ``p``-th percentile."""
    return df.agg(F.percentile(F.col(value).cast("double"), F.lit(p)).alias("_cutoff"))


def order_totals(lines: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept order lines against an inventory and total each order.

    ``lines`` has (order_id, product_id, quantity); ``inventory`` has
    (product_id, price, stock). A line is accepted when its product is known
    and 0 < quantity <= stock (each line checked on its own); accepted lines
    of one product merge. Returns (order totals, every line with its
    ``reason``: 'accepted', 'unknown_product', 'bad_quantity' or
    'insufficient_stock').
    """
    inv = inventory.select("product_id", "price", "stock").withColumn("_known", F.lit(True))
    checked = lines.join(inv, "product_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(F.col("quantity") > F.col("stock"), "insufficient_stock")
              .otherwise("accepted"))
    checked = checked.withColumn("reason", reason).drop("_known")
    accepted = checked.where(F.col("reason") == "accepted").groupBy("order_id", "product_id", "price").agg(
        F.sum("quantity").alias("quantity"))
    totals = accepted.groupBy("order_id").agg(
        F.round(F.sum(F.col("price") * F.col("quantity")), 2).alias("total"),
        F.sum("quantity").alias("items"))
    return totals, checked.select("order_id", "product_id", "quantity", "reason")
