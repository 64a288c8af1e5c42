"""Exact percentiles and modes that scale with the number of distinct values.

Spark's exact ``percentile``, ``median`` and ``mode`` aggregates keep every
distinct value of a column in one buffer, merged in a single task for a
global aggregate. Here the work is spread out instead:

* values are counted per (column, value), combined map-side, so a value held
  by a third of all rows is one row;
* percentile positions are located in two steps: distinct values are
  range-bucketed by approximate cut points (read back once, a few numbers per
  column), bucket totals (a few rows per
  column) say which bucket holds each wanted position, and only those buckets
  are ordered to read the exact values, which are then interpolated linearly;
* the most frequent value is a per-column top-1 over the counted values.

Results are one-row or one-row-per-column DataFrames, to be attached to data
with ``strata.operators.joins.attach_scalars`` or joined by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import default_buckets


def _values(df: DataFrame, cols: Sequence[str], cast: str) -> DataFrame:
    """Non-null (column_name, value) pairs of the listed columns."""
    wide = df.select(*[F.col(f"`{c}`").cast(cast).alias(c) for c in cols])
    pairs = wide.unpivot([], list(cols), "column_name", "value")
    return pairs.where(F.col("value").isNotNull())


def exact_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                      buckets: int | None = None) -> DataFrame:
    """``(column_name, p, value)``: the exact p-th percentile of each numeric
    column, interpolated linearly between closest ranks over non-null values
    (revenues 1, 2, 10 give 9.2 at p = 0.95). Columns without values give no
    row."""
    b = buckets or default_buckets(df)
    counts = _values(df, cols, "double").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    fractions = [i / b for i in range(1, b)] or [0.5]
    # Cut points per column are read once (at most ``buckets`` numbers per
    # column) and written into the plan as literals, so every branch buckets
    # a value the same way.
    found = counts.groupBy("column_name").agg(F.percentile_approx("value", fractions, 10000).alias("cuts")).collect()
    if not found:
        return counts.select("column_name", F.lit(None).cast("double").alias("p"), "value").limit(0)
    by_column = F.create_map(*[x for r in found for x in (
        F.lit(r["column_name"]), F.array(*[F.lit(float(v)) for v in sorted(set(r["cuts"] or []))]).cast("array<double>"))])
    cuts = F.coalesce(F.element_at(by_column, F.col("column_name")), F.array().cast("array<double>"))
    bucketed = counts.withColumn("bucket", F.size(F.filter(cuts, lambda x: x <= F.col("value"))))
    totals = bucketed.groupBy("column_name").agg(F.sum("n").alias("total"))
    sizes = bucketed.groupBy("column_name", "bucket").agg(F.sum("n").alias("size")).join(totals, "column_name")
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))

    wanted = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = ranges.select("column_name", "total").distinct().select("*", wanted)
    targets = targets.withColumn("pos", F.col("p") * (F.col("total") - 1)).select(
        "column_name", "p", "pos", F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("idx")).distinct()
    located = targets.join(ranges, (targets["column_name"] == ranges["column_name"])
                           & (targets["idx"] >= ranges["start"]) & (targets["idx"] < ranges["start"] + ranges["size"]))
    located = located.select(targets["column_name"], "p", "pos", "idx", "bucket", "start")

    needed = located.select("column_name", "bucket").distinct()
    inside = bucketed.join(needed, ["column_name", "bucket"], "left_semi")
    upto = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    picked = located.join(inside, ["column_name", "bucket"]).where(
        (F.col("idx") - F.col("start") >= F.col("before")) & (F.col("idx") - F.col("start") < F.col("before") + F.col("n")))
    per_p = picked.groupBy("column_name", "p", "pos").agg(
        F.min_by("value", "idx").alias("lo"), F.max_by("value", "idx").alias("hi"))
    frac = F.col("pos") - F.floor("pos")
    return per_p.select("column_name", "p", (F.col("lo") + frac * (F.col("hi") - F.col("lo"))).alias("value"))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)``: the most frequent non-null value of each
    column, the lowest value winning a tie."""
    counts = _values(df, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("column_name", "value")
