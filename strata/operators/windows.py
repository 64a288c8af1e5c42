"""Running sums and maxima per group that stay parallel when one group is huge.

A window ``partitionBy(key).orderBy(...)`` puts each group in one task. That
puts a key that holds a large share of the rows in one task as well. Here all
rows are staged once, range-partitioned by (key, order), worked on within each
range, and completed with what the other ranges of the same key know.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_join
from strata.operators.keys import default_buckets
from strata.session import stage


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str,
                ranges: int | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over the rows of the same ``keys`` up to and
    including this one, in ``order`` (a ROWS frame: equal rows get
    consecutive totals)."""
    # Null only when every value so far in the group is null, as in a window.
    return _running(df, keys, order, value, out, ranges, F.sum, lambda here, before: F.coalesce(here + before, here, before))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str,
                ranges: int | None = None) -> DataFrame:
    """``out`` = largest ``value`` over the rows of the same ``keys`` up to and
    including this one, in ``order``."""
    return _running(df, keys, order, value, out, ranges, F.max, F.greatest)


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str, ranges: int | None,
             total: Callable[[str], Column], combined: Callable[[Column, Column], Column]) -> DataFrame:
    """A running ``total`` within each range, ``combined`` with that of the
    earlier ranges of the same keys."""
    keys = list(keys)
    split = _ranges(df, keys, order, ranges)
    local = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = split.groupBy(*keys, "_part").agg(total(value).alias("_whole"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, "_part", total("_whole").over(earlier).alias("_before"))
    joined = null_safe_join(split.withColumn("_here", total(value).over(local)), offsets, [*keys, "_part"])
    return joined.withColumn(out, combined(F.col("_here"), F.col("_before"))).drop("_part", "_here", "_before")


def _ranges(df: DataFrame, keys: list[str], order: Sequence[Column], ranges: int | None) -> DataFrame:
    """The rows with the number of their range in ``_part``. The cuts come from a
    sample, so the result is staged: every later use sees the same split."""
    cut = df.repartitionByRange(ranges or default_buckets(df), *[F.col(k) for k in keys], *order)
    return stage(cut.withColumn("_part", F.spark_partition_id()))


def prev_and_next(df: DataFrame, keys: Sequence[str], order: Sequence[Column], order_key: Column, prev_of: str,
                  next_of: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Per row, within its ``keys`` group in ``order``: ``_prev`` = ``prev_of``
    of the previous row (null on the first), and ``_next_<c>`` = the first
    non-null ``c`` at or after this row, for each ``c`` in ``next_of``.
    ``order_key`` is a comparable value (a struct) sorting like ``order``.

    Each range of rows is scanned locally, and what it needs from its
    neighbours (the last value of the range before, the first non-null values
    of the ranges after) comes from one small summary row per range.
    """
    keys = list(keys)

    def scan(frame: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order)
        ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        out = frame.withColumn("_prev", F.lag(prev_of).over(w))
        for c in next_of:
            out = out.withColumn(f"_next_{c}", F.first(c, ignorenulls=True).over(ahead))
        return out

    split = _ranges(df, keys, order, ranges)
    local = scan(split, [*keys, "_part"])
    # One summary row per range: its last `prev_of` and its first non-null
    # `next_of` values, by the same order.
    rank = order_key
    summary = split.groupBy(*keys, "_part").agg(
        F.max_by(F.col(prev_of), rank).alias("_last"),
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(f"_first_{c}") for c in next_of])
    by_part = Window.partitionBy(*keys).orderBy("_part")
    after = by_part.rowsBetween(1, Window.unboundedFollowing)
    summary = summary.select(*keys, "_part", F.lag("_last").over(by_part).alias("_carry_prev"),
                             *[F.first(f"_first_{c}", ignorenulls=True).over(after).alias(f"_carry_{c}")
                               for c in next_of])
    joined = null_safe_join(local, summary, [*keys, "_part"])
    joined = joined.withColumn("_prev", F.coalesce("_prev", "_carry_prev"))
    for c in next_of:
        joined = joined.withColumn(f"_next_{c}", F.coalesce(f"_next_{c}", f"_carry_{c}"))
    return joined.drop("_part", "_carry_prev", *[f"_carry_{c}" for c in next_of])
