"""Dense surrogate keys and global ranks without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Both operators here split the rows into buckets first, number or rank
inside each bucket in parallel, and add the (small, bounded) cumulative counts
of the earlier buckets through a broadcast join:

* ``add_dense_key`` hashes the unique tuples into ``buckets`` groups, so the
  groups are even whatever the data looks like.
* ``rank_by`` first collapses the rows to (value, multiplicity), so a value
  held by a third of all rows is one row, then range-buckets the distinct
  values by quantile cut points of the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import attach_scalars, null_safe_join


def default_buckets(df: DataFrame) -> int:
    """Buckets for key and rank numbering: the session's shuffle partitions."""
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(1, n)


def add_dense_key(df: DataFrame, cols: Sequence[str], key: str, start: int = 1,
                  buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` densely from ``start``.

    The rows must be unique in ``cols`` (for example a ``distinct`` of the
    dimension attributes). Keys are deterministic: rows are ordered by
    (hash bucket of ``cols``, ``cols``), and equal tuples always get the same
    number on the same input.
    """
    b = buckets or default_buckets(df)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(b)).alias("_kb")
    t = df.withColumn("_kb", bucket)
    order = [F.col(c).asc_nulls_first() for c in cols]
    t = t.withColumn("_kn", F.row_number().over(Window.partitionBy("_kb").orderBy(*order)))
    sizes = df.groupBy(bucket).count()
    # At most `b` rows: safe to order in one task and to broadcast.
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kb", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ko"))
    out = t.join(F.broadcast(offsets), "_kb")
    return out.withColumn(key, (F.col("_ko") + F.col("_kn") + F.lit(start - 1)).cast("long")).drop("_kb", "_kn", "_ko")


def extend_dense_key(existing: DataFrame, candidates: DataFrame, cols: Sequence[str], key: str,
                     start: int = 1, buckets: int | None = None) -> DataFrame:
    """Keep the keys of ``existing`` and number new tuples after its maximum.

    ``existing`` holds ``cols`` plus ``key``; ``candidates`` holds ``cols``.
    Tuples are matched null-safely, so a later load never renumbers a member.
    """
    new = null_safe_join(candidates.select(*cols).distinct(), existing.select(*cols), cols, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(start - 1)).alias("_top"))
    numbered = add_dense_key(new, cols, "_new", start=1, buckets=buckets)
    numbered = attach_scalars(numbered, top).select(
        *cols, (F.col("_top") + F.col("_new")).cast("long").alias(key))
    return existing.select(*cols, key).unionByName(numbered)


def rank_by(df: DataFrame, value: str | Column, out: str = "rank", partition: Sequence[str] = (),
            descending: bool = True, nulls_first: bool = False, dense: bool = False,
            buckets: int | None = None) -> DataFrame:
    """SQL ``RANK`` (or ``DENSE_RANK``) of every row by ``value``.

    rank = 1 + number of rows (distinct values with ``dense``) in the same
    partition that sort strictly before the row. Ties share a rank. Null values
    rank together, first or last. The value must be numeric and
    deterministic: rank exact (decimal) sums rather than floating-point sums,
    whose last bits depend on the order of addition.

    ``df`` is read once for the cut points and again for the ranks; stage it
    first if it takes work to make. The bucket cut points (at most ``buckets`` numbers, the only data read
    back) come from an approximate-percentile aggregate; each distinct value
    finds its bucket by comparing with them, values are ranked inside their
    bucket in parallel, and bucket offsets (at most ``buckets`` rows per
    partition) are added back.
    """
    part = list(partition)
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_rv", v)
    counts = base.groupBy(*part, "_rv").agg(F.count(F.lit(1)).alias("_rc"))
    if dense:
        counts = counts.withColumn("_rc", F.lit(1).cast("long"))
    nonnull = counts.where(F.col("_rv").isNotNull())

    b = buckets or default_buckets(df)
    probs = [i / b for i in range(1, b)] or [0.5]
    # The cut points are read once and written into the plan as literals, so
    # every branch of the plan buckets a value the same way (an approximate
    # percentile may differ between two evaluations).
    found = nonnull.agg(F.percentile_approx(F.col("_rv").cast("double"), probs, 10000)).first()[0] or []
    cuts = F.array(*[F.lit(float(x)) for x in sorted(set(found))]) if found else F.array().cast("array<double>")
    position = F.size(F.filter(cuts, lambda x: x <= F.col("_rv").cast("double")))
    bucketed = nonnull.withColumn("_rb", -position if descending else position)
    vorder = F.col("_rv").desc() if descending else F.col("_rv").asc()
    within = Window.partitionBy(*part, "_rb").orderBy(vorder).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_rw", F.coalesce(F.sum("_rc").over(within), F.lit(0)))

    sizes = bucketed.groupBy(*part, "_rb").agg(F.sum("_rc").alias("_rs"))
    earlier = Window.partitionBy(*part).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "_rb", F.coalesce(F.sum("_rs").over(earlier), F.lit(0)).alias("_ro"))

    totals = counts.groupBy(*part).agg(
        F.coalesce(F.sum(F.when(F.col("_rv").isNull(), F.col("_rc"))), F.lit(0)).alias("_rnull"),
        F.coalesce(F.sum(F.when(F.col("_rv").isNotNull(), F.col("_rc"))), F.lit(0)).alias("_rall"),
    )
    if part:
        nonnull_ranked = null_safe_join(null_safe_join(ranked, offsets, [*part, "_rb"]), totals, part, "left")
    else:
        # Without a partition, offsets has at most `b` rows and totals one.
        nonnull_ranked = attach_scalars(ranked.join(F.broadcast(offsets), ["_rb"]), totals)
    lead = F.col("_rnull") if nulls_first else F.lit(0)
    nonnull_ranked = nonnull_ranked.select(
        *part, "_rv", (F.lit(1) + lead + F.col("_ro") + F.col("_rw")).alias(out))
    null_rows = counts.where(F.col("_rv").isNull())
    null_rows = null_safe_join(null_rows, totals, part, "left") if part else attach_scalars(null_rows, totals)
    null_rows = null_rows.select(
        *part, "_rv", (F.lit(1) if nulls_first else F.lit(1) + F.col("_rall")).alias(out))
    table = nonnull_ranked.unionByName(null_rows).withColumn(out, F.col(out).cast("int"))
    return null_safe_join(base, table, [*part, "_rv"], "left").drop("_rv")
