"""Mixing sources to target weights by Pareto order sampling.

A source that should contribute ``r`` times its size gives every document
``floor(r)`` certain copies. The remaining fraction is a sample of fixed size
drawn without replacement: documents are ranked by their random odds divided
by their inclusion odds, and the first ones are taken until the words wanted
are reached. Ranks are never sorted as a whole: running totals of a few
thousand rank ranges per source find where each sample ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.blocks import row_key
from strata.session import stage

#: Rank ranges per source. They are cut so that a source whose documents have
#: equal chances fills them evenly.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by name (code points, null last), the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` times all sizes, dealt by ``weight``.

    A target stops at ``most`` times its source's size, and what is over is
    dealt again by weight among the others until none is above. In the order of
    size per weight the capped sources come first, so running totals give the
    level directly. ``sources`` has one row per source (source, source_size, weight).
    """
    cap = F.col("source_size") * most
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    fits = F.when(level < cap / F.col("weight"), level)
    return (
        sources.withColumn("_fits", fits)
        .withColumn("_level", F.first("_fits", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)).cast("double"))
        .drop("_fits", "_level")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns one row per document: ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).
    ``preference`` (positive, 1 if not given or null) raises a document's
    chance within its source. Null texts have size 0 and are taken 0 times, as
    are documents of empty sources; null is a source of its own. The same input
    and seed give the same mix; repeated rows are sampled one by one.
    """
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return _mixed(docs, weights, share, most, id_col, text_col, source_col, preference, seed).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", taken
    )


def _mixed(
    docs: DataFrame, weights: tuple[float, ...], share: float, most: float, id_col: str, text_col: str, source_col: str,
    preference: Column | None, seed: int,
) -> DataFrame:
    """What ``mix`` returns, with the key ``row`` of id and text. Sources that give
    only certain copies pass without a sample."""
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    sized = stage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            liking.alias("liking"),
            row_key(id_col, text_col).alias("row"),
        )
    )
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked")
    )
    sources = (
        target_sizes(cyclic_weights(sources, weights), share, most)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("certain", F.floor("rate"))
        .withColumn("wanted", (F.col("rate") - F.col("certain")) * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    part = F.col("rate") - F.col("certain")
    chance = part * F.col("liking") * F.col("source_size") / F.col("liked")
    chance = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    dice = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row"), 11) + 0.5) / float(1 << 53)
    dealt = sized.join(sources, sized["source"].eqNullSafe(sources["_source"]))
    whole = dealt.where("wanted <= 0").withColumn("more", F.lit(False))

    spread = F.col("rank") * part / (1 - part)
    ranked = (
        dealt.where("wanted > 0")
        .withColumn("rank", dice / (1 - dice) / (chance / (1 - chance)))
        .withColumn("range", F.floor(spread / (1 + spread) * RANGES))
    )
    inside = Window.partitionBy("source", "range").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranked.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("_before"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    )
    placed = ranked.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(totals["_before"]) & (placed["range"] == totals["_range"])
    sampled = placed.join(totals, same).withColumn("more", F.col("ahead") + F.col("inside") + F.col("size") / 2 <= F.col("wanted"))

    copies = F.when(F.col("size") > 0, F.col("certain") + F.col("more").cast("int")).otherwise(0).cast("int")
    kept = ["id", "row", "source", "size", "source_size", "target", copies.alias("copies")]
    return whole.select(*kept).unionByName(sampled.select(*kept))


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", preference: Column | None = None, seed: int = 17,
) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with all its
    columns and the number of the copy in ``copy`` (which replaces a column of
    that name). Documents are told apart by id and text together; rows that
    repeat both are taken equally often."""
    copies = _mixed(docs, weights, share, most, id_col, text_col, source_col, preference, seed).where("copies > 0")
    copies = copies.groupBy(F.col("row").alias("_row")).agg(F.max("copies").alias("_copies"))
    return (
        docs.withColumn("_row", row_key(id_col, text_col))
        .join(copies, "_row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[c for c in docs.columns if c != "copy"], "copy")
    )
