"""Similarity join of documents on their sets of word n-grams.

The n-grams of all documents are cut into ranges of one global order. Each
range is handled apart: its task sees every occurrence of its n-grams, so it
knows how many documents share each. N-grams that nobody shares end there. The
shared ones come back with the number of their documents, and a document that
shares too few of its n-grams with anybody is done.

Among the documents left, two similar ones must have one of their rarest
n-grams in common. Overlaps of such candidates are counted fragment by fragment
and summed per pair. Copies are joined through the most typical document first, so
that a group of thousands costs thousands of comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays, blocks
from strata.llm.components import connected_components
from strata.session import stage

#: A shared n-gram is one number: how many documents have it (in 14 bits, more
#: count as the most), then its hash. Sorted, the rarest come first.
HASH_BITS = 48
MOST_SHARED = (1 << 14) - 1
#: Fragments of all n-grams in which the overlaps of a pair are counted. The
#: lowest bits of the hash name the fragment; the higher ones dealt the n-grams out.
FRAGMENTS = 8


def _least_overlap(size: Column, percent: int) -> Column:
    """The fewest common n-grams with which a set of ``size`` can have a partner."""
    return F.floor((size * percent + 99) / 100).cast("long")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.lit(0).cast("long").alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"), F.col(id_col).alias("doc"))


def _sets(texts: DataFrame, words: int, id_type: str) -> DataFrame:
    """Size and fingerprint of every document's set of n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in arrays.slices(batches):
            doc, keys = arrays.shingles(arrays.words(part, fold=arrays.LOWER), words)
            first = np.searchsorted(doc, np.arange(len(part.ids) + 1))
            marks = []
            for salt in (1, 2):
                sums = np.append(np.uint64(0), np.cumsum(arrays.mixed(keys + np.uint64(salt))))
                marks.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
            yield pa.record_batch([batch.column("doc"), batch.column("row"), pa.array(np.diff(first)), *marks], names=["doc", "row", "size", "mark", "mark2"])

    return texts.mapInArrow(run, f"doc {id_type}, row long, size long, mark long, mark2 long")


def _shared(texts: DataFrame, words: int) -> DataFrame:
    """The shared n-grams of every document, found range by range of the global order."""
    parts = blocks.parts_of(texts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in arrays.slices(batches):
            doc, keys = arrays.shingles(arrays.words(part, fold=arrays.LOWER), words)
            yield blocks.scatter(blocks.Keys(part.ids[doc], part.rows[doc], keys, np.zeros(len(doc), np.int8)), parts)

    def count(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found, _ = blocks.gather(batches)
        order = np.lexsort((found.rows, found.keys))
        rows, keys = found.rows[order], found.keys[order]
        once = np.ones(len(keys), bool)  # repeated rows count as one document
        once[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
        rows, keys = rows[once], keys[once]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        times = np.diff(np.append(first, len(keys)))
        times = np.repeat(times, times)
        keep = np.flatnonzero(times > 1)
        grams = np.minimum(times[keep], MOST_SHARED) << HASH_BITS | (keys[keep] & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
        return rows[keep], grams

    return blocks.exchange(texts.select("id", "row", "text").mapInArrow(deal, blocks.SCHEMA), count, np.int64, "grams")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) similar enough: their common n-grams are counted in each
    fragment and summed."""

    def within(number: int) -> Column:
        return F.filter("grams", lambda gram: gram.bitwiseAND(F.lit(FRAGMENTS - 1)) == number)

    fragments = F.array(*map(within, range(FRAGMENTS)))
    pieces = sets.select("row", "size", F.posexplode(fragments).alias("fragment", "piece"))
    left = pieces.select(F.col("row").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("piece").alias("piece_a"))
    right = pieces.select(F.col("row").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("piece").alias("piece_b"))
    common = F.sum(F.size(F.array_intersect("piece_a", "piece_b")))
    summed = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "size_a", "size_b").agg(common.alias("common"))
    return summed.where(F.col("common") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("common")) * percent).select("a", "b")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents tied by links of near-equal text.

    Words are runs without ASCII white space, A-Z in lower case. Two documents
    link when the Jaccard similarity of their sets of ``words``-grams is at
    least ``percent`` in a hundred. A shorter text has its whole word sequence
    as its one n-gram; null texts and texts without words link with nothing.
    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the set)
    and ``component_id`` (the smallest id reachable by links, itself included).
    """
    return _grouped(docs, words, percent, id_col, text_col).select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Id (``doc``), key (``row``), ``size`` and ``component_id`` of every row, and
    in ``component`` a number of its group that needs no ids."""
    texts = _texts(docs, id_col, text_col)
    sets = stage(_sets(texts, words, docs.schema[id_col].dataType.simpleString()))
    marks = ["size", "mark", "mark2"]
    classes = sets.where("size > 0").groupBy(*marks).agg(F.min("row").alias("row"), F.min("doc").alias("least"))

    # One set for all documents that agree in it; only those that can have a partner.
    gathered = _shared(texts, words).withColumn("grams", F.array_sort("grams"))
    weight = F.aggregate("grams", F.lit(0).cast("long"), lambda total, g: total + F.shiftright(g, HASH_BITS)) / F.col("size")
    alive = stage(
        gathered.join(classes.select("row", "size"), "row")
        .where(F.size("grams") >= _least_overlap(F.col("size"), percent))
        .withColumn("typical", weight)
    )
    rarest = F.slice("grams", 1, (F.size("grams") - _least_overlap(F.col("size"), percent) + 1).cast("int"))
    rare = alive.select("row", "size", "typical", F.size("grams").alias("shared"), F.posexplode(rarest).alias("nth", "gram"))
    rare = rare.withColumn("rest", F.col("shared") - F.col("nth")).drop("shared", "nth")

    # Each document and the most typical one that has a rare n-gram in common with it.
    heads = rare.groupBy("gram").agg(F.max(F.struct("typical", "row")).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    best = rare.join(heads, "gram").groupBy("row").agg(F.max("head").alias("head"))
    links = stage(_linked(best.select(F.col("row").alias("a"), F.col("head.row").alias("b")).where("a != b"), alive, percent))
    grouped = connected_components(links)

    # What that left apart is compared pair by pair, where the n-grams from the
    # first common one on are enough for a link.
    placed = rare.join(grouped, rare["row"] == grouped["node"], "left").select("gram", "row", "size", "rest", F.coalesce("component", "row").alias("component"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    placed = placed.join(mixed, "gram")
    other = placed.select("gram", *[F.col(c).alias(f"{c}2") for c in ("row", "size", "rest", "component")])
    most = F.least("rest", "rest2")
    near = (most * 100 >= (F.col("size") + F.col("size2") - most) * percent) & (F.col("component") != F.col("component2"))
    pairs = placed.join(other, "gram").where((F.col("row") < F.col("row2")) & near).select(F.col("row").alias("a"), F.col("row2").alias("b")).distinct()
    grouped = connected_components(links.unionByName(_linked(pairs, alive, percent)))

    tied = classes.join(grouped, classes["row"] == grouped["node"], "left").select(*marks, "least", F.coalesce("component", "row").alias("component"))
    least = tied.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = tied.join(least, "component").select(*marks, "component_id", "component")
    return sets.join(answers, marks, "left").select(
        "doc", "row", "size", F.coalesce("component_id", "doc").alias("component_id"), F.coalesce("component", "row").alias("component")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group (nulls last), and every
    document that links with nothing, one row each, with all their columns. Ids
    may be null or repeated."""
    first = F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "row"))
    stay = _grouped(docs, words, percent, id_col, text_col).groupBy("component").agg(first.alias("first"))
    return blocks.chosen(docs, stay.select(F.col("first.row").alias("_row")), id_col, text_col)
