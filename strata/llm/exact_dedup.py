"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text.
New documents are reduced to one candidate per text, candidates already indexed
are removed by a sort-merge anti-join that reads the index in place (no
shuffle of the index), and the rest is appended. A batch comes in two parts, its
long texts first: of equal texts the longest then always reaches the index before
the others, and the short part only adds what the long one lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.session import stage

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Code points from which a text belongs to the part that is indexed first.
LONG = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null is empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """Add a batch of documents to the index table and tell which ones stay.

    Texts are equal when they agree after white space is deleted; null counts
    as empty. Of equal texts in a batch the row with the most code points
    stays, then the smallest id (nulls last); a text that an earlier batch
    indexed stays with that batch's row. Returns one row per input row:
    ``id_col``, ``keep_id``, ``group_size`` (equal texts in this batch),
    ``kept`` and ``text_sha256``. Repeated rows get equal answers; an empty
    batch gives an empty result and leaves the index as it is.
    """
    return _answers(docs, index, id_col, text_col, buckets).drop("row", "length")


def _add(prints: DataFrame, index: str, buckets: int) -> None:
    """Append the best document of every text that the index doesn't hold yet."""
    best = F.min(F.struct((-F.col("length")).alias("short"), F.col("id").isNull().alias("no_id"), F.col("id")))
    new = prints.groupBy("digest").agg(best.alias("best")).select("digest", F.col("best.id").alias("keep_id"))
    if prints.sparkSession.catalog.tableExists(index):
        new = new.join(prints.sparkSession.table(index).hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)


def _answers(docs: DataFrame, index: str, id_col: str, text_col: str, buckets: int | None = None) -> DataFrame:
    """What ``deduplicate`` returns, with the key and the length of every row."""
    spark = docs.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = stage(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.coalesce(F.char_length(text_col), F.lit(0)).alias("length"),
            blocks.row_key(id_col, text_col).alias("row"),
        )
    )
    for part in (F.col("length") >= LONG, F.col("length") < LONG):
        _add(prints.where(part), index, count)

    sizes = prints.groupBy("digest").agg(F.count("*").alias("group_size"))
    answers = sizes.join(spark.table(index).hint("merge"), "digest")
    return prints.join(answers, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row",
        "length",
    )


def distinct_documents(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a batch that ``deduplicate`` keeps, one row for each
    text, with all their columns. Ids may be null or repeated."""
    kept = _answers(docs, index, id_col, text_col).where("kept")
    stay = kept.groupBy("text_sha256").agg(F.max_by("row", F.struct("length", "row")).alias("_row"))
    return blocks.chosen(docs, stay, id_col, text_col)
