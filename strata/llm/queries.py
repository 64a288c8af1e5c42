"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and
returns one row per document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    clustering,
    decontamination,
    exact_dedup,
    language,
    line_templates,
    mixing,
    ngram_join,
    passages,
    quality,
    suffix_dedup,
    token_counts,
    toxicity,
    whitening,
)
from strata.session import stage
from strata.sources.tables import read_table

#: Weights of the sources in the mix, in turn by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Documents scoring below this are taken for bad ones.
GOOD_FROM = 0.3
#: Documents scoring at least this are taken for toxic ones.
TOXIC_FROM = 0.7


def _fold(of: int) -> Column:
    """A fixed split of the documents into ``of`` parts by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def fullness() -> Column:
    """How much a document is preferred in a mix: tenfold text, one step more."""
    return F.log10(F.length("text") + 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that the sources meet their target sizes, fuller
    documents more often."""
    return mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, preference=fullness())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents by digest and tell which of equal texts stays."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), f"text_digests_{uuid.uuid4().hex}")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that every document holds."""
    found = decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.col("matches.item"))
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), items.alias("item_ids"), F.array_max("matches.similarity").alias("similarity"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs."""
    out = line_templates.drop_template_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier."""
    out = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier documents."""
    out = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(3) == 1)
    known = language.learn(docs.where("not held_out"))
    return language.identify(docs, known).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def learned_quality(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A classifier learned from the labelled documents outside the held-out fifth."""
    known = labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(stage(quality.measure(docs.where(_fold(5) != 0)).join(known, "doc_id").select("stats", "label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score(docs, learned_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary (a sentencepiece
    model file, by default one from the folder TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), token_counts.read_pieces(path))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the words and examples behind it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.learn(toxicity.labelled(docs, known)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "words", "examples", "similarity")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, scaled to variance 1."""
    out = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return out.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 entries."""
    out = clustering.cluster(read_table(spark, data_dir, "embeddings"), width=64)
    sums = {c: F.expr(f"try_cast({c} as long)") for c in ("cluster_inertia", "inertia")}
    return out.withColumns(sums).withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
