"""From raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of the input; the last one returns the mix, in which a
document stands as often as it is taken. ``run`` applies the stages in turn,
each on what the one before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, exact_dedup, mixing, ngram_join, quality
from strata.llm.queries import GOOD_FROM, SOURCE_WEIGHTS, fullness, learned_quality
from strata.session import work_path
from strata.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what a classifier learned from the labelled documents rejects."""
    model = learned_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.good_documents(docs, model, GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs, f"text_digests_{uuid.uuid4().hex}")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target sizes."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, preference=fullness())


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
