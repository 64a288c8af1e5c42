"""Targets against a plain water-filling loop; samples against their targets."""

import random

from pyspark.sql import functions as F

from strata.llm.mixing import mix, mixed_documents, target_sizes, word_count


def _targets(sizes, weights, share, most):
    """Deal by weight, cap, deal the rest again until nothing is above its cap."""
    left, open_, out = share * sum(sizes), set(range(len(sizes))), {}
    while open_:
        level = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if level * weights[i] > most * sizes[i]}
        if not over:
            return [out.get(i, level * weights[i]) for i in range(len(sizes))]
        for i in over:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= over
    return [out[i] for i in range(len(sizes))]


def test_targets_equal_repeated_resharing(spark):
    dice = random.Random(3)
    for sizes in ([100, 1, 1, 1], [5] * 6, [0, 10, 1000], [dice.randint(0, 900) for _ in range(40)]):
        weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
        rows = [(f"s{i:02}", s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        got = target_sizes(spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.5, 2.0)
        want = _targets(sizes, weights, 1.5, 2.0)
        for (_, got_target), w in zip(sorted((r.source, r.target) for r in got.collect()), want, strict=True):
            assert abs(got_target - w) < 1e-6 * max(1, w)


def _docs(spark, n=3000):
    dice = random.Random(5)
    rows = [(i, " ".join(["w"] * dice.randint(0, 60)) or None, dice.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_taken_words_meet_targets_and_reruns_agree(spark):
    docs = _docs(spark)
    got = mix(docs, (5.0, 2.0, 1.0))
    for r in got.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("want"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect():
        assert abs(r.t - r.want) <= 60 and r.over <= 0
    assert got.count() == 3000
    assert sorted(got.collect(), key=str) == sorted(mix(docs.repartition(7), (5.0, 2.0, 1.0)).collect(), key=str)


def test_preference_raises_the_chance(spark):
    docs = _docs(spark).where("size(split(text, ' ')) > 5 and source = 'a'")
    got = mix(docs, (1.0,), share=0.3, preference=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    taken = dict(got.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("copies")).collect())
    assert taken[0] > 2.5 * taken[1]


def test_mixed_documents_repeat_rows_and_empty_input_is_empty(spark):
    docs = _docs(spark, 300)
    wanted = mix(docs, (5.0, 2.0, 1.0)).agg(F.sum("taken")).first()[0]
    out = mixed_documents(docs, (5.0, 2.0, 1.0))
    assert out.agg(F.sum(word_count(F.col("text")))).first()[0] == wanted
    assert out.columns == [*docs.columns, "copy"]
    assert mix(docs.limit(0), (5.0, 2.0, 1.0)).count() == 0


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} of no id", "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixed_documents(docs, (1.0,), share=0.25)
    assert abs(out.count() - 100) <= 1 and out.distinct().count() == out.count()
