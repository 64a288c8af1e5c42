"""The classifier on made-up prose and junk, judged on texts it has not seen."""

import random

import numpy as np

from strata.llm.quality import fit, good_documents, isotonic, measure, score


def _docs(spark, n, seed):
    dice, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(dice.choice("aeiounrstl") for _ in range(dice.randint(1, 9))) for _ in range(dice.randint(5, 200))]
        good = dice.random() < 0.7
        text = " ".join(words if good else [w.upper() + dice.choice(["!!", "###", "$$"]) for w in words])
        rows.append((i, text, int(good), -1.0))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")


def test_unseen_documents_are_told_apart(spark):
    known, unseen = _docs(spark, 400, 1), _docs(spark, 300, 2)
    model = fit(measure(known).join(known.selectExpr("doc_id", "quality as label"), "doc_id"))
    got = score(unseen, model).join(unseen.select("doc_id", "quality"), "doc_id").collect()
    assert len(got) == 300
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    good = good_documents(unseen, model, 0.5)
    assert good.schema == unseen.schema
    assert sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in got if r.score >= 0.5)


def test_odd_texts_get_a_score_and_no_labels_give_a_half(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (3, " \n"), (None, "a")], "doc_id long, text string")
    model = fit(measure(docs).selectExpr("stats", "cast(null as int) label"))
    assert [r.score for r in score(docs, model).collect()] == [0.5] * 5
    assert score(docs.limit(0), model).count() == 0


def test_isotonic_pools_falling_neighbours():
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0, 0.0]), np.array([1, 1, 1, 1, 2])).tolist() == [1.0, *[9 / 5] * 4]
