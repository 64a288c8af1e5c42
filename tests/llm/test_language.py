"""Gradients against finite differences; languages of unseen made-up texts."""

import random

import numpy as np

from strata.llm.language import Network, forward, gradients, identify, learn

SYLLABLES = {"aa": "the ing tion er st ly sh".split(), "bb": "ción que ado mente ez ll ñ".split(), "cc": "sch ung keit ver ü ß ein".split()}


def test_gradients_match_finite_differences():
    dice = np.random.default_rng(0)
    net = Network(*[x.astype(np.float64) for x in Network.fresh(5, 3, dice)])
    length = np.array([4, 1, 3])
    words = np.where(np.arange(4) < length[:, None], dice.integers(1, 250, (3, 4)), 0).astype(np.uint8)
    label = np.array([2, 0, 1])
    _, grad = gradients(net, words, length, label)
    for x, g in zip(net, grad, strict=True):
        spots = [np.unravel_index(np.abs(g).argmax(), g.shape), *[tuple(dice.integers(0, s) for s in g.shape) for _ in range(5)]]
        for at in spots:
            old, sides = x[at], []
            for step in (1e-3, -1e-3):
                x[at] = old + step
                chance = forward(net, words, length)
                sides.append(-sum(np.log(chance[t, i, label[i]]) for i in range(3) for t in range(length[i])) / length.sum())
            x[at] = old
            assert abs((sides[0] - sides[1]) / 2e-3 - g[at]) < 1e-4


def _docs(spark, n, seed):
    dice, rows = random.Random(seed), []
    for i in range(n):
        lang = dice.choice(sorted(SYLLABLES))
        text = " ".join("".join(dice.choice(SYLLABLES[lang]) for _ in range(dice.randint(1, 4))) for _ in range(dice.randint(8, 60)))
        rows.append((i, text, lang, 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_unseen_texts_and_odd_rows(spark):
    known = learn(_docs(spark, 300, 1))
    unseen = _docs(spark, 200, 2)
    truth = {r.doc_id: r.lang for r in unseen.collect()}
    got = identify(unseen, known).collect()
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "🙂"), (5, "ß" * 5000), (5, "ß" * 5000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.lang_pred) for r in identify(odd, known).collect()) == [(1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "cc"), (5, "cc")]
    assert identify(odd.limit(0), known).count() == 0
    nothing = learn(_docs(spark, 5, 3).selectExpr("text", "cast(null as string) lang"))
    assert {r.lang_pred for r in identify(odd, nothing).collect()} == {"und"}
