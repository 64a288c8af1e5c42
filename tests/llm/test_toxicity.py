"""The toxicity score on made-up texts, and its index against brute force."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.toxicity import _indexed, labelled, learn, score

RUDE = ["grobnik", "schlurf", "vermix", "dumpelkopf"]  # made-up insults


def _docs(spark, n, seed):
    dice, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(dice.choice("aeiounrstl") for _ in range(dice.randint(1, 6))) for _ in range(dice.randint(5, 80))]
        toxic = dice.random() < 0.2
        for _ in range(dice.randint(2, 6) if toxic else 0):
            words.insert(dice.randrange(len(words)), dice.choice(RUDE).upper() + "!!")
        rows.append((i, " ".join(words), int(toxic), "en"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, words string")


def test_unseen_documents_are_told_apart(spark):
    known, unseen = _docs(spark, 500, 1), _docs(spark, 300, 2)
    got = score(unseen, learn(labelled(known, known))).join(unseen.select("doc_id", "label"), "doc_id").collect()
    assert len(got) == 300
    assert np.mean([(r.score >= 0.7) == bool(r.label) for r in got]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)
    toxic = next(r for r in got if r.label)
    assert set(toxic.words) & set(RUDE) and toxic.examples and toxic.similarity > 0.5


def test_a_much_copied_text_makes_no_word_toxic(spark):
    known = _docs(spark, 400, 3)
    copies = spark.range(1000, 1100).selectExpr("id as doc_id", "'grobnik lorem ipsum dolor sit amet' text", "1 label", "'' words")
    index = learn(labelled(known.union(copies), known.union(copies)))
    assert "grobnik" in index.words and "ipsum" not in index.words


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (3, "x" * 200_000), (None, "grobnik")], "doc_id long, text string")
    none = docs.selectExpr("doc_id", "cast(null as int) label")
    got = score(docs, learn(labelled(docs, none))).collect()
    assert [(r.score, r.words, r.examples, r.similarity) for r in got] == [(0.5, [], [], 0.0)] * 5
    known = _docs(spark, 300, 4)
    index = learn(labelled(known, known))
    by_text = {r.doc_id: r for r in score(docs, index).collect()}
    assert by_text[1].score == by_text[2].score == by_text[3].score < 0.1
    assert by_text[None].words[0].startswith("grob")
    assert score(docs.limit(0), index).count() == 0


VECTORS = st.lists(st.dictionaries(st.integers(1, 12), st.integers(1, 4), min_size=1, max_size=5), min_size=1, max_size=200)


@given(VECTORS, st.dictionaries(st.integers(1, 12), st.integers(1, 4), min_size=1, max_size=5), st.integers(1, 20))
@settings(max_examples=100, deadline=None)
def test_neighbours_equal_brute_force(examples, query, k):
    rows = [tuple(sorted({0: 1, **x}.items())) for x in examples]
    index, held = _indexed({str(i): i for i in range(13)}, rows, [i % 2 for i in range(len(rows))], pa.array(range(len(rows))), (len(rows), len(rows)))
    words, weights = index.vector({0: 1, **query})
    _, similar = index.nearest(words, weights, k)
    vectors = np.zeros((len(held), 13))
    for row, vector in zip(vectors, held, strict=True):
        own, values = index.vector(dict(vector))
        row[own] = values
    brute = np.sort(vectors[:, words] @ weights)[::-1][:k]
    assert np.allclose(similar, brute)
