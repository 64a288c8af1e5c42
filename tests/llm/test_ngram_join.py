"""Groups against all pairs compared one by one."""

import random
import re

from strata.llm.ngram_join import one_of_each_group, similar_groups


def _set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _want(rows):
    sets = [_set(t) for _, t, *_ in rows]
    least = [i for i, *_ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    return sorted((i, len(s), c) for (i, *_), s, c in zip(rows, sets, least, strict=True))


def _rows():
    """Made-up texts: copies edited once to several times, chains of edits, a
    passage that many share, and odd rows."""
    dice = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    passage = [dice.choice(words) for _ in range(30)]
    texts = []
    for _ in range(12):
        base = [dice.choice(words) for _ in range(dice.choice([7, 40, 90, 150]))]
        for edits in (0, 0, 1, 1, 2, 3, 4, 5, 6):
            copy = list(base)
            for _ in range(edits):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(copy)
    chain = [dice.choice(words) for _ in range(100)]
    for i in range(0, 100, 2):
        chain[i] = dice.choice(words)
        texts.append(list(chain))
    texts += [passage + [dice.choice(words) for _ in range(n)] for n in (0, 1, 2, 3, 5, 8, 20, 60) for _ in range(3)]
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "One", "one", "a b", "A  B", "a b c", "long " * 3000]
    dice.shuffle(texts)
    return [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == _want(rows)
    kept = one_of_each_group(docs.unionAll(docs.limit(40)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in _want(rows) if i == c]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
