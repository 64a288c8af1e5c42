"""Components against a plain union-find."""

import random

from strata.llm.components import connected_components


def _want(edges):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {x: find(x) for x in top}


def test_components_of_chains_stars_and_random_graphs(spark):
    dice = random.Random(4)
    chain = [(i, i + 1) for i in range(-20, 20)]
    dice.shuffle(chain)
    star = [(500, i) for i in range(100, 160)]
    some = [(dice.randint(1000, 1150), dice.randint(1000, 1150)) for _ in range(90)]
    edges = chain + star + [(a, b) for a, b in some if a != b] + chain[:5]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    rows = got.collect()
    assert {r.node: r.component for r in rows} == _want(edges) and len(rows) == len({r.node for r in rows})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
