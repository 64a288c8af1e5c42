"""Matches against every window compared with every item."""

import random
import re
from collections import Counter

from strata.llm.decontamination import benchmark_matches, clean_documents


def _bag(words, n):
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def _want(docs, items):
    out = set()
    for i, text, *_ in docs:
        w = re.findall(r"[^\W_]+", (text or "").lower())
        for j, item, *_ in items:
            own = re.findall(r"[^\W_]+", (item or "").lower())
            if own:
                n = min(5, len(own))
                for s in range(max(1, len(w) - len(own) + 1)):
                    a, b = _bag(w[s : s + len(own)], n), _bag(own, n)
                    if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                        out.add((i, j))
    return out


def _tables(spark):
    """Made-up items, quoted whole, with changed words, in other case and punctuation."""
    dice = random.Random(2)
    words = [f"wort{i}é" if i % 7 == 0 else f"w{i}" for i in range(500)]
    items = [(j, " ".join(dice.choice(words) for _ in range(dice.choice([5, 12, 30, 60]))), 1) for j in range(25)]
    items += [(25, None, 1), (26, "too short", 1), (27, "", 1), (28, items[3][1], 1)]
    docs = []
    for i in range(120):
        text = [dice.choice(words) for _ in range(dice.randint(0, 120))]
        if i % 2:
            quote = items[dice.randrange(25)][1].split()
            for _ in range(dice.choice([0, 0, 1, 1, 2])):
                quote[dice.choice([0, -1, dice.randrange(len(quote))])] = "other"
            if i % 3 == 0:
                quote = [w.upper() + "," for w in quote]
            at = dice.randint(0, len(text))
            text[at:at] = quote
        docs.append((i, " ".join(text) or None, "m"))
    docs.append((500, items[0][1] + " x" * 30_000, "m"))
    docs += [(501, "this is Too, short.", "m"), (502, "short too", "m"), (503, "too", "m")]
    schema = "doc_id long, text string, matches string"
    return docs, items, spark.createDataFrame(docs, schema), spark.createDataFrame(items, "item_id int, text string, matches int")


def test_matches_equal_all_windows(spark):
    docs, items, df, benchmark = _tables(spark)
    want = _want(docs, items)
    for block in (20_000, 10):
        got = benchmark_matches(df, benchmark, block=block).collect()
        assert {(r.doc_id, m.item) for r in got for m in r.matches} == want
        assert len(got) == len(docs)
    kept = clean_documents(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in docs} - {i for i, _ in want}


def test_empty_tables(spark):
    _, _, df, benchmark = _tables(spark)
    assert benchmark_matches(df.limit(0), benchmark).count() == 0
    assert clean_documents(df, benchmark.limit(0)).count() == df.count()
