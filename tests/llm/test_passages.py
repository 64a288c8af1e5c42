"""Removed words against a scan of all windows in order."""

import random
import re

from strata.llm.passages import COVER, PERIOD, remove_repeated_passages


def _want(rows, size=20):
    seen, out = set(), []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(w) - size + 1):
            key = tuple(w[s : s + size])
            if key in seen:
                gone |= set(range(s, s + size))
            seen.add(key)
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def _rows():
    dice = random.Random(6)
    words = [f"w{i}é" for i in range(300)]
    shared = [[dice.choice(words) for _ in range(n)] for n in (19, 20, 21, 33, 80)]
    rows = []
    for i in range(90):
        text = [dice.choice(words) for _ in range(dice.randint(0, 60))]
        for _ in range(dice.randint(0, 3)):
            part = dice.choice(shared)
            cut = dice.randint(0, 6)
            at = dice.randint(0, len(text))
            text[at:at] = part[cut:] if dice.random() < 0.5 else part
        rows.append((i * 7 % 90, "\n ".join(text) or None, "x"))
    rows += [(200, "a b " * 40, "x"), (201, "a b " * 5000, "x"), (None, " ".join(shared[4]), "x"), (203, "", "x"), (204, "\t\n", "x")]
    return rows


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_words_equal_a_scan(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str) == _want(rows)
    twice = remove_repeated_passages(docs.unionAll(docs)).distinct().collect()
    assert sorted(map(tuple, twice), key=str) == _want(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
