"""Removed bytes against a scan of all windows; suffix order against sorted()."""

import random

import numpy as np

from strata.llm.suffix_dedup import SHALLOW, remove_repeated_bytes, sort_suffixes


def _want(rows, size=50):
    seen, out = set(), []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        b = (text or "").encode()
        windows = [b[s : s + size] for s in range(len(b) - size + 1)]
        gone = np.zeros(len(b) + 1, bool)
        for s, w in enumerate(windows):
            if w in seen:
                gone[s : s + size] = True
        seen.update(windows)
        spans = int((gone[1:] < gone[:-1]).sum())
        out.append((i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone, strict=False) if not g)))
    return sorted(out, key=str)


def _rows():
    dice = random.Random(9)
    words = ["été", "a", "the", "of", "lines", "über", "xyzzy", "0", "1234", "\n"] + [f"w{i}" for i in range(60)]
    shared = [" ".join(dice.choice(words) for _ in range(n)) for n in (9, 12, 15, 30, 90)]
    rows = []
    for i in range(80):
        text = " ".join(dice.choice(words) for _ in range(dice.randint(0, 50)))
        for _ in range(dice.randint(0, 3)):
            part = dice.choice(shared)
            at = dice.randint(0, len(text))
            text = text[:at] + part[dice.randint(0, 30) :] + text[at:]
        rows.append((i * 7 % 80, text or None, "x"))
    rows += [(100, "ab" * 40, "x"), (101, "ab" * 3000, "x"), (None, shared[4], "x"), (103, "", "x"), (104, shared[4][:50], "x"), (105, shared[4][:49], "x"), (106, "\0" * 60, "x"), (107, "\0" * 90, "x")]
    return rows


def test_suffixes_are_sorted_beyond_the_shallow_depth():
    dice = random.Random(1)
    rows = {bytes(dice.choice(b"ab") for _ in range(50)) for _ in range(200)}
    rows |= {b"a" * (SHALLOW + 2) + bytes(dice.choice(b"abc") for _ in range(48 - SHALLOW)) for _ in range(200)}
    rows = list(rows)
    order = sort_suffixes(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 50))
    assert [rows[i] for i in order] == sorted(rows)


def test_removed_bytes_equal_a_scan(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()]
    assert sorted(got, key=str) == _want(rows)
    twice = {(r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs.unionAll(docs)).collect()}
    assert twice == {(i, n) for i, _, n, *_ in _want(rows)}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
