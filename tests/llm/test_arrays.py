"""Vectorised hashes against plain loops over the same texts."""

import re

import numpy as np
import pyarrow as pa

from strata.llm import arrays

TEXTS = ["The cat  sat on\tthe mat", "", None, "one", "glued", "a b c d e a b c d e", " lead and trail ", "été à la mer, été à la mer"]


def _texts(limit=4 << 20):
    n = len(TEXTS)
    batch = pa.record_batch({"id": pa.array(range(n)), "row": pa.array(range(n)), "text": pa.array(TEXTS)})
    return list(arrays.slices(iter([batch]), limit))


def test_words_are_runs_between_white_space():
    for limit in (1, 30, 4 << 20):
        got = []
        for texts, _ in _texts(limit):
            found = arrays.words(texts)
            for i in range(len(texts.ids)):
                own = slice(found.first[i], found.first[i + 1])
                got.append([bytes(texts.data[a:b]).decode() for a, b in zip(found.begin[own], found.end[own], strict=True)])
        assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]


def test_equal_words_share_a_hash_and_others_do_not():
    texts, _ = _texts()[0]
    found = arrays.words(texts, fold=arrays.LOWER)
    by_word = {}
    for a, b, h in zip(found.begin, found.end, found.hashes, strict=True):
        by_word.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), bytes(texts.data[a:b]).decode()), set()).add(int(h))
    assert all(len(x) == 1 for x in by_word.values())
    assert len(set.union(*by_word.values())) == len(by_word)


def test_shingles_match_sets_of_word_tuples():
    texts, _ = _texts()[0]
    doc, _ = arrays.shingles(arrays.words(texts), 3)
    want = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        want.append(len({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))}) if w else 0)
    assert np.bincount(doc, minlength=len(TEXTS)).tolist() == want


def test_ranges_and_binaries():
    assert arrays.ranges(np.array([1, 2, 6]), np.array([3, 5, 7]), 8).tolist() == [False, True, True, True, True, False, True, False]
    cells = arrays.binaries(np.arange(5, dtype=np.int64), np.array([0, 2, 2, 5]))
    assert [np.frombuffer(x, np.int64).tolist() for x in cells.to_pylist()] == [[0, 1], [], [2, 3, 4]]
