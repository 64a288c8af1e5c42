"""Exact de-duplication against a dictionary of texts."""

import hashlib
import re
import uuid

from strata.llm.exact_dedup import deduplicate, distinct_documents

ROWS = [
    (1, "a b", "x"), (2, "a  b", "x"), (3, "ab", None), (4, "other", "y"), (5, None, "y"), (6, " \n", "y"), (7, "", None),
    (8, "a  b", "z"), (9, "été", "z"), (10, "é té", "z"), (11, "x" * 50_000, "z"), (12, "x" * 50_000, "z"), (None, "other", "q"),
]
SCHEMA = "doc_id long, text string, digest string"


def _want(rows):
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    return {
        (i, min(g)[3], len(g), i == min(g)[3], hashlib.sha256(k.encode()).hexdigest())
        for k, g in groups.items() for *_, i in g
    }


def test_groups_and_kept_rows(spark):
    got = deduplicate(spark.createDataFrame(ROWS, SCHEMA), f"index_{uuid.uuid4().hex}")
    assert {tuple(r) for r in got.collect()} == _want(ROWS)


def test_the_longest_of_equal_texts_stays_in_any_part(spark):
    word = "y" * 600
    rows = [(1, word, ""), (2, word + " " * 400, ""), (3, word + " " * 399, ""), (4, word + "\n" * 400, ""), (5, "short", "")]
    index = f"index_{uuid.uuid4().hex}"
    assert {tuple(r) for r in deduplicate(spark.createDataFrame(rows, SCHEMA), index).collect()} == _want(rows)
    assert spark.table(index).count() == 2


def test_later_batches_lose_to_indexed_texts(spark):
    index = f"index_{uuid.uuid4().hex}"
    deduplicate(spark.createDataFrame(ROWS[:4], SCHEMA), index).collect()
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(spark.createDataFrame([(20, "a b ", ""), (21, "new", "")], SCHEMA), index).collect()}
    assert got == {20: (2, False), 21: (21, True)}
    assert spark.table(index).count() == 3
    assert deduplicate(spark.createDataFrame([], SCHEMA), index).count() == 0


def test_distinct_documents_keep_their_columns_and_repeat_nothing(spark):
    out = distinct_documents(spark.createDataFrame(ROWS + ROWS[3:4], SCHEMA), f"index_{uuid.uuid4().hex}")
    assert out.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id for r in out.collect()) == [2, 4, 6, 8, 10, 11]
