"""Null and repeated ids: documents are judged by their text, not by their id."""

import uuid

from strata.llm.decontamination import clean_documents
from strata.llm.exact_dedup import distinct_documents
from strata.llm.ngram_join import one_of_each_group

#: Made-up texts without a word in common.
A, B, C, D = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcd")


def _texts(docs):
    return sorted((str(r.doc_id), r.text) for r in docs.collect())


def test_no_text_is_lost_and_copies_go(spark):
    rows = [(None, A), (None, B), (None, B), (1, C), (1, D), (2, C), (3, A)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [("1", C), ("1", D), ("3", A), ("None", B)]
    assert _texts(distinct_documents(docs, f"index_{uuid.uuid4().hex}")) == want
    assert _texts(one_of_each_group(docs)) == want


def test_near_copies_without_ids_leave_one(spark):
    docs = spark.createDataFrame([(None, A), (None, A + " more"), (None, B)], "doc_id long, text string")
    assert len(_texts(one_of_each_group(docs))) == 2


def test_only_documents_with_an_item_go(spark):
    docs = spark.createDataFrame([(None, A), (None, B), (1, C), (1, A + " more")], "doc_id long, text string")
    items = spark.createDataFrame([(1, A)], "item_id long, text string")
    assert _texts(clean_documents(docs, items)) == [("1", C), ("None", B)]
