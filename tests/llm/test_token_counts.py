"""Counts against the tokenizers library's own unigram model."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from strata.llm.token_counts import SPACE, Counter, count_tokens, read_pieces

TEXTS = [
    "The cat sat on the mat.", "  two  spaces\n\nand lines\t tabs ", "", None, "ééé été 漢字 and 🙂🙂 emoji", "x", " ", "\n",
    "<s> literal <0x0A> marks", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "def f(x):\n        return x\n" * 30, "Überraschung, señor! " * 200,
]
#: Made up so that many segmentations tie.
TIES = [("<unk>", 0.0), *[(x, -float(len(x))) for x in ("a", "b", "ab", "ba", "aba", "bab", "abab", SPACE, SPACE + "a", SPACE + "ab", SPACE * 2)]]


def _own(pieces):
    model = models.Unigram(vocab=pieces, unk_id=0, byte_fallback=True)
    tokenizer = Tokenizer(model)
    return lambda t: len(tokenizer.encode(SPACE + t.replace(" ", SPACE), add_special_tokens=False).ids) if t else 0


@pytest.fixture(scope="module")
def pieces():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_pieces(os.path.join(folder, "piece_bpe_32k.model"))


def test_counts_equal_the_tokenizer(spark, pieces):
    count = _own(pieces)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()} == {i: count(t) for i, t in enumerate(TEXTS)}
    assert count_tokens(docs.limit(0), pieces).count() == 0


@given(st.text(alphabet="ab ", max_size=25))
@settings(max_examples=300, deadline=None)
def test_ties_follow_the_tokenizer(text):
    assert Counter(TIES).count(text) == _own(TIES)(text)
