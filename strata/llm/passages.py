"""Removing passages that already occur earlier in the corpus.

Two equal passages may begin at any two positions, so hashing every window
would be needed to meet each. A difference cover avoids that: a few residues of
which some pair has every difference modulo the period. Windows are hashed only
at positions whose residue is in the cover; for any two equal passages of at
least ``size`` words, some offset below the period puts both on such positions.
Around the anchors that recur, matches are extended to whole windows of
``size`` words, and of equal windows all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm import arrays, blocks

#: A difference cover: the differences of its members are all residues.
PERIOD = 13
COVER = (0, 1, 3, 9)


def _anchors(texts: arrays.Texts, size: int) -> blocks.Keys:
    found = arrays.words(texts)
    at, hashes = arrays.windows(found, size - PERIOD + 1)
    doc = found.doc[at]
    place = at - found.first[doc]
    own = np.flatnonzero(np.isin(place % PERIOD, COVER) & (np.diff(found.first)[doc] >= size))
    doc = doc[own]
    return blocks.Keys(np.zeros(len(own), np.int64), texts.rows[doc], hashes[own], place[own])


def _extended(texts: arrays.Texts, batch: pa.RecordBatch, size: int) -> blocks.Keys:
    """All windows of ``size`` words that hold a recurring anchor."""
    found = arrays.words(texts)
    place, doc = blocks.unpack(batch)
    anchor = found.first[doc] + place
    near = arrays.ranges(np.maximum(anchor - PERIOD + 1, found.first[doc]), anchor + 1, len(found.doc))
    at, hashes = arrays.windows(found, size)
    own = near[at]
    at, doc = at[own], found.doc[at[own]]
    return blocks.Keys(texts.ids[doc], texts.rows[doc], hashes[own], at - found.first[doc])


def remove_repeated_passages(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also begins
    earlier: in a document with a smaller id, or before in the same document.

    Words are runs without ASCII white space. Windows are judged on the input,
    not on what is left. Returns one row per input row: ``id_col``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the words left, joined by a space). Null
    texts have no words; a null id comes before all others; repeated rows are
    one document and get equal answers.
    """
    if size <= PERIOD:
        raise ValueError(f"passages need more than {PERIOD} words")
    texts = blocks.keyed_texts(docs, id_col, text_col)
    anchors = blocks.recurring(texts, lambda part: _anchors(part, size))
    repeated = blocks.not_first(blocks.beside(texts, anchors, "inner"), lambda part, batch: _extended(part, batch, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in arrays.slices(batches):
            found = arrays.words(part)
            place, doc = blocks.unpack(batch)
            begin = found.first[doc] + place
            gone = arrays.ranges(begin, begin + size, len(found.doc))
            keep = np.flatnonzero(~gone)
            # Kept words one after another, each but the first of a text led by a space.
            length = found.end[keep] - found.begin[keep] + 1
            ends = np.cumsum(length)
            source = np.repeat(found.begin[keep] - (ends - length), length) + np.arange(length.sum()) - 1
            out = np.append(part.data, np.uint8(32))[source]
            out[ends - length] = 32
            n = len(part.ids)
            bounds = np.append(0, ends)[np.searchsorted(found.doc[keep], np.arange(n + 1))]
            joined = [out[a + 1 : b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            words = np.diff(found.first)
            removed = np.bincount(found.doc[gone], minlength=n)
            yield pa.record_batch([batch.column("id"), pa.array(words), pa.array(removed), pa.array(joined, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    done = blocks.beside(texts, repeated, "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
    return done.select(blocks.own_id(docs, id_col), "n_words", "n_removed", "kept_text")
