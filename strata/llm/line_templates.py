"""Dropping lines that follow a template found in many documents.

Lines are parsed down a tree of fixed depth, as log lines are: by their number
of words, then by their leading words, with every word that holds a digit taken
as a variable field. Lines in a leaf that agree in most positions share a
template; where they differ is a variable field too. Lines of a template that
enough documents have are boilerplate and go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm import arrays, blocks

#: Leading words that choose a leaf, and the share of positions in which lines
#: of one template agree.
DEPTH = 3
ALIKE = 0.7

KINDS = {"rows": np.int64, "places": np.int32, "leaves": np.uint64, "sizes": np.int32, "known": np.bool_, "tail": np.uint32}
SCHEMA = ", ".join(["part int", *[f"{name} binary" for name in KINDS]])


class Lines:
    """The lines of a stretch of text that have a word."""

    def __init__(self, texts: arrays.Texts):
        found = arrays.words(texts)
        digits = np.append(0, np.cumsum((texts.data >= 48) & (texts.data <= 57)))
        self.words = np.where(digits[found.end] > digits[found.begin], np.uint64(0), found.hashes)
        breaks = np.append(0, np.cumsum(texts.data == 10))
        line = breaks[found.begin]
        self.first = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (found.doc[1:] != found.doc[:-1]))) if len(line) else line
        self.size = np.diff(np.append(self.first, len(line)))
        self.doc = found.doc[self.first]
        self.place = line[self.first] - breaks[texts.starts[self.doc]]
        self.leaf = self.size.astype(np.uint64)
        for k in range(DEPTH):
            word = self.words[np.minimum(self.first + k, len(self.words) - 1)] if len(self.words) else self.leaf
            self.leaf = self.leaf * arrays.BASE + np.where(k < self.size, word, np.uint64(0))
        self.leaf = arrays.mixed(self.leaf)


def template_numbers(lines: list[np.ndarray]) -> list[int]:
    """Group lines of equal length (the words after the leading ones): a line
    joins the first earlier group whose founder it agrees with in at least
    ``ALIKE`` of all positions, else it founds one.

    So similar lines differ in few positions, so of one more bands of words than
    that at least one is equal; founders are looked up by their bands.
    """
    rest = len(lines[0])
    apart = int((1 - ALIKE) * (rest + DEPTH) + 1e-9)
    edges = np.linspace(0, rest, min(apart + 1, rest) + 1).astype(int) if rest else np.array([0, 0])
    bands: dict[tuple[int, bytes], list[int]] = {}
    founders: list[np.ndarray] = []
    numbers = []
    for line in lines:
        keys = [(int(a), line[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        near = sorted({f for key in keys for f in bands.get(key, ())})
        number = next((f for f in near if (founders[f] != line).sum() <= apart), None)
        if number is None:
            number = len(founders)
            founders.append(line)
            for key in keys:
                bands.setdefault(key, []).append(number)
        numbers.append(number)
    return numbers


def _templates(found: dict[str, np.ndarray]) -> np.ndarray:
    """A number for every line, equal for lines of one template."""
    sizes = found["sizes"].astype(np.int64)
    start = np.cumsum(sizes) - sizes
    data = found["tail"].view(np.uint8)
    whole = arrays.span_hashes(arrays.prefix_hashes(data), start * 4, (start + sizes) * 4)
    at, begin = blocks.first_of(found["leaves"], whole)
    new = np.append(True, whole[at][1:] != whole[at][:-1]) | (begin == np.arange(len(at))) if len(at) else at.astype(bool)
    number = np.empty(len(at), np.int64)
    number[at] = np.cumsum(new) - 1
    distinct, leaf = at[new], begin[new]
    merged = np.arange(len(distinct))
    for own in np.split(np.arange(len(distinct)), np.flatnonzero(np.diff(leaf)) + 1):
        if len(own) > 1:
            lines = [found["tail"][start[i] + DEPTH : start[i] + sizes[i]] for i in distinct[own]]
            leads = own[np.unique(groups := np.array(template_numbers(lines)), return_index=True)[1]]
            merged[own] = leads[groups]
    return merged[number]


def _enough(template: np.ndarray, rows: np.ndarray, documents: int) -> np.ndarray:
    """Which lines have a template that at least ``documents`` documents share."""
    if not len(template):
        return template.astype(bool)
    pairs = np.unique(np.stack([template, rows], 1), axis=0)
    return np.bincount(pairs[:, 0], minlength=template.max() + 1)[template] >= documents


def drop_template_lines(docs: DataFrame, documents: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the lines whose template occurs in at least ``documents`` documents.

    Lines end at line feeds. Those no longer than the leading words share a
    template only when they agree in every word, fields aside. Returns one row
    per input row: ``id_col``, ``n_lines`` (with at least one word),
    ``n_dropped`` and ``kept_text`` (the other lines, joined by line feeds). Null
    texts count as empty; repeated rows are one document.
    """
    texts = blocks.keyed_texts(docs, id_col, text_col)
    parts = blocks.parts_of(docs)

    def leaves(part: arrays.Texts) -> blocks.Keys:
        lines = Lines(part)
        return blocks.Keys(np.zeros(len(lines.doc), np.int64), part.rows[lines.doc], lines.leaf, lines.place)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in arrays.slices(batches):
            lines = Lines(part)
            place, doc = blocks.unpack(batch)
            own = np.flatnonzero(np.isin(lines.doc << 32 | lines.place, doc << 32 | place))
            size, rows = lines.size[own].astype(np.int64), part.rows[lines.doc[own]]
            at = np.repeat(lines.first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
            words = (lines.words[at] >> np.uint64(32)).astype(np.uint32)
            found = {"leaves": lines.leaf[own], "sizes": size, "tail": words}
            # A line that enough documents of this stretch have is settled; a few of them still speak for it.
            same = blocks.first_of(arrays.span_hashes(arrays.prefix_hashes(words.view(np.uint8)), (np.cumsum(size) - size) * 4, np.cumsum(size) * 4), rows)
            line = np.empty(len(own), np.int64)
            line[same[0]] = same[1]
            known = _enough(line, rows, documents)
            order = same[0]
            new = np.append(True, (line[order][1:] != line[order][:-1]) | (rows[order][1:] != rows[order][:-1])) if len(own) else known
            nth = np.cumsum(new)
            speaks = np.empty(len(own), bool)
            speaks[order] = new & (nth - nth[same[1]] < documents) if len(own) else new
            for settled, chosen in ((False, ~known | speaks), (True, known)):
                items = {"rows": rows, "places": lines.place[own], "leaves": found["leaves"], "sizes": size, "known": np.full(len(own), settled)}
                key = rows.astype(np.uint64) if settled else found["leaves"]
                tail = np.empty(0, np.uint32) if settled else words[np.repeat(chosen, size)]
                sizes = np.where(settled, 0, size)[chosen]
                yield blocks.pack(blocks.part_of(key, parts)[chosen], {k: x[chosen].astype(KINDS[k]) for k, x in items.items()}, tail, sizes)

    def match(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found = blocks.unpacked(batches, KINDS)
        known = found["known"]
        ask = {k: x if k == "tail" else x[~known] for k, x in found.items()}
        again = _enough(_templates(ask), ask["rows"], documents)
        return np.append(ask["rows"][again], found["rows"][known]), np.append(ask["places"][again], found["places"][known])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                lines, gone = text.split("\n"), set(places or ())
                out.append((sum(bool(line.strip(" \t\v\f\r")) for line in lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text))
            columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([batch.column("id"), *columns], names=["id", "n_lines", "n_dropped", "kept_text"])

    marked = blocks.beside(texts, blocks.recurring(texts, leaves), "inner")
    dropped = blocks.exchange(marked.mapInArrow(deal, SCHEMA), match)
    done = blocks.beside(texts, dropped, "left").mapInArrow(cut, "id long, n_lines long, n_dropped long, kept_text string")
    return done.select(blocks.own_id(docs, id_col), "n_lines", "n_dropped", "kept_text")
