"""Removing byte strings that an earlier document already holds.

Every window of ``size`` bytes is filed under its least n-gram (by hash), which
equal windows share. Neighbouring windows mostly have the same one, so a run of
them travels as one string a little longer than a window, and only if its
n-gram recurs. The task that receives all strings around an n-gram sorts what
follows it as suffixes, and what precedes it backwards: windows are equal
exactly if they fall in one class of either order.

Suffixes are sorted deep-shallow: a multikey sort orders them to a shallow
depth, and blind tries order the groups that agree beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays, blocks

#: Length of the n-grams that windows are filed under.
GRAM = 20
#: Bytes ordered by the multikey sort, eight at a time.
SHALLOW = 32
#: Bytes of text that one pass of array operations covers.
STRETCH = 1 << 20

#: Strings sorted at once; those around one n-gram are never parted.
SORTED = 20_000

#: What is sent of a string: its document, a hash of its n-gram, where it begins
#: in the document, where the n-gram begins in it, its length, and (as ``tail``)
#: its bytes. Strings known to be repeated are sent without their bytes.
KINDS = {"ids": np.int64, "rows": np.int64, "grams": np.uint32, "begins": np.int32, "leads": np.uint8, "sizes": np.uint8, "known": np.bool_, "tail": np.uint8}
SCHEMA = ", ".join(["part int", *[f"{name} binary" for name in KINDS]])


class BlindTrie:
    """A trie that stores where keys differ and not what they have in common.

    An insertion walks down by the bytes at the branching depths alone, compares
    the key with whatever leaf it reaches, and branches at the first difference.
    """

    def __init__(self):
        self.root: list | None = None  # [depth, {byte: node}] or [None, number]
        self.keys: list[bytes] = []

    def insert(self, key: bytes) -> None:
        number, node = len(self.keys), self.root
        self.keys.append(key)
        if node is None:
            self.root = [None, number]
            return
        while node[0] is not None:
            node = node[1].get(key[node[0]]) or next(iter(node[1].values()))
        other = self.keys[node[1]]
        depth = next((i for i, (a, b) in enumerate(zip(key, other, strict=True)) if a != b), None)
        if depth is None:
            raise ValueError("keys must differ")
        parent, node = None, self.root
        while node[0] is not None and node[0] < depth:
            parent, node = node, node[1][key[node[0]]]
        if node[0] == depth:
            node[1][key[depth]] = [None, number]
            return
        branch = [depth, {other[depth]: node, key[depth]: [None, number]}]
        if parent is None:
            self.root = branch
        else:
            parent[1][key[parent[0]]] = branch

    def ordered(self) -> Iterator[int]:
        """Numbers of the keys in byte order."""
        stack = [self.root] if self.root else []
        while stack:
            depth, rest = stack.pop()
            if depth is None:
                yield rest
            else:
                stack += [rest[byte] for byte in sorted(rest, reverse=True)]


def sort_suffixes(table: np.ndarray) -> np.ndarray:
    """The order of the distinct rows of a byte table."""
    n, width = table.shape
    order, group = np.arange(n), np.zeros(n, np.int64)
    open_ = np.arange(n)  # places in the order that are not settled yet
    for at in range(0, min(SHALLOW, width), 8):
        word = np.zeros((len(open_), 8), np.uint8)
        part = table[order[open_], at : at + 8]
        word[:, : part.shape[1]] = part
        word = word.view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((word, group[open_]))
        order[open_], word, old = order[open_][by], word[by], group[open_]
        new = np.append(True, (word[1:] != word[:-1]) | (old[1:] != old[:-1])) if len(open_) else np.empty(0, bool)
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))] if len(open_) else group[open_]
        alone = new & np.append(new[1:], True) if len(open_) else new
        open_ = open_[~alone]
    for places in np.split(open_, np.flatnonzero(np.diff(group[open_])) + 1):
        if len(places) > 1:
            trie = BlindTrie()
            for number in order[places]:
                trie.insert(table[number, SHALLOW:].tobytes())
            order[places] = order[places][list(trie.ordered())]
    return order


class Classes(NamedTuple):
    """Strings in order: the place of each, and how many bytes each place has in
    common with the one before."""

    place: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> Classes:
        distinct, which = _distinct(table)
        rows = table[distinct]
        order = sort_suffixes(rows)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        differ = rows[order][1:] != rows[order][:-1]
        common = np.append(0, differ.argmax(1)) if len(order) else np.empty(0, np.int64)
        return cls(place[which], common)

    def at(self, depth: int) -> np.ndarray:
        """A number for each string, equal for those that agree in ``depth`` bytes."""
        return np.cumsum(self.common < depth)[self.place] if len(self.common) else self.place


def _distinct(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row number for each distinct row, and which of them every row equals."""
    n, width = table.shape
    begin = np.arange(n) * width
    keys = arrays.span_hashes(arrays.prefix_hashes(table.ravel()), begin, begin + width)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return first, which


def _windows(texts: arrays.Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Begin of every window within a document, where its least n-gram begins
    (the first of equal ones), the n-grams' hashes, and the running sums."""
    n = len(texts.data)
    prefix = arrays.prefix_hashes(texts.data)
    end = np.repeat(texts.starts[1:], np.diff(texts.starts))
    room = end - np.arange(n)
    hashes = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    begin = np.flatnonzero(room >= GRAM)
    hashes[begin] = arrays.span_hashes(prefix, begin, begin + GRAM)
    least, at, reach, width = hashes.copy(), np.arange(n, dtype=np.int32), 1, size - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        better = least[step:] < least[:-step]
        at[:-step] = np.where(better, at[step:], at[:-step])
        least[:-step] = np.where(better, least[step:], least[:-step])
        reach += step
    windows = np.flatnonzero(room >= size)
    # Least hashes are small numbers; mixed again, they spread over all parts.
    return windows, at[windows], arrays.mixed(hashes), prefix


def _anchors(texts: arrays.Texts, size: int) -> blocks.Keys:
    _, at, hashes, _ = _windows(texts, size)
    at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
    doc = np.searchsorted(texts.starts, at, "right") - 1
    return blocks.Keys(np.zeros(len(at), np.int64), texts.rows[doc], hashes[at], at - texts.starts[doc])


def _strings(texts: arrays.Texts, batch: pa.RecordBatch, size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The runs of windows under recurring n-grams, dealt by n-gram. A run that a
    smaller document of this stretch holds as well is known to be repeated."""
    begin, at, hashes, prefix = _windows(texts, size)
    place, doc = blocks.unpack(batch)
    marked = np.zeros(len(texts.data) + 1, bool)
    marked[texts.starts[doc] + place] = True
    begin, at = begin[marked[at]], at[marked[at]]
    if not len(begin):
        return
    head = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (begin[1:] != begin[:-1] + 1)))
    last = np.append(head[1:], len(begin)) - 1
    first, end, at = begin[head], begin[last] + size, at[head].astype(np.int64)
    doc = np.searchsorted(texts.starts, first, "right") - 1
    ids = texts.ids[doc]
    order, lead = blocks.first_of(arrays.span_hashes(prefix, first, end), ids)
    later = np.zeros(len(first), bool)
    later[order] = ids[order] != ids[order][lead]
    sizes, rows = end - first, texts.rows[doc]
    part = np.where(later, blocks.part_of(rows.astype(np.uint64), parts), blocks.part_of(hashes[at], parts))
    sent = np.where(later, 0, sizes)
    text = texts.data[np.repeat(first - np.cumsum(sent) + sent, sent) + np.arange(sent.sum())]
    items = (ids, rows, hashes[at] & np.uint64(0xFFFFFFFF), first - texts.starts[doc], at - first, sizes, later)
    yield blocks.pack(part, {name: x.astype(KINDS[name]) for name, x in zip(KINDS, items, strict=False)}, text, sent)


def _repeated(ids: np.ndarray, grams: np.ndarray, lead: np.ndarray, sizes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset of the window) for all windows that a string of a smaller
    document holds. ``lead`` is where the n-gram begins in a string."""
    at = np.cumsum(sizes) - sizes + lead
    order = np.argsort(grams, kind="stable")
    heads = np.flatnonzero(np.append(True, grams[order][1:] != grams[order][:-1])) if len(order) else order
    cuts = heads[np.append(True, heads[1:] // SORTED != heads[:-1] // SORTED)] if len(heads) else heads
    step, back = np.arange(size, dtype=np.int32), np.arange(size - GRAM + 1, dtype=np.int32)
    strings, offsets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in np.split(order, cuts[1:]):
        after = text[np.minimum(at[part, None] + step, len(text) - 1)] * (step < (sizes - lead)[part, None])
        before = text[np.maximum(at[part, None] - 1 - back, 0)] * (back < lead[part, None])
        right, left = Classes.of(after), Classes.of(before)
        for ahead in range(size - GRAM + 1):  # bytes of the window before its n-gram
            own = np.flatnonzero((lead[part] >= ahead) & (lead[part] - ahead + size <= sizes[part]))
            if len(own):
                key = left.at(ahead)[own].astype(np.uint64) << np.uint64(32) | right.at(size - ahead)[own].astype(np.uint64)
                by, begin = blocks.first_of(key, ids[part[own]])
                found = part[own[by]]
                found = found[ids[found] != ids[found][begin]]
                strings.append(found)
                offsets.append(lead[found] - ahead)
    return np.concatenate(strings), np.concatenate(offsets)


def _whole_copies(texts: DataFrame, size: int) -> DataFrame:
    """Documents whose whole text a document with a smaller id has: all of it is
    one span, and nothing else needs to be compared with them."""
    prints = texts.select("row", "id", F.octet_length("text").alias("bytes"), F.unhex(F.md5("text")).alias("digest")).where(F.col("bytes") >= size)
    first = prints.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = prints.join(first, "digest").where("id > first")
    return copies.select("row", F.array(F.col("bytes").cast("long")).alias("places")).distinct()


def remove_repeated_bytes(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also begins
    in a document with a smaller id.

    Texts are compared as UTF-8; strings are judged on the input, not on what is
    left, and never cross documents. Returns one row per input row: ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the bytes left; a cut may fall inside a character). Null texts are empty; a
    null id comes before all others; repeated rows are one document.
    """
    if not GRAM + 1 <= size <= 127:
        raise ValueError(f"strings must have {GRAM + 1} to 127 bytes")
    texts = blocks.keyed_texts(docs, id_col, text_col)
    parts = blocks.parts_of(docs)
    copies = _whole_copies(texts, size)
    others = blocks.beside(texts, copies, "left_anti")
    anchors = blocks.recurring(others, lambda part: _anchors(part, size), STRETCH)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in arrays.slices(batches, STRETCH):
            yield from _strings(part, batch, size, parts)

    def match(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found = blocks.unpacked(batches, KINDS)
        text, known = found.pop("tail"), found["known"]
        ask, known = ({name: x[own] for name, x in found.items()} for own in (~known, known))
        string, offset = _repeated(ask["ids"], ask["grams"], ask["leads"].astype(np.int64), ask["sizes"].astype(np.int64), text, size)
        begin = ask["begins"][string].astype(np.int64) + offset
        # Windows that follow one another in a string become one span.
        order = np.lexsort((begin, string))
        string, begin = string[order], begin[order]
        head = np.flatnonzero(np.append(True, (string[1:] != string[:-1]) | (begin[1:] != begin[:-1] + 1))) if len(string) else string
        last = np.append(head[1:], len(string)) - 1 if len(head) else head
        spans = begin[head] << 32 | (begin[last] + size)
        whole = known["begins"].astype(np.int64)
        spans = np.append(spans, whole << 32 | (whole + known["sizes"]))
        return np.append(ask["rows"][string[head]], known["rows"]), spans

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in arrays.slices(batches):
            span, doc = blocks.unpack(batch)
            gone = arrays.ranges(part.starts[doc] + (span >> 32), part.starts[doc] + (span & 0xFFFFFFFF), len(part.data))
            total = np.append(0, np.cumsum(gone))[part.starts]
            edge = gone & np.append(True, ~gone[:-1])[: len(gone)]
            edge[part.starts[:-1][np.diff(part.starts) > 0]] = gone[part.starts[:-1][np.diff(part.starts) > 0]]
            spans = np.append(0, np.cumsum(edge))[part.starts]
            kept = arrays.binaries(part.data[~gone], part.starts - total)
            yield pa.record_batch(
                [batch.column("id"), *[pa.array(np.diff(x).astype(np.int64)) for x in (part.starts, total, spans)], kept],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    repeated = blocks.exchange(blocks.beside(texts, anchors, "inner").mapInArrow(deal, SCHEMA), match, np.int64)
    done = blocks.beside(texts, repeated.unionByName(copies), "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.select(blocks.own_id(docs, id_col), "n_bytes", "n_removed", "n_spans", "kept")
