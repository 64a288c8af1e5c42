"""Vectorised word and window hashes over Arrow batches of documents.

Tasks read documents through ``mapInArrow``. ``slices`` cuts each batch into
stretches of a few megabytes of UTF-8 text; every hash below is computed for a
whole stretch at once, so the cost of a short document is a few array
elements, not a few function calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: An odd multiplier and its inverse modulo 2^64, for polynomial hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

AS_IS = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; other bytes stay.
LOWER = np.where((AS_IS >= 65) & (AS_IS <= 90), AS_IS + 32, AS_IS).astype(np.uint8)


class Texts(NamedTuple):
    """Documents whose bytes lie one after another: the text of document i is
    ``data[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    starts: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Stretches of about ``limit`` bytes of text, never cutting a document.

    Batches hold ``id`` and ``row`` (long, not null) and ``text``; null texts
    count as empty.
    """
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        if not len(text):
            continue
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8) if text.buffers()[2] else np.empty(0, np.uint8)
        ids, rows = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "row"))
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            part = Texts(ids[first:last], rows[first:last], data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            yield part, batch.slice(first, last - first)
            first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the factors that make the sum
    over any stretch independent of where it begins (see ``span_hashes``)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data))[:-1], out=sums[1:])
    return sums, _powers(INVERSE, len(data))


def span_hashes(prefix: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``data[begin:end]`` for every pair of positions."""
    sums, factors = prefix
    return mixed((sums[end] - sums[begin]) * factors[begin])


class Words(NamedTuple):
    """The words of all documents in order: hash, document number, byte range;
    ``first[i]:first[i + 1]`` are the words of document i."""

    hashes: np.ndarray
    doc: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(texts: Texts, blank: np.ndarray = BLANK, fold: np.ndarray = AS_IS) -> Words:
    """Maximal runs of bytes that are not ``blank``, hashed after ``fold``."""
    solid = ~blank[texts.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[texts.starts] = True
    before, after = np.append(False, solid), np.append(solid, False)
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(begin, texts.starts)
    doc = np.repeat(np.arange(len(texts.ids)), np.diff(first))
    return Words(span_hashes(prefix_hashes(fold[texts.data]), begin, end), doc, begin, end, first)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``size`` words in a document."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(found.doc[:n] == found.doc[size - 1 :])
    return at, _combined(found.hashes, at, size)


def _combined(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    total = np.full(len(at), size, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[at + k]
    return mixed(total)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each document as (document number, hash),
    ordered by document and hash. A document of fewer than ``size`` words has
    its whole word sequence as its one shingle; one without words has none."""
    at, hashes = windows(found, size)
    docs, counts = [found.doc[at]], np.diff(found.first)
    keys = [hashes]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        docs.append(short)
        keys.append(_combined(found.hashes, found.first[short], few))
    doc, key = np.concatenate(docs), np.concatenate(keys)
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], key[new]


def ranges(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of the positions 0 to n - 1 lie in at least one range."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary cells: cell i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())])
