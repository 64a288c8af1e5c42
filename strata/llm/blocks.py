"""Moving large numbers of hashed keys between tasks.

Operators that compare every window of every document with all others deal the
windows' 64-bit hashes out by range, so that equal keys meet in one task. A row
per key would cost several times the key itself; ``scatter`` packs the keys
that a stretch of text sends to one range into a single row of byte strings,
and ``gather`` unpacks what a task received.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import Texts, binaries, slices

SCHEMA = "part int, known boolean, ids binary, rows binary, runs binary, keys binary, places binary"
#: Bytes kept of a key where a rare false match does no harm, and of one whose
#: match decides.
KEY_BYTES, WHOLE_KEY = 5, 8


class Keys(NamedTuple):
    """Occurrences of keys: document id, row, key and place in the document."""

    ids: np.ndarray
    rows: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    def take(self, at: np.ndarray) -> Keys:
        return Keys(*[x[at] for x in self])


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range of a 64-bit key when all keys are cut into ``parts`` ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def scatter(found: Keys, parts: int, known: bool = False, width: int = KEY_BYTES) -> pa.RecordBatch:
    """One row for each range that the keys fall in. Occurrences of a document
    should stand together. ``known`` rows are answers that need no lookup; they
    are dealt by document instead of by key. ``width`` bytes of a key are sent."""
    part = part_of(found.rows.astype(np.uint64) if known else found.keys, parts)
    order = np.argsort(part, kind="stable")
    part, found = part[order], found.take(order)
    cut = np.flatnonzero(np.diff(part, prepend=-1))
    new = np.zeros(len(part), bool)
    new[cut] = True
    new[1:] |= found.rows[1:] != found.rows[:-1]
    run = np.flatnonzero(new)
    bounds, run_bounds = np.append(cut, len(part)), np.append(np.searchsorted(run, cut), len(run))
    low = np.ascontiguousarray(found.keys.view(np.uint8).reshape(-1, 8)[:, :width]).view(f"V{width}").ravel()
    steps = np.diff(found.places, prepend=0).astype(np.int32)  # small numbers, which compress well
    steps[cut] = found.places[cut]
    cells = [
        pa.array(part[cut], pa.int32()),
        pa.array(np.full(len(cut), known)),
        binaries(found.ids[run], run_bounds),
        binaries(found.rows[run], run_bounds),
        binaries(np.diff(np.append(run, len(part))).astype(np.int32), run_bounds),
        binaries(low, bounds),
        binaries(steps, bounds) if found.places.any() else pa.array([b""] * len(cut), pa.binary()),
    ]
    return pa.record_batch(cells, names=["part", "known", "ids", "rows", "runs", "keys", "places"])


def gather(batches: Iterator[pa.RecordBatch], width: int = KEY_BYTES) -> tuple[Keys, Keys]:
    """All occurrences a task received: those to look up, and known answers.
    Keys return whole, or as the number of their range followed by the bytes kept."""
    held: tuple[list[Keys], list[Keys]] = ([], [])
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in batch.schema.names]
        for part, known, ids, rows, runs, low, places in zip(*columns, strict=True):
            runs = np.frombuffer(runs, np.int32)
            keys = np.zeros((len(low) // width, 8), np.uint8)
            keys[:, :width] = np.frombuffer(low, np.uint8).reshape(-1, width)
            held[known].append(
                Keys(
                    np.repeat(np.frombuffer(ids, np.int64), runs),
                    np.repeat(np.frombuffer(rows, np.int64), runs),
                    keys.view(np.uint64).ravel() | np.uint64(part << 8 * width if width < WHOLE_KEY else 0),
                    np.cumsum(np.frombuffer(places, np.int32), dtype=np.int32) if places else np.zeros(len(keys), np.int32),
                )
            )
    none = Keys(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))
    return tuple(Keys(*map(np.concatenate, zip(none, *x, strict=True))) for x in held)


def lists(rows: np.ndarray, values: np.ndarray, name: str, most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The values of each row as one list in a column ``name``, ``most`` lists a batch."""
    order = np.argsort(rows, kind="stable")
    rows, values = rows[order], values[order]
    bounds = np.append(np.flatnonzero(np.append(True, rows[1:] != rows[:-1])), len(rows)) if len(rows) else np.zeros(1, np.int64)
    for a in range(0, len(bounds) - 1, most):
        own = bounds[a : a + most + 1]
        cells = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(values[own[0] : own[-1]]))
        yield pa.record_batch([pa.array(rows[own[:-1]]), cells], names=["row", name])


def first_of(keys: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort occurrences by key and then by ``order``; return the sorting and, for
    each sorted occurrence, where its key begins."""
    at = np.lexsort((*order[::-1], keys))
    new = np.ones(len(at), bool)
    new[1:] = keys[at][1:] != keys[at][:-1]
    return at, np.maximum.accumulate(np.where(new, np.arange(len(at)), 0)) if len(at) else at


def split_recurring(found: Keys) -> tuple[Keys, Keys]:
    """Of the occurrences in one stretch of text, those still to look up and
    those known to recur: a key that occurs twice here is asked for once."""
    at, begin = first_of(found.keys)
    lead = begin == np.arange(len(at))
    twice = np.bincount(begin, minlength=len(at))[begin] > 1 if len(at) else lead
    return found.take(np.sort(at[lead])), found.take(np.sort(at[twice]))


ANSWERS = {"rows": np.int64, "sizes": np.int32}


def exchange(dealt: DataFrame, match: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]], kind: type = np.int32, name: str = "places") -> DataFrame:
    """Send dealt items to their parts and the answers back to their documents.

    ``match`` gets all items of a task and returns rows and values; the result
    has one line per document that got any: ``row`` and the list ``name``. Between
    the two, answers travel packed, not as a line for each document and part.
    """
    parts = parts_of(dealt)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, values = match(batches)
        order = np.argsort(rows, kind="stable")
        rows, values = rows[order], values[order].astype(kind)
        head = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else order
        sizes = np.diff(np.append(head, len(rows)))
        yield pack(part_of(rows[head].astype(np.uint64), parts), {"rows": rows[head], "sizes": sizes.astype(np.int32)}, values, sizes)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = unpacked(batches, ANSWERS | {"tail": kind})
        yield from lists(np.repeat(found["rows"], found["sizes"]), found["tail"], name)

    answers = dealt.repartitionById(parts, F.col("part")).mapInArrow(answer, "part int, rows binary, sizes binary, tail binary")
    item = "long" if kind is np.int64 else "int"
    return answers.repartitionById(parts, F.col("part")).mapInArrow(collect, f"row long, {name} array<{item}>")


def recurring(texts: DataFrame, keys_of: Callable[[Texts], Keys], stretch: int = 4 << 20) -> DataFrame:
    """The places of every document whose key occurs somewhere else as well:
    ``row`` and ``places``, in any order and perhaps repeated. ``stretch`` is
    how many bytes of text ``keys_of`` gets at once."""
    parts = parts_of(texts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, _ in slices(batches, stretch):
            ask, known = split_recurring(keys_of(text))
            yield scatter(ask, parts)
            yield scatter(known, parts, known=True)

    def match(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found, known = gather(batches)
        _, again = split_recurring(found)
        return np.append(again.rows, known.rows), np.append(again.places, known.places)

    return exchange(texts.select("id", "row", "text").mapInArrow(deal, SCHEMA), match)


def not_first(texts: DataFrame, keys_of: Callable[[Texts, pa.RecordBatch], Keys]) -> DataFrame:
    """The places of every document whose key also occurs earlier, in a document
    with a smaller id or before in the same one: ``row`` and ``places``. Keys are
    compared in all their bits, for each match removes text."""
    parts = parts_of(texts)

    def split(found: Keys) -> tuple[Keys, Keys]:
        at, begin = first_of(found.keys, found.ids, found.places)
        ids, places = found.ids[at], found.places[at]
        later = (ids != ids[begin]) | (places != places[begin])
        return found.take(np.sort(at[~later])), found.take(np.sort(at[later]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, batch in slices(batches):
            ask, known = split(keys_of(text, batch))
            yield scatter(ask, parts, width=WHOLE_KEY)
            yield scatter(known, parts, known=True, width=WHOLE_KEY)

    def match(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        found, known = gather(batches, WHOLE_KEY)
        _, later = split(found)
        return np.append(later.rows, known.rows), np.append(later.places, known.places)

    return exchange(texts.mapInArrow(deal, SCHEMA), match)


def row_key(id_col: str, text_col: str) -> Column:
    """A hash of id and text: what tells documents apart when ids are null or repeated."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def chosen(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents whose key is in the column ``_row`` of ``rows``, one row
    each, with all their columns."""
    once = docs.withColumn("_row", row_key(id_col, text_col)).dropDuplicates(["_row"])
    return once.join(rows, "_row", "left_semi").drop("_row")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as operators compare them: ``id`` (null as the smallest long),
    ``row`` (a hash of id and text, so repeated rows are one document) and
    ``text`` (null as empty)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"))


def own_id(docs: DataFrame, id_col: str) -> Column:
    """The id of a keyed text as it was in ``docs``."""
    return F.when(F.col("id") != -(1 << 63), F.col("id")).cast(docs.schema[id_col].dataType).alias(id_col)


def beside(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Texts with the list that tasks found about them. Plans that call this
    twice on the same texts shuffle them once."""
    return texts.join(marks.hint("shuffle_hash"), "row", how)


def unpack(batch: pa.RecordBatch, column: str = "places") -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column and the number of the batch's row each is from."""
    cells = batch.column(column)
    sizes = cells.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return cells.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(cells)), sizes)


def pack(part: np.ndarray, items: dict[str, np.ndarray], tail: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each part, whose cells hold the values of all its items.
    ``tail`` has ``sizes[i]`` more elements for item i, one item after another."""
    order = np.argsort(part, kind="stable")
    part, lengths = part[order], sizes[order]
    ends = np.cumsum(lengths)
    tail = tail[np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - lengths), lengths) + np.arange(lengths.sum())]
    cut = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.append(cut, len(part))
    cells = [binaries(values[order], bounds) for values in items.values()]
    return pa.record_batch(
        [pa.array(part[cut], pa.int32()), *cells, binaries(tail, np.append(0, ends)[bounds])], names=["part", *items, "tail"]
    )


def unpacked(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The values of all items that a task received, by column."""
    held = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            held[name] += [np.frombuffer(cell, kind) for cell in batch.column(name).to_pylist()]
    return {name: np.concatenate(values) for name, values in held.items()}


def parts_of(df: DataFrame) -> int:
    """As many ranges as the session shuffles into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
