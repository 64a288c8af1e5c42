"""Finding benchmark passages in documents.

Windows as long as a benchmark item get a SimHash fingerprint from their word
n-grams. A multi-index over blocks of bits finds every item fingerprint of
that length within the Hamming radius, and the weighted n-gram similarity of
window and item decides. Windows are laid where an item's n-gram occurs: a
window without any cannot be similar.

Items are read in blocks of bounded size, and all documents pass each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays, blocks

#: Bits of a fingerprint, and of the blocks it is looked up by. Two fingerprints
#: that differ in fewer bits than there are blocks agree in a whole block.
BITS, BLOCK_BITS = 256, 4
RADIUS = BITS // BLOCK_BITS - 1

#: Everything but letters and digits separates words; bytes of multi-byte characters are letters.
SEPARATOR = np.ones(256, bool)
SEPARATOR[48:58] = SEPARATOR[65:91] = SEPARATOR[97:123] = SEPARATOR[128:] = False


def fingerprint(grams: np.ndarray) -> np.ndarray:
    """SimHash of weighted n-grams (repeats weigh as often): the bits that most hashes have set."""
    spread = np.stack([arrays.mixed(grams + np.uint64(k + 1)) for k in range(BITS // 64)], 1)
    bits = np.unpackbits(spread.view(np.uint8), axis=1)
    return 2 * bits.sum(0, dtype=np.int64) >= len(grams)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of n-grams."""
    keys, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = np.bincount(at[: len(one)], minlength=len(keys)), np.bincount(at[len(one) :], minlength=len(keys))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _read(ids: list, texts: list[str]) -> arrays.Words:
    data = [t.encode() for t in texts]
    starts = np.cumsum([0, *map(len, data)])
    return arrays.words(arrays.Texts(np.arange(len(ids)), np.arange(len(ids)), np.frombuffer(b"".join(data), np.uint8), starts), SEPARATOR)


class Items:
    """A searchable block of benchmark items of at least ``words`` words."""

    def __init__(self, ids: list, texts: list[str], words: int):
        n, found = len(ids), _read(ids, texts)
        at, hashes = arrays.windows(found, words)
        self.words, self.ids = words, ids
        self.size = np.diff(found.first)
        owner = found.doc[at]
        self.grams = [hashes[slice(*np.searchsorted(owner, [i, i + 1]))] for i in range(n)]
        self.prints = {i: fingerprint(self.grams[i]) for i in range(n) if len(self.grams[i])}
        self.blocks = defaultdict(list)
        for i, bits in self.prints.items():
            for key in self._keys(bits, self.size[i]):
                self.blocks[key].append(i)
        # Where in an item of which size each n-gram stands.
        spots = np.unique(np.stack([hashes, (at - found.first[owner]).astype(np.uint64), self.size[owner].astype(np.uint64)], 1), axis=0)
        self.anchors, self.offset, self.length = spots[:, 0], spots[:, 1].astype(np.int64), spots[:, 2].astype(np.int64)

    @staticmethod
    def _keys(bits: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        values = np.packbits(bits.reshape(-1, BLOCK_BITS), axis=1).ravel()
        return ((int(size), block, int(v)) for block, v in enumerate(values))

    def near(self, grams: np.ndarray, size: int) -> list[int]:
        """The items of ``size`` words whose fingerprint is within ``RADIUS``."""
        bits = fingerprint(grams)
        seen = {i for key in self._keys(bits, size) for i in self.blocks.get(key, ())}
        return [i for i in sorted(seen) if (self.prints[i] != bits).sum() <= RADIUS]

    def search(self, texts: arrays.Texts, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(document, item, similarity, first word, number of words) of all
        windows that are at least so similar to an item."""
        found = arrays.words(texts, SEPARATOR)
        at, hashes = arrays.windows(found, self.words)
        low, high = np.searchsorted(self.anchors, hashes, "left"), np.searchsorted(self.anchors, hashes, "right")
        hits = np.flatnonzero(high > low)
        times = (high - low)[hits]
        spot = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[hits], times)
        doc = np.repeat(found.doc[at[hits]], times)
        begin = np.repeat(at[hits], times) - self.offset[spot]
        size = np.minimum(self.length[spot], np.diff(found.first)[doc])
        begin = np.clip(begin, found.first[doc], found.first[doc + 1] - size)
        for d, b, length in np.unique(np.stack([doc, begin, self.length[spot]], 1), axis=0):
            end = min(b + length, found.first[d + 1]) - self.words + 1
            grams = hashes[slice(*np.searchsorted(at, [b, end]))]
            for item in self.near(grams, length):
                alike = similarity(grams, self.grams[item])
                if alike >= least:
                    yield int(d), item, alike, int(b - found.first[d]), int(length)


def searchable(ids: list, texts: list[str], words: int) -> list[Items]:
    """The items by the length of their n-grams: ``words``, or all the words of a
    shorter item, which then only matches as a whole."""
    lengths = np.minimum(np.diff(_read(ids, texts).first), words)
    groups = [(int(n), np.flatnonzero(lengths == n)) for n in np.unique(lengths) if n]
    return [Items([ids[i] for i in at], [texts[i] for i in at], n) for n, at in groups]


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block: int = 20_000,
) -> DataFrame:
    """The benchmark items that occur in every document.

    Words are runs of letters and digits, in lower case. Returns one row per
    input row: ``id_col`` and ``matches``, an array of (item, similarity, first
    word, words), one entry for an item's best window. Null and empty texts have
    none. An item of fewer than ``words`` words matches where all its words stand
    in a row; items without words match nothing. Repeated items match alike.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (items, item_col)))
    matches = f"array<struct<item:{item_kind},similarity:double,first_word:long,words:long>>"
    items = items.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).where("text is not null")
    rounds = max(1, -(-items.count() // block))
    zero = F.lit(0).cast("long")
    out = docs.select(
        F.col(id_col).alias("doc"), zero.alias("id"), zero.alias("row"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
        F.expr(f"cast(array() as {matches})").alias("matches"),
    )
    for number in range(rounds):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(rounds)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=number == rounds - 1) -> Iterator[pa.RecordBatch]:
            groups = searchable(*shared.value, words)
            for texts, batch in arrays.slices(batches):
                best: dict[tuple[int, int, int], tuple] = {}
                for group, known in enumerate(groups):
                    for doc, item, *window in known.search(texts, least):
                        best[doc, group, item] = max(best.get((doc, group, item), (0.0,)), tuple(window))
                added = batch.column("matches")
                if best:
                    lists = added.to_pylist()
                    for (doc, group, item), window in sorted(best.items()):
                        lists[doc].append(dict(zip(("item", "similarity", "first_word", "words"), (groups[group].ids[item], *window), strict=True)))
                    added = pa.array(lists, added.type)
                text = pa.nulls(len(added), pa.string()) if last else batch.column("text")
                yield pa.record_batch([*batch.columns[:3], text, added], names=batch.schema.names)

        out = out.mapInArrow(run, f"doc {kind}, id long, row long, text string, matches {matches}")
    return out.select(F.col("doc").alias(id_col), "matches")


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Ids may
    be null or repeated."""
    keyed = docs.withColumn("_row", blocks.row_key(id_col, text_col))
    found = benchmark_matches(keyed, items, id_col="_row", text_col=text_col, **options).where("size(matches) > 0")
    return keyed.join(found.select("_row").distinct(), "_row", "left_anti").drop("_row")
