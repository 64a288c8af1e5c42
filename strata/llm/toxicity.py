"""Toxicity by the nearest labelled examples.

The words and word stems that tell toxic examples from others form a
vocabulary, over which every text is a TF-IDF vector. A text's nearest examples by cosine vote on it,
the nearer the heavier, and a calibration turns votes into rates of toxic
examples. The examples lie in an inverted index whose postings are cut into
blocks; the largest weights of a block bound the similarity of everything in
it, so most blocks are never read and the neighbours found are exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.quality import isotonic
from strata.session import stage

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word that make a stem.
STEMS = (4, 6)
#: Weight of a mark that every vector holds. It makes texts with one word of
#: the vocabulary differ from those with many, as angles alone would not.
COMMON = 10.0
#: How much higher the odds of being toxic must be with a term than over all.
LIFT = 3.0
#: Examples in one block of the index.
BLOCK = 64
#: Added to a neighbour's distance before its vote is divided by it.
SOFTEN = 0.05
#: Vectors whose scores a task remembers.
REMEMBERED = 100_000


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    return WORD.findall(text.lower()) if text else []


def terms_of(word: str) -> list[str]:
    """A word and its stems, in which its inflected and compound forms meet."""
    return [word, *[word[:size] + "-" for size in STEMS if len(word) > size]]


def sampled(labels: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """About ``most`` of the labelled rows, chosen by a hash of the id; all, if there are no more."""
    share = most / max(labels.count(), 1)
    return labels if share >= 1 else labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Examples to learn from: ``id``, ``text`` and ``label`` of about ``most``
    documents. ``labels`` has ``id_col`` and ``label`` (0 or 1; null rows are
    left out). The sample bounds the labels, which therefore are broadcast, and
    the texts of all other documents stay where they are."""
    known = sampled(labels.where("label is not null").select(id_col, F.col("label").cast("int").alias("label")), most, id_col)
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).join(F.broadcast(known), id_col).withColumnRenamed(id_col, "id")


class Index(NamedTuple):
    """Examples with equal vectors are one entry, which keeps their number
    ``count``, the toxic ones among them and one example's id. Postings are
    ordered by word and entry; those of word w in block b are
    ``at[w, b]:at[w, b + 1]``, and ``top[w, b]`` is their largest weight."""

    words: dict[str, int]
    idf: np.ndarray
    count: np.ndarray
    toxic: np.ndarray
    ids: pa.Array
    entry: np.ndarray
    weight: np.ndarray
    at: np.ndarray
    top: np.ndarray
    rest: float
    knots: np.ndarray
    rates: np.ndarray

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Words and unit-length TF-IDF weights."""
        words = np.array(sorted(counts))
        weights = (1 + np.log([counts[w] for w in words])) * self.idf[words]
        return words, weights / np.linalg.norm(weights)

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of highest cosine and their cosines, equal ones by number."""
        bounds = weights @ self.top[words] * (1 + 1e-9)
        entries, found = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(found) == k and bounds[block] < found[-1]):
                break
            similar = np.zeros(BLOCK)
            for word, weight in zip(words, weights, strict=True):
                own = slice(self.at[word, block], self.at[word, block + 1])
                similar[self.entry[own] - block * BLOCK] += weight * self.weight[own]
            some = np.flatnonzero(similar)
            entries, found = np.append(entries, some + block * BLOCK), np.append(found, similar[some])
            best = np.lexsort((entries, -found))[:k]
            entries, found = entries[best], found[best]
        return entries, np.minimum(found, 1.0)

    def vote(self, entries: np.ndarray, similar: np.ndarray, but: tuple[int, int] = (-1, 0)) -> float:
        """The toxic share of the neighbours, each weighed by its nearness.
        ``but`` is the entry and label of one example that has no vote."""
        near, own = 1 / (1 - similar + SOFTEN), entries == but[0]
        total = near @ (self.count[entries] - own)
        return float(near @ (self.toxic[entries] - own * but[1]) / total) if total else self.rest


def _association(toxic: Column, other: Column, n_toxic: int, n_other: int) -> Column:
    """How surely a word prefers toxic examples (the G statistic of the two by
    two table; 0 where it hardly prefers them)."""
    n = n_toxic + n_other
    cells = [
        (toxic, toxic + other, n_toxic), (other, toxic + other, n_other),
        (n_toxic - toxic, n - toxic - other, n_toxic), (n_other - other, n - toxic - other, n_other),
    ]
    terms = [F.when(seen > 0, seen * F.ln(seen * F.lit(float(n)) / (row * F.lit(float(max(column, 1)))))).otherwise(0.0) for seen, row, column in cells]
    return F.when(toxic * n_other > LIFT * other * n_toxic, 2 * sum(terms[1:], terms[0])).otherwise(0.0)


def _vocabulary(examples: DataFrame, n_toxic: int, n_other: int, most: int) -> list[str]:
    """Words that prefer toxic examples more surely than chance would let one
    word of them all. Copies of a text prove a word only once: each document
    names the neighbours of one occurrence, chosen by hash and so mostly alike
    in near copies, and a word counts as often as these differ."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                held[label > 0].update({t for w in set(words_of(text)) for t in terms_of(w)})
            words = list(held[0] | held[1])
            yield pa.record_batch([pa.array(words, pa.string()), *[pa.array([x[w] for w in words], pa.int64()) for x in held]], names=["word", "other", "toxic"])

    counts = stage(examples.mapInArrow(seen, "word string, other long, toxic long").groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    least = 2 * np.log(max(counts.count(), 2))
    sure = _association(F.col("toxic"), F.col("other"), n_toxic, n_other)
    found = counts.where(sure >= least).orderBy(sure.desc(), "word").limit(most).collect()
    wanted = examples.sparkSession.sparkContext.broadcast({r.word for r in found})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = set()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words, first = ["", *words_of(text), ""], {}
                for i in range(1, len(words) - 1):
                    for term in wanted.value.intersection(terms_of(words[i])):
                        beside = crc32(f"{words[i - 1]} {words[i + 1]}".encode())
                        first[term] = min(beside, first.get(term, beside))
                places |= {(word, beside, label) for word, beside in first.items()}
            columns = list(zip(*places, strict=True)) or [[], [], []]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int32()), strict=True)], names=["word", "beside", "label"])

    apart = examples.mapInArrow(between, "word string, beside long, label int").distinct().groupBy("word").agg(
        F.count_if(F.col("label") > 0).alias("toxic_places"), F.count_if(F.col("label") <= 0).alias("other_places"))
    sure = _association(F.least("toxic", "toxic_places"), F.least("other", "other_places"), n_toxic, n_other)
    kept = apart.join(F.broadcast(examples.sparkSession.createDataFrame(found, counts.schema)), "word").where(sure >= least)
    return sorted(r.word for r in kept.select("word").collect())


def _counted(text: str | None, words: dict[str, int]) -> dict[int, int]:
    """How often each term of the vocabulary stands in a text, and the mark that
    all such texts share; nothing for a text without any."""
    found: dict[int, int] = {}
    for word, n in Counter(words_of(text)).items():
        for term in terms_of(word):
            if term in words:
                found[words[term]] = found.get(words[term], 0) + n
    return found | {0: 1} if found else found


def learn(examples: DataFrame, k: int = 15, most_words: int = 1000) -> Index:
    """Index examples with ``id``, ``text`` and ``label`` (see ``labelled``).

    The examples are a bounded sample; what reaches the driver are the word
    counts of those that hold a word of the vocabulary. Without examples, or
    without toxic ones, the index is empty and every text gets one score.
    """
    examples = stage(examples.repartition(examples.sparkSession.sparkContext.defaultParallelism))
    totals = {r.label > 0: r["count"] for r in examples.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    n_toxic, n_other = totals.get(True, 0), totals.get(False, 0)
    words = {w: i for i, w in enumerate(["", *(_vocabulary(examples, n_toxic, n_other, most_words) if n_toxic and n_other else [])])}
    kind = examples.schema["id"].dataType.simpleString()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, sorted(_counted(text.as_py(), words).items())) for i, text in enumerate(batch.column("text"))]
            rows = [(i, pairs) for i, pairs in rows if pairs]
            at = pa.array([i for i, _ in rows], pa.int64())
            lists = [pa.array([[pair[side] for pair in pairs] for _, pairs in rows], pa.list_(pa.int32())) for side in (0, 1)]
            yield pa.record_batch([batch.column("id").take(at), batch.column("label").take(at), *lists], names=["id", "label", "words", "counts"])

    held = examples.select("id", "label", "text").mapInArrow(vectors, f"id {kind}, label int, words array<int>, counts array<int>").toArrow()
    rows = [tuple(zip(own, counts, strict=True)) for own, counts in zip(held.column("words").to_pylist(), held.column("counts").to_pylist(), strict=True)]
    index, vectors = _indexed(words, rows, held.column("label").to_pylist(), held.column("id").combine_chunks(), (n_toxic, n_other))
    return _calibrated(examples.sparkSession, index, vectors, k) if vectors else index


def _indexed(words: dict[str, int], rows: list[tuple], labels: list[int], ids: pa.Array, totals: tuple[int, int]) -> tuple[Index, list[tuple]]:
    """The index of examples given as (word, count) pairs, and the vector of each
    entry; ``totals`` also count the toxic and other examples without any word."""
    entries: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, -1])
    names = [str(x) for x in ids.to_pylist()]
    for row, (vector, label) in enumerate(zip(rows, labels, strict=True)):
        entry = entries[vector]
        entry[0] += 1
        entry[1] += label > 0
        entry[2] = row if entry[2] < 0 or names[row] < names[entry[2]] else entry[2]
    vectors = sorted(entries)  # like vectors come together, which keeps the bounds of blocks low
    count, toxic = (np.array([entries[v][i] for v in vectors], float) for i in (0, 1))
    rest = (totals[0] - toxic.sum() + 0.5) / (sum(totals) - count.sum() + 1)
    df = np.bincount([w for v in vectors for w, _ in v], [entries[v][0] for v in vectors for _ in v], len(words))
    idf = 1 + np.log((1 + sum(totals)) / (1 + df))
    idf[0] = COMMON
    shown = ids.take(pa.array([entries[v][2] for v in vectors], pa.int64()))
    index = Index(words, idf, count, toxic, shown, *_postings(vectors, idf), rest, np.array([0.0]), np.array([rest]))
    return index, vectors


def _postings(vectors: list[tuple], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries, weights, block bounds and block maxima of the inverted index."""
    entry = np.array([e for e, v in enumerate(vectors) for _ in v], np.int64)
    word = np.array([w for v in vectors for w, _ in v], np.int64)
    weight = (1 + np.log(np.array([n for v in vectors for _, n in v], float))) * idf[word]
    weight /= np.sqrt(np.bincount(entry, weight**2, len(vectors)))[entry]
    order = np.lexsort((entry, word))
    entry, word, weight = entry[order], word[order], weight[order]
    blocks = -(-len(vectors) // BLOCK)
    cell = word * blocks + entry // BLOCK
    bounds = np.searchsorted(cell, np.arange(len(idf) * blocks + 1))
    top = np.zeros(len(idf) * blocks)
    np.maximum.at(top, cell, weight)
    at = bounds[np.arange(len(idf))[:, None] * blocks + np.arange(blocks + 1)] if blocks else np.zeros((len(idf), 1), np.int64)
    return entry, weight, at, top.reshape(len(idf), blocks)


def _calibrated(spark: SparkSession, index: Index, vectors: list[tuple], k: int) -> Index:
    """Compare the vote on each example, made without itself, with its label."""
    shared = spark.sparkContext.broadcast((index, vectors))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = shared.value
        for batch in batches:
            out = []
            for e in batch.column("id").to_pylist():
                near = own.nearest(*own.vector(dict(held[e])), k)
                sizes = (own.count[e] - own.toxic[e], own.toxic[e])
                out += [(round(100 * own.vote(*near, (e, label))), float(size), float(size * label)) for label, size in enumerate(sizes) if size]
            yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], names=["vote", "count", "toxic"])

    entries = spark.range(0, len(vectors), numPartitions=spark.sparkContext.defaultParallelism)
    sums = entries.mapInArrow(votes, "vote long, count double, toxic double").groupBy("vote").agg(F.sum("count"), F.sum("toxic")).orderBy("vote").collect()
    vote, count, toxic = np.array([tuple(r) for r in sums]).T
    return index._replace(knots=vote / 100, rates=isotonic(toxic / count, count))


def score(docs: DataFrame, index: Index, k: int = 15, shown: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document from 0 to 1, higher where it is likelier toxic.

    Returns ``id_col``, ``score`` and the evidence: ``words`` and stems
    of the vocabulary in the text, the ids of up to ``shown`` nearest ``examples`` and the highest
    ``similarity``. A text without such words, a null or empty one included,
    gets the toxic rate of the examples without them, no evidence and
    similarity 0. Repeated rows are scored alike; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Index = shared.value
        names = list(own.words)
        known: dict[tuple, tuple] = {(): (own.rest, [], [], 0.0)}  # texts with equal vectors are compared once
        for batch in batches:
            out = []
            for text in batch.column("text"):
                key = tuple(sorted(_counted(text.as_py(), own.words).items()))
                if key not in known:
                    if len(known) > REMEMBERED:
                        known = {(): known[()]}
                    entries, similar = own.nearest(*own.vector(dict(key)), k)
                    rate = np.interp(own.vote(entries, similar), own.knots, own.rates) if len(entries) else own.rest
                    known[key] = float(rate), [names[w] for w, _ in key if w], entries[:shown].tolist(), float(similar.max(initial=0.0))
                out.append(known[key])
            rates, words, near, similar = zip(*out, strict=True) if out else ([], [], [], [])
            bounds = np.cumsum([0, *map(len, near)])
            examples = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), own.ids.take(pa.array([e for x in near for e in x], pa.int64())))
            cells = [batch.column("id"), pa.array(rates, pa.float64()), pa.array(words, pa.list_(pa.string())), examples, pa.array(similar, pa.float64())]
            yield pa.record_batch(cells, names=[id_col, "score", "words", "examples", "similarity"])

    example = index.ids.type
    listed = {pa.int64(): "long", pa.int32(): "int"}.get(example, "string")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double, words array<string>, examples array<{listed}>, similarity double")
