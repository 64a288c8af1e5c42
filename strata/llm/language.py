"""Language identification with a bidirectional gated recurrent network.

The network reads the bytes of a word in both directions, gives every byte a
probability for each language, and a document's probability is the mean over
all bytes of its words. State starts anew at each word, so a word's result
does not depend on its place: each distinct word of a stretch of text is run
once and counts as often as it occurs. Training is plain backpropagation
through time on words drawn from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays

#: Longer words are read in pieces of this many bytes.
LONGEST = 24
UNKNOWN = "und"

#: Bytes that can belong to a letter: A-Z, a-z and all of a multi-byte character.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


class Network(NamedTuple):
    """Weights, each with a leading axis for the two directions: byte inputs
    and recurrent weights of the update, reset and candidate gates; then the
    output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, hidden: int, languages: int, dice: np.random.Generator) -> Network:
        shapes = ((2, 256, 3 * hidden), (2, hidden, 3 * hidden), (2, hidden, languages))
        return cls(*[(dice.normal(size=s) * 0.3).astype(np.float32) for s in shapes], np.zeros(languages, np.float32))


def _both_ways(words: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as (step, direction, word), the steps that exist, and for each
    step the step at which the other direction reads the same byte."""
    steps = np.arange(words.shape[1])[:, None]
    real = steps < length
    mirror = np.where(real, length - 1 - steps, 0)
    return np.stack([words.T, np.take_along_axis(words.T, mirror, 0)], 1), real, mirror


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def forward(net: Network, words: np.ndarray, length: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Language probabilities of every byte, (step, word, language). ``words``
    has one row of bytes per word, filled up after its ``length``."""
    data, real, mirror = _both_ways(words, length)
    h = net.recurrent.shape[1]
    state = np.zeros((2, len(words), h), np.float32)
    states = np.empty((len(data), 2, len(words), h), np.float32)
    for t, now in enumerate(data):
        x = np.stack([net.inputs[0][now[0]], net.inputs[1][now[1]]])
        u = state @ net.recurrent
        gates = _sigmoid(x[..., : 2 * h] + u[..., : 2 * h])
        update, reset = gates[..., :h], gates[..., h:]
        candidate = np.tanh(x[..., 2 * h :] + reset * u[..., 2 * h :])
        if trace is not None:
            trace.append((state, update, reset, candidate, u[..., 2 * h :]))
        state = np.where(real[t][None, :, None], update * state + (1 - update) * candidate, state)
        states[t] = state
    back = np.take_along_axis(states[:, 1], mirror[..., None], 0)
    logits = states[:, 0] @ net.output[0] + back @ net.output[1] + net.bias
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    if trace is not None:
        trace.append((data, real, mirror, states[:, 0], back))
    return odds / odds.sum(-1, keepdims=True) * real[..., None]


def gradients(net: Network, words: np.ndarray, length: np.ndarray, label: np.ndarray) -> tuple[float, Network]:
    """Mean cross-entropy over all bytes and its gradient, through time."""
    trace: list = []
    chance = forward(net, words, length, trace)
    data, real, mirror, ahead, back = trace.pop()
    n = real.sum()
    loss = -np.log(np.maximum(np.take_along_axis(chance, label[None, :, None], 2)[..., 0][real], 1e-9)).sum() / n
    error = chance.copy()
    error[:, np.arange(len(words)), label] -= real
    error /= n
    grad = Network(*[np.zeros_like(x) for x in net])
    grad.output[0] += np.einsum("tbh,tbk->hk", ahead, error)
    grad.output[1] += np.einsum("tbh,tbk->hk", back, error)
    grad.bias[:] = error.sum((0, 1))
    arriving = np.stack([error @ net.output[0].T, np.take_along_axis(error, mirror[..., None], 0) @ net.output[1].T], 1)
    arriving *= real[:, None, :, None]
    h = net.recurrent.shape[1]
    carried = np.zeros_like(trace[0][0])
    for t in range(len(data) - 1, -1, -1):
        state, update, reset, candidate, inner = trace[t]
        there = real[t][None, :, None]
        d = (carried + arriving[t]) * there
        d_candidate = d * (1 - update) * (1 - candidate**2)
        d_update = d * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * inner * reset * (1 - reset)
        d_u = np.concatenate([d_update, d_reset, d_candidate * reset], 2)
        d_x = np.concatenate([d_update, d_reset, d_candidate], 2)
        for way in (0, 1):
            one_hot = data[t, way]
            order = np.argsort(one_hot, kind="stable")
            heads = np.flatnonzero(np.diff(one_hot[order], prepend=-1))
            grad.inputs[way][one_hot[order][heads]] += np.add.reduceat(d_x[way][order], heads)
        grad.recurrent[:] += state.transpose(0, 2, 1) @ d_u
        carried = np.where(there, d * update + d_u @ net.recurrent.transpose(0, 2, 1), carried)
    return float(loss), grad


def train(words: list[bytes], labels: np.ndarray, languages: int, hidden: int = 16, steps: int = 900, batch: int = 384, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to single words by Adam on batches of words of like length."""
    dice = np.random.default_rng(seed)
    net = Network.fresh(hidden, languages, dice)
    length = np.array([len(w) for w in words])
    order = np.argsort(length, kind="stable")
    table = np.zeros((len(words), LONGEST), np.uint8)
    for i, w in enumerate(words):
        table[i, : len(w)] = np.frombuffer(w, np.uint8)
    first, second = ([np.zeros_like(x) for x in net] for _ in range(2))
    for step in range(1, steps + 1):
        at = dice.integers(0, max(1, len(words) - batch + 1))
        own = order[at : at + batch]
        _, grad = gradients(net, table[own, : length[own].max()], length[own], labels[own])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for x, g, m, v in zip(net, grad, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _spelled(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words with letters in a stretch of text, cut to at most
    ``LONGEST`` bytes: their bytes and lengths; and for every occurrence its
    document and the number of its word."""
    found = arrays.words(texts)
    letters = np.append(0, np.cumsum(LETTER[texts.data]))
    keep = letters[found.end] > letters[found.begin]
    begin, end, doc = found.begin[keep], found.end[keep], found.doc[keep]
    pieces = -(-(end - begin) // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end, doc = np.repeat(begin, pieces) + nth * LONGEST, np.repeat(end, pieces), np.repeat(doc, pieces)
    end = np.minimum(end, begin + LONGEST)
    _, one, word = np.unique(arrays.span_hashes(arrays.prefix_hashes(texts.data), begin, end), return_index=True, return_inverse=True)
    length = (end - begin)[one]
    at = begin[one][:, None] + np.arange(LONGEST)
    spelled = np.where(np.arange(LONGEST) < length[:, None], np.append(texts.data, np.zeros(LONGEST, np.uint8))[at], 0)
    return spelled, length, doc, word, one


def pooled(net: Network, texts: arrays.Texts) -> np.ndarray:
    """Mean language probabilities over the bytes of each document's words;
    zeros for a document without any."""
    spelled, length, doc, word, _ = _spelled(texts)
    languages = len(net.bias)
    sums = np.zeros((len(length), languages))
    order = np.argsort(length, kind="stable")
    for first in range(0, len(order), 512):  # few enough that the states stay in the cache
        own = order[first : first + 512]
        sums[own] = forward(net, spelled[own, : length[own].max()], length[own]).sum(0)
    n = len(texts.ids)
    total = np.column_stack([np.bincount(doc, sums[word, k], n) for k in range(languages)])
    return total / np.maximum(np.bincount(doc, length[word], n), 1)[:, None]


class Identifier(NamedTuple):
    languages: list[str]
    net: Network | None


def learn(labelled: DataFrame, per_language: int = 1500, words_each: int = 40, text_col: str = "text", lang_col: str = "lang", seed: int = 7) -> Identifier:
    """Learn from the documents with a language. At most about ``per_language``
    documents of each language, chosen by a hash of their text, give up to
    ``words_each`` words spread over the whole text; only those reach the driver."""
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Identifier([], None)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in arrays.slices(batches):
            spelled, length, doc, word, _ = _spelled(texts)
            each = np.bincount(doc, minlength=len(texts.ids))
            nth = np.arange(len(doc)) - (np.cumsum(each) - each)[doc]
            own = np.flatnonzero(nth % np.maximum(1, each[doc] // words_each) == 0)
            cells = [spelled[w, : length[w]].tobytes() for w in word[own]]
            yield pa.record_batch([pa.array(cells, pa.binary()), batch.column("lang").take(pa.array(doc[own]))], names=["word", "lang"])

    zero = F.lit(0).cast("long")
    words = drawn.select(zero.alias("id"), zero.alias("row"), "text", "lang").mapInArrow(run, "word binary, lang string")
    sample = words.groupBy("word", "lang").count().toPandas().sort_values(["word", "lang"])
    if sample.empty:
        return Identifier([], None)
    place = {lang: i for i, lang in enumerate(languages)}
    return Identifier(languages, train([bytes(w) for w in sample["word"]], sample["lang"].map(place).to_numpy(), len(languages), seed=seed))


def identify(docs: DataFrame, known: Identifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text: ``id_col``, ``lang_pred`` and
    ``score`` (its mean probability). Null texts and texts without letters are
    ``und`` with score 0, as is everything if no language was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, net = shared.value
        for texts, batch in arrays.slices(batches, 16 << 20):
            chance = pooled(net, texts) if languages else np.zeros((len(texts.ids), 1))
            letters = np.append(0, np.cumsum(LETTER[texts.data] & (texts.data < 128)))[texts.starts]
            some = np.diff(letters) > 0
            for i in np.flatnonzero(~some & (chance.max(1) > 0)):
                some[i] = any(map(str.isalpha, batch.column("text")[int(i)].as_py()))
            some &= bool(languages)
            best = [languages[k] if s else UNKNOWN for k, s in zip(chance.argmax(1), some, strict=True)]
            yield pa.record_batch([batch.column("id0"), pa.array(best, pa.string()), pa.array(chance.max(1) * some)], names=[id_col, "lang_pred", "score"])

    zero = F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).alias("id0"), zero.alias("id"), zero.alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
