"""Token counts under a unigram vocabulary, without making the tokens.

A text's best segmentation maximises the sum of its pieces' scores. An
Aho-Corasick automaton finds every vocabulary piece in a stretch of text, and
dynamic programming over the positions carries only the best score and the
number of pieces. No piece crosses from a word into the space before the next,
so each stretch of spaces and word is counted once and its count reused.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Stretches in each half of a worker's memory of counts.
REMEMBERED = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]


class Counter:
    """Counts the pieces of a text's best segmentation.

    Ties are decided as unigram tokenizers do: positions are relaxed from left
    to right and only a strictly better score replaces an earlier one, so of
    equal scores the longest last piece wins. A character without a piece of
    its own scores ``UNKNOWN_PENALTY`` below the worst piece and falls back to
    its UTF-8 bytes, one token each.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece holds a space after other characters")
        # Line breaks and tabs that no piece contains end a stretch as well.
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece, _ in pieces))
        self.stretch = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of ``text`` after a leading space is added; 0 for null or empty."""
        if not text:
            return 0
        total, look = 0, self.known.get
        for part in self.stretch.findall(SPACE + text.replace(" ", SPACE)):
            found = look(part)
            if found is None:
                found = self._remember(part)
                look = self.known.get
            total += found
        return total

    def _remember(self, part: str) -> int:
        """Count a stretch, or recall it from the older half of the memory. A
        full memory drops only what was not asked for since it last was full."""
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        found = self.older.get(part)
        if found is None:
            found = self._pieces(part)
        self.known[part] = found
        return found

    def _pieces(self, part: str) -> int:
        n, unknown = len(part), self.unknown
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        top, count, single, end = 0.0, 0, True, 0

        def settle(until: int) -> None:
            """Fix the position just read, and those before ``until`` that no piece ends at."""
            nonlocal top, count, single, end
            while end < until:
                if not single and (top is None or best[end - 1] + unknown > top):
                    top, count = best[end - 1] + unknown, pieces[end - 1] + len(part[end - 1].encode())
                best[end], pieces[end] = top, count
                top, count, single, end = None, 0, False, end + 1

        for last, (size, score) in self.automaton.iter(part):  # of one end, the longest piece comes first
            if last >= end:
                settle(last + 1)
            begin = last + 1 - size
            if top is None or best[begin] + score > top:
                top, count = best[begin] + score, pieces[begin] + 1
            single = single or size == 1
        settle(n + 1)
        return pieces[n]


_counters: dict[str, Counter] = {}


def _counter(name: str, pieces: Callable[[], list[tuple[str, float]]]) -> Counter:
    """The counter of this worker process, which keeps its memory from task to
    task; that of another vocabulary is dropped."""
    if name not in _counters:
        _counters.clear()
        _counters[name] = Counter(pieces())
    return _counters[name]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every document: ``id_col`` and ``n_tokens``.

    Null and empty texts have none; repeated rows are counted each; an empty
    table gives an empty result.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(pieces), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name, lambda: shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64())], names=[id_col, "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long"
    return rows.mapInArrow(run, schema)
