"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a Viterbi pass keeps, for each position, the best score and how many
pieces it takes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.arrays import chunks

VOCABULARY = "piece_bpe_32k.model"
#: How much worse than the least likely piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
_BLANK = "▁"
_REMEMBERED = 1_000_000


def read_vocabulary(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """Text pieces and scores of a SentencePiece model, by default that in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


class Counter:
    """Counts pieces of the best segmentation; of equal ones, that whose last piece begins first.

    Blanks are written as U+2581, with one put before the text.  A character
    that no piece can cover alone may stand as unknown and counts as its UTF-8
    bytes.  Scores are added in double precision; whole-number scores make
    the sums, and so the ties, exact.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        if any(re.search(f"[^{_BLANK}]{_BLANK}|\n", piece) for piece, _ in vocabulary):
            raise ValueError("pieces that go on after a word's end, or hold line breaks, aren't supported")
        self._found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._found.add_word(piece, (len(piece), score))
        self._found.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # no piece spans a word's end or a line break, so these parts are counted on their own
        self._parts = re.compile(" *[^ \n]+|\n| +").findall
        self._known: dict[str, int] = {}

    def _count_part(self, part: str) -> int:
        part = part.replace(" ", _BLANK)
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(part)
        ending: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, piece in self._found.iter(part):
            ending[end].append(piece)
        for end, pieces in enumerate(ending):
            top = None
            for length, score in pieces:  # the longest first
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1)
            if part[end] not in self._single:
                before = best[end]
                if top is None or before[0] + self._unknown > top[0]:
                    top = (before[0] + self._unknown, before[1] + len(part[end].encode()))
            best[end + 1] = top
        return best[-1][1]

    def count(self, text: str) -> int:
        known, total = self._known, 0
        for part in self._parts(" " + text) if text else ():
            n = known.get(part)
            if n is None:
                n = self._count_part(part)
                if len(part) < 64:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[part] = n
            total += n
        return total


@lru_cache(1)
def counter_of(vocabulary: tuple[tuple[str, float], ...]) -> Counter:
    """One counter for all tasks that a Python worker runs."""
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """(doc_id, n_tokens) for every row; null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for batch in chunks(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array([counter.count(t or "") for t in batch.column("text").to_pylist()], pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
