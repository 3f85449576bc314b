"""Byte-pair encoding as a stream: tokens leave as soon as later text can't change them.

A merge list bounds how far ahead a token's shape can depend on the text.  The
encoder works out that distance once, encodes a window of a piece and emits the
tokens that lie farther than it from the window's end.  So a piece of any length
needs one window of memory.  Decoding feeds token bytes to a UTF-8 state machine
that holds back an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import chunks

TOKENIZER = "word_bpe_49k.json"
#: Strings below 64 characters that a codec remembers, each with its ids: about 60 MB.
_CACHED = 250_000
_BLOCK = 1 << 16
_NEVER = 1 << 60


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols before an unknown continuation a token may still change.

    A merge is undone from the right only by an earlier merge whose string
    begins within its own, which in turn may hang on a still earlier one.  The
    longest such chain of overlapping strings is the bound.
    """
    reach: dict[str, int] = {}  # by beginning: the farthest that an earlier chain goes beyond it
    longest = 1
    for left, right in merges:
        whole = left + right
        beyond = max((reach.get(whole[i:], 0) for i in range(1, len(whole))), default=0)
        longest = max(longest, len(whole) + beyond)
        for i in range(1, len(whole)):
            reach[whole[:i]] = max(reach.get(whole[:i], 0), len(whole) - i + beyond)
    return longest


class Codec:
    """Encoder and decoder for a tokenizer file with a byte-level BPE model."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self._ids = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {m: i for i, m in enumerate(merges)}
        plain = [(a, b.removesuffix(self._suffix) if self._suffix else b) for a, b in merges]
        self.lookahead = sufficient_lookahead(plain)
        self._alphabet = dict(enumerate(byte_alphabet()))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_at = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        steps = spec.get("normalizer") or {}
        self._normalizers = steps.get("normalizers", [steps] if steps else [])
        steps = spec["pre_tokenizer"]
        splits = [s for s in steps.get("pretokenizers", [steps]) if s["type"] == "Split"]
        self._normalizers = [s | {"compiled": regex.compile(s["pattern"]["Regex"])} if s["type"] == "Replace" else s for s in self._normalizers]
        unknown = {s["type"] for s in self._normalizers} - {"NFC", "Replace", "Lowercase"}
        if unknown or len(splits) != 1 or not splits[0]["invert"] or splits[0]["behavior"] != "Removed":
            raise ValueError("only tokenizers that keep the matches of one split pattern are supported")
        self._pieces = regex.compile(splits[0]["pattern"]["Regex"])
        if self._pieces.search(" "):
            raise ValueError("only tokenizers whose pieces hold no blanks are supported")
        spelled = {i: t for t, i in self._ids.items()} | {i: t for t, i in self._special.items()}
        # with a byte-level decoder tokens are joined as bytes, without a decoder as words
        self._joint = b"" if spec.get("decoder") else b" "
        back = {c: b for b, c in self._alphabet.items()}
        as_bytes = (lambda t: bytes(back[c] for c in t)) if spec.get("decoder") else str.encode
        self._spelled = np.empty(max(spelled) + 1, dtype=object)
        for i, t in spelled.items():
            self._spelled[i] = t.encode() if t in self._special else as_bytes(t)
        self._packed = {t: i.to_bytes(4, "little") for t, i in self._ids.items()}
        self._known_words: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

    def normalize(self, text: str) -> str:
        for step in self._normalizers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = step["compiled"].sub(step["content"], text)
            else:
                text = text.replace("Σ", "σ").lower()  # letter by letter, without a final form
        return text

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the earliest merge of the list, from the left, until none is left."""
        if len(symbols) > 64:
            return self._merge_long(symbols)
        rank = self._rank.get
        ranks = [rank(p, _NEVER) for p in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            symbols[i] += symbols[i + 1]
            del symbols[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), _NEVER)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), _NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a queue of pairs, for windows of many symbols."""
        rank, n = self._rank.get, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := rank(p, _NEVER)) < _NEVER]
        heapq.heapify(queue)
        while queue:
            _, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank(pair := (symbols[a], symbols[b]), _NEVER)) < _NEVER:
                    heapq.heappush(queue, (r, a, pair))
        return [t for t in symbols if t]

    def stream_piece(self, symbols: str) -> Iterator[str]:
        """Tokens of one piece, in windows that hold a few times the lookahead."""
        at, window = 0, 4 * self.lookahead
        while len(symbols) - at > window:
            sure = at + window - self.lookahead
            for token in self._merge(list(symbols[at : at + window])):
                if at + len(token) > sure:
                    break
                yield token
                at += len(token)
        rest = list(symbols[at:])
        rest[-1] += self._suffix
        yield from self._merge(rest)

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._known_pieces.get(piece)
        if ids is None:
            symbols = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self._alphabet)
            ids = b"".join([self._packed[t] for t in self.stream_piece(symbols)])
            self._remember(self._known_pieces, piece, ids)
        return ids

    def _encode_word(self, word: str) -> bytes:
        ids = b"".join(map(self._encode_piece, self._pieces.findall(self.normalize(word))))
        self._remember(self._known_words, word, ids)
        return ids

    @staticmethod
    def _remember(known: dict[str, bytes], text: str, ids: bytes) -> None:
        """Keep results for short strings, in bounded memory."""
        if len(text) < 64:
            if len(known) >= _CACHED:
                known.clear()
            known[text] = ids

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text as little-endian 32-bit integers, word by word."""
        known = self._known_words.get
        for i, part in enumerate(self._special_at.split(text) if self._special_at else [text]):
            if i % 2:
                yield self._special[part].to_bytes(4, "little")
                continue
            for word in part.replace("\n", " ").split(" "):
                ids = known(word)
                yield self._encode_word(word) if ids is None else ids

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of the ids in parts; a character split between tokens waits for its rest."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), _BLOCK):
            block = self._joint.join(self._spelled[ids[at : at + _BLOCK]])
            yield state.decode(self._joint * (at > 0) + block)
        yield state.decode(b"", final=True)


@lru_cache(1)
def codec_of(spec: str) -> Codec:
    """One codec for all tasks that a Python worker runs."""
    return Codec(json.loads(spec))


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """Encode every text, decode the ids again: doc_id, ids, n_tokens, decoded and both hashes.

    ``spec`` is the tokenizer's JSON.  ids are packed as little-endian 32-bit
    integers.  Null texts count as empty, whose ids and text are empty;
    repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in chunks(batches):
            packed = [b"".join(codec.encode(t or "")) for t in batch.column("text").to_pylist()]
            texts = ["".join(codec.decode(np.frombuffer(p, "<u4"))) for p in packed]
            digest = lambda x: hashlib.sha256(x).hexdigest()
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(texts, pa.string()),
                pa.array(map(digest, packed), pa.string()), pa.array([digest(t.encode()) for t in texts], pa.string()),
            ], ["doc_id", "ids", "n_tokens", "decoded", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, n_tokens long, decoded string, ids_sha256 string, decoded_sha256 string")


def tokenizer_spec(path: str | None = None) -> str:
    """A tokenizer's JSON, by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of the ids and of the decoded text of every document."""
    return encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_spec()).drop("ids", "decoded")


def encoded(docs: DataFrame, spec: str) -> DataFrame:
    """Documents with token_ids and token_count after the columns they came with, replacing any of those names."""
    docs = docs.drop("token_ids", "token_count")
    packed = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return encode_and_decode(packed, spec).select("doc_id.*", F.col("ids").alias("token_ids"), F.col("n_tokens").alias("token_count"))
