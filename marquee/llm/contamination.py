"""Benchmark passages in a corpus, reworded ones included.

Passages of the corpus are weighted word vectors over the benchmark's words.
One pass sketches their covariance with a random test matrix, from which a
Nystroem step gives the leading singular directions.  In that latent space each
passage is compared with all benchmark pieces; near ones are checked word by
word with a longest common subsequence and for the item's answer.

Short items would be lost among the other words of a passage.  A leak of one
holds at least one of its rarest words, so each of these in the corpus names a
stretch of about the item's length that is checked the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import Words, chunks

#: Words in a block; a passage is two neighbouring blocks, and benchmark items are cut into pieces of one block's length.
BLOCK = 24
DIMENSIONS, EXTRA = 64, 16
#: Cosine from which a passage is checked, and parts of an item's words that then have to recur in order.
NEAR, COPIED, REWORDED = 0.5, 0.75, 0.55
#: Items with fewer words are found by their rarest words.
SHORT = 16
#: Benchmark items that are searched for at once; more are searched in several turns.
ITEMS_AT_ONCE = 20_000
_SLOT_BITS = 22
_PARTS = 16
_SEEN = 2048


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class Items:
    """Benchmark items as numbered words; equal slots of the word hash share a number."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()), lower=True)
        slots, numbers = np.unique(_slots(words.hash), return_inverse=True)
        self.size = len(slots)
        self.number = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        self.number[slots] = np.arange(self.size)
        self.ids, self.words, self.answers, self.pieces = [], [], [], []
        stops = words.raw[words.end - 1] == ord(".")
        for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
            if a == b:
                continue
            breaks = a + np.flatnonzero(stops[a : b - 1]) + 1
            if b - a >= SHORT:
                self.pieces += [(len(self.ids), numbers[s : s + BLOCK]) for s in {*range(a, max(a, b - BLOCK) + 1, BLOCK), max(a, b - BLOCK)}]
            self.ids.append(ids[i])
            self.words.append(numbers[a:b])
            self.answers.append(numbers[breaks[-1] if len(breaks) else a : b])
        self._choose_topical()

    def _choose_topical(self) -> None:
        """Leave words of many items out of the vectors, unless a piece would keep too few."""
        spread = np.bincount(np.concatenate([np.unique(w) for w in self.words] or [[]]).astype(int), minlength=self.size)
        self.topical = spread <= max(5, len(self.ids) / 10)
        for _, piece in self.pieces:
            if self.topical[piece].sum() < 3:
                self.topical[piece] = True


class Passages:
    """The benchmark's words in a batch of documents, by block."""

    def __init__(self, batch: pa.RecordBatch, number: np.ndarray, topical: np.ndarray):
        words = Words(batch.column("text"), lower=True)
        counts = np.diff(words.offsets)
        blocks = -(-counts // BLOCK)
        self.first = np.concatenate([[0], np.cumsum(blocks)])
        row = words.row_of()
        at = self.first[row] + (np.arange(len(row)) - words.offsets[row]) // BLOCK
        found = number[_slots(words.hash)]
        known = found >= 0
        self.word, self.block = found[known], at[known]
        self.line, self.offsets, self.row_at = found, words.offsets, row
        self.n = int(self.first[-1])
        self.bounds = np.searchsorted(self.block, np.arange(self.n + 1))
        told = topical[self.word]
        self.topic, self.topic_block = self.word[told], self.block[told]
        self.row = np.repeat(np.arange(len(counts)), blocks)
        # the last block of a document joins none; it is a passage only if it is alone
        self.joins = np.zeros(self.n, dtype=bool)
        self.joins[:-1] = self.row[1:] == self.row[:-1]

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """Sum of the word vectors of every passage, by its first block."""
        total = np.zeros((self.n + 1, vectors.shape[1]), dtype=np.float32)
        starts = np.flatnonzero(np.diff(self.topic_block, prepend=-1))
        if len(starts):
            total[self.topic_block[starts]] = np.add.reduceat(vectors[self.topic], starts, axis=0)
        total[:-1][self.joins] += total[1:][self.joins]
        return total[:-1]


def word_weights(docs: DataFrame, words, size: int) -> np.ndarray:
    """Inverse corpus frequency of the benchmark's words, counted over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, all_words = np.zeros(size + 1, dtype=np.int64), 0
        for batch in chunks(batches):
            p = Passages(batch, *words.value)
            total[:size] += np.bincount(p.word, minlength=size)
            total[size] += p.n
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(size + 1)
    n[counted["word"]] = counted["n"]
    return np.log1p(n[size] / (1 + n[:size])).astype(np.float32)


def latent_basis(docs: DataFrame, words, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the weighted passages, as (words, DIMENSIONS).

    Each task adds A'(A W) over its passages for a random W; the sums are added
    by word in Spark.  Only this matrix, with a row for each benchmark word,
    comes back.
    """
    size, width = len(weights), min(DIMENSIONS + EXTRA, len(weights))
    test = np.random.default_rng(7).standard_normal((size, width)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((weights, weights[:, None] * test))
    edges = np.linspace(0, size, _PARTS + 1).astype(int)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, tested = shared.value
        total = np.zeros((size, width))
        for batch in chunks(batches):
            p = Passages(batch, *words.value)
            if not len(p.topic):
                continue
            y = p.sums(tested)
            alone = ~p.joins
            alone[1:] &= p.row[1:] != p.row[:-1]
            y[~(p.joins | alone)] = 0
            back = y.copy()
            back[1:][p.joins[:-1]] += y[:-1][p.joins[:-1]]
            order = np.argsort(p.topic, kind="stable")
            word = p.topic[order]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            total[word[starts]] += np.add.reduceat(back[p.topic_block[order]], starts, axis=0) * w[word[starts], None]
        yield pa.record_batch([pa.array(range(_PARTS), pa.int32()), pa.array([total[a:b].tobytes() for a, b in zip(edges, edges[1:])])], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(sums)
        yield pa.record_batch([pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["part", "sums"])

    kind = "part int, sums binary"
    parts = docs.select("text").mapInArrow(run, kind).repartition(_PARTS, "part").mapInArrow(add, kind).orderBy("part").collect()
    y = np.concatenate([np.frombuffer(r["sums"]) for r in parts]).reshape(size, width)
    core = test.T.astype(float) @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max(initial=0) * 1e-9
    u, _, _ = np.linalg.svd(y @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return u[:, :DIMENSIONS]


def common_words(masks: dict[int, int], length: int, text: np.ndarray) -> int:
    """Length of the longest common subsequence of an item (bit masks by word) and a text."""
    full = (1 << length) - 1
    row = full
    for word in text.tolist():
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def recurring(p: Passages, block: np.ndarray, item: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """At most how many of an item's words recur around a block, for (block, item) pairs.

    Blocks are seen as sets of hashed words, so the count is never too small.
    """
    held = np.zeros((p.n, _SEEN), dtype=bool)
    held[p.block, p.word % _SEEN] = True
    lengths = np.diff(offsets)
    count = np.zeros(len(block), dtype=np.int64)
    around = -(-lengths[item] // BLOCK)
    for reach in np.unique(around):
        near = held.copy()
        for step in range(1, reach + 1):
            same = p.row[step:] == p.row[: p.n - step]
            near[: p.n - step][same] |= held[step:][same]
            if step < reach:
                near[step:][same] |= held[: p.n - step][same]
        for some in np.array_split(np.flatnonzero(around == reach), max(1, len(block) // 20_000)):
            size = lengths[item[some]]
            pair = np.repeat(np.arange(len(some)), size)
            at = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + offsets[item[some]][pair]
            count[some] = np.bincount(pair[near[block[some][pair], words[at]]], minlength=len(some))
    return count


class RareWords:
    """The rarest words of short items, at least one of which is in every leak."""

    def __init__(self, items: Items, weights: np.ndarray):
        self.words = {i: w for i, w in enumerate(items.words) if len(w) < SHORT}
        self.least = np.zeros(len(items.words), dtype=np.int64)
        found = [np.zeros((0, 3), dtype=np.int64)]
        for i, w in self.words.items():
            whole = len(items.answers[i]) == len(w)  # then a reworded item lacks its answer
            self.least[i] = np.ceil((COPIED if whole else REWORDED) * len(w) - 1e-9)
            rare = np.argsort(-weights[w], kind="stable")[: len(w) - self.least[i] + 1]
            found.append(np.stack([w[rare], np.full(len(rare), i), rare], axis=1))
        table = np.concatenate(found)
        self.word, self.item, self.place = table[np.argsort(table[:, 0], kind="stable")].T
        self.first = np.searchsorted(self.word, np.arange(items.size + 1))

    def stretches(self, p: Passages) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, item, words) of stretches that hold enough of a short item's words, in any order."""
        if not self.words:
            return
        at = np.flatnonzero(p.line >= 0)
        count = np.diff(self.first)[p.line[at]]
        at, count = at[count > 0], count[count > 0]
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // 100_000)) + 1):
            n = count[some]
            entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[p.line[at[some]]], n)
            hit, item = np.repeat(at[some], n), self.item[entry]
            begin, size = hit - self.place[entry], np.array([len(self.words[i]) for i in item.tolist()], dtype=np.int64)
            for length in np.unique(size):
                which = np.flatnonzero(size == length)
                row = p.row_at[hit[which]]
                place = begin[which][:, None] + np.arange(-length, 2 * length)
                inside = (place >= p.offsets[row][:, None]) & (place < p.offsets[row + 1][:, None])
                text = np.where(inside, p.line[np.clip(place, 0, len(p.line) - 1)], -1)
                wanted = np.array([self.words[i] for i in item[which].tolist()])
                held = sum((text == wanted[:, j, None]).any(axis=1).astype(np.int64) for j in range(length))
                for k in np.flatnonzero(held >= self.least[item[which]]).tolist():
                    yield int(row[k]), int(item[which[k]]), text[k][text[k] >= 0]


def _masks(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    return masks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, overlap, answer) for each benchmark item that a row of ``docs`` holds.

    ``overlap`` is the part of the item's words that recur in order in one
    stretch of the text.  From COPIED on it is a leak; from REWORDED on if the
    item's last sentence (``answer``) recurs too.  Null and empty texts and
    items match nothing; repeated rows and items are reported each.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    schema = f"doc_id {kinds[0]}, item_id {kinds[1].simpleString()}, overlap double, answer boolean"
    found = spark.createDataFrame([], schema)
    for some in batched(benchmark.select("item_id", "text").toLocalIterator(), ITEMS_AT_ONCE):
        items = Items([r[0] for r in some], [r[1] for r in some])
        if items.ids:
            found = found.union(_search(docs, items, schema))
    return found


def _search(docs: DataFrame, items: Items, schema: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    words = context.broadcast((items.number, items.topical))
    weights = word_weights(docs, words, items.size)
    vectors = (weights[:, None] * latent_basis(docs, words, weights)).astype(np.float32)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    vectors[~items.topical] = 0
    pieces = unit(np.array([vectors[p].sum(axis=0) for _, p in items.pieces]).reshape(len(items.pieces), vectors.shape[1]))
    offsets = np.cumsum([0, *map(len, items.words)])
    shared = context.broadcast((np.concatenate(items.words) % _SEEN, offsets, vectors, pieces, np.array([i for i, _ in items.pieces], dtype=np.int64), items.ids, RareWords(items, weights),
                                [(len(w), _masks(w), len(a), _masks(a)) for w, a in zip(items.words, items.answers)]))

    def around(p: Passages, blocks: np.ndarray, near: np.ndarray, checks: list) -> Iterator[tuple[int, int, np.ndarray]]:
        for block, item in zip(blocks.tolist(), near.tolist()):
            row, reach = int(p.row[block]), -(-checks[item][0] // BLOCK)
            a, b = max(block - reach + 1, p.first[row]), min(block + reach + 1, p.first[row + 1])
            yield row, item, p.word[p.bounds[a] : p.bounds[b]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, offsets, vectors, pieces, owner, ids, rare, checks = shared.value
        for batch in chunks(batches):
            p = Passages(batch, *words.value)
            latent = unit(p.sums(vectors))
            near = [np.stack(np.nonzero(latent[a : a + 4096] @ pieces.T >= NEAR)) + [[a], [0]] for a in range(0, p.n, 4096)]
            block, piece = np.concatenate([np.zeros((2, 0), dtype=np.int64), *near], axis=1)
            likely = recurring(p, block, owner[piece], words_of, offsets) >= REWORDED * np.diff(offsets)[owner[piece]]
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for row, item, text in chain(around(p, block[likely], owner[piece[likely]], checks), rare.stretches(p)):
                if best.get((row, item), (0,))[0] == 1:
                    continue
                length, masks, answer_length, answer_masks = checks[item]
                overlap = common_words(masks, length, text) / length
                if overlap >= REWORDED:
                    answered = common_words(answer_masks, answer_length, text) >= COPIED * answer_length
                    if overlap >= COPIED or answered:
                        best[row, item] = max(best.get((row, item), (0.0, False)), (overlap, answered))
            leaks = [(r, ids[i], o, a) for (r, i), (o, a) in best.items()]
            rows, item, overlap, answer = zip(*leaks) if leaks else ((),) * 4
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(item, item_type), pa.array(overlap, pa.float64()), pa.array(answer, pa.bool_())],
                                  ["doc_id", "item_id", "overlap", "answer"])

    item_type = pa.int64() if isinstance(items.ids[0], int) else pa.string()
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark item, with the columns they came with.

    Judged row by row: of rows with the same doc_id only those with a leak go.
    """
    key = F.xxhash64("text")
    leaks = find_leaks(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"), benchmark)
    leaks = leaks.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key.alias("key"))
    return rows.join(leaks, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_anti").select("row.*")
