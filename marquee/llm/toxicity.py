"""Toxicity scores from a sparse linear model over hashed word patterns.

The features of a text are its words, the beginnings of longer words, pairs of
neighbouring words and pairs with one word between them (skip-grams), each
present or not, hashed into a fixed number of slots.  FTRL-proximal learning gives every slot its own rate and
sets weak slots to exactly zero, so the model is a short list of weights whose
size is bounded by the number of slots, and is broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import Words, chunks, mix

SLOTS = 1 << 22
#: Bytes of a word's beginning that count as words of their own, so that inflected forms share a weight.
STEMS = (4, 5, 6)
#: Labelled rows that a model is fitted on, at most; taken by a hash of doc_id.
MAX_TRAINING_ROWS = 20_000


def pattern_slots(words: Words, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every word, stem, neighbouring pair and skip-gram of a batch."""
    row = words.row_of()
    found = [(row, mix(words.hash, 1))]
    for size in STEMS:
        longer = np.flatnonzero(words.end - words.start > size)
        found.append((row[longer], mix(words.stretch(words.start[longer], words.start[longer] + size), 1)))
    for gap, seed in ((1, 2), (2, 3)):
        inside = np.flatnonzero(row[gap:] == row[: len(row) - gap])
        found.append((row[inside], mix(mix(words.hash[inside], seed) ^ words.hash[inside + gap], seed)))
    rows, values = (np.concatenate(x) for x in zip(*found))
    return rows, (values % np.uint64(slots)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, slots: int, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 2.0, l2: float = 0.0, passes: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal logistic regression on rows of present slots: slots in use, their weights and the intercept."""
    z, n = np.zeros(slots + 1), np.zeros(slots + 1)  # the last slot is the intercept, free of the L1 term

    def weights(at):
        free = np.where(at == slots, 0.0, l1)
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - free, 0.0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for x, y in zip(examples, labels):
            at = np.append(x, np.int32(slots))
            w = weights(at)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    used = np.flatnonzero(np.abs(z[:slots]) > l1)
    return used, weights(used), float(weights(np.array([slots]))[0])


def train(docs: DataFrame, labels: DataFrame, slots: int = SLOTS, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Fit on labelled documents; returns (slot, weight), slot -1 being the intercept.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a null in either are
    left out, and a document labelled twice counts as toxic if any label says
    so.  Beyond ``max_rows`` labels, those with the least hash of doc_id are
    taken.  Without labelled documents the model is the zero intercept.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # bounded by max_rows pairs of numbers
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            row, slot = pattern_slots(Words(batch.column("text"), lower=True), slots)
            present = np.unique(row * np.int64(slots) + slot)
            ends = np.searchsorted(present, np.arange(batch.num_rows + 1) * np.int64(slots))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(present % slots, pa.int32()))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("toxic"), lists], ["doc_id", "toxic", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(i, y, x) for b in batches for i, y, x in zip(
            b.column("doc_id").to_pylist(), b.column("toxic").to_pylist(), (s.values.to_numpy() for s in b.column("slots")))]
        got.sort(key=lambda r: (int(mix(np.array([r[0]], dtype=np.int64).view(np.uint64))[0]), len(r[2]), r[1]))
        used, weight, intercept = fit_ftrl([r[2] for r in got], np.array([r[1] for r in got]), slots)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(weight, intercept))], ["slot", "weight"])

    sparse = rows.mapInArrow(features, "doc_id long, toxic double, slots array<int>")
    # the sample is bounded by max_rows, so one task can learn from it in sequence
    return sparse.repartition(1).mapInArrow(fit, "slot long, weight double")


def score(docs: DataFrame, model: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``score`` (0 to 1) to (doc_id, text) rows; returns doc_id and score.

    Null and empty texts get the model's base rate.  Repeated rows are scored
    each; other columns are not read.
    """
    pairs = model.toPandas()  # at most one weight per slot
    dense = np.zeros(slots, dtype=np.float32)
    real = pairs["slot"] >= 0
    dense[pairs["slot"][real]] = pairs["weight"][real]
    shared = docs.sparkSession.sparkContext.broadcast((dense, float(pairs["weight"][~real].sum())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, intercept = shared.value
        for batch in chunks(batches):
            row, slot = pattern_slots(Words(batch.column("text"), lower=True), slots)
            used = np.flatnonzero(weight[slot])
            present = np.unique(row[used] * np.int64(slots) + slot[used])
            total = np.bincount(present // slots, weights=weight[present % slots], minlength=batch.num_rows) + intercept
            yield pa.record_batch([batch.column("doc_id"), pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model of the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return (score(docs, train(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents scored below ``threshold``, with the columns they came with.

    Rows are scored in place, so repeated ids and rows are judged each on
    their own text; a null text is judged as empty.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    packed = docs.select(F.struct(*docs.columns).alias("doc_id"), F.col("text"))
    return score(packed, model).where(F.col("score") < threshold).select("doc_id.*")
