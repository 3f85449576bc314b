"""Removal of word windows that recur anywhere in a corpus.

A count-min sketch of the windows' anchors, merged over all partitions, never
counts too few.  Only windows whose anchor it counts twice are grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.anchors import anchored, counted_twice, covered, marked_starts, sketch_repeats, text_bytes
from marquee.llm.arrays import Words, chunks
from marquee.llm.storage import saved

WINDOW, PIECE = 35, 18
#: At most so many runs are common enough to be joined by broadcast.
MOST_COMMON = 1000


def _runs(batch: pa.RecordBatch):
    words = Words(batch.column("text"))
    return anchored(words.hash, words.offsets, WINDOW, PIECE)


def likely_repeats(docs: DataFrame) -> DataFrame:
    """Runs of windows that the sketch can't rule out, with one hash for each window."""
    # an anchor for about each ninth word, a word for about each sixth byte
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_repeats(docs, _runs, text_bytes(docs) // 50))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            runs = anchored(words.hash, words.offsets, WINDOW, PIECE)
            runs = runs.where(counted_twice(sketch.value, runs.anchor))
            row = np.searchsorted(words.offsets, runs.start, "right") - 1
            ends = np.concatenate([[0], np.cumsum(runs.count)])
            first = np.arange(ends[-1]) + np.repeat(runs.start - ends[:-1], runs.count)
            windows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs.rolled(first, first + WINDOW).view(np.int64)))
            yield pa.record_batch([*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")), pa.array(runs.start - words.offsets[row]),
                                   pa.array(runs.anchor.view(np.int64)), pa.array(runs.whole.view(np.int64)), windows],
                                  ["doc_id", "text_key", "at", "anchor", "whole", "windows"])

    return docs.mapInArrow(run, "doc_id long, text_key long, at long, anchor long, whole long, windows array<long>")


def _with_masks(likely: DataFrame, runs: DataFrame, masks: DataFrame) -> DataFrame:
    """The likely runs that hold repeated windows, with their masks.

    A run that makes up a thousandth of all rows or more would fill one task of
    a shuffle by run.  There can't be over a thousand such runs, so their masks
    are broadcast and their rows stay where they are.
    """
    run = ["anchor", "whole"]
    common = runs.where(F.col("n") * MOST_COMMON >= (runs.agg(F.sum("n")).first()[0] or 0)).select(*run)
    often = F.broadcast(masks.join(F.broadcast(common), run, "left_semi"))
    rare = likely.join(F.broadcast(common), run, "left_anti").join(masks, run)
    return likely.join(often, run).select(*rare.columns).union(rare)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop each word covered by a window of WINDOW words that also starts elsewhere.

    Returns doc_id, n_words, n_removed, kept (the remaining words, joined by one
    space) and kept_sha256.  Null texts have no words.  Repeated rows count as
    documents of their own, so their long texts go.

    Equal runs of windows are counted before they are split into windows, so
    a passage of very many documents is one row by then.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    likely = saved(likely_repeats(texts), "window_runs")
    runs = saved(likely.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.first("windows").alias("windows")), "distinct_runs")
    each = runs.select("anchor", "whole", "n", F.posexplode("windows").alias("i", "window"))
    again = each.groupBy("anchor", "window").agg(F.sum("n").alias("times")).where("times > 1")
    masks = each.join(again, ["anchor", "window"]).groupBy("anchor", "whole").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
    marks = (_with_masks(likely.select("doc_id", "text_key", "at", "anchor", "whole"), runs, saved(masks, "window_masks"))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set(F.struct("at", "mask")).alias("marks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            gone = covered(marked_starts(batch.column("marks"), words.offsets), WINDOW, len(words.hash))
            size = (words.end - words.start)[~gone]
            kept_before = np.concatenate([[0], np.cumsum(~gone)])[words.offsets]
            ends = np.concatenate([[0], np.cumsum(size + 1)])
            out = np.full(ends[-1], 0x20, dtype=np.uint8)
            nth = np.repeat(np.arange(len(size)), size)
            within = np.arange(len(nth)) - (ends[:-1] - np.arange(len(size)))[nth]
            out[ends[:-1][nth] + within] = words.raw[words.start[~gone][nth] + within]
            data = out.tobytes()
            kept = [data[ends[a] : max(ends[a], ends[b] - 1)] for a, b in zip(kept_before, kept_before[1:])]
            n = np.diff(words.offsets)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept_before)), pa.array(kept, pa.binary()).cast(pa.string()),
                                   pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    joined = texts.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")), "left")
    return joined.select("doc_id", "text", "marks").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and hash of what is left of every document."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
