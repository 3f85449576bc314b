"""Removal of long byte strings that occurred earlier in a corpus.

Stretches of text around repeated anchors are gathered by anchor.  Where they
differ, the Burrows-Wheeler transform of a batch of them is searched backward,
breadth first: each round lengthens the known common prefixes by one byte and
the search stops at the minimum length, so what is left undivided are the
strings that recur.  An anchor with very many different stretches, as in a
common footer, has no such batch: there each string is a row with its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.anchors import anchored, counted_twice, covered, marked_starts, sketch_repeats, text_bytes
from marquee.llm.arrays import Rolling, byte_symbols, byte_view, chunks
from marquee.llm.storage import saved

LENGTH, PIECE = 100, 37
#: Bytes of text whose transform is built at once; stretches of an anchor that has more are compared start by start.
BATCH_BYTES = 1 << 21
_END = 0xFF  # never part of UTF-8


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by doubling from eight."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key, known = np.zeros(n, dtype=np.uint64), 8
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + n]
    while True:
        order = np.argsort(key)
        new = np.ones(n, dtype=bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        if known >= depth or new.all():
            return order
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(new)
        key = rank << np.uint64(32)
        key[: n - known] |= rank[known:]
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Common prefix of neighbouring suffixes if it is under ``length``, else -1.

    Backward search over the transform: a round takes the intervals of all
    strings of one length that are still of use and extends them to the left
    by each byte that precedes them.  An interval that ends at a new border
    gives the border that length.
    """
    n = len(data)
    last = data[order - 1]
    by_byte = np.argsort(last, kind="stable")
    to_front = np.empty(n, dtype=np.int64)
    to_front[by_byte] = np.arange(n)
    place = last[by_byte].astype(np.int64) * (n + 1) + by_byte
    before = np.full(n, -1)
    same = last[by_byte[1:]] == last[by_byte[:-1]]
    before[by_byte[1:][same]] = by_byte[:-1][same]
    prefix = np.full(n + 1, -1, dtype=np.int16)
    prefix[[0, n]] = 0
    low, high = np.array([0]), np.array([n])
    for size in range(length):
        width = high - low
        which = np.repeat(np.arange(len(low)), width)
        row = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width) + low[which]
        first = before[row] < low[which]  # one row for each preceding byte
        which, row = which[first], row[first]
        low, end = to_front[row], to_front[row] + 1
        many = np.flatnonzero(width[which] > 1)
        end[many] = np.searchsorted(place, last[row[many]].astype(np.int64) * (n + 1) + high[which[many]])
        new = prefix[end] < 0
        low, high = low[new], end[new]
        prefix[high] = size
        if not len(low):
            break
    return prefix[:n]


def occurred_earlier(texts: list[bytes], first: list[tuple], length: int = LENGTH) -> list[int]:
    """For each text, a mask of the starts whose ``length`` bytes began earlier in another text.

    ``first`` is where each text begins: a sortable document and a position.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"".join(t + bytes([_END]) for t in texts), dtype=np.uint8)
    order = suffix_order(data, length + 1)
    group_at = np.cumsum(common_prefixes(data, order, length) >= 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = (start + length < sizes[text])[order]
    group, text, start = group_at[whole], text[order][whole], start[order][whole]
    documents = {d: i for i, d in enumerate(sorted({f[0] for f in first}))}
    document = np.array([documents[f[0]] for f in first])[text]
    position = np.array([f[1] for f in first])[text] + start
    by_place = np.lexsort((position, document, group))
    group, text, start, document, position = (x[by_place] for x in (group, text, start, document, position))
    lead = np.flatnonzero(np.diff(group, prepend=-1))
    lead = np.repeat(lead, np.diff(lead, append=len(group)))
    later = (document != document[lead]) | (position != position[lead])
    masks = np.zeros(len(texts), dtype=np.uint64)
    np.bitwise_or.at(masks, text[later], np.uint64(1) << start[later].astype(np.uint64))
    return masks.view(np.int64).tolist()


def _runs(batch: pa.RecordBatch):
    raw, rows = byte_view(batch.column("text"))
    return anchored(byte_symbols(raw), rows, LENGTH, PIECE)


def likely_repeats(docs: DataFrame) -> DataFrame:
    """Stretches around anchors that a merged count-min sketch can't rule out."""
    sketch = docs.sparkSession.sparkContext.broadcast(sketch_repeats(docs, _runs, text_bytes(docs) // 32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            raw, rows = byte_view(batch.column("text"))
            runs = anchored(byte_symbols(raw), rows, LENGTH, PIECE)
            runs = runs.where(counted_twice(sketch.value, runs.anchor))
            row = np.searchsorted(rows, runs.start, "right") - 1
            yield pa.record_batch([*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")), pa.array(runs.start - rows[row]),
                                   pa.array(runs.count.astype(np.int32)), pa.array(runs.anchor.view(np.int64)), pa.array(runs.whole.view(np.int64))],
                                  ["doc_id", "text_key", "at", "starts", "anchor", "whole"])

    return docs.mapInArrow(run, "doc_id long, text_key long, at long, starts int, anchor long, whole long")


def with_text(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """The given stretches with their bytes, cut out of the documents they are in."""
    columns = ["anchor", "whole", "at", "starts", "bytes"]
    wanted = stretches.groupBy("document", "text_key").agg(F.collect_list(F.struct(*columns)).alias("stretches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            raw, rows = byte_view(batch.column("text"))
            data, lists = raw.tobytes(), batch.column("stretches")
            flat, row = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            begin = flat.field("at").to_numpy() + rows[row]
            end = begin + flat.field("starts").to_numpy() + LENGTH - 1
            yield pa.record_batch([*(batch.column(c).take(pa.array(row)) for c in ("document", "text_key")), *(flat.field(c) for c in columns),
                                   pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())], ["document", "text_key", *columns, "stretch"])

    return docs.join(wanted, ["document", "text_key"]).select("document", "text_key", "text", "stretches").mapInArrow(
        run, "document long, text_key long, anchor long, whole long, at long, starts int, bytes long, stretch binary")


def earlier_elsewhere(stretches: DataFrame) -> DataFrame:
    """(anchor, whole, mask): starts in a stretch whose string began earlier in a different one."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        masks = occurred_earlier([r[2] for r in rows], [((r[3], r[4]), r[5]) for r in rows]) if rows else []
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(masks, pa.int64())], ["anchor", "whole", "mask"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BATCH_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        yield solve(held)

    columns = ["anchor", "whole", "stretch", "document", "text_key", "at"]
    return stretches.select(*columns).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, whole long, mask long")


def earlier_starts(stretches: DataFrame) -> DataFrame:
    """The same as earlier_elsewhere, by the hash of each string, so that no task holds all stretches of an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            texts = batch.column("stretch").to_pylist()
            begins = np.cumsum([0, *map(len, texts)])
            count = np.diff(begins) - LENGTH + 1
            row = np.repeat(np.arange(len(texts)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            string = Rolling(byte_symbols(np.frombuffer(b"".join(texts), dtype=np.uint8))).every(LENGTH)[begins[row] + step]
            anchor, whole, document, key, at = (batch.column(c).to_numpy()[row] for c in ("anchor", "whole", "document", "text_key", "at"))
            yield pa.record_batch([pa.array(x) for x in (anchor, whole, document, key, at + step, step.astype(np.int32), string.view(np.int64))],
                                  ["anchor", "whole", "document", "text_key", "at", "step", "string"])

    starts = saved(stretches.select("anchor", "whole", "stretch", "document", "text_key", "at")
                   .mapInArrow(run, "anchor long, whole long, document long, text_key long, at long, step int, string long"), "starts")
    place = F.struct("document", "text_key", "at")
    lead = starts.groupBy("anchor", "string").agg(F.min(place).alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    return starts.join(lead, ["anchor", "string"]).where(place != F.col("lead")).groupBy("anchor", "whole").agg(F.expr("bit_or(shiftleft(1L, step))").alias("mask"))


def remove_earlier(docs: DataFrame) -> DataFrame:
    """Drop each byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document;
    documents without an id come last, and those that repeat an id are ordered
    by a hash of their text.  Rows that repeat both are one document.  Returns
    doc_id, n_bytes, n_removed, n_spans, kept (bytes) and kept_sha256.  Null
    texts count as empty.

    Equal stretches are reduced to their first place before they are compared,
    so a passage that very many documents share is one row by then.  Until then
    they are hashes; only anchors with different stretches need the bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    document = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    place = F.struct("document", "text_key", "at")
    likely = saved(likely_repeats(texts).withColumn("document", document), "stretches")
    firsts = saved(likely.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.max("starts").alias("starts"))
                   .select("anchor", "whole", "starts", "first.*"), "distinct_stretches")
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.col("starts") + LENGTH - 1).alias("bytes")).where("n > 1").drop("n")
    varied = saved(with_text(texts.withColumn("document", document), firsts.join(varied, "anchor")), "varied_stretches")
    earlier = earlier_elsewhere(varied.where(F.col("bytes") <= BATCH_BYTES)).union(earlier_starts(varied.where(F.col("bytes") > BATCH_BYTES)))
    masks = firsts.join(earlier, ["anchor", "whole"], "left").select("anchor", "whole", F.coalesce("mask", F.lit(0)).alias("mask"), place.alias("first"))
    every_start = F.expr("shiftrightunsigned(-1L, 64 - starts)")
    marks = (likely.join(masks, ["anchor", "whole"])
             .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "at", F.when(place == F.col("first"), F.col("mask")).otherwise(every_start).alias("mask"))
             .where("mask <> 0").groupBy("id", "key").agg(F.collect_set(F.struct("at", "mask")).alias("marks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            raw, rows = byte_view(batch.column("text"))
            gone = covered(marked_starts(batch.column("marks"), rows), LENGTH, len(raw))
            left = np.concatenate([[0], np.cumsum(~gone)])[rows]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edge = rows[:-1][rows[:-1] < len(raw)]
            begins[edge] = gone[edge]
            spans = np.concatenate([[0], np.cumsum(begins)])[rows]
            data = raw[~gone].tobytes()
            kept = [data[a:b] for a, b in zip(left, left[1:])]
            n = np.diff(rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(left)), pa.array(np.diff(spans)), pa.array(kept, pa.binary()),
                                   pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = texts.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")), "left")
    return joined.select("doc_id", "text", "marks").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def without_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and hash of what is left of every document."""
    return remove_earlier(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
