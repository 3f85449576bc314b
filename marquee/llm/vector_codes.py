"""Short codes for vectors: one codebook entry for each of their parts.

Vectors are turned into integers and cut into equal parts; for each part, a few
rounds of k-means over all vectors give a codebook, and a vector's code names
the nearest entry of every part.  All sums and distances are exact integers.

Each batch of vectors is kept as flat blocks: part by part, its points are
sorted along a Hilbert curve and cut into blocks, each with its least and
greatest coordinates (its box) and its sum.  In every round the distances of a
box decide which entries can be the nearest to any of its points.  With one
entry left, the block's sum is all that counts; else its points are compared
with that shortlist.  Blocks never leave the task that reads them, so only sums
for each entry are shuffled, however often a vector repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import saved

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Points in a block.
BLOCK = 64
#: Components must stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of (n, width) integer points along a Hilbert curve through their box."""
    low, high = points.min(axis=0), points.max(axis=0)
    width = min(points.shape[1], 31)
    bits = min(62 // width, 16)
    x = ((points - low)[:, :width] * ((1 << bits) - 1) // np.maximum(high - low, 1)[:width]).T.copy()
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for i in range(width):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & rest)
            x[0] ^= np.where(upper, rest, swap)
            x[i] ^= swap
    for i in range(1, width):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for i in range(width):
            key = key << 1 | ((x[i] ^ turn) >> bit & 1)
    return np.argsort(key, kind="stable")


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _one_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(np.ascontiguousarray(values).ravel(), kind))


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, x) for the rows that can be coded, x being floor(scale * component).

    Vectors that are null, empty or hold null or non-finite components are left
    out, as are those whose length isn't that of the kept row with the least
    vec_id.  Repeated rows and ids stay.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    size = usable.agg(F.min_by(F.size("x"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("x")))).first()[0] or parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    return usable.where(F.size("x") == size).withColumn("x", F.transform("x", lambda v: F.floor(v * scale)))


def blocks(whole: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row for each batch: ids, labels, and by part the order, sorted points and block boxes and sums."""
    label = whole.schema["label"].dataType.simpleString()
    kind = whole.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _flat(batch.column("x")).reshape(n, parts, -1)
            if np.abs(x).max() >= LARGEST:
                raise ValueError(f"scaled components must stay below {LARGEST}")
            starts, order, points, low, high, sums = np.arange(0, n, BLOCK), [], [], [], [], []
            for p in range(parts):
                order.append(hilbert_order(x[:, p]))
                points.append(x[order[-1], p])
                low.append(np.minimum.reduceat(points[-1], starts))
                high.append(np.maximum.reduceat(points[-1], starts))
                sums.append(np.add.reduceat(points[-1], starts))
            ids, labels = (pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(c)) for c in ("vec_id", "label"))
            yield pa.record_batch([ids, labels, *(_one_list(np.stack(v), k) for v, k in (
                (order, pa.int32()), (points, pa.int32()), (low, pa.int32()), (high, pa.int32()), (sums, pa.int64())))],
                ["ids", "labels", "order", "points", "low", "high", "sums"])

    return whole.mapInArrow(run, f"ids array<{kind}>, labels array<{label}>, order array<int>, points array<int>, "
                                 "low array<int>, high array<int>, sums array<long>")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """(blocks, entries): which entries can be the nearest to a point in a block's box."""
    under, over = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
    return least <= most.min(axis=1)[:, None]


def nearest(points: np.ndarray, listed: np.ndarray, entries: np.ndarray, single: bool) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each point, the lower index on ties.

    Without ``single``, blocks with one listed entry are passed over and get -1.
    """
    index, error = np.full(len(points), -1), np.zeros(len(points), dtype=np.int64)
    for b in np.flatnonzero(single | (listed.sum(axis=1) > 1)):
        at, short = slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(listed[b])
        apart = ((points[at, None] - entries[short]) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        index[at], error[at] = short[best], apart[np.arange(len(best)), best]
    return index, error


def _stored(batch: pa.RecordBatch, row: int, parts: int) -> tuple[np.ndarray, ...]:
    """order, points, low, high and sums of one row, by part."""
    order, *rest = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("order", "points", "low", "high", "sums"))
    order = order.reshape(parts, -1)
    sizes = (order.shape[1], *[-(-order.shape[1] // BLOCK)] * 3)
    return order, *(v.reshape(parts, size, -1) for v, size in zip(rest, sizes))


def refined(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the floor of the mean of the parts nearest to it; unused ones stay."""
    parts, count, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, count, width + 1), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                _, points, low, high, sums = _stored(batch, row, parts)
                held = np.minimum(BLOCK, points.shape[1] - np.arange(low.shape[1]) * BLOCK)
                for p in range(parts):
                    listed = shortlists(low[p], high[p], books[p])
                    alone = listed.sum(axis=1) == 1
                    np.add.at(total[p], listed[alone].argmax(axis=1), np.column_stack([sums[p][alone], held[alone]]))
                    index, _ = nearest(points[p], listed, books[p], single=False)
                    used = index >= 0
                    np.add.at(total[p], index[used], np.column_stack([points[p][used], np.ones(used.sum(), dtype=np.int64)]))
        part, entry = np.divmod(np.arange(parts * count), count)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), width + 1).cast(pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), lists], ["part", "entry", "total"])

    sums = F.array(*(F.sum(F.col("total")[i]) for i in range(width + 1))).alias("total")
    books = books.copy()
    for part, entry, total in table.mapInArrow(run, "part int, entry int, total array<long>").groupBy("part", "entry").agg(sums).collect():  # one row an entry
        if total[-1]:
            books[part, entry] = [s // total[-1] for s in total[:-1]]
    return books


def encoded(table: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the nearest entry of each part in two hexadecimal digits, and the summed squared distances."""
    parts = len(books)
    kind, label = (table.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                order, points, low, high, _ = _stored(batch, row, parts)
                code, error = np.zeros((order.shape[1], parts), dtype=np.uint8), np.zeros(order.shape[1], dtype=np.int64)
                for p in range(parts):
                    code[order[p], p], apart = nearest(points[p], shortlists(low[p], high[p], books[p]), books[p], single=True)
                    error[order[p]] += apart
                digits = code.tobytes().hex()
                texts = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([batch.column("ids")[row].values, batch.column("labels")[row].values, pa.array(texts), pa.array(error)],
                                      ["vec_id", "label", "code", "error"])

    return table.mapInArrow(run, f"vec_id {kind}, label {label}, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors as (vec_id, label, code, error), and the codebooks (parts, entries, width).

    ``vectors`` has vec_id, embedding and label; ``whole_vectors`` says which
    rows are left out.  The first codebooks are the parts of the rows with the
    smallest vec_ids (null last; the smaller vector first among equal ids), so
    there are fewer entries if there are fewer rows.
    """
    whole = whole_vectors(vectors, parts)
    first = whole.select("vec_id", "x").orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    books = np.array([r["x"] for r in first], dtype=np.int64).reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2)
    table = saved(blocks(whole, parts), "vector_blocks")
    for _ in range(rounds if first else 0):
        books = refined(table, books)
    return encoded(table, books), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error summed by label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = saved(codes, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
