"""Document fingerprints: MinHash signatures over overlapping byte strings.

A text's shingles are all its strings of nine UTF-8 bytes, so that short texts
have many of them and long texts of one language still share few.  Each of 64
universal hash permutations of the shingles contributes its least value; two
texts agree in a place of their fingerprints about as often as a shingle of
either is one of both.  Groups of places (bands) name the buckets in which
near copies of given texts are found, and the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import Rolling, byte_symbols, byte_view, chunks, mix
from marquee.llm.storage import saved

HASHES, SHINGLE = 64, 9
#: Places in a band; of the pairs at a similarity of 0.8, 3 in 10 million share none of the 21 bands.
BAND = 3
_FACTORS, _SHIFTS = np.random.default_rng(2_718_281).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32) | np.array([[1], [0]], dtype=np.uint32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text after text, and the first of each text.

    A text shorter than a shingle, null and empty included, is its own only one.
    """
    raw, rows = byte_view(texts)
    counts = np.maximum(np.diff(rows) - SHINGLE + 1, 1)
    starts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(rows[:-1] - starts, counts)
    return Rolling(byte_symbols(raw))(at, np.minimum(at + SHINGLE, np.repeat(rows[1:], counts))), starts


def signatures(texts: pa.Array) -> np.ndarray:
    """(texts, HASHES): the last 16 bits of each permutation's least value."""
    values, starts = shingles(texts)
    values = (values >> np.uint64(32)).astype(np.uint32)
    out, moved = np.empty((HASHES, len(starts)), dtype=np.uint16), np.empty_like(values)
    for k in range(HASHES if len(starts) else 0):
        np.multiply(values, _FACTORS[k], out=moved)
        np.add(moved, _SHIFTS[k], out=moved)
        out[k] = np.minimum.reduceat(moved, starts) & np.uint32(0xFFFF)
    return np.ascontiguousarray(out.T)


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, under the names that ``columns`` gives them.

    A fingerprint is a string of four hexadecimal digits for each permutation.
    Null and empty texts share one.  Rows keep their order, and all other
    columns are passed on.
    """
    others = [c for c in rows.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, next(iter(columns))):
            found = []
            for column in columns:
                digits = signatures(batch.column(column)).byteswap().tobytes().hex()
                found.append(pa.array([digits[i : i + 4 * HASHES] for i in range(0, len(digits), 4 * HASHES)], pa.string()))
            yield pa.record_batch([*(batch.column(c) for c in others), *found], [*others, *columns.values()])

    kinds = rows.select(*others).schema
    for name in columns.values():
        kinds = kinds.add(name, "string")
    return rows.select(*others, *columns).mapInArrow(run, kinds)


def likeness(a: Column, b: Column) -> Column:
    """Share of the places in which two fingerprints agree: an estimate of the texts' Jaccard similarity."""
    place = lambda text, i: F.substr(text, 4 * i + 1, F.lit(4))
    same = F.filter(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: place(a, i) == place(b, i))
    return F.size(same) / F.lit(float(HASHES))


def _bands(prints: DataFrame, key: str) -> DataFrame:
    band = lambda i: F.xxhash64(i, F.substr(F.col("fingerprint"), 4 * BAND * i + 1, F.lit(4 * BAND)))
    return prints.select(F.col("key").alias(key), F.explode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), band)).alias("band"))


def near_texts(queries: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Texts of ``docs`` whose shingles overlap those of a query's text by ``least`` or more.

    Both tables need a ``text`` column.  Returns (query_key, text_key,
    similarity) once for each pair of different texts, a key being the
    ``xxhash64`` of a text, by which rows and their copies can be joined.
    Null and empty texts are near to none.
    """
    texts = lambda rows: rows.where("text <> ''").select(F.xxhash64("text").alias("key"), "text").dropDuplicates(["key"])
    asked, there = (saved(with_fingerprints(texts(rows).withColumn("copy", F.col("text")), {"copy": "fingerprint"}), "fingerprints") for rows in (queries, docs))
    pairs = _bands(asked, "query_key").join(_bands(there, "text_key"), "band").where("query_key != text_key").select("query_key", "text_key").distinct()
    both = (pairs.join(asked.select(F.col("key").alias("query_key"), F.col("text").alias("query")), "query_key")
            .join(there.select(F.col("key").alias("text_key"), "text"), "text_key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for y in chunks(batches, "query") for x in chunks([y], "text")):
            if batch.num_rows:
                a, b = (np.split(mix(values), starts[1:]) for values, starts in map(shingles, (batch.column("query"), batch.column("text"))))
                shared = np.array([[len(np.intersect1d(x, y)), len(np.union1d(x, y))] for x, y in zip(a, b)])
                yield pa.record_batch([batch.column("query_key"), batch.column("text_key"), pa.array(shared[:, 0] / shared[:, 1])],
                                      ["query_key", "text_key", "similarity"])

    return both.select("query_key", "text_key", "query", "text").mapInArrow(compare, "query_key long, text_key long, similarity double").where(F.col("similarity") >= least)
