"""Phrases whose words occur together more often than apart.

Each pair of neighbouring words keys a stripe: how often which word comes next,
the end of the piece included.  A stripe's sum is the pair's own frequency and
its largest entry tells whether a longer phrase covers the pair, so one
structure yields extensions, totals and what contains what.  Tasks build stripes
of the texts they read; stripes of one pair are then added entry by entry.

Stripes travel in buckets that follow from the pair.  A pair of two very common
words may have next words without bound, so its stripe is cut into sections by
next word, and no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import Rolling, byte_symbols, byte_view, chunks, mix
from marquee.llm.storage import saved

LEAST, COVERED, TOP = 10, 50, 2000
#: Words that a task gathers before it sends their stripes, and that a bucket holds on average.
WORDS = 500_000
#: A word is very common if more than one word in so many is that word; so there are fewer of them than this.
COMMON = 4096
SECTIONS = 256
_END = np.uint64(0)

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


class Pieces:
    """Words of a column, lower-cased in A to Z: byte positions, row, piece and an id that differs by language."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        raw, rows = byte_view(texts)
        self.raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
        kind = _KIND[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[rows] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= kind[:-1] != _WORD
        after[:-1] |= kind[1:] != _WORD
        self.start = np.flatnonzero((kind == _WORD) & before)
        self.end = np.flatnonzero((kind == _WORD) & after) + 1
        self.row = np.searchsorted(rows, self.start, "right") - 1
        self.piece = np.cumsum((kind == _BREAK) | edge[:-1])[self.start]
        language = languages.to_numpy(zero_copy_only=False).view(np.uint64)
        self.id = mix(Rolling(byte_symbols(self.raw))(self.start, self.end) ^ mix(language, 5)[self.row])

    def words(self, chosen: np.ndarray) -> pa.Array:
        size = self.end[chosen] - self.start[chosen]
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = self.raw[np.arange(ends[-1]) + np.repeat(self.start[chosen] - ends[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(ends), pa.py_buffer(raw)).cast(pa.string())

    def following(self) -> tuple[np.ndarray, np.ndarray]:
        """The next word and the one after it within the piece, or the end."""
        found = []
        for gap in (1, 2):
            after = np.full(len(self.id), _END)
            after[:-gap] = np.where(self.piece[gap:] == self.piece[:-gap], self.id[gap:], _END)
            found.append(after)
        return found[0], found[1]


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, id, word, n) over (text, lang, lang_key) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            pieces = Pieces(batch.column("text"), batch.column("lang_key"))
            ids, first, n = np.unique(pieces.id, return_index=True, return_counts=True)
            yield pa.record_batch([batch.column("lang").take(pa.array(pieces.row[first])), pa.array(ids.view(np.int64)), pieces.words(first), pa.array(n)],
                                  ["lang", "id", "word", "n"])

    return docs.mapInArrow(run, "lang string, id long, word string, n long").groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def _summed(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct triples in order, with how often each occurs."""
    order = np.lexsort((third, second, first))
    first, second, third = first[order], second[order], third[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(order)) if n is None else np.add.reduceat(n[order], starts) if len(starts) else n
    return first[starts], second[starts], third[starts], counts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))


def stripes(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """Stripes of the texts that each task reads, many to a row: (bucket, first, second, size, next, n).

    ``size`` says how many of the entries in next and n belong to each pair.
    """

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first, second, third, n = _summed(*(np.concatenate(x) for x in zip(*held)))
        key = mix(first ^ mix(second, 1), 2)
        cut = np.isin(first, common) & np.isin(second, common)
        key[cut] = mix(key[cut] + third[cut] % np.uint64(SECTIONS), 3)
        bucket = (key % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        first, second, third, n, bucket = first[order], second[order], third[order], n[order], bucket[order]
        row = np.flatnonzero(np.diff(bucket, prepend=-1))
        pair = np.ones(len(order), dtype=bool)
        pair[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        pair[row] = True
        pair = np.flatnonzero(pair)
        inside = np.searchsorted(pair, row)
        return pa.record_batch([pa.array(bucket[row]), _lists(first[pair], inside), _lists(second[pair], inside),
                                _lists(np.diff(pair, append=len(order)).astype(np.int32), inside), _lists(third, row), _lists(n.astype(np.int32), row)],
                               ["bucket", "first", "second", "size", "next", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in chunks(batches):
            pieces = Pieces(batch.column("text"), batch.column("lang_key"))
            second, third = pieces.following()
            inside = second != _END
            held.append((pieces.id[inside], second[inside], third[inside]))
            count += len(held[-1][0])
            if count >= WORDS:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    return docs.select("text", "lang_key").mapInArrow(run, "bucket int, first array<long>, second array<long>, size array<int>, next array<long>, n array<int>")


def merged(table: DataFrame, common: np.ndarray, least: int) -> DataFrame:
    """Add up stripes entry by entry: (first, second, third, n), third being null in a pair's total.

    Only entries and totals of ``least`` or more are returned, but all parts of
    the totals of stripes that were cut into sections.
    """

    def added(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        flat = lambda c: np.concatenate([b.column(c).flatten().to_numpy() for b in held])
        size = flat("size")
        first, second, third, n = _summed(*(np.repeat(flat(c).view(np.uint64), size) for c in ("first", "second")), flat("next").view(np.uint64), flat("n").astype(np.int64))
        pair = np.ones(len(first), dtype=bool)
        pair[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        pair = np.flatnonzero(pair)
        total = np.add.reduceat(n, pair)
        kept = (total >= least) | np.isin(first[pair], common) & np.isin(second[pair], common)
        longer = np.flatnonzero((n >= least) & (third != _END))
        at = np.concatenate([pair[kept], longer])
        return pa.record_batch([pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)),
                                pa.array(third[at].view(np.int64), mask=np.arange(len(at)) < kept.sum()), pa.array(np.concatenate([total[kept], n[longer]]))],
                               ["first", "second", "third", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held[0].column("bucket")[0].as_py() != bucket[start]:
                    yield added(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield added(held)

    dealt = table.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "first long, second long, third long, n long")


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1000000 a a / (left right)) in exact decimals."""
    wide = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"cast((cast(1000000 as decimal(7,0)) * {wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)}) as long)")


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    ``docs`` has text and lang; a null language counts as ``und``, a null text
    as empty, and repeated rows count each time.  Phrases lie within a piece of
    text between marks or line ends and occur ``least`` times or more.  A phrase
    is cut where its parts' frequencies l and r give the least score
    floor(1000000 a a / (l r)).  Pairs are left out if a longer phrase holds them
    in ``covered`` per cent of their occurrences or more.  Returns lang, rank,
    phrase, a, l, r, n (words of the language) and score.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    words = saved(word_counts(docs), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    count = sizes.agg(F.sum("total")).first()[0] or 0
    common = np.array([r["id"] for r in words.where(F.col("n") > count / COMMON).select("id").collect()], dtype=np.int64).view(np.uint64)
    grams = saved(merged(stripes(docs, common, count // WORDS + 1), common, least), "phrases")

    frequent = words.where(F.col("n") >= least)
    word = lambda i: frequent.select(F.col("id").alias(i), F.col("word").alias(f"{i}_word"), F.col("n").alias(f"{i}_n"))
    pairs = grams.where("third is null").groupBy("first", "second").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    triples = grams.where("third is not null").select("first", "second", "third", F.col("n").alias("a"))
    holding = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy("first", "second").agg(F.max("a").alias("longer"))
    lone = pairs.join(holding, ["first", "second"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * covered)
    two = lone.join(word("first"), "first").join(word("second"), "second").select(
        F.col("first").alias("id"), F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"),
        _score("a", "first_n", "second_n").alias("score"))
    three = (triples.join(pairs.withColumnRenamed("a", "head"), ["first", "second"])
             .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail")), ["second", "third"])
             .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third"))
    # the cut after the first word comes first, so it wins ties
    cuts = [F.struct(_score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate((("first_n", "tail"), ("head", "third_n")), 1)]
    three = three.withColumn("cut", F.least(*cuts)).select(
        F.col("first").alias("id"), F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    spoken = frequent.select("id", "lang").join(F.broadcast(sizes), "lang")  # one row for each language
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return two.union(three).join(spoken, "id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
