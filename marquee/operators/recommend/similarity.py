"""Film-film products of rating columns, similarities and neighbour lists.

The product sum_u x_ui x_uj over co-raters is a sparse matrix product X'X.  Films
are dealt into blocks, and each pair of blocks is multiplied in one task, from the
ratings of those who rated films of both.  Its sums are complete where they are
made, so ratings are shuffled, once for each block, and products never are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Films in a block, on average, if nothing else is asked for.
CHUNK = 128
#: Blocks of films that are multiplied with each other, at least, and ratings in a block, on average and at most.
BLOCKS, RATINGS = 12, 2_000_000
#: Products that a task holds at once.
_AT_ONCE = 1_000_000


def chunk_pairs(cells: DataFrame, values: Sequence[str], chunk: int = CHUNK) -> DataFrame:
    """(a, b, left, right): each user's cells in film blocks a < b; right is null where a = b.

    All rows of a pair of blocks stand together in one partition.
    """
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-cells.select("movie_id").distinct().count() // chunk)
    cell = F.struct("movie_id", *(F.col(v).cast("double").alias(v) for v in values))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(max(1, blocks))).cast("int")
    chunks = cells.repartition(parts, "user_id").groupBy("user_id", block.alias("block")).agg(F.collect_list(cell).alias("cells"))
    others = F.collect_list("block").over(Window.partitionBy("user_id"))
    met = chunks.withColumn("others", others).withColumn("other", F.explode("others")).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "user_id", "block", "cells")
    of = lambda side, when: F.first(F.when(when, F.col("cells")), ignorenulls=True).alias(side)
    pairs = met.repartition(parts, "a", "b").groupBy("a", "b", "user_id").agg(
        of("left", F.expr("block = a")), of("right", F.expr("block = b and a < b")))
    return pairs.drop("user_id").sortWithinPartitions("a", "b")


class _Cells:
    """Cells of one film block: ``sizes`` says how many each user has."""

    def __init__(self, lists: Sequence[pa.Array], values: Sequence[str]):
        flat = [x.flatten() for x in lists]
        column = lambda name: np.concatenate([x.field(name).to_numpy(zero_copy_only=False) for x in flat])
        self.sizes = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists]).astype(np.int64)
        self.films, self.number = np.unique(column("movie_id"), return_inverse=True)
        self.values = [column(v) for v in values]


def _block_pairs(batches: Iterator[pa.RecordBatch], values: Sequence[str]) -> Iterator[tuple[_Cells, _Cells]]:
    """The cells of one pair of blocks after another; a block with itself gives the same cells twice."""
    def cells() -> tuple[_Cells, _Cells]:
        left = _Cells([x.column("left") for x in held], values)
        return left, left if pair[0] == pair[1] else _Cells([x.column("right") for x in held], values)

    pair, held = None, []
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(a)]):
            if start == end:
                continue
            if held and pair != (a[start], b[start]):
                yield cells()
                held = []
            pair = a[start], b[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield cells()


def _sums(left: _Cells, right: _Cells) -> Iterator[tuple[slice, Callable[..., np.ndarray]]]:
    """Some left films at a time, and a function that sums the products of their values x and all right films' y.

    The sums are a matrix of these left films by all right ones, 0 for a film
    with itself.  Without values, common raters are counted.
    """
    order = np.argsort(left.number, kind="stable")
    user = np.repeat(np.arange(len(left.sizes)), left.sizes)[order]
    number, wide = left.number[order], right.sizes[user]
    first = (np.cumsum(right.sizes) - right.sizes)[user]
    cells = np.concatenate([[0], np.searchsorted(number, np.arange(len(left.films)), "right")])
    made = np.concatenate([[0], np.cumsum(wide)])
    across, film = len(right.films), 0
    while film < len(left.films):
        upto = int(np.searchsorted(made[cells], made[cells[film]] + _AT_ONCE, "right")) - 1
        upto = max(film + 1, min(upto, film + _AT_ONCE // across))
        here = slice(cells[film], cells[upto])
        often = wide[here]
        at = np.arange(made[cells[upto]] - made[cells[film]]) + np.repeat(first[here] - made[:-1][here] + made[cells[film]], often)
        code = np.repeat((number[here] - film) * across, often) + right.number[at]

        def summed(x: np.ndarray | None = None, y: np.ndarray | None = None) -> np.ndarray:
            weights = None if x is None else np.repeat(x[order[here]], often) * y[at]
            sums = np.bincount(code, weights, (upto - film) * across).reshape(upto - film, across)
            if left is right:
                sums[np.arange(upto - film), np.arange(film, upto)] = 0
            return sums

        yield slice(film, upto), summed
        film = upto


def _products(left: _Cells, right: _Cells, values: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Summed products of each left film with each right one that shares a rater."""
    for some, summed in _sums(left, right):
        i, j = np.nonzero(summed())
        sums = [summed(x, y)[i, j] for x, y in zip(left.values, right.values)]
        yield pa.record_batch([pa.array(x) for x in (left.films[some][i], right.films[j], *sums)], ["movie_id", "neighbour_id", *values])


def _multiplied(cells: DataFrame, values: Sequence[str], chunk: int, work: Callable[[_Cells, _Cells], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on every pair of film blocks, each block being once the left one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _block_pairs(batches, values):
            yield from work(left, right)
            if left is not right:
                yield from work(right, left)

    return chunk_pairs(cells.select("user_id", F.col("movie_id").cast("long"), *values), values, chunk).mapInArrow(run, schema)


def _suited(ratings: int, films: int) -> int:
    """Films in a block that suits the number of ratings."""
    return max(1, -(-films // max(BLOCKS, -(-ratings // RATINGS))))


def column_products(cells: DataFrame, values: Sequence[str], chunk: int | None = None) -> DataFrame:
    """(movie_id, neighbour_id, and the sum over common raters of value_ui * value_uj under each value's name).

    One row for every ordered pair of distinct films with a common rater.
    ``chunk`` is the number of films in a block, by default one that suits the
    number of ratings.
    """
    chunk = chunk or _suited(*cells.agg(F.count("*"), F.count_distinct("movie_id")).first())
    schema = ", ".join(["movie_id long, neighbour_id long", *(f"{v} double" for v in values)])
    return _multiplied(cells, values, chunk, lambda left, right: _products(left, right, values), schema)


def column_norms(cells: DataFrame, value: str) -> DataFrame:
    """(movie_id, norm): the Euclidean norm of each film's full column."""
    return cells.groupBy("movie_id").agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("norm"))


def item_similarity(cells: DataFrame, value: str, nearest: int | None = None) -> DataFrame:
    """Cosine similarity of film columns of ``value``, normalised by full column norms; a zero norm gives 0.

    With ``nearest``, each task returns only as many of a film's most similar
    neighbours among those it met, and ``below``, on the first row of each film,
    the number of negative ones it met.  ``item_neighbours`` takes both forms.
    """
    # one number per film meets one per pair of films
    norms = column_norms(cells, value).select(F.col("movie_id").cast("long"), "norm").toPandas().sort_values("movie_id")
    ids, norm = norms["movie_id"].to_numpy(), norms["norm"].to_numpy(dtype=float)

    def similarities(left: _Cells, right: _Cells) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some left films, their similarity to each right one, and which of these are wanted."""
        across = norm[np.searchsorted(ids, right.films)]
        for some, summed in _sums(left, right):
            sizes = norm[np.searchsorted(ids, left.films[some]), None] * across
            sims = np.divide(summed(left.values[0], right.values[0]), sizes, out=np.zeros(sizes.shape), where=sizes > 0)
            yield left.films[some], sims, summed() > 0 if nearest is None else _leading(sims, nearest)

    def work(left: _Cells, right: _Cells) -> Iterator[pa.RecordBatch]:
        for films, sims, wanted in similarities(left, right):
            i, j = np.nonzero(wanted)
            found = pa.record_batch([pa.array(x) for x in (films[i], right.films[j], sims[i, j])], ["movie_id", "neighbour_id", "sim"])
            yield found if nearest is None else _nearest(found, nearest, films, (sims < 0).sum(axis=1))

    schema = "movie_id long, neighbour_id long, sim double" + (", below long" if nearest else "")
    return _multiplied(cells, [value], _suited(cells.count(), len(ids)), work, schema)


def _leading(sims: np.ndarray, k: int) -> np.ndarray:
    """Which similarities are among the k greatest of their row that aren't 0, or equal the last of them."""
    ranked = np.where(sims == 0, -np.inf, sims)
    least = np.partition(ranked, -k, axis=1)[:, -k, None] if k < ranked.shape[1] else -np.inf
    return (ranked >= least) & (sims != 0)


def _nearest(batch: pa.RecordBatch, k: int, films: np.ndarray | None = None, negative: np.ndarray | None = None) -> pa.RecordBatch:
    """The k most similar neighbours of each film in a batch; ``below`` counts a film's negative ones, on its first row.

    If the batch lacks some of them, ``negative`` has their number for each of ``films``, which are sorted.
    """
    film, other, sim = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("movie_id", "neighbour_id", "sim"))
    order = np.lexsort((other, -sim, film))
    order = order[sim[order] != 0]
    film, other, sim = film[order], other[order], sim[order]
    starts = np.flatnonzero(np.diff(film, prepend=film[:1] - 1))
    below = np.zeros(len(film), dtype=np.int64)
    if len(film):
        below[starts] = np.add.reduceat(sim < 0, starts, dtype=np.int64) if films is None else negative[np.searchsorted(films, film[starts])]
    kept = np.arange(len(film)) - np.repeat(starts, np.diff(starts, append=len(film))) < k
    return pa.record_batch([pa.array(x[kept]) for x in (film, other, sim, below)], ["movie_id", "neighbour_id", "sim", "below"])


def item_neighbours(sims: DataFrame, films: DataFrame, k: int = 30) -> DataFrame:
    """Each film's k most similar films by signed similarity, as directed edges.

    Every known film is ranked, with itself and films without a common rater
    at similarity 0, so zeros outrank negatives; ties go to the smaller id.
    Only kept edges with non-zero similarity are returned.  When k is at
    least the number of films minus one, every edge is kept.  ``sims`` may hold
    only the k nearest that each task of ``item_similarity`` met.
    """
    n = films.count()
    kept = n if n - 1 <= k else k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _nearest(batch, kept)

    columns = ["movie_id", "neighbour_id", "sim"]
    # what a task need not keep is dropped before films are gathered
    best = sims if "below" in sims.columns else sims.select(F.col("movie_id").cast("long"), F.col("neighbour_id").cast("long"), "sim").mapInArrow(
        run, "movie_id long, neighbour_id long, sim double, below long")
    film = Window.partitionBy("movie_id")
    ranked = best.select(*columns, F.row_number().over(film.orderBy(F.desc("sim"), "neighbour_id")).alias("place"),
                         F.sum("below").over(film).alias("below"), F.count_if(F.col("sim") > 0).over(film).alias("above"))
    # negative ones follow all others, those at 0 included
    zeros = F.when(F.col("sim") < 0, F.lit(n) - F.col("below") - F.col("above")).otherwise(F.lit(0))
    return ranked.where(F.col("place") + zeros <= kept).select(*columns)
