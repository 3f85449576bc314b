"""Truncated SVD of the user-centred rating matrix (missing cells are 0).

C is users x films with c_ui = r_ui - m_u on rated cells.  Vectors over users
or films are spread over tasks; only matrices of a few hundred rows and columns,
made of products between such vectors, reach the driver.  With
the right singular vectors V, film factors are Q = V S^1/2 and user factors
P = C V S^-1/2, so that P Q' is the best rank-k approximation of C.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.recommend.knn import clip
from marquee.session import fresh_dir


@dataclass
class SvdModel:
    singular_values: np.ndarray
    #: (movie_id, q) for every rated film
    films: DataFrame


#: Extra vectors in a block, beyond the factors asked for; they speed up convergence.
EXTRA = 10
#: Relative change of the singular values at which they count as settled.
SETTLED = 1e-10
#: Parts that users are dealt into for products with film vectors, and users of a part that are multiplied at once.
PARTS, USERS_AT_ONCE = 8, 500
#: Films whose vectors of all passes one task holds, on average and at most.
FILMS_IN_PART = 5_000
#: Users and films scored together.
USER_BLOCK, FILM_BLOCK = 1024, 1024


def _saved(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "svd")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_parts(centred: DataFrame) -> DataFrame:
    """(part, user_id, films, c): each user's ratings in one row, all rows of a part in one partition."""
    parts = int(centred.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int").alias("part")
    rated = F.collect_list(F.struct(F.col("movie_id").cast("long").alias("movie_id"), "c")).alias("rated")
    return centred.select(part, "user_id", "movie_id", "c").repartition(parts, "part").groupBy("part", "user_id").agg(rated).select(
        "part", F.col("user_id").cast("long").alias("user_id"), F.col("rated.movie_id").alias("films"), F.col("rated.c").alias("c"))


def _meet(cells: DataFrame, vectors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on each part of the users with all film vectors: these travel once for each part, not for each rating."""
    sent = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return cells.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(work, schema)


def _user_sums(cells: pa.Table, films: np.ndarray, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some users at a time: (user ids, numbers of ratings, row of ``x`` and c of each rating, and each user's sum of c times these rows)."""
    order = np.argsort(films)
    for batch in cells.to_batches(max_chunksize=USERS_AT_ONCE):
        sizes = batch.column("films").value_lengths().to_numpy()
        row = order[np.searchsorted(films, batch.column("films").flatten().to_numpy(), sorter=order)]
        c = batch.column("c").flatten().to_numpy()
        yield batch.column("user_id").to_numpy(), sizes, row, c, np.add.reduceat(x[row] * c[:, None], np.cumsum(sizes) - sizes)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def _lists(x: np.ndarray) -> pa.Array:
    ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(x, dtype=float).ravel()))


class _Part(NamedTuple):
    """Vectors of one part of the films: ``basis`` has all blocks but the last, ``image`` is that one."""

    number: int
    ids: np.ndarray
    basis: np.ndarray
    image: np.ndarray


def _user_parts(centred: DataFrame) -> RDD:
    """(part, table of users with their ratings), kept for all passes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("part").to_numpy()
            for part in np.unique(number):
                sink = pa.BufferOutputStream()
                users = batch.filter(pa.array(number == part)).select(["user_id", "films", "c"])
                with pa.ipc.new_stream(sink, users.schema) as stream:
                    stream.write_batch(users)
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["part", "users"])

    rows = _in_parts(centred).mapInArrow(packed, "part int, users binary").rdd
    return rows.map(lambda r: (r["part"], bytes(r["users"]))).partitionBy(PARTS).persist(StorageLevel.MEMORY_AND_DISK)


def _film_parts(films: DataFrame, count: int, width: int) -> RDD:
    """(part, (0, film ids, random vectors)): films are dealt into parts, which stay where they are."""
    parts = -(-count // FILMS_IN_PART)

    def noise(rows: Iterator[tuple[int, int]]) -> Iterator[tuple]:
        found = defaultdict(list)
        for part, film in rows:
            found[part].append(film)
        for part, ids in found.items():
            yield part, (0, np.array(sorted(ids)), np.random.default_rng(part).standard_normal((len(ids), width)))

    dealt = films.select(F.pmod(F.xxhash64("movie_id"), F.lit(parts)).cast("int"), "movie_id").rdd.map(tuple)
    return dealt.partitionBy(parts).mapPartitions(noise, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)


def _gram_product(cells: RDD, block: RDD) -> RDD:
    """C'(C X) for film vectors X in ``block``, dealt like these.

    The vectors travel once for each part of the users, not for each rating.
    """

    def image(items: Iterator[tuple]) -> Iterator[tuple]:
        users, sent = [], []
        for _, item in items:
            (users if isinstance(item, bytes) else sent).append(item)
        if not users:
            return
        films, x = np.concatenate([ids for _, (_, ids, _) in sent]), np.concatenate([x for *_, (_, _, x) in sent])
        total = np.zeros(x.shape)
        for held in users:
            for _, sizes, row, c, sums in _user_sums(pa.ipc.open_stream(held).read_all(), films, x):
                order = np.argsort(row, kind="stable")
                first = np.flatnonzero(np.diff(row[order], prepend=-1))
                user = np.repeat(np.arange(len(sizes)), sizes)[order]
                total[row[order[first]]] += np.add.reduceat(sums[user] * c[order, None], first)
        start = 0
        for part, (step, ids, _) in sent:
            yield part, (step + 1, ids, total[start:start + len(ids)])
            start += len(ids)

    def added(items: Iterator[tuple]) -> Iterator[tuple]:
        found = {}
        for part, (step, ids, x) in items:
            found[part] = step, ids, x + found[part][2] if part in found else x
        yield from found.items()

    sent = block.flatMap(lambda films: [(part, films) for part in range(PARTS)]).partitionBy(PARTS)
    sums = cells.union(sent).mapPartitions(image).partitionBy(block.getNumPartitions())
    return sums.mapPartitions(added, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)


def _parts(blocks: list[RDD]) -> RDD:
    """Each part of the films with its vectors of all blocks; these are dealt alike, so nothing is shuffled."""

    def gather(items: Iterator[tuple]) -> Iterator[_Part]:
        found = defaultdict(list)
        for part, block in items:
            found[part].append(block)
        for part, held in found.items():
            held.sort(key=lambda block: block[0])
            _, ids, image = held.pop()
            yield _Part(part, ids, np.hstack([np.zeros((len(ids), 0)), *(x for *_, x in held)]), image)

    return blocks[0].context.union(blocks).mapPartitions(gather, preservesPartitioning=True)


def _summed(parts: RDD, product: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``product(basis, image)`` added up over all films."""
    return parts.map(lambda part: product(part.basis, part.image)).reduce(np.add)


Step = tuple[np.ndarray, np.ndarray]


def _outside(basis: np.ndarray, image: np.ndarray, steps: list[Step]) -> np.ndarray:
    for inside, scale in steps:
        image = (image - basis @ inside) @ scale
    return image


def _orthonormal_steps(parts: RDD, inside: np.ndarray, least: float) -> list[Step]:
    """Steps that turn the images into orthonormal vectors at right angles to the basis.

    ``inside`` is basis' image.  Directions no longer than ``least`` are dropped;
    the correction is made twice, for orthogonality to rounding.
    """
    m, width = inside.shape
    steps = [(inside, np.eye(width))]
    for shortest in (least, 0.0):
        def products(basis, image, steps=tuple(steps)):
            x = _outside(basis, image, steps)
            return np.hstack([basis, x]).T @ x

        width = steps[-1][1].shape[1]
        both = _summed(parts, products)
        inside, gram = both[:m], both[m:] - both[:m].T @ both[:m]
        sizes, turn = np.linalg.eigh((gram + gram.T) / 2)
        kept = sizes > max(shortest**2, 1e-12 * sizes.max())
        steps.append((inside, turn[:, kept] / np.sqrt(sizes[kept])))
        if not kept.any():
            break
    return steps


def _factors(spark: SparkSession, blocks: list[RDD], vectors: np.ndarray) -> DataFrame:
    rows = _parts(blocks).flatMap(lambda part: zip(part.ids.tolist(), (np.hstack([part.basis, part.image]) @ vectors).tolist()))
    return _saved(spark.createDataFrame(rows, "movie_id long, q array<double>", verifySchema=False))


def fit_svd(centred: DataFrame, k: int = 50) -> SvdModel:
    """Truncated SVD factors of the centred matrix; k = min(k, min(users, films) - 1).

    Block Krylov iteration: each pass multiplies a block of film vectors by C'C
    and adds what is new in the result to the basis, until the k leading
    singular values settle or nothing new is left.
    """
    n_users, n_films = centred.agg(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    k = max(0, min(k, min(n_users, n_films) - 1))
    films = centred.select(F.col("movie_id").cast("long")).distinct()
    if k == 0:
        return SvdModel(np.zeros(0), films.select("movie_id", F.array().cast("array<double>").alias("q")))
    width = min(n_films, k + EXTRA)
    cells, image, blocks = _user_parts(centred), _film_parts(films, n_films, width), []
    kept = [cells, image]
    try:
        core, inside, before, least = np.zeros((0, 0)), np.zeros((0, width)), None, 0.0
        while True:
            steps = _orthonormal_steps(_parts([*blocks, image]), inside, least)
            width = steps[-1][1].shape[1]
            if width == 0:  # the basis holds all that C'C can reach
                break
            number = len(blocks)
            blocks.append(_parts([*blocks, image]).map(
                lambda part, steps=steps, number=number: (part.number, (number, part.ids, _outside(part.basis, part.image, steps))),
                preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK))
            image = _gram_product(cells, blocks[-1])
            kept += [blocks[-1], image]
            m = len(core)
            inside = _summed(_parts([*blocks, image]), lambda basis, image: basis.T @ image)
            kept.pop(-3).unpersist()  # the image that the new block was made of
            core = np.block([[core, inside[:m]], [inside[:m].T, inside[m:]]])
            values, vectors = np.linalg.eigh((core + core.T) / 2)
            top = np.argsort(values)[::-1][:k]
            s = np.sqrt(np.maximum(values[top], 0.0))
            if len(core) >= n_films or before is not None and np.abs(s - before).max() <= SETTLED * s[0]:
                break
            before, least = s, 1e-10 * values.max()
        return SvdModel(s, _factors(centred.sparkSession, blocks, vectors[:, top] * np.sqrt(s)))
    finally:
        for held in kept:
            held.unpersist()


def singular_values(spark: SparkSession, model: SvdModel) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(model.singular_values)], "component int, singular_value double")


def user_factors(centred: DataFrame, model: SvdModel) -> DataFrame:
    """(user_id, p): P = C Q / S; a component with a zero singular value contributes 0."""
    sizes = model.singular_values
    if not len(sizes):
        return centred.select("user_id").distinct().withColumn("p", F.array().cast("array<double>"))
    scale = np.divide(1.0, sizes, out=np.zeros(len(sizes)), where=sizes > 0)

    def factors(users: pa.Table, vectors: pa.Table) -> pa.Table:
        films, x = vectors.column("movie_id").to_numpy(), _matrix(vectors.column("q").combine_chunks()) * scale
        found = [pa.table({"user_id": ids, "p": _lists(sums)}) for ids, *_, sums in _user_sums(users, films, x)]
        return pa.concat_tables([pa.table({"user_id": np.zeros(0, dtype=np.int64), "p": _lists(x[:0])}), *found])

    return _meet(_in_parts(centred), model.films, factors, "user_id long, p array<double>")


def svd_predict(pairs: DataFrame, users: DataFrame, films: DataFrame, mu: DataFrame,
                p: DataFrame, q: DataFrame) -> DataFrame:
    """clip(m_u + m_i - mu + p_u . q_i) for request rows; mu when either id is unknown."""
    dot = F.aggregate(F.zip_with("p", "q", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    out = (
        pairs.join(users.select("user_id", "m_u"), "user_id", "left")
        .join(films.select("movie_id", "m_i"), "movie_id", "left")
        .join(p, "user_id", "left").join(q, "movie_id", "left")
        .crossJoin(F.broadcast(mu))
    )
    known = F.col("m_u").isNotNull() & F.col("m_i").isNotNull()
    pred = F.when(known, clip(F.col("m_u") + F.col("m_i") - F.col("mu") + F.coalesce(dot, F.lit(0.0)))).otherwise(F.col("mu"))
    return out.withColumn("prediction", pred).drop("m_u", "m_i", "p", "q", "mu")


def _blocks(rows: DataFrame, key: str, level: str, vector: str, order: list[Column], size: int) -> DataFrame:
    """Rows in the given order, cut into blocks: (block, ids, levels, vectors, top_level, top_norm).

    Neighbours in the order share a block, so its greatest level and vector
    length bound all its rows closely.
    """
    parts = max(1, min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids, levels = (part.column(c).to_numpy() for c in (key, level))
                x = _matrix(part.column(vector))
                one = lambda v: pa.array([v.ravel().tolist()])
                yield pa.record_batch([pa.array([number]), one(ids), pa.array([levels.tolist()], pa.list_(pa.float64())), pa.array([x.ravel().tolist()], pa.list_(pa.float64())),
                                       pa.array([levels.max()]), pa.array([np.sqrt((x * x).sum(axis=1)).max()])],
                                      ["block", "ids", "levels", "vectors", "top_level", "top_norm"])
                number += 1

    sorted_rows = rows.select(F.col(key).cast("long"), F.col(level).cast("double"), vector).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return _saved(sorted_rows.mapInArrow(run, "block long, ids array<long>, levels array<double>, vectors array<double>, top_level double, top_norm double"))


def promising(users: DataFrame, films: pd.DataFrame, first: bool) -> DataFrame:
    """(ub, fb): pairs of a user block and a film block that may hold a wanted film.

    ``users`` has block, top_norm and least, the lift over the user's mean that
    a film needs.  No film of a block lifts a user by more than the block's
    greatest lift plus the product of the greatest lengths.  With ``first``,
    only each user block's most promising film block is returned, else all
    others that can reach ``least``.
    """
    fb, lift, norm = (films[c].to_numpy() for c in ("block", "top_level", "top_norm"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                most = lift + row.top_norm * norm
                best = most.argmax()
                chosen = np.array([best]) if first else np.setdiff1d(np.flatnonzero(most >= row.least), [best])
                yield pd.DataFrame({"ub": row.block, "fb": fb[chosen]})

    return users.select("block", "top_norm", "least").mapInPandas(run, "ub long, fb long")


def svd_top_n(centred: DataFrame, users: DataFrame, films: DataFrame, mu: float, p: DataFrame,
              q: DataFrame, n: int = 10, digits: int = 6, keep_seen: bool = False) -> DataFrame:
    """Each known user's n best films by unclipped SVD score, without the films they rated unless ``keep_seen``.

    Users with factors of similar length and films of similar length and mean
    rating form blocks.  Each user block first meets the film block that
    promises most.  The n-th best scores found there rule out every film block
    whose upper bound lies below them; only the others are scored.  Scores equal
    to ``digits`` places tie; ties go to the smaller id.
    """
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    rows = _blocks(users.join(p, "user_id"), "user_id", "m_u", "p", [length("p"), F.col("user_id")], USER_BLOCK)
    lifts = films.join(q, "movie_id").withColumn("lift", F.col("m_i") - F.lit(mu))
    columns = _blocks(lifts, "movie_id", "lift", "q", [F.floor(F.log2(length("q") + 1e-9)).desc(), F.desc("lift"), F.col("movie_id")], FILM_BLOCK)
    bounds = columns.select("block", "top_level", "top_norm").toPandas()  # three numbers for each block of films
    by = rows.select(F.col("block").alias("ub"), F.explode("ids").alias("user_id"))
    of = columns.select(F.col("block").alias("fb"), F.explode("ids").alias("movie_id"))
    seen = centred.limit(0) if keep_seen else centred
    seen = seen.select("user_id", "movie_id").join(by, "user_id").join(of, "movie_id").groupBy("ub", "fb").agg(
        F.collect_list("user_id").alias("by"), F.collect_list("movie_id").alias("seen"))
    if len(bounds) > 1:  # read twice
        seen = _saved(seen)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                by_user, by_film = np.argsort(row.user), np.argsort(row.film)
                user, film, own = row.user[by_user], row.film[by_film], row.m_u[by_user]
                left, right = row.p.reshape(len(user), -1)[by_user], row.q.reshape(len(film), -1)[by_film]
                score = own[:, None] + row.lift[by_film] + left @ right.T
                if row.seen is not None:
                    score[np.searchsorted(user, row.by), np.searchsorted(film, row.seen)] = -np.inf
                first = np.argsort(-np.round(score, digits), axis=1, kind="stable")[:, :n]
                found = np.take_along_axis(score, first, axis=1)
                least = (found[:, -1] - own).min() if first.shape[1] == n else -np.inf
                out = pd.DataFrame({"ub": row.ub, "user_id": np.repeat(user, first.shape[1]), "movie_id": film[first].ravel(), "score": found.ravel(), "least": least})
                yield out[np.isfinite(out["score"])].assign(place=lambda d: d["score"].round(digits))

    def scored(pairs: DataFrame) -> DataFrame:
        left = rows.select(F.col("block").alias("ub"), F.col("ids").alias("user"), F.col("levels").alias("m_u"), F.col("vectors").alias("p"))
        right = columns.select(F.col("block").alias("fb"), F.col("ids").alias("film"), F.col("levels").alias("lift"), F.col("vectors").alias("q"))
        met = pairs.join(left, "ub").join(right, "fb").join(seen, ["ub", "fb"], "left").select("ub", "user", "m_u", "p", "film", "lift", "q", "by", "seen")
        return met.mapInPandas(best, "ub long, user_id long, movie_id long, score double, least double, place double")

    found = scored(promising(rows.withColumn("least", F.lit(float("-inf"))), bounds, first=True))
    if len(bounds) > 1:
        found = _saved(found)
        reached = found.groupBy(F.col("ub").alias("block")).agg((F.max("least") - 2 * 10.0**-digits).alias("least"))
        rest = rows.select("block", "top_norm").join(reached, "block", "left").fillna(float("-inf"), ["least"])
        found = found.union(scored(promising(rest, bounds, first=False)))
    order = Window.partitionBy("user_id").orderBy(F.desc("place"), "movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int"), "movie_id", clip(F.col("score")).alias("score"))
