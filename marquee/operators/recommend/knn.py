"""Item-neighbour predictions and top-n lists.

prediction(u, i) = m_u + sum s_ij c_uj / sum |s_ij| over the neighbours j of
i that u rated with c_uj != 0 (evidence); no evidence gives m_u, and an
unknown user or film gives the global mean.  Scores are clipped to [0.5, 5]
for reporting and ranked unclipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOW, HIGH = 0.5, 5.0
#: Parts that users are dealt into at least, users in a part and films in a block on average, at most.
PARTS, USERS, FILMS = 16, 20_000, 50_000
#: Neighbours that a task looks at together.
_AT_ONCE = 1_000_000


def clip(c) -> F.Column:
    return F.least(F.greatest(c, F.lit(LOW)), F.lit(HIGH))


def _with_neighbours(rows: DataFrame, edges: DataFrame, users: DataFrame, films: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on the rows of each part of the users and each block of films with their neighbours.

    Neighbours travel once for each part, not for each rating.  Rows with ``c``
    go to every block, for any film may have them as evidence; others only to
    their own film's.
    """
    parts, blocks = max(PARTS, -(-users.count() // USERS)), max(1, -(-films.count() // FILMS))
    dealt = lambda key, n: F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    block = F.explode(F.when(F.col("c").isNull(), F.array(dealt("movie_id", blocks))).otherwise(every(blocks))).alias("block")
    lists = edges.groupBy("movie_id").agg(F.collect_list("neighbour_id").alias("neighbours"), F.collect_list("sim").alias("sims"))
    sent = films.select("movie_id").join(lists, "movie_id", "left").select(
        F.explode(every(parts)).alias("part"), dealt("movie_id", blocks).alias("block"), F.col("movie_id").cast("long"),
        *(F.coalesce(c, F.array()).cast(kind).alias(c) for c, kind in (("neighbours", "array<long>"), ("sims", "array<double>"))))
    return rows.select(dealt("user_id", parts).alias("part"), block, "*").groupBy("part", "block").cogroup(
        sent.groupBy("part", "block")).applyInArrow(work, schema)


class _Films:
    """A block of films by id, and their neighbours one after another: ``film`` has the place of the film whose neighbour it is."""

    def __init__(self, films: pa.Table):
        films = films.sort_by("movie_id").combine_chunks()
        self.ids = films.column("movie_id").to_numpy()
        self.sizes = films.column("neighbours").combine_chunks().value_lengths().to_numpy().astype(np.int64)
        self.film = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.neighbour, self.sim = (films.column(c).combine_chunks().flatten().to_numpy() for c in ("neighbours", "sims"))

    def place(self, movie: np.ndarray) -> np.ndarray:
        """Each film's place in the block, or -1."""
        at = np.minimum(np.searchsorted(self.ids, movie), len(self.ids) - 1)
        return np.where(self.ids[at] == movie, at, -1) if len(self.ids) else np.full(len(movie), -1)


def _runs(sizes: np.ndarray, groups: np.ndarray | None = None) -> Iterator[slice]:
    """Slices with about ``_AT_ONCE`` in all that don't cut a group of equal neighbours."""
    ends = np.arange(1, len(sizes) + 1) if groups is None else np.flatnonzero(np.diff(groups, append=groups[-1:] + 1)) + 1
    made, start = np.concatenate([[0], np.cumsum(sizes)]), 0
    while start < len(sizes):
        upto = np.searchsorted(made[ends], made[start] + _AT_ONCE, "right") - 1
        end = int(ends[max(upto, np.searchsorted(ends, start, "right"))])
        yield slice(start, end)
        start = end


def _each(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for as many as each size says."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _evidence_sums(rows: pa.Table, films: pa.Table) -> pa.Table:
    """(user_id, movie_id, _num, _den) of the rows without ``c``, from the same user's rows with it."""
    films = _Films(films)
    user, movie = (rows.column(c).to_numpy() for c in ("user_id", "movie_id"))
    c = rows.column("c").to_numpy()
    asked = np.isnan(c)
    others, other = np.unique(films.neighbour, return_inverse=True)
    ids, number = np.unique(user, return_inverse=True)
    # a user's rating of a neighbour is found by one number
    at = np.searchsorted(others, movie)
    useful = ~asked & (at < len(others))
    useful[useful] = others[at[useful]] == movie[useful]
    codes, same = np.unique(number[useful] * len(others) + at[useful], return_inverse=True)
    total, times = np.bincount(same, c[useful], len(codes)), np.bincount(same, minlength=len(codes))
    place = films.place(movie)
    wanted = np.flatnonzero(asked & (place >= 0))
    wanted = wanted[np.lexsort((place[wanted], number[wanted]))]
    first, found = np.cumsum(films.sizes) - films.sizes, []
    for some in _runs(films.sizes[place[wanted]]) if len(codes) else ():
        here = wanted[some]
        sizes = films.sizes[place[here]]
        edge, row = _each(first[place[here]], sizes), np.repeat(np.arange(len(here)), sizes)
        code = number[here][row] * len(others) + other[edge]
        rated = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        hit = codes[rated] == code
        sim, rated, row = films.sim[edge[hit]], rated[hit], row[hit]
        num, den = (np.bincount(row, x, len(here)).astype(float) for x in (sim * total[rated], np.abs(sim) * times[rated]))
        found.append((user[here][den > 0], movie[here][den > 0], num[den > 0], den[den > 0]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [user[:0], movie[:0], c[:0], c[:0]]
    return pa.table(dict(zip(("user_id", "movie_id", "_num", "_den"), columns)))


def knn_predict(pairs: DataFrame, edges: DataFrame, centred: DataFrame, users: DataFrame,
                films: DataFrame, mu: DataFrame) -> DataFrame:
    """Predictions for (user_id, movie_id) request rows; other columns are kept.

    Distinct request pairs meet their user's centred cells and the film's
    neighbours (at most k per film) in one task; the sums are joined back by
    pair, so repeated requests get the same prediction.
    """
    req = pairs
    ids = [F.col(x).cast("long").alias(x) for x in ("user_id", "movie_id")]
    asked = pairs.select(*ids).dropna().distinct().withColumn("c", F.lit(None).cast("double"))
    contrib = _with_neighbours(centred.filter("evidence").select(*ids, "c").unionByName(asked), edges, users, films, _evidence_sums,
                               "user_id long, movie_id long, _num double, _den double")
    known_u = users.select("user_id", "m_u")
    known_i = films.select("movie_id", F.lit(True).alias("_ki"))
    out = (
        req.join(contrib, ["user_id", "movie_id"], "left").join(known_u, "user_id", "left").join(known_i, "movie_id", "left")
        .crossJoin(F.broadcast(mu))
    )
    offset = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    pred = F.when(F.col("m_u").isNull() | F.col("_ki").isNull(), F.col("mu")).otherwise(
        clip(F.col("m_u") + F.coalesce(offset, F.lit(0.0))))
    return out.withColumn("prediction", pred).drop("_num", "_den", "m_u", "_ki", "mu")


def _best(rows: pa.Table, films: pa.Table, n: int, digits: int, keep_seen: bool) -> pa.Table:
    """Each user's n best films of a block as (user_id, movie_id, score, place); places ascend from the best."""
    films = _Films(films)
    rows = rows.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user, movie, c, mean = (rows.column(x).to_numpy() for x in ("user_id", "movie_id", "c", "m_u"))
    evidence = rows.column("evidence").to_numpy()
    order = np.argsort(films.neighbour, kind="stable")
    neighbour, film, sim = films.neighbour[order], films.film[order], films.sim[order]
    first = np.searchsorted(neighbour, movie)
    reached = np.where(evidence, np.searchsorted(neighbour, movie, "right") - first, 0)
    place, across, found = films.place(movie), len(films.ids), []
    for some in _runs(reached, user) if across else ():
        starts = np.flatnonzero(np.diff(user[some], prepend=user[some][:1] - 1))
        number = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(user[some])))
        edge = _each(first[some], reached[some])
        own = (number * across + place[some])[place[some] >= 0]
        # a user's own films weigh nothing: they tell what was rated
        code = np.concatenate([np.repeat(number * across, reached[some]) + film[edge], own])
        by = np.argsort(code, kind="stable")
        code, none = code[by], np.zeros(len(own))
        heads = np.flatnonzero(np.diff(code, prepend=-1))
        if not len(heads):
            heads = np.zeros(0, dtype=np.int64)
        add = lambda x: np.add.reduceat(np.concatenate([x, none])[by], heads) if len(heads) else x[:0]
        num, den, code = add(sim[edge] * np.repeat(c[some], reached[some])), add(np.abs(sim[edge])), code[heads]
        barred = np.zeros(len(code), dtype=bool)
        if not keep_seen:
            barred[np.searchsorted(code, own)] = True
        scored, level = den > 0, mean[some][starts]
        listed = scored & ~barred
        who, what = np.divmod(code[listed], across)
        score = level[who] + num[listed] / den[listed]
        # films without evidence all score the user's mean, so only the n with the lowest ids can win: places left free by the others
        taken = code[scored | barred]
        by_user, at = np.divmod(taken, across)
        before = np.searchsorted(by_user, np.arange(len(starts)))
        free = by_user * (across + 1) + at - (np.arange(len(taken)) - before[by_user])
        fill = np.repeat(np.arange(len(starts)), n)
        nth = np.tile(np.arange(n), len(starts))
        nth = nth + np.searchsorted(free, fill * (across + 1) + nth, "right") - before[fill]
        fill, nth = fill[nth < across], nth[nth < across]
        who, what, score = np.concatenate([who, fill]), np.concatenate([what, nth]), np.concatenate([score, level[fill]])
        rank = -np.round(score, digits)
        by = np.lexsort((what, rank, who))
        heads = np.searchsorted(who[by], np.arange(len(starts)))
        by = by[np.arange(len(by)) - heads[who[by]] < n]
        by = by[np.logical_or.reduceat(evidence[some], starts)[who[by]]]
        found.append((user[some][starts][who[by]], films.ids[what[by]], score[by], rank[by]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [user[:0], movie[:0], c[:0], c[:0]]
    return pa.table(dict(zip(("user_id", "movie_id", "score", "place"), columns)))


def knn_top_n(centred: DataFrame, edges: DataFrame, users: DataFrame, films: DataFrame, n: int = 10,
              digits: int = 9, keep_seen: bool = False) -> DataFrame:
    """Each known user's n best films by unclipped score, without the films they rated unless ``keep_seen``.

    A task has all ratings of some users and the neighbours of a block of films,
    and returns each user's n best films of the block, so scores of candidates
    are never shuffled.  Candidates without evidence all score m_u and tie by
    id, so only each user's n lowest-id such films are considered.
    A film is never evidence for itself.  Users whose ratings are all equal
    get no rows.
    """
    rated = centred.select("user_id", "movie_id", "c", "evidence").join(users.select("user_id", "m_u"), "user_id").select(
        F.col("user_id").cast("long"), F.col("movie_id").cast("long"), "c", "evidence", "m_u")
    best = _with_neighbours(rated, edges, users, films, lambda rows, near: _best(rows, near, n, digits, keep_seen),
                            "user_id long, movie_id long, score double, place double")
    w = Window.partitionBy("user_id").orderBy("place", "movie_id")
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int"), "movie_id", clip(F.col("score")).alias("score"))
