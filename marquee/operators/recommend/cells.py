"""Rating cells, known ids and unregularised biases of a train split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interactions(train: DataFrame) -> DataFrame:
    """One row per (user, film) cell; duplicate cells are summed."""
    return train.groupBy("user_id", "movie_id").agg(F.sum(F.col("rating").cast("double")).alias("rating"))


def known_users(cells: DataFrame) -> DataFrame:
    return cells.select("user_id").distinct()


def known_films(cells: DataFrame) -> DataFrame:
    return cells.select("movie_id").distinct()


def global_mean(cells: DataFrame) -> DataFrame:
    """One row: mu, the mean train rating."""
    return cells.agg(F.avg("rating").alias("mu"))


def user_means(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id").agg(
        F.avg("rating").alias("m_u"), F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))


def film_means(cells: DataFrame) -> DataFrame:
    return cells.groupBy("movie_id").agg(F.avg("rating").alias("m_i"))


def centred_cells(cells: DataFrame, users: DataFrame) -> DataFrame:
    """c_ui = r_ui - m_u on rated cells, with ``evidence`` true when c_ui != 0.

    The test is exact: r * n != sum over the user's ratings.
    """
    return cells.join(users, "user_id").select(
        "user_id", "movie_id", "rating", (F.col("rating") - F.col("m_u")).alias("c"),
        (F.col("rating") * F.col("_n") != F.col("_sum")).alias("evidence"),
    )


def rating_biases(cells: DataFrame) -> DataFrame:
    """(kind, id, mean, bias): the global mean, then each user's and film's offset from it."""
    mu = global_mean(cells)
    g = mu.select(F.lit("global").alias("kind"), F.lit(None).cast("bigint").alias("id"),
                  F.col("mu").alias("mean"), F.lit(0.0).alias("bias"))
    u = user_means(cells).crossJoin(F.broadcast(mu)).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("m_u").alias("mean"),
        (F.col("m_u") - F.col("mu")).alias("bias"))
    i = film_means(cells).crossJoin(F.broadcast(mu)).select(
        F.lit("item").alias("kind"), F.col("movie_id").alias("id"), F.col("m_i").alias("mean"),
        (F.col("m_i") - F.col("mu")).alias("bias"))
    return g.unionByName(u).unionByName(i)
