"""Cold-start lists: the most-rated films overall, per cluster, or approximately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_titles(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach title_clean as ``title`` ('?' when the film is unknown) and ``year``.

    The ranked side is bounded by n per group; the catalogue is joined by key
    and the optimiser picks the strategy from measured sizes.
    """
    t = titles.select("movie_id", F.col("title_clean").alias("_title"), F.col("year").alias("_year"))
    return ranked.join(t, "movie_id", "left").withColumn(
        "title", F.coalesce(F.col("_title"), F.lit("?"))
    ).withColumn("year", F.col("_year")).drop("_title", "_year")


def popular_top_n(ratings: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """The n films with most ratings; ties to the higher exact mean, then smaller id.

    predicted_rating is the mean rounded half-even to 2 places.  The top-n is
    a partial sort (n rows per partition, then merged).
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("_mean")
    )
    top = stats.orderBy(F.desc("n_ratings"), F.desc("_mean"), F.asc("movie_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_ratings"), F.desc("_mean"), F.asc("movie_id")))
    )
    return with_titles(ranked, titles).select(
        F.col("rank").cast("int").alias("rank"), "movie_id", "title", F.col("year").cast("smallint").alias("year"),
        "n_ratings", F.bround("_mean", 2).alias("predicted_rating"),
    )


def group_popular_top_n(ratings: DataFrame, groups: DataFrame, titles: DataFrame,
                        group_col: str = "cluster_id", n: int = 10) -> DataFrame:
    """popular_top_n within each group of users (seen films stay in).

    Ratings are reduced to (group, film) counts and sums before ranking; the
    per-group top-n uses a window limited to n rows per group.
    """
    stats = ratings.join(groups.select("user_id", group_col), "user_id").groupBy(group_col, "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("_mean")
    )
    w = Window.partitionBy(group_col).orderBy(F.desc("n_ratings"), F.desc("_mean"), F.asc("movie_id"))
    ranked = stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return with_titles(ranked, titles).select(
        F.col(group_col).cast("int").alias(group_col), F.col("rank").cast("int").alias("rank"), "movie_id", "title",
        F.col("year").cast("smallint").alias("year"), "n_ratings", F.bround("_mean", 2).alias("predicted_rating"),
    )


def popular_top_n_approx(ratings: DataFrame, n: int = 10, max_items_tracked: int = 100_000) -> DataFrame:
    """Approximate most-rated films in one pass with a bounded frequent-items sketch.

    Each task keeps at most ``max_items_tracked`` counters, whatever the
    number of distinct films, and the sketches merge in one small aggregation.
    The estimation error is at most about 3.5 / max_items_tracked of all rows.
    """
    top = ratings.select(
        F.expr(f"approx_top_k(movie_id, {int(n)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").cast("bigint").alias("movie_id"),
        F.col("item.count").cast("double").alias("n_ratings_est"),
    )
