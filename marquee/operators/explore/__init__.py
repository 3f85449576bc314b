"""Descriptive aggregations behind the rating charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import month_start, utc_date
from marquee.functions.vocab import GENRES


def rating_histogram(named_ratings) -> DataFrame:
    """Count of rows per rating value, per named rating set (values that occur only)."""
    parts = [
        df.groupBy(F.col("rating").cast("double").alias("rating")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("dataset"), "rating", "n")
        for name, df in named_ratings
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def demographic_counts(raters: DataFrame) -> DataFrame:
    """Raters per age label, per gender as given and per occupation label, in one pass.

    One grouping-sets aggregation; a rater with a null value is left out of
    that dimension only.
    """
    grouped = raters.select("age_label", "gender", "occupation_label").groupingSets(
        [["age_label"], ["gender"], ["occupation_label"]], "age_label", "gender", "occupation_label"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping_id("age_label", "gender", "occupation_label").alias("_gid"),
    )
    dim = (
        F.when(F.col("_gid") == 3, "age")
        .when(F.col("_gid") == 5, "gender")
        .otherwise("occupation")
    )
    value = F.coalesce(F.col("age_label"), F.col("gender"), F.col("occupation_label"))
    return grouped.select(dim.alias("dimension"), value.alias("value"), "n").filter(F.col("value").isNotNull())


def genre_summary(genre_flags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per known genre: films flagged with it and the mean rating of those films.

    Ratings are first reduced to (film, sum, count), then joined to the
    film's flags, so only one row per film meets the genre explode.  Genres no
    film carries still get a row, with a null mean.
    """
    per_film = ratings.groupBy("movie_id").agg(
        F.sum(F.col("rating").cast("double")).alias("s"), F.count(F.lit(1)).alias("c")
    )
    flags = genre_flags.select(
        "movie_id",
        F.explode(F.array(*[F.when(F.col(f"`g_{g}`") == 1, F.lit(g)) for g in GENRES])).alias("genre"),
    ).filter(F.col("genre").isNotNull())
    films = flags.groupBy("genre").agg(F.count(F.lit(1)).alias("n_films"))
    means = flags.join(per_film, "movie_id").groupBy("genre").agg(
        (F.sum("s") / F.sum("c")).alias("mean_rating")
    )
    spark = ratings.sparkSession
    vocab = spark.createDataFrame([(g,) for g in GENRES], "genre string")
    return (
        vocab.join(films, "genre", "left").join(means, "genre", "left")
        .select("genre", F.coalesce("n_films", F.lit(0)).cast("bigint").alias("n_films"), "mean_rating")
    )


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC calendar month that holds any; month is its first day."""
    return ratings.groupBy(month_start(utc_date("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def film_reception(titles: DataFrame, ratings: DataFrame, opinions: DataFrame) -> DataFrame:
    """One row per film: its ratings beside the labels ('positive', 'negative') of the opinions in its tags.

    Films without ratings or opinions have counts of 0 and null means.  Both
    sides are reduced to a row per film before they meet the catalogue.
    """
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    told = opinions.groupBy("movie_id").agg(*(F.count_if(F.col("sentiment") == s).alias(f"n_{s}") for s in ("positive", "negative")))
    films = titles.select("movie_id", F.col("title_clean").alias("title"), F.col("year").cast("smallint").alias("year"))
    counts = ["n_ratings", "n_positive", "n_negative"]
    return films.join(rated, "movie_id", "left").join(told, "movie_id", "left").fillna(0, counts).select(
        "movie_id", "title", "year", "n_ratings", "mean_rating", "n_positive", "n_negative",
        F.expr("try_divide(n_positive, n_positive + n_negative)").alias("positive_share"))
