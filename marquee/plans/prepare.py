"""Cleaning jobs: from the raw rating sources to clean, split tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean, explore
from marquee.operators.recommend import popular
from marquee.plans.data import RatingData
from marquee.sources.store import Releases, Store


def filter_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings of both scales, tagged by dataset."""
    d = RatingData(spark, folder)
    return clean.filter_rating_range(d.star, d.half)


def drop_orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid whole-star ratings whose user and film are catalogued."""
    d = RatingData(spark, folder)
    return clean.drop_orphans(clean.in_range(d.star, 1, 5), d.raters, d.films)


def dedup_ratings_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid line per (dataset, user, film), in file order."""
    d = RatingData(spark, folder)
    star = clean.drop_orphans(clean.in_range(d.star, 1, 5), d.raters, d.films).select(
        F.lit("star").alias("dataset"), "user_id", "movie_id", F.col("rating").cast("double").alias("rating"),
        "timestamp", "seq",
    )
    half = clean.filter_rating_range(d.star, d.half).filter(F.col("dataset") == "half")
    return clean.dedup_keep_last(star.unionByName(half), keys=("dataset", "user_id", "movie_id"))


def clean_star_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).star_clean


def clean_half_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).half_clean


def clean_film_tags(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).tags_clean


def clean_raters(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).clean_raters


def parse_film_titles(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).titles


def film_genre_flags(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).genre_flags


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    d = RatingData(spark, folder)
    return clean.cleaning_audit(d.star, d.raters, d.films, d.half, d.tags)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of each raw table."""
    d = RatingData(spark, folder)
    return clean.missing_report([
        ("raters", d.raters), ("films", d.films), ("star_ratings", d.star),
        ("half_ratings", d.half), ("film_tags", d.tags),
    ])


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return RatingData(spark, folder).split


def sample_users(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of n distinct train users."""
    d = RatingData(spark, folder)
    return clean.seeded_sample(d.train.select("user_id").distinct(), n, seed, "user_id")


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    d = RatingData(spark, folder)
    return explore.rating_histogram([("star", d.star_clean), ("half", d.half_clean)])


def demographic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.demographic_counts(RatingData(spark, folder).clean_raters)


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = RatingData(spark, folder)
    return explore.genre_summary(d.genre_flags, d.star_clean)


def ratings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return explore.ratings_per_month(RatingData(spark, folder).star_clean)


def popular_films(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The cold-start list: the ten most-rated films over all clean whole-star ratings."""
    d = RatingData(spark, folder)
    return popular.popular_top_n(d.star_clean, d.titles, n)


def popular_films_approx(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Approximate top films of the half-star set from one bounded-memory pass."""
    return popular.popular_top_n_approx(RatingData(spark, folder).half_clean, n)


def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines that cleaning leaves out, with the reason, as written to a quarantine table."""
    from marquee.plans.segment import job_releases

    d = RatingData(spark, folder)
    rows = clean.rejected_lines(d.star, d.half, d.raters, d.films)
    return job_releases(spark, folder, "rejected_rating_lines").current_or_new(lambda store: store.write("quarantine", rows), renew=True).read("quarantine")


def run_prepare(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The cleaning batch: clean tables, train and test splits, audit and missing-value report.

    Each run publishes a new release of all outputs, below ``out_root`` if given.  Returns the stacked missing
    report of the raw and clean tables, as written (CSV with a header).
    """
    from marquee.plans.segment import job_releases

    releases = Releases(spark, out_root) if out_root else job_releases(spark, folder, "prepare_clean_tables")
    store = releases.current_or_new(lambda store: _save_clean_tables(spark, folder, store), renew=True)
    return store.read("missing_report", fmt="csv", header="true",
                      schema="dataset string, column string, n_missing bigint, pct_missing double, n_rows bigint")


def _save_clean_tables(spark: SparkSession, folder: str, store: Store) -> None:
    d = RatingData(spark, folder)
    films_clean = clean.parse_film_titles(d.films).join(clean.film_genre_flags(d.films), "movie_id")
    outputs = {
        "raters": store.write("raters_clean", d.clean_raters),
        "films": store.write("films_clean", films_clean),
        "star_ratings": store.write("star_ratings_clean", d.star_clean),
        "half_ratings": store.write("half_ratings_clean", d.half_clean),
        "film_tags": store.write("film_tags_clean", d.tags_clean),
    }
    split = clean.time_split(outputs["star_ratings"], 0.8)
    store.write("train", split.filter(F.col("split") == "train").drop("split"))
    store.write("test", split.filter(F.col("split") == "test").drop("split"))
    store.write("cleaning_audit", clean.cleaning_audit(d.star, d.raters, d.films, d.half, d.tags))
    raw = [("raters.raw", d.raters), ("films.raw", d.films), ("star_ratings.raw", d.star),
           ("half_ratings.raw", d.half), ("film_tags.raw", d.tags)]
    cleaned = [(f"{name}.clean", df) for name, df in outputs.items()]
    report = clean.missing_report(raw + cleaned)
    store.write("missing_report", report.coalesce(1), fmt="csv", header="true")


def prepare_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    return run_prepare(spark, folder)
