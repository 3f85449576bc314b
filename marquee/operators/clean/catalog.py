"""Cleaning of the catalogues and tags: raters, films, film tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    genre_list, lit_map, strip_ws, title_without_year, title_year, utc_timestamp,
)
from marquee.functions.vocab import AGE_LABELS, AGE_MIDPOINTS, GENRES, OCCUPATIONS


def clean_raters(raters: DataFrame) -> DataFrame:
    """Decode demographics: age label and midpoint, occupation label, female flag, zip5.

    Unknown codes decode to null.  ``is_female`` is 1 only for exactly ``F``.
    ``zip5`` is the first five characters when all are ASCII digits.
    """
    return raters.select(
        "user_id",
        "gender",
        F.when(F.col("gender") == "F", 1).otherwise(0).cast("tinyint").alias("is_female"),
        "age_code",
        F.try_element_at(lit_map(AGE_LABELS), F.col("age_code").cast("int")).alias("age_label"),
        F.try_element_at(lit_map(AGE_MIDPOINTS), F.col("age_code").cast("int")).cast("tinyint").alias("age_midpoint"),
        "occupation_code",
        F.try_element_at(lit_map(OCCUPATIONS), F.col("occupation_code").cast("int")).alias("occupation_label"),
        F.when(F.col("zip").rlike("^[0-9]{5}"), F.substring("zip", 1, 5)).alias("zip5"),
    )


def parse_film_titles(films: DataFrame) -> DataFrame:
    """Clean title and release year from a trailing ``(dddd)``."""
    return films.select(
        "movie_id",
        title_without_year("title").alias("title_clean"),
        title_year("title").alias("year"),
    )


def film_genre_flags(films: DataFrame) -> DataFrame:
    """Genre list (empty elements kept), a no-genres flag and one flag per known genre.

    A flag is 1 when the exact known name occurs in the list, so ``Children``
    or ``comedy`` set no flag.
    """
    lst = genre_list("genres")
    return films.select(
        "movie_id",
        "genres",
        lst.alias("genres_list"),
        F.when(F.size(lst) == 0, 1).otherwise(0).cast("tinyint").alias("no_genres"),
        *[F.array_contains(lst, g).cast("tinyint").alias(f"g_{g}") for g in GENRES],
    )


def clean_films(films: DataFrame) -> DataFrame:
    """Titles and genre flags side by side, one row per film."""
    return parse_film_titles(films).join(film_genre_flags(films), "movie_id")


def clean_tag_text(tag) -> F.Column:
    return F.lower(strip_ws(tag))


def clean_film_tags(tags: DataFrame) -> DataFrame:
    """Strip and lower-case tags, drop empty ones, convert times.  No deduplication."""
    extra = [c for c in tags.columns if c not in ("user_id", "movie_id", "tag", "timestamp")]
    cleaned = tags.select(
        "user_id", "movie_id", clean_tag_text(F.col("tag")).alias("tag"),
        utc_timestamp("timestamp").alias("timestamp"), *extra,
    )
    return cleaned.filter(F.col("tag").isNotNull() & (F.length("tag") > 0))
