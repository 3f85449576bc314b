"""Lazily derived tables shared by the jobs of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean
from marquee.sources.tables import Tables


class RatingData:
    """The raw tables of one folder and the clean tables derived from them.

    Every property is a lazy DataFrame, built once per instance; the time
    split runs its small cut-finding aggregations when first used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = Tables(spark, folder)

    # raw tables
    @cached_property
    def raters(self) -> DataFrame:
        return self.raw.raters

    @cached_property
    def films(self) -> DataFrame:
        return self.raw.films

    @cached_property
    def star(self) -> DataFrame:
        return self.raw.star_ratings

    @cached_property
    def half(self) -> DataFrame:
        return self.raw.half_ratings

    @cached_property
    def tags(self) -> DataFrame:
        return self.raw.film_tags

    # clean tables
    @cached_property
    def clean_raters(self) -> DataFrame:
        return clean.clean_raters(self.raters)

    @cached_property
    def titles(self) -> DataFrame:
        return clean.parse_film_titles(self.films)

    @cached_property
    def genre_flags(self) -> DataFrame:
        return clean.film_genre_flags(self.films)

    @cached_property
    def star_clean(self) -> DataFrame:
        return clean.clean_star_ratings(self.star, self.raters, self.films)

    @cached_property
    def half_clean(self) -> DataFrame:
        return clean.clean_half_ratings(self.half)

    @cached_property
    def tags_clean(self) -> DataFrame:
        return clean.clean_film_tags(self.tags)

    @cached_property
    def split(self) -> DataFrame:
        return clean.time_split(self.star_clean, 0.8)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train").drop("split")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test").drop("split")
