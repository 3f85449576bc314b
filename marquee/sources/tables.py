"""The rating tables as stored: Parquet, one folder per table, fixed schemas.

Two rating sets share one film catalogue.  The whole-star set (``star_ratings``)
comes with rater demographics (``raters``); the half-star set
(``half_ratings``) has its own users, free-text tags (``film_tags``) and tag
relevance scores (``genome_scores``).  Two word lists go with them.  ``seq`` is
the line number of a rating in its source file and defines file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "films": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "raters": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_code", T.ByteType()),
        T.StructField("occupation_code", T.ByteType()),
        T.StructField("zip", T.StringType()),
    ]),
    "star_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.ByteType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "half_ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "film_tags": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "genome_scores": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("relevance", T.FloatType()),
    ]),
    "valence_lexicon": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("mean_valence", T.DoubleType()),
        T.StructField("std_valence", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.ByteType())),
    ]),
    "pos_lexicon": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("pos", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_row_key(spark: SparkSession, folder: str, name: str, key: str = "row_key") -> DataFrame:
    """Read a table and attach a per-row identity that follows from its content.

    The key hashes the row's values and a number among rows equal in every
    column.  So copied or repartitioned files give the same keys, and equal
    rows still get different ones.
    """
    return with_content_key(read_table(spark, folder, name), key)


def with_content_key(df: DataFrame, key: str = "row_key") -> DataFrame:
    """Add ``key``, a hash of all columns and of the copy number among equal rows."""
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    # a hash skips nulls, so where they stand counts too
    return df.withColumn(key, F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns), copy))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def with_row_key(self, name: str, key: str = "row_key") -> DataFrame:
        return read_with_row_key(self.spark, self.folder, name, key)
