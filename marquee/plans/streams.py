"""Streaming jobs run over a table folder: the table file is the stream's source.

Each call uses a new working folder below the shared checkpoint root for its
output and progress, runs the stream until all available input is processed
and returns the resulting table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marquee import streaming as st
from marquee.session import fresh_dir
from marquee.sources.tables import read_table, table_path


def stream_clean_tags(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "marquee", "stream_clean_tags")
    table = posixpath.join(work, "tags")
    st.stream_clean_tags(spark, table_path(folder, "film_tags"), table, posixpath.join(work, "checkpoint"))
    return spark.read.parquet(table)


def stream_half_ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "marquee", "stream_half_ratings_upsert")
    st.stream_upsert_half_ratings(spark, table_path(folder, "half_ratings"), posixpath.join(work, "table"),
                                  posixpath.join(work, "checkpoint"))
    return st.read_latest(spark, posixpath.join(work, "table"))


def stream_genre_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "marquee", "stream_genre_quarter_counts")
    st.stream_genre_quarter_counts(spark, table_path(folder, "half_ratings"), read_table(spark, folder, "films"),
                                   work, posixpath.join(work, "checkpoint"))
    return st.read_genre_quarter_counts(spark, work)
