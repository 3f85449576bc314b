"""Readers for the delimited text sources of the rating data.

The whole-star sources are headerless '::'-separated Latin-1 files; the
half-star set, its tags, the catalogue and the relevance scores are CSV files
with a header.  Schemas are fixed; a numeric field that does not parse fails
the job.  File order matters for ratings, so the scan records each line's
number as ``seq``: lines are counted per file split, split offsets come from
those counts, and no task ever needs to see a whole file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import genre_list, title_year

STAR_USERS = "user_id bigint, gender string, age_code tinyint, occupation_code tinyint, zip string"
STAR_FILMS = "movie_id bigint, title string, genres string"
STAR_RATINGS = "user_id bigint, movie_id bigint, rating tinyint, timestamp bigint"


def with_line_numbers(df: DataFrame, header_lines: int = 0) -> DataFrame:
    """Adds ``seq``: the 1-based line number of each row.

    The files of a folder count as one, in the order of their names.  Rows arrive
    in file order within a split; each split's rows are counted, earlier splits
    give the offset (a small table of one row per split), and the position
    inside the split completes the number.
    """
    tagged = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    splits = tagged.groupBy("_file", "_block", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id0"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_file", "_block", "_part", "_off", "_id0")), ["_file", "_block", "_part"])
    seq = F.col("_off") + (F.col("_id") - F.col("_id0")) + F.lit(1 + header_lines)
    return out.withColumn("seq", seq.cast("bigint")).drop("_file", "_block", "_part", "_id", "_off", "_id0")


def _double_colon(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Split '::' lines into typed fields; quotes are plain text."""
    fields = T._parse_datatype_string(schema).fields
    lines = (
        spark.read.option("encoding", "ISO-8859-1").option("sep", "\u0001").option("quote", "\u0000")
        .option("escape", "\u0000").option("header", "false").option("mode", "FAILFAST")
        .schema("line string").csv(path)
    )
    parts = F.split(F.col("line"), "::", -1)
    cols = []
    for i, f in enumerate(fields):
        raw = F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit(""))
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
            continue
        typed = raw.try_cast(f.dataType)
        bad = F.raise_error(F.concat(F.lit(f"unparsable {f.name}: "), raw))
        cols.append(F.when(raw.isNotNull() & typed.isNull(), bad.cast(f.dataType)).otherwise(typed).alias(f.name))
    return lines, cols


def read_star_files(spark: SparkSession, users: str, films: str, ratings: str):
    """(users, films, ratings) from '::' files; ratings carry their line number as ``seq``."""
    u_lines, u_cols = _double_colon(spark, users, STAR_USERS)
    f_lines, f_cols = _double_colon(spark, films, STAR_FILMS)
    r_lines, r_cols = _double_colon(spark, ratings, STAR_RATINGS)
    numbered = with_line_numbers(r_lines)
    return u_lines.select(*u_cols), f_lines.select(*f_cols), numbered.select(*r_cols, "seq")


def _csv(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    return (
        spark.read.option("header", "true").option("mode", "FAILFAST").option("encoding", "UTF-8")
        .option("multiLine", str(multiline).lower()).option("escape", '"').option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .schema(schema).csv(path)
    )


def read_csv_ratings(spark: SparkSession, ratings: str) -> DataFrame:
    """Half-star ratings CSV (header userId, movieId, rating, timestamp) with ``seq``.

    seq is the 1-based data line number (the header is not counted).
    """
    df = _csv(spark, ratings, "userId bigint, movieId bigint, rating float, timestamp bigint")
    numbered = with_line_numbers(df)
    return numbered.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
                           "timestamp", "seq")


def read_csv_tags(spark: SparkSession, tags: str) -> DataFrame:
    """Tags CSV (header userId, movieId, tag, timestamp); tag text is kept exactly.

    Quoted fields may hold line breaks, so each file is parsed whole.
    """
    df = _csv(spark, tags, "userId bigint, movieId bigint, tag string, timestamp bigint", multiline=True)
    return df.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "tag", "timestamp")


def read_film_catalog(spark: SparkSession, films: str) -> DataFrame:
    """Catalogue CSV with the title as written, its release year and the genre list."""
    df = _csv(spark, films, "movieId bigint, title string, genres string", multiline=True)
    return df.select(
        F.col("movieId").alias("movie_id"), "title", title_year("title").alias("year"),
        genre_list("genres").alias("genres_list"),
    )


def count_parsed(df: DataFrame) -> DataFrame:
    """One row, n_rows, for which every field of every row has to be parsed.

    The count is summed over the halves of a hash of all fields.  A plain count,
    or columns that nobody reads, would leave the fields unparsed.
    """
    odd = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    return df.agg((F.coalesce(F.sum(odd), F.lit(0)) + F.coalesce(F.sum(1 - odd), F.lit(0))).cast("bigint").alias("n_rows"))


def genome_row_count(spark: SparkSession, scores: str) -> DataFrame:
    """Count the rows of the relevance file; a field that doesn't parse fails the job."""
    return count_parsed(_csv(spark, scores, "movieId bigint, tagId bigint, relevance float"))
