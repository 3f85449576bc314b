"""Structured Streaming jobs over arriving rating and tag files.

Each job keeps its progress in a checkpoint folder and writes its output so
that a batch replayed after a restart replaces, rather than repeats, its own
earlier output: the tag stream appends through the file sink (which commits
each batch once), and the rating streams write one change set per batch id,
overwriting that batch's folder only.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.clean import clean_film_tags, dedup_keep_last, in_range
from marquee.operators.forecast import film_genres
from marquee.functions.columns import quarter_end, utc_date, utc_timestamp
from marquee.functions.vocab import HALF_RANGE
from marquee.sources.tables import SCHEMAS

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp", "seq"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A stream of Parquet files: a landing folder, or a single table file.

    A single file is read from its folder with a file-name filter, so that
    the file source (which lists folders) can track it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def stream_clean_tags(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Clean tags as they arrive and append them to a Parquet table (exactly once per batch)."""
    tags = clean_film_tags(_source(spark, source, "film_tags", max_files))
    query = (
        tags.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start(table)
    )
    return _run(query, wait)


def _changes(root: str) -> str:
    return posixpath.join(root, "changes")


def _read_changes(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    from py4j.protocol import Py4JJavaError

    try:
        df = spark.read.parquet(_changes(root))
    except Exception as exc:  # no batch written yet
        if isinstance(exc, Py4JJavaError) or "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    return df


def read_latest(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """The upserted table: per (user, film) the line with the highest seq over all batches."""
    changes = _read_changes(spark, root, before_batch)
    if changes is None:
        return spark.createDataFrame([], "user_id long, movie_id long, rating float, timestamp timestamp, seq long")
    latest = dedup_keep_last(changes.select(*RATING_COLUMNS))
    return latest.select("user_id", "movie_id", "rating", "timestamp", "seq")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(_changes(root), f"batch_id={batch_id}"))


def _line_changes(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """A stream of (user_id, movie_id, lines): all valid lines of each pair that a batch brings lines for.

    Each line tells in ``arrived`` the time of the batch that brought it.  The
    lines live in Spark's state store (checkpointed with the query), so each
    batch looks up only its own pairs.
    """
    valid = in_range(_source(spark, source, "half_ratings", max_files), *HALF_RANGE)
    # the time of a batch is saved with its progress, so a replay gives the same one
    lines = valid.withColumn("arrived", F.current_timestamp())
    return lines.groupBy("user_id", "movie_id").agg(F.collect_set(F.struct("seq", "rating", "timestamp", "arrived")).alias("lines"))


def _deltas(batch: DataFrame) -> DataFrame:
    """(movie_id, rating, timestamp, sign): +1 for each pair's new latest line, -1 for the one it replaces."""
    now = F.array_max(F.transform("lines", lambda x: x["arrived"]))
    pairs = batch.select("movie_id", F.array_max("lines").alias("new"), "lines", now.alias("now")).select(
        "movie_id", "new", F.expr("array_max(filter(lines, x -> x.arrived < now))").alias("old"))
    changed = pairs.where("old is null or new.seq > old.seq")
    signed = lambda c, sign: F.struct(f"{c}.rating", f"{c}.timestamp", F.lit(sign).alias("sign"))
    return changed.select("movie_id", F.explode(F.array(signed("new", 1), signed("old", -1))).alias("line")).select(
        "movie_id", "line.*").where("rating is not null")


def stream_upsert_half_ratings(spark: SparkSession, source: str, root: str, checkpoint: str,
                               max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep valid half-star lines and upsert the latest line per (user, film).

    A streaming aggregation keeps, per pair, the valid line with the highest
    seq in Spark's state store (so a late line with a higher seq wins whenever
    it arrives, and a repeated line changes nothing).  Each batch's updated
    pairs are written as the change set of its batch id, overwriting that set
    on a replay; ``read_latest`` gives the table.
    """
    valid = in_range(_source(spark, source, "half_ratings", max_files), *HALF_RANGE)
    latest = valid.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct("rating", "timestamp", "seq"), "seq").alias("_l"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "movie_id", F.col("_l.rating").alias("rating"),
                            utc_timestamp(F.col("_l.timestamp")).alias("timestamp"), F.col("_l.seq").alias("seq"))
        _write_batch(rows, root, batch_id)

    query = (
        latest.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
        .foreachBatch(merge).trigger(availableNow=True).start()
    )
    return _run(query, wait)


def compact(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Fold all change sets into one snapshot table at ``target`` and return it."""
    read_latest(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def stream_genre_quarter_counts(spark: SparkSession, source: str, films: DataFrame, root: str, checkpoint: str,
                                max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Maintain rating counts and sums per (genre, quarter) under corrections.

    For each pair whose latest line changes, a batch counts the new line and
    takes back the replaced one, both known from the keyed state; its deltas are
    joined to the (static) film genres, summed per (genre, quarter) and
    written under the batch id, so a replay replaces them.  Late lines count
    in their own quarter; lines without a time never count.
    """
    genres = film_genres(films)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _deltas(batch).select("movie_id", "rating", utc_timestamp("timestamp").alias("timestamp"), "sign")
        deltas = rows.filter(F.col("timestamp").isNotNull()).join(genres, "movie_id").select(
            "genre", quarter_end(utc_date("timestamp")).alias("period"),
            F.col("sign").cast("long").alias("dn"), (F.col("sign") * F.col("rating").cast("double")).alias("ds"))
        deltas.groupBy("genre", "period").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds")).write.mode(
            "overwrite").parquet(posixpath.join(root, "counts", f"batch_id={batch_id}"))

    query = (
        _line_changes(spark, source, max_files).writeStream
        .option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(apply)
        .trigger(availableNow=True).start()
    )
    return _run(query, wait)


def read_genre_quarter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean ratings per (genre, quarter): the sum of all batches' deltas."""
    deltas = spark.read.parquet(posixpath.join(root, "counts"))
    sums = deltas.groupBy("genre", "period").agg(F.sum("dn").alias("n_ratings"), F.sum("ds").alias("_s"))
    return sums.filter(F.col("n_ratings") > 0).select(
        "genre", "period", F.col("n_ratings").cast("bigint"), (F.col("_s") / F.col("n_ratings")).alias("mean_rating"))
