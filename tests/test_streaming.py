import os
import tempfile

from pyspark.sql import functions as F

from marquee import streaming as st
from marquee.operators import clean
from marquee.operators import forecast as fc
from marquee.sources.tables import read_table

from helpers import bag


def _odd(data_root):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return folder if os.path.isdir(folder) else os.path.join(data_root, "odd")


def _land(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in a landing folder (one file per arrival), returns the file paths."""
    paths = []
    chunked = df.withColumn("_chunk", F.pmod(F.xxhash64(order), F.lit(parts)))
    for i in range(parts):
        p = os.path.join(folder, f"chunk{i}")
        chunked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(p)
        (name,) = [n for n in os.listdir(p) if n.endswith(".parquet")]
        paths.append(os.path.join(p, name))
    return paths


def test_upsert_and_counts_survive_restart(spark, data_root):
    folder = _odd(data_root)
    half = read_table(spark, folder, "half_ratings")
    films = read_table(spark, folder, "films")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = _land(spark, half, os.path.join(work, "staged"), 4, "seq")
    # first two arrivals, stop, then the rest, then restart from the same progress
    for i, p in enumerate(staged[:2]):
        os.rename(p, os.path.join(landing, f"arrival{i}.parquet"))
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    counts_root, ck2 = os.path.join(work, "counts"), os.path.join(work, "ck2")
    st.stream_upsert_half_ratings(spark, landing, table, ck, max_files=1)
    st.stream_genre_quarter_counts(spark, landing, films, counts_root, ck2, max_files=1)
    for i, p in enumerate(staged[2:], start=2):
        os.rename(p, os.path.join(landing, f"arrival{i}.parquet"))
    st.stream_upsert_half_ratings(spark, landing, table, ck, max_files=1)
    st.stream_genre_quarter_counts(spark, landing, films, counts_root, ck2, max_files=1)
    st.stream_upsert_half_ratings(spark, landing, table, ck, max_files=1)
    got = st.read_latest(spark, table)
    assert bag(got.collect()) == bag(clean.clean_half_ratings(half).collect())
    expected = fc.genre_quarter_counts(clean.clean_half_ratings(half), films)
    assert bag(st.read_genre_quarter_counts(spark, counts_root).collect(), 9) == bag(expected.collect(), 9)


def test_tag_stream_appends_each_row_once(spark, data_root):
    folder = _odd(data_root)
    tags = read_table(spark, folder, "film_tags")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = _land(spark, tags, os.path.join(work, "staged"), 3, "user_id")
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    os.rename(staged[0], os.path.join(landing, "a.parquet"))
    st.stream_clean_tags(spark, landing, table, ck, max_files=1)
    os.rename(staged[1], os.path.join(landing, "b.parquet"))
    os.rename(staged[2], os.path.join(landing, "c.parquet"))
    st.stream_clean_tags(spark, landing, table, ck, max_files=1)
    st.stream_clean_tags(spark, landing, table, ck, max_files=1)
    assert bag(spark.read.parquet(table).collect()) == bag(clean.clean_film_tags(tags).collect())


def test_compaction_keeps_the_upserted_table(spark, data_root):
    folder = _odd(data_root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    st.stream_upsert_half_ratings(spark, os.path.join(folder, "half_ratings.parquet"), table, ck)
    before = bag(st.read_latest(spark, table).collect())
    snapshot = st.compact(spark, table, os.path.join(work, "snapshot"))
    assert bag(snapshot.collect()) == before
    half = read_table(spark, folder, "half_ratings")
    assert before == bag(clean.clean_half_ratings(half).collect())


def test_only_the_latest_line_of_a_pair_counts_in_each_batch(spark):
    line = "struct<seq:long,rating:float,timestamp:long,arrived:long>"
    rows = [(1, [(1, 3.0, 100, 1)]), (2, [(1, 3.0, 100, 1), (4, 5.0, 90, 2), (3, 1.0, 80, 2)]),
            (3, [(5, 2.0, 100, 1), (4, 1.0, 90, 2)]), (4, [(5, 2.0, 100, 1), (5, 2.0, 100, 2)])]
    batch = spark.createDataFrame([(1, film, lines) for film, lines in rows], f"user_id long, movie_id long, lines array<{line}>")
    # new; corrected; a late line that is older in the file; the same line again
    assert sorted(map(tuple, st._deltas(batch).collect())) == [(1, 3.0, 100, 1), (2, 3.0, 100, -1), (2, 5.0, 90, 1)]
