import pytest
from pyspark.sql import functions as F

from marquee.operators.clean import random_split
from marquee.sources import text_files
from marquee.sources.tables import with_content_key


def test_every_relevance_field_is_parsed(spark, tmp_path):
    header = "movieId,tagId,relevance\n"
    (tmp_path / "good.csv").write_text(header + "1,2,0.5\n3,4,0.25\n")
    assert text_files.genome_row_count(spark, str(tmp_path / "good.csv")).first()["n_rows"] == 2
    # deliberately broken fields, made up for the test
    for i, line in enumerate(("abc,2,0.5", "1,x,0.5", "1,2,zzz")):
        (tmp_path / f"bad{i}.csv").write_text(header + "1,2,0.5\n" + line + "\n")
        with pytest.raises(Exception, match="(?i)malformed|parse"):
            text_files.genome_row_count(spark, str(tmp_path / f"bad{i}.csv")).collect()


def test_lines_are_numbered_across_the_files_of_a_folder(spark, tmp_path):
    header = "userId,movieId,rating,timestamp\n"
    (tmp_path / "part-0.csv").write_text(header + "1,1,0.5,10\n2,1,1.0,11\n")
    (tmp_path / "part-1.csv").write_text(header + "3,1,1.5,12\n")
    got = text_files.read_csv_ratings(spark, str(tmp_path)).select("user_id", "seq").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 3)]


def test_splits_follow_content_not_files(spark):
    rows = [(i % 40, None if i % 7 else i, "tag") for i in range(400)] + [(None, 5, "t"), (5, None, "t")]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, tag string")
    split = lambda d: sorted(map(str, random_split(with_content_key(d), "row_key").drop("row_key").collect()))
    assert split(df) == split(df.repartition(5, F.rand(1)))
    assert with_content_key(df).select("row_key").distinct().count() == len(rows)
