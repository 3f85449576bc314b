from datetime import datetime, timezone

from pyspark.sql import functions as F

from marquee.operators import clean


def test_missing_report_counts_null_once(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, None), ("b", 4)], "s string, n int")
    rows = {r["column"]: r for r in clean.missing_report([("t", df)]).collect()}
    assert rows["s"]["n_missing"] == 2 and rows["s"]["pct_missing"] == 50.0
    assert rows["n"]["n_missing"] == 1 and rows["n"]["n_rows"] == 4


def test_missing_report_empty_table(spark):
    df = spark.createDataFrame([], "s string")
    (row,) = clean.missing_report([("t", df)]).collect()
    assert row["n_rows"] == 0 and row["pct_missing"] == 0.0


def test_clean_raters_decodes_and_nulls_unknown_codes(spark):
    raters = spark.createDataFrame(
        [(1, "F", 1, 0, "01234-5678"), (2, " F", 99, 21, "123"), (3, None, None, None, " 12345"), (4, "f", 56, 20, None)],
        "user_id bigint, gender string, age_code tinyint, occupation_code tinyint, zip string")
    rows = {r["user_id"]: r for r in clean.clean_raters(raters).collect()}
    assert rows[1]["is_female"] == 1 and rows[1]["age_label"] == "Under 18" and rows[1]["age_midpoint"] == 15
    assert rows[1]["occupation_label"] == "other" and rows[1]["zip5"] == "01234"
    assert rows[2]["is_female"] == 0 and rows[2]["age_label"] is None and rows[2]["occupation_label"] is None
    assert rows[2]["zip5"] is None and rows[3]["zip5"] is None and rows[3]["is_female"] == 0
    assert rows[4]["is_female"] == 0 and rows[4]["occupation_label"] == "writer" and rows[4]["age_midpoint"] == 60


def test_parse_titles(spark):
    films = spark.createDataFrame(
        [(1, "Harbor (Le Port) (1994)"), (2, "Untitled"), (3, "Range (1990-1992)"), (4, "1984 (1956) \t"),
         (5, None), (6, "  Spaced  (2001)")], "movie_id bigint, title string")
    rows = {r["movie_id"]: (r["title_clean"], r["year"]) for r in clean.parse_film_titles(films).collect()}
    assert rows[1] == ("Harbor (Le Port)", 1994)
    assert rows[2] == ("Untitled", None)
    assert rows[3] == ("Range (1990-1992)", None)
    assert rows[4] == ("1984", 1956)
    assert rows[5] == (None, None)
    assert rows[6] == ("Spaced", 2001)


def test_genre_flags_empty_markers(spark):
    films = spark.createDataFrame(
        [(1, "(no genres listed)"), (2, ""), (3, None), (4, "Children|Children's|comedy|"), (5, "Action|Comedy")],
        "movie_id bigint, genres string")
    rows = {r["movie_id"]: r for r in clean.film_genre_flags(films).collect()}
    for i in (1, 2, 3):
        assert rows[i]["genres_list"] == [] and rows[i]["no_genres"] == 1
    assert rows[4]["genres_list"] == ["Children", "Children's", "comedy", ""]
    assert rows[4]["g_Children's"] == 1 and rows[4]["g_Comedy"] == 0
    assert rows[5]["g_Action"] == 1 and rows[5]["g_Comedy"] == 1 and rows[5]["no_genres"] == 0


def test_dedup_keeps_last_in_file_order_not_newest(spark):
    r = spark.createDataFrame([(1, 1, 5, 200, 1), (1, 1, 3, 100, 2), (1, 1, 3, 100, 2)],
                              "user_id bigint, movie_id bigint, rating tinyint, timestamp bigint, seq bigint")
    (row,) = clean.dedup_keep_last(r).collect()
    assert row["rating"] == 3 and row["seq"] == 2


def test_clean_star_filters_before_dedup(spark):
    star = spark.createDataFrame(
        [(1, 1, 4, 10, 1), (1, 1, 9, 20, 2), (2, 1, 3, 10, 3), (1, 7, 5, 10, 4), (1, 1, None, 30, 5)],
        "user_id bigint, movie_id bigint, rating tinyint, timestamp bigint, seq bigint")
    raters = spark.createDataFrame([(1,)], "user_id bigint")
    films = spark.createDataFrame([(1,)], "movie_id bigint")
    rows = clean.clean_star_ratings(star, raters, films).collect()
    assert len(rows) == 1 and rows[0]["rating"] == 4 and rows[0]["seq"] == 1
    assert rows[0]["timestamp"] == datetime(1970, 1, 1, 0, 0, 10)


def test_clean_tags_strip_lower_keep_repeats(spark):
    # made-up tags for the test, with tabs, blanks, accents in two forms and repeats
    tags = spark.createDataFrame(
        [(1, 1, "  Great\tFilm 　", 5), (1, 1, "  Great\tFilm 　", 5), (1, 2, " \t ", 5),
         (1, 3, None, 5), (1, 4, "CAFÉ", 5), (1, 5, "Café", 5)],
        "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    out = clean.clean_film_tags(tags)
    rows = [r["tag"] for r in out.orderBy("movie_id").collect()]
    assert rows == ["great\tfilm", "great\tfilm", "café", "café"]
    again = clean.clean_film_tags(out.withColumn("timestamp", F.unix_seconds("timestamp")))
    assert sorted(r["tag"] for r in again.collect()) == sorted(rows)


def test_time_split_ties_broken_by_seq(spark):
    ts = datetime(2001, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(i, i, 3, ts, 10 - i) for i in range(7)],
                               "user_id bigint, movie_id bigint, rating tinyint, timestamp timestamp, seq bigint")
    out = clean.time_split(df, 0.8).collect()
    train = sorted(r["seq"] for r in out if r["split"] == "train")
    assert train == [4, 5, 6, 7, 8]


def test_time_split_matches_sort_on_many_rows(spark):
    import random

    rng = random.Random(7)
    data = [(i, i, 3, datetime.fromtimestamp(rng.choice([1e9, 1e9 + 5, 2e9, 1.5e9]) + rng.randint(0, 3), timezone.utc), i)
            for i in range(2000)]
    df = spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating tinyint, timestamp timestamp, seq bigint")
    out = {r["seq"]: r["split"] for r in clean.time_split(df, 0.8).collect()}
    ordered = sorted(data, key=lambda r: (r[3], r[4]))
    expected = {r[4]: ("train" if k < 1600 else "test") for k, r in enumerate(ordered)}
    assert out == expected


def test_time_split_rejects_bad_ratio(spark):
    import pytest

    df = spark.createDataFrame([(1, 1, 3, None, 1)], "user_id bigint, movie_id bigint, rating tinyint, timestamp timestamp, seq bigint")
    with pytest.raises(ValueError):
        clean.time_split(df, 1.0)


def test_random_split_exact_share_and_repeatable(spark):
    df = spark.range(10000).select(F.col("id").alias("row_key"), F.lit("same").alias("tag"))
    a = clean.random_split(df, "row_key", seed=42)
    b = clean.random_split(df.repartition(7), "row_key", seed=42)
    test_a = {r["row_key"] for r in a.filter("split = 'test'").collect()}
    test_b = {r["row_key"] for r in b.filter("split = 'test'").collect()}
    assert len(test_a) == 2000 and test_a == test_b


def test_seeded_sample_size_and_distinct(spark):
    ids = spark.range(50).select(F.col("id").alias("user_id"))
    s = clean.seeded_sample(ids, 20, seed=1).collect()
    assert len({r["user_id"] for r in s}) == 20
    assert len(clean.seeded_sample(ids, 500, seed=1).collect()) == 50


def test_exact_cut_handles_signed_keys_across_the_whole_range(spark):
    keys = [-(2**63) + 5, -7, 0, 3, 2**63 - 2, 2**62]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ordered = sorted(keys)
    for rank in (1, 3, 6):
        (key,), below = clean.kth_smallest_key(df, ["k"], rank)
        assert key == ordered[rank - 1] and below == rank - 1


def test_cleaning_audit_counts_each_step(spark):
    star = spark.createDataFrame(
        [(1, 1, 4, 10, 1), (1, 1, 4, 10, 1), (1, 1, 9, 20, 2), (2, 1, 3, 10, 3), (1, 7, 5, 10, 4), (1, 2, 0, 10, 5)],
        "user_id bigint, movie_id bigint, rating tinyint, timestamp bigint, seq bigint")
    raters = spark.createDataFrame([(1, "F", 1, 1, "12345")], "user_id bigint, gender string, age_code tinyint, occupation_code tinyint, zip string")
    films = spark.createDataFrame([(1, "A (2000)", "Drama"), (2, "B", "")], "movie_id bigint, title string, genres string")
    half = spark.createDataFrame([(5, 1, 4.5, 1, 1), (5, 1, 6.0, 2, 2), (5, 2, None, 3, 3)],
                                 "user_id bigint, movie_id bigint, rating float, timestamp bigint, seq bigint")
    tags = spark.createDataFrame([(5, 1, " x ", 1), (5, 1, "  ", 1)], "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    rows = {r["dataset"]: r for r in clean.cleaning_audit(star, raters, films, half, tags).collect()}
    s = rows["star"]
    assert (s["rows_in"], s["rows_after_rating_filter"], s["rows_after_referential_filter"], s["rows_out"]) == (6, 4, 2, 1)
    assert s["dropped_bad_rating"] == 2 and s["dropped_orphans"] == 2
    assert (rows["half"]["rows_in"], rows["half"]["rows_out"]) == (3, 1) and rows["half"]["dropped_orphans"] is None
    assert (rows["tags"]["rows_in"], rows["tags"]["rows_out"]) == (2, 1)
