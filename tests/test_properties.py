import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import clean
from marquee.plans import recommend
from marquee.plans.data import RatingData

from helpers import bag

# Python counts these four separators as white space; the Unicode White_Space property does not.
NOT_WHITE = "\x1c\x1d\x1e\x1f"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters=NOT_WHITE, blacklist_categories=("Cs",)),
                        max_size=12), min_size=1, max_size=20))
def test_tag_cleaning_matches_python_strip_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(1, 1, t, 0) for t in texts], "user_id bigint, movie_id bigint, tag string, timestamp bigint")
    once = clean.clean_film_tags(df)
    got = sorted(r["tag"] for r in once.collect())
    expected = sorted(t.strip().lower() for t in texts if t.strip().lower())
    assert got == expected
    twice = clean.clean_film_tags(once.withColumn("timestamp", F.unix_seconds("timestamp")))
    assert sorted(r["tag"] for r in twice.collect()) == got


def test_no_seen_film_is_recommended(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    d = recommend.RecData(spark, folder)
    seen = d.cells.select("user_id", "movie_id")
    for model in recommend.MODELS:
        lists = d.top_n(model)
        assert lists.join(seen, ["user_id", "movie_id"], "left_semi").count() == 0
        ranks = lists.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).collect()
        assert all(r["m"] == r["n"] <= 10 for r in ranks)


def test_repartitioned_input_gives_the_same_clean_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    d = RatingData(spark, folder)
    star = d.star.repartition(13, "movie_id")
    half = d.half.repartition(5)
    assert bag(clean.clean_star_ratings(star, d.raters, d.films).collect()) == bag(d.star_clean.collect())
    assert bag(clean.clean_half_ratings(half).collect()) == bag(d.half_clean.collect())


def test_time_split_is_disjoint_complete_and_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    split = RatingData(spark, folder).split
    rows = split.collect()
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    assert len(train) == int(len(rows) * 0.8) and len(train) + len(test) == len(rows)
    assert max((r["timestamp"], r["seq"]) for r in train) < min((r["timestamp"], r["seq"]) for r in test)


def test_approximate_top_films_within_bounds(spark, data_root):
    from marquee.operators.recommend import popular

    d = RatingData(spark, os.path.join(data_root, "sf0.1"))
    exact = {r["movie_id"]: r["n"] for r in d.half_clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    rows = popular.popular_top_n_approx(d.half_clean, 10).collect()
    got = {r["movie_id"]: r["n_ratings_est"] for r in rows}
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert all(abs(est - exact[m]) <= 0.01 * exact[m] for m, est in got.items())
    assert {m for m, n in exact.items() if n > 1.02 * tenth} <= set(got)
    assert not {m for m, n in exact.items() if n < 0.98 * tenth} & set(got)


def test_unknown_users_get_the_popular_list(spark, data_root):
    from marquee.plans import prepare

    folder = os.path.join(data_root, "sf0.01")
    answers = recommend.recommend_for_users(spark, folder)
    popular = [(r["rank"], r["movie_id"]) for r in prepare.popular_films(spark, folder).orderBy("rank").collect()]
    d = recommend.RecData(spark, folder)
    known = {r["user_id"] for r in d.users.select("user_id").collect()}
    rows = answers.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    requests = {r["user_id"] for r in d.raters.select("user_id").union(d.star.select("user_id")).distinct().collect()}
    assert set(by_user) == requests
    for uid, rs in by_user.items():
        found = {r["found"] for r in rs}
        assert len(found) == 1
        if uid not in known:
            assert found == {False}
        if found == {False}:
            assert sorted((r["rank"], r["movie_id"]) for r in rs) == popular
        else:
            assert len(rs) <= 10
