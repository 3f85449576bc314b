import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import cluster, features
from marquee.operators.recommend import svd as V
from marquee.plans import prepare, segment
from marquee.plans import recommend as R
from marquee.sources.store import Store


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, folder):
    return R.train_recommenders(spark, folder)


def test_a_second_training_leaves_the_first_result_readable(spark, folder, trained):
    before = sorted(map(tuple, trained.collect()))
    again = R.train_recommenders(spark, folder)
    assert sorted(map(tuple, trained.collect())) == before
    for a, b in zip(before, sorted(map(tuple, again.collect()))):
        assert a[0] == b[0] and np.allclose(a[1:], b[1:])


def test_comparison_equals_errors_of_the_single_jobs(spark, folder, trained):
    single = {r["model"]: r for r in R.rating_error(spark, folder).join(R.hit_rate_at_k(spark, folder), "model").collect()}
    assert set(single) == set(R.MODELS)
    for r in trained.collect():
        s = single[r["model"]]
        assert np.allclose([r["rmse"], r["mae"], r["hit_rate_at_10"]], [s["rmse"], s["mae"], s["hit_rate"]]) and r["n_test_pairs"] == s["n_test_pairs"]
    pairs = {r["similarity"]: r["rmse"] for r in R.knn_similarity_comparison(spark, folder).collect()}
    assert pairs == {mode: next(r["rmse"] for r in trained.collect() if r["model"] == m) for m, mode in R.MODES.items()}


def test_unseen_rows_of_lists_with_seen_films_equal_the_usual_lists(spark, folder, trained):
    usual = {}
    for r in R.recommend_with_titles(spark, folder).orderBy("model", "user_id", "rank").collect():
        usual.setdefault((r["model"], r["user_id"]), []).append((r["movie_id"], r["title"], r["year"], round(r["predicted_rating"], 6)))
    rated = {(r["user_id"], r["movie_id"]) for r in R.RecData(spark, folder).cells.collect()}
    lists = {}
    for r in R.recommend_from_saved_models(spark, folder).orderBy("model", "user_id", "rank").collect():
        assert r["seen"] == ((r["user_id"], r["movie_id"]) in rated)
        lists.setdefault((r["model"], r["user_id"]), []).append(r)
    assert {m for m, _ in lists} == set(R.MODELS) and any(r["seen"] for rows in lists.values() for r in rows)
    for key, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        unseen = [(r["movie_id"], r["title"], r["year"], round(r["predicted_rating"], 6)) for r in rows if not r["seen"]]
        assert unseen == usual.get(key, [])[: len(unseen)]
    with pytest.raises(ValueError):
        R.recommend_from_saved_models(spark, folder, ["other"])


def test_requests_are_answered_with_profiles_or_the_popular_list(spark, folder, trained):
    answers = R.recommend_for_users(spark, folder).orderBy("user_id", "rank").collect()
    listed = {}
    for r in R.recommend_with_titles(spark, folder, ["svd"]).orderBy("user_id", "rank").collect():
        listed.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    profiles = {r["user_id"]: tuple(r[c] for c in R.PROFILE) for r in segment.user_profiles(spark, folder).collect()}
    popular = [(r["rank"], r["movie_id"]) for r in prepare.popular_films(spark, folder).orderBy("rank").collect()]
    got, kinds = {}, set()
    for r in answers:
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
        assert r["found"] == (r["user_id"] in listed)
        assert tuple(r[c] for c in R.PROFILE) == (profiles[r["user_id"]] if r["found"] else (None,) * 5)
        kinds.add(r["found"])
    assert kinds == {True, False} and all(rows == listed.get(u, popular) for u, rows in got.items())


def test_new_visitors_get_the_films_most_rated_in_their_cluster(spark, folder, tmp_path):
    d, store = segment.FeatureData(spark, folder), Store(spark, str(tmp_path / "segments"))
    feats = store.write("user_features", d.user_features)
    store.write("scaler", features.scaler_table(d.moments))
    some = d.standardized.withColumn("cluster_id", (F.row_number().over(Window.orderBy("user_id")) - 1).cast("int")).where("cluster_id < 4")
    centres = features.to_long(some.drop("user_id").withColumnRenamed("cluster_id", "user_id"), "value").withColumnRenamed("user_id", "cluster_id")
    store.write("centroids", centres)
    labels = store.write("assignments", cluster.nearest_centroid(d.standardized, store.read("centroids")))
    store.write("cluster_profiles", cluster.cluster_profiles(labels, feats, d.clean_raters))
    rows = R.lists_for_visitors(d, store).collect()
    members = {r["user_id"]: r["cluster_id"] for r in store.read("assignments").collect()}
    ratings = {}
    for r in d.star_clean.collect():
        if r["user_id"] in members:
            ratings.setdefault(members[r["user_id"]], {}).setdefault(r["movie_id"], []).append(r["rating"])
    best = {c: sorted(((-len(v), -sum(v) / len(v), f) for f, v in films.items()))[:10] for c, films in ratings.items()}
    profiles, lists = {}, {}
    for r in rows:
        lists.setdefault(r["user_id"], []).append(r)
        assert r["size"] == sum(c == r["cluster_id"] for c in members.values()) >= r["n_ratings"]
        count, _, film = best[r["cluster_id"]][r["rank"] - 1]
        assert (r["movie_id"], r["n_ratings"]) == (film, -count)
    for r in segment.partial_profiles(d.clean_raters).collect():
        got = lists[r["user_id"]]
        assert sorted(x["rank"] for x in got) == list(range(1, len(best[got[0]["cluster_id"]]) + 1))
        profiles.setdefault(tuple(r)[1:], set()).add(got[0]["cluster_id"])
    assert all(len(clusters) == 1 for clusters in profiles.values())


def test_readers_follow_the_current_release(spark, folder):
    rows = R.release_recommenders(spark, folder).collect()
    stages = {s: sorted(tuple(r)[1:] for r in rows if r["stage"] == s) for s in ("first", "second", "returned")}
    assert stages["first"] == stages["returned"] and [r[0] for r in stages["first"]] == sorted(R.MODELS)
    d = R.RecData(spark, folder)
    for stage, release, ratings in (("first", 1, d.train), ("second", 2, d.star_clean)):
        users, films, mean = ratings.agg(F.count_distinct("user_id"), F.count_distinct("movie_id"), F.avg("rating")).first()
        assert {r[1:4] for r in stages[stage]} == {(release, users, films)} and all(abs(r[4] - mean) < 1e-12 for r in stages[stage])


def test_film_blocks_below_the_bound_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(V, "USER_BLOCK", 20)
    monkeypatch.setattr(V, "FILM_BLOCK", 50)
    rng = np.random.default_rng(4)
    p, q = rng.normal(size=(100, 6)), rng.normal(size=(3000, 6)) * np.geomspace(1, 0.001, 3000)[:, None]
    m_u, m_i = rng.uniform(2, 4, 100), rng.uniform(2.9, 3.1, 3000)
    table = lambda name, x, kind: spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], f"{name}, {kind}")
    seen = [(u, int(f)) for u in range(100) for f in rng.choice(40, 8, replace=False)]
    asked, real = [], V.promising
    monkeypatch.setattr(V, "promising", lambda *a, **k: asked.append(real(*a, **k)) or asked[-1])
    got = V.svd_top_n(spark.createDataFrame(seen, "user_id long, movie_id long"), table("user_id long", m_u, "m_u double"), table("movie_id long", m_i, "m_i double"), 3.0,
                      table("user_id long", p, "p array<double>"), table("movie_id long", q, "q array<double>"), n=5).collect()
    score = m_u[:, None] + m_i - 3.0 + p @ q.T
    score[tuple(np.array(seen).T)] = -np.inf
    want = {(u, r + 1, f) for u in range(100) for r, f in enumerate(sorted(range(3000), key=lambda f: (-round(score[u, f], 6), f))[:5])}
    assert {(r["user_id"], r["rank"], r["movie_id"]) for r in got} == want
    assert len(asked) == 2 and sum(x.count() for x in asked) < 5 * 60 / 3
