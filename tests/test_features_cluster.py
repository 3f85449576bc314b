import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.functions.vocab import FEATURE_COLUMNS, GENRES
from marquee.operators import clean, cluster, features


def _flags(spark):
    films = spark.createDataFrame([(1, "Action|Comedy"), (2, "Action"), (3, "(no genres listed)")],
                                  "movie_id bigint, genres string")
    return clean.film_genre_flags(films)


def test_genre_means_and_shares(spark):
    ratings = spark.createDataFrame([(7, 1, 4), (7, 2, 2), (8, 3, 5)], "user_id bigint, movie_id bigint, rating int")
    wide = features.genre_counts_wide(ratings, _flags(spark))
    stats = {(r["user_id"], r["genre"]): r for r in features.user_genre_stats(wide).collect()}
    assert (8, "Action") not in stats
    assert stats[(7, "Action")]["mean_rating"] == 3.0 and stats[(7, "Action")]["n_ratings"] == 2
    assert stats[(7, "Comedy")]["mean_rating"] == 4.0 and stats[(7, "Drama")]["mean_rating"] == 0.0
    share = {r["genre"]: r["share"] for r in features.user_genre_share(wide).collect()}
    assert abs(share["Action"] - 2 / 3) < 1e-12 and abs(share["Comedy"] - 1 / 3) < 1e-12
    assert abs(sum(share.values()) - 1) < 1e-12


def test_standardize_population_deviation_and_constant_columns(spark):
    wide = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "user_id long, a double, b double")
    z = {r["user_id"]: r for r in features.standardize_wide(wide, columns=("a", "b")).collect()}
    assert abs(z[1]["a"] + 1.224745) < 1e-6 and z[2]["a"] == 0 and abs(z[3]["a"] - 1.224745) < 1e-6
    assert all(z[i]["b"] == 0 for i in z)


def test_user_features_layout_and_demographics(spark):
    ratings = spark.createDataFrame([(7, 1, 4), (7, 2, 2)], "user_id bigint, movie_id bigint, rating int")
    raters = clean.clean_raters(spark.createDataFrame(
        [(7, "F", 25, 10, "12345")], "user_id bigint, gender string, age_code tinyint, occupation_code tinyint, zip string"))
    f = features.user_features(features.genre_counts_wide(ratings, _flags(spark)), raters)
    assert f.columns == ["user_id", *FEATURE_COLUMNS]
    (row,) = f.collect()
    assert row["age_midpoint"] == 30 and row["is_female"] == 1 and row["occ_K-12 student"] == 1
    assert FEATURE_COLUMNS[38] == "occ_K-12 student"
    assert sum(row[c] for c in FEATURE_COLUMNS if c.startswith("occ_")) == 1


def test_user_profiles_top_genres_drop_zeros_and_break_ties_by_name(spark):
    ratings = spark.createDataFrame([(7, 1, 4), (7, 2, 4)], "user_id bigint, movie_id bigint, rating int")
    raters = clean.clean_raters(spark.createDataFrame(
        [(7, " F", 25, 10, None), (9, "f", None, None, None)],
        "user_id bigint, gender string, age_code tinyint, occupation_code tinyint, zip string"))
    f = features.user_features(features.genre_counts_wide(ratings, _flags(spark)), raters)
    rows = {r["user_id"]: r for r in features.user_profiles(raters, f).collect()}
    assert rows[7]["gender"] == "Male" and rows[9]["gender"] == "Female"
    assert rows[7]["top_watched"] == ["Action", "Comedy"] and rows[7]["top_rated"] == ["Action", "Comedy"]
    assert rows[9]["top_watched"] == [] and rows[9]["age"] is None


def test_profile_completion_starts_from_baseline(spark):
    base = spark.createDataFrame([(c, 0.5) for c in FEATURE_COLUMNS], "feature string, mean double")
    prof = spark.createDataFrame([(1, 30, 1, "writer"), (2, None, 0, None)],
                                 "user_id long, age_midpoint int, is_female int, occupation_label string")
    rows = {r["user_id"]: r for r in features.complete_profiles(prof, base).collect()}
    assert rows[1]["age_midpoint"] == 30 and rows[1]["occ_writer"] == 1 and rows[1]["occ_other"] == 0
    assert rows[2]["age_midpoint"] == 0.5 and rows[2]["is_female"] == 0
    assert sum(rows[2][c] for c in FEATURE_COLUMNS if c.startswith("occ_")) == 0
    assert rows[2]["rshare_Drama"] == 0.5 and rows[1]["rmean_Drama"] == 0.5


def _points(spark, xs, labels):
    wide = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "user_id long, f double")
    lab = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "user_id long, cluster_id int")
    return wide, lab


def test_nearest_centroid_ties_go_to_smaller_id(spark):
    wide = spark.createDataFrame([(1, 5.0), (2, 1.0)], "user_id long, f double")
    cents = spark.createDataFrame([(0, "f", 0.0), (1, "f", 10.0), (2, "f", 2.0)], "cluster_id int, feature string, value double")
    rows = {r["user_id"]: r["cluster_id"] for r in cluster.nearest_centroid(wide, cents, ("f",)).collect()}
    assert rows == {1: 2, 2: 0}


def test_pick_best_k_orders_nulls_last(spark):
    sweep = spark.createDataFrame([(2, None, 1.0, 5.0), (3, 0.4, 0.9, 4.0), (4, 0.4, 0.8, 3.0)],
                                  "k int, silhouette double, davies_bouldin double, inertia double")
    (row,) = cluster.pick_best_k(sweep).collect()
    assert row["k"] == 4


def test_cluster_profiles_modes_and_rounding(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "user_id long, cluster_id int")
    feats = spark.createDataFrame(
        [(1, *[4.0 if g == "Drama" else 0.0 for g in GENRES]), (2, *[2.0 if g in ("Drama", "War") else 0.0 for g in GENRES]),
         (3, *[0.0 for _ in GENRES])],
        "user_id long, " + ", ".join(f"`rmean_{g}` double" for g in GENRES))
    raters = spark.createDataFrame(
        [(1, 1, 21, "18-24", "writer"), (2, 0, 30, "25-34", "artist"), (3, 0, None, None, None)],
        "user_id long, is_female int, age_midpoint int, age_label string, occupation_label string")
    (row,) = cluster.cluster_profiles(labels, feats, raters).collect()
    assert row["size"] == 3 and row["top5_genres_by_mean_rating"].startswith("Drama, War, Action")
    assert row["female_share"] == 0.333 and row["age_mean"] == 25.5
    assert row["modal_age_bucket"] == "18-24" and row["modal_occupation"] == "artist"
