"""Recommendation jobs on the time split of the clean whole-star ratings.

Three models are fitted on the train rows: ``svd`` (truncated SVD of the
user-centred matrix), ``knn_cosine`` and ``knn_pearson`` (item neighbours by
cosine of raw ratings and by adjusted cosine of centred ratings).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cluster, features
from marquee.operators.clean import seeded_sample
from marquee.operators.recommend import cells as C
from marquee.operators.recommend import evaluate as E
from marquee.operators.recommend import knn as K
from marquee.operators.recommend import popular
from marquee.operators.recommend import similarity as S
from marquee.operators.recommend import svd as V
from marquee.plans.data import RatingData
from marquee.plans.segment import FeatureData, assign_raters, fit_segments, job_releases
from marquee.session import fresh_dir
from marquee.sources.store import Releases, Store

MODELS = ("svd", "knn_cosine", "knn_pearson")
MODES = {"knn_cosine": "cosine", "knn_pearson": "pearson"}
PROFILE = ("gender", "age", "occupation", "top_watched", "top_rated")
#: What each similarity mode multiplies: ratings as given, or less their user's mean.
VALUES = {"cosine": "rating", "pearson": "c"}


class RecData(RatingData):
    """Train cells, means and model tables, persisted once per instance."""

    @cached_property
    def cells(self) -> DataFrame:
        return C.interactions(self.train).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def users(self) -> DataFrame:
        return C.user_means(self.cells).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def films_known(self) -> DataFrame:
        return C.film_means(self.cells).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def mu(self) -> DataFrame:
        return C.global_mean(self.cells)

    @cached_property
    def mu_value(self) -> float:
        return float(self.mu.first()["mu"])

    @cached_property
    def centred(self) -> DataFrame:
        return C.centred_cells(self.cells, self.users).persist(StorageLevel.MEMORY_AND_DISK)

    def similarity(self, mode: str, nearest: int | None = None) -> DataFrame:
        if mode not in VALUES:
            raise ValueError(f"unknown similarity mode {mode!r}")
        return S.item_similarity(self.centred, VALUES[mode], nearest)

    @cached_property
    def _edges(self) -> dict[tuple[str, int], DataFrame]:
        return {}

    def edges(self, mode: str, k: int = 30) -> DataFrame:
        """Each film's k neighbours, computed once: they are few beside the pairs they are chosen from."""
        if (mode, k) not in self._edges:
            self._edges[mode, k] = S.item_neighbours(self.similarity(mode, k), self.films_known, k).persist(StorageLevel.MEMORY_AND_DISK)
        return self._edges[mode, k]

    @cached_property
    def svd(self) -> V.SvdModel:
        return V.fit_svd(self.centred)

    @cached_property
    def p(self) -> DataFrame:
        return V.user_factors(self.centred, self.svd).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def q(self) -> DataFrame:
        return self.svd.films

    def predict(self, model: str, pairs: DataFrame) -> DataFrame:
        if model == "svd":
            return V.svd_predict(pairs, self.users, self.films_known, self.mu, self.p, self.q)
        mode = MODES.get(model)
        if mode is None:
            raise ValueError(f"unknown model {model!r}")
        return K.knn_predict(pairs, self.edges(mode), self.centred, self.users, self.films_known, self.mu)

    def top_n(self, model: str, n: int = 10, keep_seen: bool = False) -> DataFrame:
        if model == "svd":
            return V.svd_top_n(self.centred, self.users, self.films_known, self.mu_value, self.p, self.q, n, keep_seen=keep_seen)
        mode = MODES.get(model)
        if mode is None:
            raise ValueError(f"unknown model {model!r}")
        return K.knn_top_n(self.centred, self.edges(mode), self.users, self.films_known, n, keep_seen=keep_seen)

    def titled(self, model: str, n: int = 10, lists: DataFrame | None = None) -> DataFrame:
        return popular.with_titles(self.top_n(model, n) if lists is None else lists, self.titles).select(
            "user_id", F.lit(model).alias("model"), "rank", "movie_id", "title",
            F.col("year").cast("smallint").alias("year"), F.col("score").alias("predicted_rating"))


class SavedRecommenders(RecData):
    """The models of an earlier training, read from its store."""

    def __init__(self, spark: SparkSession, folder: str, store: Store):
        super().__init__(spark, folder)
        self.store = store
        self.users, self.films_known, self.mu = (store.read(t) for t in ("user_means", "film_means", "global_mean"))
        self.centred = store.read("centred_ratings")
        self.p, self.q = store.read("svd_user_factors"), store.read("svd_film_factors")

    def edges(self, mode: str, k: int = 30) -> DataFrame:
        """The saved neighbour lists, which hold 30 films each."""
        if k != 30:
            raise ValueError("saved neighbour lists hold 30 films")
        return self.store.read(f"knn_{mode}_edges")


def trained(spark: SparkSession, folder: str) -> RecData:
    """The models last trained on these tables, or new ones if none are saved."""
    store = job_releases(spark, folder, "train_recommenders").current()
    return SavedRecommenders(spark, folder, store) if store else RecData(spark, folder)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Train cells; the known user and film ids are saved beside them."""
    cells = RecData(spark, folder).cells


    def save(store: Store) -> None:
        store.write("known_users", C.known_users(cells))
        store.write("known_films", C.known_films(cells))

    job_releases(spark, folder, "interactions").current_or_new(save, renew=True)
    return cells


def rating_biases(spark: SparkSession, folder: str) -> DataFrame:
    return C.rating_biases(RecData(spark, folder).cells)


def _save_svd(store: Store, d: RecData) -> None:
    """Save the means and factors that scoring needs, and the singular values."""
    store.write("user_means", d.users.select("user_id", "m_u"))
    store.write("film_means", d.films_known.select("movie_id", "m_i"))
    store.write("global_mean", d.mu)
    store.write("svd_user_factors", d.p)
    store.write("svd_film_factors", d.q)
    store.write("svd_singular_values", V.singular_values(d.spark, d.svd))


def svd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Singular values of a new fit, whose factors and means are saved."""
    store = job_releases(spark, folder, "svd_fit").current_or_new(lambda store: _save_svd(store, RecData(spark, folder)), renew=True)
    return store.read("svd_singular_values")


def svd_predict(spark: SparkSession, folder: str) -> DataFrame:
    d = RecData(spark, folder)
    return d.predict("svd", d.test.select("user_id", "movie_id", "rating"))


def svd_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return RecData(spark, folder).top_n("svd")


def item_similarity_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return RecData(spark, folder).similarity("cosine")


def item_similarity_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return RecData(spark, folder).similarity("pearson")


def item_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    d = RecData(spark, folder)
    return d.edges("cosine").select(F.lit("cosine").alias("mode"), "*").unionByName(
        d.edges("pearson").select(F.lit("pearson").alias("mode"), "*"))


def knn_predict(spark: SparkSession, folder: str) -> DataFrame:
    d = RecData(spark, folder)
    pairs = d.test.select("user_id", "movie_id", "rating")
    parts = [d.predict(m, pairs).select(F.lit(MODES[m]).alias("mode"), "user_id", "movie_id", "rating", "prediction")
             for m in ("knn_cosine", "knn_pearson")]
    return parts[0].unionByName(parts[1])


def knn_top_n(spark: SparkSession, folder: str) -> DataFrame:
    d = RecData(spark, folder)
    parts = [d.top_n(m).select(F.lit(MODES[m]).alias("mode"), "*") for m in ("knn_cosine", "knn_pearson")]
    return parts[0].unionByName(parts[1])


def recommend_with_titles(spark: SparkSession, folder: str, models=MODELS) -> DataFrame:
    d = RecData(spark, folder)
    for m in models:
        if m not in MODELS:
            raise ValueError(f"unknown model {m!r}")
    out = None
    for m in models:
        part = d.titled(m)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return None
    return job_releases(spark, folder, "recommend_with_titles").current_or_new(lambda store: store.write("top_lists", out), renew=True).read("top_lists")


def known_users(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    d = RecData(spark, folder)
    return d.users.select("user_id").orderBy("user_id").limit(max(1, n))


def recommend_for_users(spark: SparkSession, folder: str, model: str = "svd", n: int = 10,
                        requests: DataFrame | None = None) -> DataFrame:
    """Answer a batch of user-id requests: the model's list, else the popular list.

    By default the requests are every rater plus the ids found only in the
    ratings (unknown users).  Rows with found = true also tell the requester's
    gender, age group, occupation and top genres; those with found = false carry
    the popular list and no profile.  Models saved by ``train_recommenders`` are
    used as they are.
    """
    d = trained(spark, folder)
    if requests is None:
        requests = d.raters.select("user_id").unionByName(d.star.select("user_id")).distinct()
    lists = d.titled(model, n).drop("model").persist(StorageLevel.MEMORY_AND_DISK)  # read twice below
    found = lists.join(requests, "user_id", "left_semi").withColumn("found", F.lit(True))
    missing = requests.join(lists.select("user_id").distinct(), "user_id", "left_anti")
    fallback = missing.crossJoin(F.broadcast(popular.popular_top_n(d.star_clean, d.titles, n))).select(
        "user_id", F.lit(False).alias("found"), "rank", "movie_id", "title", "year", "predicted_rating")
    features_of = FeatureData(spark, folder)
    profiles = features.user_profiles(features_of.clean_raters, features_of.user_features).select("user_id", *PROFILE)
    cols = ["user_id", "found", "rank", "movie_id", "title", "year", "predicted_rating"]
    return found.select(*cols).join(profiles, "user_id", "left").unionByName(fallback.select(*cols), allowMissingColumns=True)


def lists_for_visitors(d: RatingData, store: Store, n: int = 10) -> DataFrame:
    """Place each rater, taken as a new visitor, in a saved cluster and list the films most rated there.

    Only age, gender and occupation are used of a visitor.  Every cluster is
    described and ranked once; visitors then take over their cluster's one row.
    """
    films = popular.group_popular_top_n(d.star_clean, store.read("assignments"), d.titles, "cluster_id", n)
    columns = ["rank", "movie_id", "title", "year", "n_ratings", "predicted_rating"]
    lists = films.groupBy("cluster_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("films"))
    described = cluster.cluster_description(store.read("cluster_profiles")).select("cluster_id", "size", "top_genres", "gender_mix")
    visitors = assign_raters(d.clean_raters, store).select("user_id", "cluster_id")
    # one row for each of at most 16 clusters
    return visitors.join(F.broadcast(described.join(lists, "cluster_id")), "cluster_id").select(
        "user_id", "cluster_id", "size", "top_genres", "gender_mix", F.inline("films"))


def recommend_for_new_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The films most rated in the saved cluster that each rater would join as a new visitor."""
    return lists_for_visitors(RatingData(spark, folder), fit_segments(spark, folder))


def rating_error(spark: SparkSession, folder: str) -> DataFrame:
    d = RecData(spark, folder)
    pairs = d.test.select("user_id", "movie_id", "rating")
    out = None
    for m in MODELS:
        part = E.rating_error(d.predict(m, pairs), d.users, d.films_known, m)
        out = part if out is None else out.unionByName(part)
    return out


def hit_rate_at_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    d = RecData(spark, folder)
    out = None
    for m in MODELS:
        part = E.hit_rate(d.top_n(m, k), d.test, d.users, d.films_known, m, k)
        out = part if out is None else out.unionByName(part)
    return out


def predicted_vs_actual(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded sample of test rows, then warm rows only, with each model's prediction."""
    d = RecData(spark, folder)
    sample = seeded_sample(d.test.select("user_id", "movie_id", "rating", "seq"), n, seed, "seq")
    warm = sample.join(d.users.select("user_id"), "user_id", "left_semi").join(
        d.films_known.select("movie_id"), "movie_id", "left_semi")
    out = None
    for m in MODELS:
        part = d.predict(m, warm.select("user_id", "movie_id", "rating")).select(
            F.lit(m).alias("model"), "user_id", "movie_id", F.col("rating").alias("actual"),
            F.col("prediction").alias("predicted"))
        out = part if out is None else out.unionByName(part)
    return out


def save_models(store: Store, d: RecData) -> None:
    """Save all that the three models need to score, the users' centred ratings included."""
    _save_svd(store, d)
    store.write("centred_ratings", d.centred)
    for m, mode in MODES.items():
        store.write(f"{m}_edges", d.edges(mode))


def fit_recommenders(spark: SparkSession, folder: str, refit: bool = False) -> Store:
    """The current recommenders of these tables, or new ones (always with ``refit``)."""
    return job_releases(spark, folder, "train_recommenders").current_or_new(lambda store: _save_recommenders(spark, folder, store), refit)


def _save_recommenders(spark: SparkSession, folder: str, store: Store, example_users: int = 8) -> None:
    """Fit the three models on train, save their tables and the comparison report."""
    d = RecData(spark, folder)
    save_models(store, d)
    pairs = d.test.select("user_id", "movie_id", "rating")
    fitted = SavedRecommenders(spark, folder, store)
    rows, lists = None, {}
    for m in MODELS:
        predicted = store.write(f"{m}_test_predictions", fitted.predict(m, pairs))
        lists[m] = store.write(f"{m}_lists", fitted.top_n(m, 10))
        err = E.rating_error(predicted, d.users, d.films_known, m)
        hit = E.hit_rate(lists[m], d.test, d.users, d.films_known, m, 10)
        part = err.join(hit, "model").select(
            "model", "rmse", "mae", F.col("hit_rate").alias("hit_rate_at_10"), "n_test_pairs", "n_eval_users")
        rows = part if rows is None else rows.unionByName(part)
    report = store.write("comparison", rows)
    best = report.orderBy(F.col("rmse").asc_nulls_last(), "model").first()["model"]
    store.write_json("best_model", {"model": best})
    examples = d.users.select("user_id").orderBy("user_id").limit(example_users)
    titled = None
    for m in MODELS:
        part = d.titled(m, lists=lists[m].join(examples, "user_id", "left_semi"))
        titled = part if titled is None else titled.unionByName(part)
    store.write("top10_examples", titled)


def train_recommenders(spark: SparkSession, folder: str) -> DataFrame:
    return fit_recommenders(spark, folder, refit=True).read("comparison")


def knn_similarity_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error and hit rate of the item neighbours by cosine and by Pearson similarity, from the saved comparison."""
    rows = fit_recommenders(spark, folder).read("comparison").where(F.col("model").isin(list(MODES)))
    similarity = F.create_map(*(F.lit(x) for pair in MODES.items() for x in pair))[F.col("model")]
    report = rows.select(similarity.alias("similarity"), "rmse", "mae", "hit_rate_at_10")
    store = job_releases(spark, folder, "knn_similarity_comparison").current_or_new(lambda store: store.write("report", report), renew=True)
    return store.read("report")


def answers_with_seen(d: SavedRecommenders, model: str, n: int = 10) -> DataFrame:
    """Each known user's n best films by a saved model, films they have rated included and marked ``seen``."""
    rated = d.centred.select("user_id", "movie_id", F.lit(True).alias("seen"))
    lists = d.top_n(model, n, keep_seen=True).join(rated, ["user_id", "movie_id"], "left").fillna(False, ["seen"])
    return popular.with_titles(lists, d.titles).select(
        F.lit(model).alias("model"), "user_id", "rank", "movie_id", "title", F.col("year").cast("smallint").alias("year"), "seen",
        F.col("score").alias("predicted_rating"))


def recommend_from_saved_models(spark: SparkSession, folder: str, models=MODELS, n: int = 10) -> DataFrame:
    """Every known user's list from each saved recommender, films they have rated allowed.

    All scores come from the saved tables; models are only fitted if these
    tables have none yet.  An unknown model name fails.
    """
    d = SavedRecommenders(spark, folder, fit_recommenders(spark, folder))
    return reduce(DataFrame.unionByName, (answers_with_seen(d, m, n) for m in models))


def release_recommenders(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain recommenders in use, then return to the earlier ones: what a reader gets at each stage.

    The first release is fitted on the train rows, the second on all clean
    ratings.  Readers open whichever release is current.
    """
    releases = Releases(spark, fresh_dir(spark, "marquee", "release_recommenders"))

    def served(stage: str) -> list[tuple]:
        number, d = releases.current_number(), SavedRecommenders(spark, folder, releases.current())
        users, films, mean = d.users.count(), d.films_known.count(), d.mu_value
        return [(stage, model, number, users, films, mean) for model in MODELS]

    releases.current_or_new(lambda store: save_models(store, RecData(spark, folder)), renew=True)
    rows = served("first")
    everything = RecData(spark, folder)
    everything.train = everything.star_clean
    releases.current_or_new(lambda store: save_models(store, everything), renew=True)
    rows += served("second")
    releases.go_back(1)
    rows += served("returned")
    return spark.createDataFrame(rows, "stage string, model string, release int, n_users long, n_films long, mean_rating double")


def recommend_for_users_with_profiles(spark: SparkSession, folder: str, model: str = "svd", n: int = 10,
                                      requests: DataFrame | None = None) -> DataFrame:
    """recommend_for_users with the requester's profile in one column, null on fallback rows."""
    answers = recommend_for_users(spark, folder, model, n, requests)
    return answers.withColumn("profile", F.when(F.col("found"), F.struct(*PROFILE))).drop(*PROFILE)
