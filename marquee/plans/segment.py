"""User features and segmentation jobs.

``segment_users`` builds features on the train split, sweeps k-means over
k = 2..16, fits the chosen k and saves the scaler, centroids and feature
order; later jobs (assignment of partial profiles, outliers) read that model.
"""

from __future__ import annotations

import hashlib
import posixpath
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.vocab import FEATURE_COLUMNS
from marquee.operators import cluster, features
from marquee.plans.data import RatingData
from marquee.session import shared_root
from marquee.sources.store import Releases, Store

K_VALUES = tuple(range(2, 17))


class FeatureData(RatingData):
    """RatingData plus the user features built on the train split."""

    @cached_property
    def genre_counts(self) -> DataFrame:
        return features.genre_counts_wide(self.train, self.genre_flags)

    @cached_property
    def user_features(self) -> DataFrame:
        """One row per featured user (users x 59 values), kept for the job's several passes."""
        return features.user_features(self.genre_counts, self.clean_raters).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def moments(self) -> DataFrame:
        return features.column_moments(self.user_features)

    @cached_property
    def standardized(self) -> DataFrame:
        return features.standardize_wide(self.user_features, self.moments)


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A key for the state of a table folder: its files' names, sizes and modification times,
    plus the library version, so saved outputs are reused only for the same inputs and code."""
    from marquee import __version__

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    if fs.exists(root):
        it = fs.listFiles(root, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha1("\n".join([folder.rstrip("/"), __version__, *sorted(entries)]).encode())
    return digest.hexdigest()[:20]


def job_releases(spark: SparkSession, folder: str, job: str) -> Releases:
    """The releases of what ``job`` saved for the current tables of ``folder``."""
    return Releases(spark, posixpath.join(shared_root(spark), "marquee", job, input_fingerprint(spark, folder)))


def user_genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_genre_stats(FeatureData(spark, folder).genre_counts)


def user_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_genre_share(FeatureData(spark, folder).genre_counts)


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    return FeatureData(spark, folder).user_features


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.to_long(FeatureData(spark, folder).standardized, "z")


def feature_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_baseline(FeatureData(spark, folder).user_features)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    d = FeatureData(spark, folder)
    return features.user_profiles(d.clean_raters, d.user_features)


def partial_profiles(raters: DataFrame) -> DataFrame:
    """One partial profile per decoded rater: age, gender flag and occupation, no genre choices."""
    return raters.select("user_id", "age_midpoint", "is_female", "occupation_label")


def profile_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Every rater's partial profile completed to the 59 features, in long form."""
    d = FeatureData(spark, folder)
    baseline = features.feature_baseline(d.user_features)
    wide = features.complete_profiles(partial_profiles(d.clean_raters), baseline)
    return features.to_long(wide, "value")


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.pca_projection(FeatureData(spark, folder).standardized)


def fit_segments(spark: SparkSession, folder: str, ks=K_VALUES, restarts: int = 10, refit: bool = False) -> Store:
    """The current segmentation of these tables, or a new one (always with ``refit``), the outlier scores included."""
    return job_releases(spark, folder, "segment_users").current_or_new(
        lambda store: _save_segments(spark, folder, store, ks, restarts, refit), refit)


def _save_segments(spark: SparkSession, folder: str, store: Store, ks, restarts: int, refit: bool) -> None:
    """Save user_features, scaler, k_sweep, centroids, assignments, cluster_profiles, the feature order and two reports."""
    d = FeatureData(spark, folder)
    feats = store.write("user_features", d.user_features)
    moments = features.column_moments(feats)
    store.write("scaler", features.scaler_table(moments))
    std = features.standardize_wide(feats, moments).persist(StorageLevel.MEMORY_AND_DISK)
    sweep, fits = cluster.k_sweep(std, ks, restarts)
    sweep = store.write("k_sweep", sweep)
    best_k = cluster.pick_best_k(sweep).first()["k"]
    centroids = store.write("centroids", cluster.centroid_table(spark, fits[best_k]))
    labels = store.write("assignments", cluster.nearest_centroid(std, centroids))
    store.write("cluster_profiles", cluster.cluster_profiles(labels, feats, d.clean_raters))
    store.write_json("feature_order", {"features": list(FEATURE_COLUMNS), "k": int(best_k)})
    from marquee.operators.diagnostics import mutual_info, variance_report

    store.write("variance_report", variance_report(feats))
    store.write("mutual_info_report", mutual_info(std, labels))
    std.unpersist()
    fit_outliers(spark, folder, refit)


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return fit_segments(spark, folder, refit=True).read("k_sweep")


def pick_best_k(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.pick_best_k(k_sweep(spark, folder))


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments of the k-means model at the chosen k (best of 10 restarts)."""
    return fit_segments(spark, folder, refit=True).read("assignments")


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """The segmentation job; returns every featured user's cluster."""
    return fit_segments(spark, folder, refit=True).read("assignments")


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return fit_segments(spark, folder).read("cluster_profiles")


def cluster_description(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.cluster_description(cluster_profiles(spark, folder))


def assign_profiles(profiles_wide: DataFrame, store: Store) -> DataFrame:
    """Nearest saved centroid for complete feature rows, scaled with the saved scaler."""
    std = features.standardize_with_table(profiles_wide, store.read("scaler"))
    return cluster.nearest_centroid(std, store.read("centroids"))


def assign_raters(raters: DataFrame, store: Store) -> DataFrame:
    """Complete each decoded rater's partial profile and assign it to a saved cluster."""
    baseline = features.feature_baseline(store.read("user_features"))
    return assign_profiles(features.complete_profiles(partial_profiles(raters), baseline), store)


def assign_partial_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return assign_raters(RatingData(spark, folder).clean_raters, fit_segments(spark, folder))


def fit_outliers(spark: SparkSession, folder: str, refit: bool = False) -> Store:
    """Isolation forest on the standardised features: saves scaler, forest and scores."""
    return job_releases(spark, folder, "isolation_outlier_scores").current_or_new(
        lambda store: _save_outliers(spark, folder, store), refit)


def _save_outliers(spark: SparkSession, folder: str, store: Store) -> None:
    from marquee.operators.diagnostics import isolation, outlier_flags

    d = FeatureData(spark, folder)
    feats = store.write("user_features", d.user_features)
    moments = features.column_moments(feats)
    scaler = store.write("scaler", features.scaler_table(moments))
    pts = cluster.points_frame(features.standardize_with_table(feats, scaler)).persist(StorageLevel.MEMORY_AND_DISK)
    nodes, m = isolation.fit_forest(pts)
    nodes = store.write("forest", nodes)
    store.write_json("forest_meta", {"sample_size": m, "trees": 200, "features": list(FEATURE_COLUMNS)})
    scores = isolation.score(pts, nodes, m)
    scores = store.write("scores", scores)
    flagged, threshold = outlier_flags(scores)
    store.write("outliers", flagged.select("user_id", "anomaly_score", "is_outlier"))
    store.write_json("threshold", {"threshold": threshold, "contamination": 0.05})
    pts.unpersist()


def isolation_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fit_outliers(spark, folder, refit=True).read("outliers")


def outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.operators.diagnostics import outlier_summary

    return outlier_summary(isolation_outlier_scores(spark, folder))


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.operators.diagnostics import top_anomalies as top

    return top(fit_outliers(spark, folder).read("scores"))


def variance_report(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.operators.diagnostics import variance_report as report

    return report(FeatureData(spark, folder).user_features)


def variance_select(spark: SparkSession, folder: str) -> DataFrame:
    from marquee.operators.diagnostics import variance_select as select

    return select(FeatureData(spark, folder).user_features)


def mutual_info_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 standardised features most informative about the fitted cluster id."""
    from marquee.operators.diagnostics import mutual_info

    store = fit_segments(spark, folder)
    feats = store.read("user_features")
    std = features.standardize_with_table(feats, store.read("scaler"))
    return mutual_info(std, store.read("assignments"))
