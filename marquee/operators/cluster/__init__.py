"""User segmentation: k-means with restarts, cluster quality and cluster summaries.

Points are rows of a standardised wide feature table (``user_id`` plus the
feature columns).  Models are small tables: centroids (cluster_id, feature,
value) and a scaler (feature, mean, std); only those reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.vocab import FEATURE_COLUMNS, GENRES, RMEAN_COLUMNS
from marquee.operators.features import q


def with_vector(wide: DataFrame, columns=FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    renamed = wide.select("user_id", *[q(c).alias(f"_f{i}") for i, c in enumerate(columns)])
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(len(columns))], outputCol=out).transform(renamed).select(
        "user_id", out
    )


def points_frame(std_wide: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(user_id, v): each point's features as one array."""
    return std_wide.select("user_id", F.array(*[q(c).cast("double") for c in columns]).alias("v"))


def nearest_centroid(std_wide: DataFrame, centroids: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(user_id, cluster_id): the nearest centroid by Euclidean distance, ties to the smaller id.

    The centroids (k x features, bounded by the model) are folded into one
    row holding an array of centre vectors and joined to every point.
    """
    pos = {c: i for i, c in enumerate(columns)}
    spark = centroids.sparkSession
    idx = spark.createDataFrame([(c, i) for c, i in pos.items()], "feature string, _j int")
    centres = (
        centroids.join(F.broadcast(idx), "feature")
        .groupBy("cluster_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_j", "value"))), lambda s: s["value"]).alias("c"))
        .agg(F.collect_list(F.struct("cluster_id", "c")).alias("_centres"))
    )
    vec = F.array(*[q(c).cast("double") for c in columns])
    pts = std_wide.select("user_id", vec.alias("_v")).crossJoin(F.broadcast(centres))
    dists = F.transform(
        F.col("_centres"),
        lambda ct: F.struct(
            F.aggregate(F.zip_with(ct["c"], F.col("_v"), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                        lambda acc, x: acc + x).alias("d2"),
            ct["cluster_id"].alias("cluster_id"),
        ),
    )
    return pts.select("user_id", F.array_min(dists)["cluster_id"].cast("int").alias("cluster_id"))


def _labeled_points(std_wide: DataFrame, labels: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    return points_frame(std_wide, columns).join(labels.select("user_id", "cluster_id"), "user_id").select(
        "user_id", "v", F.array(F.col("cluster_id").cast("int")).alias("labels")
    )


_SCATTER = T.StructType([
    T.StructField("labeling", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("dist_sum", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _scatter_pass(points: DataFrame, centres: list[np.ndarray]) -> dict:
    """Per labeling and cluster: summed distance of members to their centre."""

    def scatter(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["v"].to_numpy()).astype(float)
            lab = np.vstack(pdf["labels"].to_numpy()).astype(np.int64)
            frames = []
            for j, c in enumerate(centres):
                d = np.sqrt(((x - c[lab[:, j]]) ** 2).sum(1))
                sums = np.bincount(lab[:, j], weights=d, minlength=len(c))
                counts = np.bincount(lab[:, j], minlength=len(c))
                frames.append(pd.DataFrame({"labeling": np.int32(j), "cluster_id": np.arange(len(c), dtype=np.int32),
                                            "dist_sum": sums, "n": counts.astype(np.int64)}))
            yield pd.concat(frames, ignore_index=True)

    rows = points.mapInPandas(scatter, _SCATTER).groupBy("labeling", "cluster_id").agg(
        F.sum("dist_sum").alias("s"), F.sum("n").alias("n")).collect()
    out = {}
    for r in rows:
        out.setdefault(r["labeling"], {})[r["cluster_id"]] = (r["s"], r["n"])
    return out


def _davies_bouldin(centres: np.ndarray, scatter: dict) -> float | None:
    used = [i for i in range(len(centres)) if scatter.get(i, (0, 0))[1] > 0]
    if len(used) < 2:
        return None
    m = centres[used]
    sc = np.array([scatter[i][0] / scatter[i][1] for i in used])
    d = np.sqrt(((m[:, None, :] - m[None, :, :]) ** 2).sum(-1))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(d > 0, (sc[:, None] + sc[None, :]) / d, 0.0)
    np.fill_diagonal(r, -np.inf)
    return float(r.max(1).mean())


def cluster_centres(std_wide: DataFrame, labels: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(cluster_id, size, feature columns): member means, one row per cluster."""
    joined = std_wide.join(labels.select("user_id", "cluster_id"), "user_id")
    return joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(q(c)).alias(c) for c in columns]
    )


def davies_bouldin(std_wide: DataFrame, labels: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Davies-Bouldin index of one labeling: mean over clusters of the worst (s_i + s_j) / d_ij.

    Centroids are member means; s_i is the mean member distance to the
    centroid.  Only k centroids and k scatters reach the driver.
    """
    spark = std_wide.sparkSession
    centres = cluster_centres(std_wide, labels, columns).collect()
    if not centres:
        return spark.createDataFrame([(None,)], "davies_bouldin double")
    ids = sorted(int(r["cluster_id"]) for r in centres)
    remap = {cid: i for i, cid in enumerate(ids)}
    c = np.zeros((len(ids), len(columns)))
    for r in centres:
        c[remap[int(r["cluster_id"])]] = [r[col] for col in columns]
    mapping = spark.createDataFrame(list(remap.items()), "cluster_id int, _i int")
    pts = _labeled_points(std_wide, labels.join(F.broadcast(mapping), "cluster_id").select(
        "user_id", F.col("_i").alias("cluster_id")), columns)
    scatter = _scatter_pass(pts, [c]).get(0, {})
    return spark.createDataFrame([(_davies_bouldin(c, scatter),)], "davies_bouldin double")


_LABELS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])


def label_many(points: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Nearest-centre labels (ties to the smaller id) under several centre sets, one pass."""

    def assign(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["v"].to_numpy()).astype(float)
            labs = np.stack([np.argmin(((x * x).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2 * x @ c.T), 1)
                             for c in centres], axis=1).astype(np.int32)
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "v": pdf["v"], "labels": list(labs)})

    return points.mapInPandas(assign, _LABELS)


def pick_best_k(sweep: DataFrame) -> DataFrame:
    """The row with the highest silhouette (null/NaN last), then lowest Davies-Bouldin, then smaller k."""
    sil = F.when(F.isnan("silhouette"), F.lit(None)).otherwise(F.col("silhouette"))
    return sweep.orderBy(sil.desc_nulls_last(), F.col("davies_bouldin").asc_nulls_last(), F.col("k").asc()).limit(1).select(
        "k", "silhouette", "davies_bouldin"
    )


def cluster_profiles(labels: DataFrame, features: DataFrame, raters: DataFrame) -> DataFrame:
    """Per cluster: size, top five genres by mean of non-zero member means,
    female share (3 places), mean age (1 place), modal age label and occupation.

    Modes break ties toward the smallest string; genres with no non-zero mean
    rank last, by name.
    """
    genre_cols = features.select("user_id", *[q(c) for c in RMEAN_COLUMNS])
    joined = labels.select("user_id", "cluster_id").join(genre_cols, "user_id").join(
        raters.select("user_id", "is_female", "age_midpoint", "age_label", "occupation_label"), "user_id", "left"
    )
    genre_means = [F.avg(F.when(q(c) != 0, q(c))).alias(f"_gm{i}") for i, c in enumerate(RMEAN_COLUMNS)]
    agg = joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        *genre_means,
        F.avg(F.col("is_female").cast("double")).alias("_fem"),
        F.avg(F.col("age_midpoint").cast("double")).alias("_age"),
        F.expr("mode() WITHIN GROUP (ORDER BY age_label)").alias("modal_age_bucket"),
        F.expr("mode() WITHIN GROUP (ORDER BY occupation_label)").alias("modal_occupation"),
    )
    ranked = F.array(*[
        F.struct(F.col(f"_gm{i}").isNull().alias("z"), (-F.col(f"_gm{i}")).alias("neg"), F.lit(g).alias("g"))
        for i, g in enumerate(GENRES)
    ])
    top5 = F.array_join(F.transform(F.slice(F.sort_array(ranked), 1, 5), lambda s: s["g"]), ", ")
    return agg.select(
        F.col("cluster_id").cast("int").alias("cluster"),
        F.col("size").cast("bigint"),
        top5.alias("top5_genres_by_mean_rating"),
        F.bround("_fem", 3).alias("female_share"),
        F.bround("_age", 1).alias("age_mean"),
        "modal_age_bucket",
        "modal_occupation",
    )


def cluster_description(profiles: DataFrame) -> DataFrame:
    """Readable cluster descriptions: genre list, typical gender and a three-way mix."""
    share = F.col("female_share")
    return profiles.select(
        F.col("cluster").alias("cluster_id"),
        "size",
        F.transform(F.split("top5_genres_by_mean_rating", ","), lambda s: F.trim(s)).alias("top_genres"),
        "modal_age_bucket",
        "modal_occupation",
        "female_share",
        F.when(share > 0.5, "Female").otherwise("Male").alias("typical_gender"),
        F.when(share > 0.55, "female").when(share < 0.45, "male").otherwise("mixed").alias("gender_mix"),
    )


def pca_projection(std_wide: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Projections on the two leading principal components with explained variance shares.

    MLlib computes the covariance matrix (features x features) distributedly
    and its eigenvectors on the driver.  Each component's sign makes its
    largest-magnitude loading positive (ties to the earlier column).
    """
    from pyspark.ml.feature import PCA

    points = with_vector(std_wide, columns)
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(points)
    pcs = model.pc.toArray()
    evr = model.explainedVariance.toArray()
    signs = []
    for j in range(2):
        col = pcs[:, j]
        top = int(np.argmax(np.abs(col)))
        signs.append(1.0 if col[top] > 0 else -1.0)
    vec = F.array(*[q(c).cast("double") for c in columns])
    w1 = F.array(*[F.lit(float(x * signs[0])) for x in pcs[:, 0]])
    w2 = F.array(*[F.lit(float(x * signs[1])) for x in pcs[:, 1]])

    def dot(w):
        return F.aggregate(F.zip_with(vec, w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)

    return std_wide.select(
        "user_id", dot(w1).alias("pc1"), dot(w2).alias("pc2"),
        F.lit(float(evr[0])).alias("evr1"), F.lit(float(evr[1])).alias("evr2"),
    )


def assign_maps(profiles: DataFrame, scaler: DataFrame, centroids: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Nearest saved centroid for profiles given as feature-name -> value maps.

    Missing features count as a raw 0 before scaling, unknown names are
    ignored, and a feature with deviation 0 scales to 0.
    """
    wide = profiles.select(
        "user_id", *[F.coalesce(F.try_element_at("profile", F.lit(c)), F.lit(0.0)).cast("double").alias(c) for c in columns])
    from marquee.operators.features import standardize_with_table

    return nearest_centroid(standardize_with_table(wide, scaler, columns), centroids, columns)
