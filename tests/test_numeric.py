import os

import numpy as np
from pyspark.sql import functions as F

from marquee.functions.vocab import FEATURE_COLUMNS
from marquee.operators import cluster
from marquee.operators.diagnostics import top_anomalies
from marquee.plans.segment import FeatureData


def test_pca_matches_numpy_up_to_the_sign_rule(spark, data_root):
    d = FeatureData(spark, os.path.join(data_root, "sf0.01"))
    std = d.standardized
    got = {r["user_id"]: r for r in cluster.pca_projection(std).collect()}
    pdf = std.toPandas().sort_values("user_id")
    x = pdf[list(FEATURE_COLUMNS)].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    proj = x @ vecs[:, :2]
    evr = vals[:2] / vals.sum()
    for i, uid in enumerate(pdf["user_id"]):
        assert abs(got[uid]["pc1"] - proj[i, 0]) < 1e-6 and abs(got[uid]["pc2"] - proj[i, 1]) < 1e-6
    first = next(iter(got.values()))
    assert abs(first["evr1"] - evr[0]) < 1e-9 and abs(first["evr2"] - evr[1]) < 1e-9
    assert abs(np.mean([r["pc1"] for r in got.values()])) < 1e-9


def test_mutual_info_ranks_informative_feature_first(spark):
    from marquee.operators.diagnostics import digamma, mutual_info

    rng = np.random.default_rng(2)
    labels = rng.integers(0, 3, size=300)
    signal = labels * 2.0 + rng.normal(scale=0.3, size=300)
    noise = rng.normal(size=300)
    wide = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(signal, noise))],
                                 "user_id long, sig double, noise double")
    lab = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "user_id long, cluster_id int")
    rows = mutual_info(wide, lab, columns=("sig", "noise")).collect()
    got = {r["feature"]: r["mutual_info"] for r in rows}
    assert rows[0]["feature"] == "sig" and got["sig"] > 0.8 and got["noise"] < 0.1
    (d,) = spark.range(1).select(digamma(F.lit(1.0)).alias("a"), digamma(F.lit(10.0)).alias("b")).collect()
    assert abs(d["a"] + 0.5772156649) < 1e-9 and abs(d["b"] - 2.2517525891) < 1e-9


def test_mutual_info_of_ranges_equals_all_comparisons(spark):
    from marquee.operators.diagnostics import mutual_info

    rng = np.random.default_rng(6)
    y = np.array([0] * 150 + [1] * 90 + [2] * 3 + [3])
    x = np.stack([y + rng.normal(size=len(y)), rng.normal(size=len(y)), np.where(y == 1, 5, rng.exponential(size=len(y)))], axis=1)
    wide = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "user_id long, a double, b double, c double")
    lab = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "user_id long, cluster_id int")
    psi = lambda n: -0.5772156649015329 + sum(1 / i for i in range(1, n))
    used = np.flatnonzero(y < 3)
    for range_rows in (10, 60, 1000):
        got = {r["feature"]: r["mutual_info"] for r in mutual_info(wide, lab, columns=("a", "b", "c"), range_rows=range_rows).collect()}
        for f, v in zip("ab", x.T):
            total = psi(len(used))
            for i in used:
                own = np.sort(np.abs(v[(y == y[i])] - v[i]))[1:]
                k = min(3, len(own))
                total += (psi(k) - psi(len(own) + 1) - psi(int((np.abs(v[used] - v[i]) < own[k - 1]).sum()))) / len(used)
            assert abs(got[f] - max(0.0, total)) < 0.01
        first = got if range_rows == 10 else first
        assert got.keys() == first.keys() and all(abs(got[f] - first[f]) < 1e-9 for f in got)
