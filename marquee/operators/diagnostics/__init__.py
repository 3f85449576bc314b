"""Diagnostics of the user features: outliers, low-variance and informative features."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.vocab import FEATURE_COLUMNS
from marquee.operators.features import q, to_long


def variance_report(wide: DataFrame, threshold: float = 0.01, columns=FEATURE_COLUMNS) -> DataFrame:
    """(feature, variance, low_variance): sample variance, flagged strictly below ``threshold``."""
    row = wide.agg(*[F.var_samp(q(c)).alias(f"_v{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_v{i}").alias("variance")) for i, c in enumerate(columns)])
    return row.select(F.inline(entries)).withColumn("low_variance", F.col("variance") < threshold)


def variance_select(wide: DataFrame, threshold: float = 0.01, columns=FEATURE_COLUMNS) -> DataFrame:
    """(feature, variance) of features whose population variance exceeds ``threshold``."""
    row = wide.agg(*[F.var_pop(q(c)).alias(f"_v{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_v{i}").alias("variance")) for i, c in enumerate(columns)])
    return row.select(F.inline(entries)).filter(F.col("variance") > threshold)


def values_at_positions(df: DataFrame, col: str, positions) -> dict[int, float]:
    """Values at 0-based positions of ``col`` in ascending order.

    A range-partitioned sort numbers the rows: per-partition counts give each
    partition's offset, so no task holds more than its own range.
    """
    tagged = df.select(F.col(col).alias("_x")).orderBy("_x").select(
        "_x", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id"))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id0")).collect()
        offsets, acc = {}, 0
        for r in sorted(parts, key=lambda r: r["_p"]):
            offsets[r["_p"]] = (acc, r["_id0"])
            acc += r["_n"]
        spark = df.sparkSession
        off = spark.createDataFrame([(p, o, i0) for p, (o, i0) in offsets.items()], "_p int, _off long, _id0 long")
        pos = tagged.join(F.broadcast(off), "_p").select(
            "_x", (F.col("_off") + F.col("_id") - F.col("_id0")).alias("_pos"))
        wanted = sorted(set(int(p) for p in positions))
        rows = pos.filter(F.col("_pos").isin(wanted)).collect()
        return {int(r["_pos"]): float(r["_x"]) for r in rows}
    finally:
        tagged.unpersist()


def quantile_linear(df: DataFrame, col: str, p: float) -> float | None:
    """Exact quantile with linear interpolation between order statistics."""
    n = df.count()
    if n == 0:
        return None
    pos = (n - 1) * p
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    vals = values_at_positions(df, col, [lo, hi])
    return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])


def outlier_flags(scores: DataFrame, contamination: float = 0.05) -> tuple[DataFrame, float | None]:
    """Flag scores strictly below the ``contamination`` quantile; returns (flagged rows, threshold)."""
    threshold = quantile_linear(scores, "anomaly_score", contamination)
    flagged = scores.withColumn(
        "is_outlier", F.col("anomaly_score") < F.lit(threshold) if threshold is not None else F.lit(False))
    return flagged, threshold


def outlier_summary(flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count(F.lit(1)).alias("n_users"), F.count_if("is_outlier").alias("n_outliers")).select(
        "n_users", "n_outliers",
        F.when(F.col("n_users") > 0, F.col("n_outliers") / F.col("n_users")).alias("outlier_share"))


def top_anomalies(scores: DataFrame, n: int = 10) -> DataFrame:
    top = scores.orderBy(F.asc("anomaly_score"), F.asc("user_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.asc("anomaly_score"), F.asc("user_id"))).cast("int").alias("rank"),
        "user_id", "anomaly_score")


def digamma(x: Column) -> Column:
    """The digamma function for x >= 1, as a column expression.

    Shifts x up by 6 with the recurrence, then uses the asymptotic series.
    """
    shift = sum((F.lit(1.0) / (x + F.lit(float(i))) for i in range(6)), F.lit(0.0))
    y = x + F.lit(6.0)
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = F.log(y) - F.lit(0.5) * inv - inv2 * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 120) - inv2 * F.lit(1.0 / 252)))
    return series - shift


#: Values of a feature that one task sorts, as long as MAX_RANGES ranges are enough.
RANGE_ROWS, MAX_RANGES = 200_000, 256


def _in_ranges(points: DataFrame, rows: int, range_rows: int) -> DataFrame:
    """Add ``cuts``, a feature's range borders, and ``range``, the number of borders below x."""
    ranges = max(1, min(MAX_RANGES, -(-rows // range_rows)))
    if ranges == 1:
        return points.withColumn("cuts", F.array().cast("array<double>")).withColumn("range", F.lit(0))
    cuts = points.groupBy("feature").agg(F.percentile_approx("x", [i / ranges for i in range(1, ranges)], 10_000).alias("cuts"))
    # one row for each feature
    return points.join(F.broadcast(cuts), "feature").withColumn("range", _range_of(F.col("x")))


def _range_of(value: Column) -> Column:
    return F.size(F.filter("cuts", lambda c: c < value))


def _with_neighbours(points: DataFrame, k: int) -> DataFrame:
    """The points, and in each range of a label the k nearest points of other ranges on both sides, marked ``guest``."""
    own = Window.partitionBy("feature", "label", "range")
    ends = points.select("feature", "label", "range", "x").withColumns({
        "up": F.row_number().over(own.orderBy("x")), "down": F.row_number().over(own.orderBy(F.desc("x")))}).where(f"up <= {k} or down <= {k}")
    # at most 2 k points of each range
    border = ends.groupBy("feature", "label").agg(F.array_sort(F.collect_list(F.struct("range", "x"))).alias("ends"))
    below = F.slice(F.reverse(F.filter("ends", lambda e: e["range"] < F.col("range"))), 1, k)
    above = F.slice(F.filter("ends", lambda e: e["range"] > F.col("range")), 1, k)
    guests = ends.select("feature", "label", "range").distinct().join(border, ["feature", "label"]).select(
        "feature", "label", "range", F.explode(F.concat(below, above)).alias("end")).select("feature", "label", "range", "end.x", F.lit(True).alias("guest"))
    return points.withColumn("guest", F.lit(False)).unionByName(guests, allowMissingColumns=True)


def mutual_info(std_wide: DataFrame, labels: DataFrame, k: int = 3, seed: int = 42, top: int = 20,
                columns=FEATURE_COLUMNS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Top features by mutual information with a discrete label (nearest-neighbour estimator).

    For every feature: d_i is the distance to the k-th nearest point with the
    same label (from the k neighbours on each side in sorted order), m_i the
    number of points closer than d_i, and MI = psi(N) + mean psi(k_i) -
    mean psi(N_label) - mean psi(m_i), floored at 0 (Ross, 2014).  Labels
    held by a single point are left out.  Tied values get a seeded jitter of
    1e-10 times the feature's mean magnitude.

    A feature's values are cut into ranges that are sorted apart.  Ranges lend
    each other the k points next to their borders, and counts of whole ranges
    complete the running counts within one, so no task holds a whole feature.
    """
    long = to_long(std_wide, "x", columns).join(labels.select("user_id", F.col("cluster_id").alias("label")), "user_id")
    scale = long.groupBy("feature").agg(F.greatest(F.lit(1.0), F.avg(F.abs("x"))).alias("_s"))
    jitter = (F.xxhash64(F.lit(seed), "feature", "user_id").cast("double") / F.lit(2.0 ** 63))
    pts = long.join(F.broadcast(scale), "feature").withColumn("x", F.col("x") + F.lit(1e-10) * F.col("_s") * jitter).drop("_s")
    label_n = pts.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n_label"))
    pts = pts.join(label_n, ["feature", "label"]).filter(F.col("n_label") > 1)
    pts = pts.withColumn("k_i", F.least(F.lit(k), F.col("n_label") - 1))
    pts = _in_ranges(pts, std_wide.count(), range_rows).persist(StorageLevel.MEMORY_AND_DISK)

    w = Window.partitionBy("feature", "label", "range").orderBy("x")
    gaps = [F.abs(F.col("x") - F.lag("x", j).over(w)) for j in range(1, k + 1)]
    gaps += [F.abs(F.lead("x", j).over(w) - F.col("x")) for j in range(1, k + 1)]
    with_gaps = _with_neighbours(pts, k).withColumn("_g", F.array_sort(F.filter(F.array(*gaps), lambda g: g.isNotNull()))).where("not guest")
    with_d = with_gaps.withColumn("d", F.element_at("_g", F.col("k_i").cast("int"))).drop("_g", "guest")
    # at equal values, the upper end of an interval counts before the points and the lower end after them
    ends = F.array(*(F.struct(v.alias("v"), F.lit(kind).alias("kind")) for v, kind in ((F.col("x") + F.col("d"), 0), (F.col("x"), 1), (F.col("x") - F.col("d"), 2))))
    probes = with_d.select("feature", "user_id", "cuts", F.explode(ends).alias("e")).select("feature", "user_id", "e.*", _range_of(F.col("e.v")).alias("range"))
    run = Window.partitionBy("feature", "range").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = probes.withColumn("_c", F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(run)).where("kind != 1")
    sizes = pts.groupBy("feature", "range").count()
    lower = sizes.select("feature", F.col("range").alias("_r"), "count")
    before = sizes.select("feature", "range").union(probes.select("feature", "range")).distinct().join(lower, "feature").groupBy("feature", "range").agg(
        F.sum(F.when(F.col("_r") < F.col("range"), F.col("count")).otherwise(0)).alias("before"))
    placed = counted.join(F.broadcast(before), ["feature", "range"]).withColumn("_c", F.col("_c") + F.col("before"))  # MAX_RANGES rows a feature at most
    m = placed.groupBy("feature", "user_id").agg((F.max(F.when(F.col("kind") == 0, F.col("_c"))) - F.max(F.when(F.col("kind") == 2, F.col("_c")))).alias("m"))
    per = pts.join(m, ["feature", "user_id"])
    mi = per.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(digamma(F.col("k_i").cast("double"))).alias("_pk"),
        F.avg(digamma(F.col("n_label").cast("double"))).alias("_pl"),
        F.avg(digamma(F.col("m").cast("double"))).alias("_pm"))
    value = F.greatest(F.lit(0.0), digamma(F.col("_n").cast("double")) + F.col("_pk") - F.col("_pl") - F.col("_pm"))
    return mi.select("feature", value.alias("mutual_info")).orderBy(F.desc("mutual_info"), "feature").limit(top)
