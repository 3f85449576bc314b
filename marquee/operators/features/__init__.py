"""User features: per-genre rating means and shares plus demographics.

The wide feature table has one row per user and the 59 columns of
``FEATURE_COLUMNS``: 18 genre means (0 where unrated), 18 genre shares of the
user's genre-weighted rating count, ``age_midpoint``, ``is_female`` and 21
occupation indicators ordered by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vocab import (
    FEATURE_COLUMNS, GENRES, OCC_COLUMNS, OCCUPATIONS, RMEAN_COLUMNS, RSHARE_COLUMNS,
)


def q(name: str) -> F.Column:
    """A column by exact name (names hold quotes, slashes and dashes)."""
    return F.col(f"`{name}`")


def genre_counts_wide(ratings: DataFrame, genre_flags: DataFrame) -> DataFrame:
    """Per user: ratings and rating sums in each known genre, from one aggregation.

    A rating counts once in each known genre its film is flagged with.  The
    flags multiply the rating instead of exploding it, and the aggregation
    combines partially before the shuffle.  Only users with a known-genre
    rating are returned.
    """
    flags = genre_flags.select("movie_id", *[q(f"g_{g}").cast("int").alias(f"_g{i}") for i, g in enumerate(GENRES)])
    joined = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).join(flags, "movie_id")
    aggs = []
    for i in range(len(GENRES)):
        aggs.append(F.sum(F.col(f"_g{i}")).alias(f"_n{i}"))
        aggs.append(F.sum(F.col(f"_g{i}") * F.col("rating")).alias(f"_s{i}"))
    wide = joined.groupBy("user_id").agg(*aggs)
    total = sum((F.col(f"_n{i}") for i in range(len(GENRES))), F.lit(0))
    return wide.withColumn("_total", total).filter(F.col("_total") > 0)


def _mean(i: int) -> F.Column:
    return F.when(F.col(f"_n{i}") > 0, F.col(f"_s{i}") / F.col(f"_n{i}")).otherwise(F.lit(0.0))


def _share(i: int) -> F.Column:
    total = F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_total"))
    return F.col(f"_n{i}").cast("double") / total


def user_genre_stats(counts_wide: DataFrame) -> DataFrame:
    """Long form: (user_id, genre, mean_rating, n_ratings) for all 18 genres per user."""
    entries = F.array(*[
        F.struct(F.lit(g).alias("genre"), _mean(i).alias("mean_rating"), F.col(f"_n{i}").cast("bigint").alias("n_ratings"))
        for i, g in enumerate(GENRES)
    ])
    return counts_wide.select("user_id", F.inline(entries))


def user_genre_share(counts_wide: DataFrame) -> DataFrame:
    """Long form: (user_id, genre, share); a user's shares sum to 1."""
    entries = F.array(*[
        F.struct(F.lit(g).alias("genre"), _share(i).alias("share")) for i, g in enumerate(GENRES)
    ])
    return counts_wide.select("user_id", F.inline(entries))


def user_features(counts_wide: DataFrame, raters: DataFrame) -> DataFrame:
    """The 59-column feature table for users with a known-genre rating.

    Demographics come from the decoded raters; unknown values become 0.
    """
    demo = raters.select(
        "user_id",
        F.col("age_midpoint").cast("double").alias("_age"),
        F.col("is_female").cast("double").alias("_fem"),
        F.col("occupation_label").alias("_occ"),
    )
    joined = counts_wide.join(demo, "user_id", "left")
    occ_cols = []
    for col in OCC_COLUMNS:
        label = col[len("occ_"):]
        occ_cols.append(F.when(F.col("_occ") == label, 1.0).otherwise(0.0).alias(col))
    return joined.select(
        "user_id",
        *[_mean(i).alias(RMEAN_COLUMNS[i]) for i in range(len(GENRES))],
        *[_share(i).alias(RSHARE_COLUMNS[i]) for i in range(len(GENRES))],
        F.coalesce(F.col("_age"), F.lit(0.0)).alias("age_midpoint"),
        F.coalesce(F.col("_fem"), F.lit(0.0)).alias("is_female"),
        *occ_cols,
    )


def to_long(wide: DataFrame, value_name: str, columns=FEATURE_COLUMNS, id_col: str = "user_id") -> DataFrame:
    """(id, feature, value) rows from a wide feature table."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), q(c).cast("double").alias(value_name)) for c in columns])
    return wide.select(id_col, F.inline(entries))


def column_moments(wide: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """One row: mean and population deviation of every feature (one global aggregation)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(q(c)).alias(f"_mu{i}"), F.stddev_pop(q(c)).alias(f"_sd{i}")]
    return wide.agg(*aggs)


def scaler_table(moments: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(feature, mean, std) rows, the saved form of a standard scaler."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_mu{i}").alias("mean"), F.col(f"_sd{i}").alias("std"))
        for i, c in enumerate(columns)
    ])
    return moments.select(F.inline(entries))


def _standardize_with(wide: DataFrame, stats: dict, columns, id_col: str) -> DataFrame:
    zs = []
    for c in columns:
        mean, sd = stats[c]
        if sd is None or sd == 0 or mean is None:
            zs.append(F.lit(0.0).alias(c))
        else:
            zs.append(((q(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))).alias(c))
    return wide.select(id_col, *zs)


def standardize_wide(wide: DataFrame, moments: DataFrame | None = None, columns=FEATURE_COLUMNS,
                     id_col: str = "user_id") -> DataFrame:
    """Z-scores with the population mean and deviation; a constant column gives 0.

    The moments are one row (two numbers per feature, bounded by the feature
    count); they are read once and applied as constants, so the row-wise
    step is a plain projection.
    """
    if moments is None:
        moments = column_moments(wide, columns)
    row = moments.first()
    stats = {c: (row[f"_mu{i}"], row[f"_sd{i}"]) for i, c in enumerate(columns)}
    return _standardize_with(wide, stats, columns, id_col)


def standardize_with_table(wide: DataFrame, scaler: DataFrame, columns=FEATURE_COLUMNS,
                           id_col: str = "user_id") -> DataFrame:
    """Z-scores using a saved (feature, mean, std) scaler table (one row per feature)."""
    rows = {r["feature"]: (r["mean"], r["std"]) for r in scaler.collect()}
    missing = [c for c in columns if c not in rows]
    if missing:
        raise KeyError(f"scaler lacks features: {missing}")
    return _standardize_with(wide, rows, columns, id_col)


def feature_baseline(wide: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(feature, mean): each feature's unstandardised mean over all rows."""
    row = wide.agg(*[F.avg(q(c)).alias(f"_mu{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_mu{i}").alias("mean")) for i, c in enumerate(columns)])
    return row.select(F.inline(entries))


def _top_genres(wide: DataFrame, prefix_cols, n: int) -> F.Column:
    pairs = F.array(*[
        F.struct((-q(c)).alias("neg"), F.lit(g).alias("genre"))
        for c, g in zip(prefix_cols, GENRES)
    ])
    kept = F.filter(pairs, lambda p: p["neg"] < 0)
    return F.transform(F.slice(F.sort_array(kept), 1, n), lambda p: p["genre"])


def user_profiles(raters: DataFrame, wide: DataFrame, n: int = 3) -> DataFrame:
    """One row per rater: gender word, age and occupation labels, top genres.

    top_watched ranks genres by share and top_rated by mean rating; zeros are
    dropped, ties go to the genre name.  Raters without features get empty lists.
    """
    tops = wide.select(
        "user_id",
        _top_genres(wide, RSHARE_COLUMNS, n).alias("top_watched"),
        _top_genres(wide, RMEAN_COLUMNS, n).alias("top_rated"),
    )
    empty = F.array().cast("array<string>")
    return raters.join(tops, "user_id", "left").select(
        "user_id",
        F.when(F.upper(F.col("gender")).startswith("F"), "Female").otherwise("Male").alias("gender"),
        F.col("age_label").alias("age"),
        F.col("occupation_label").alias("occupation"),
        F.coalesce("top_watched", empty).alias("top_watched"),
        F.coalesce("top_rated", empty).alias("top_rated"),
    )


def complete_profiles(profiles: DataFrame, baseline: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Complete partial profiles into full feature rows (wide).

    ``profiles`` has user_id, age_midpoint, is_female, occupation_label (each
    may be null) and an optional ``genre_means`` map from genre to a chosen
    mean rating.  Start from the baseline means, zero every occupation, then
    set the given age, gender, occupation and genre means; shares keep the
    baseline.  The baseline (one mean per feature) is applied as constants.
    """
    means = {r["feature"]: r["mean"] for r in baseline.collect()}
    if "genre_means" not in profiles.columns:
        profiles = profiles.withColumn("genre_means", F.create_map().cast("map<string,double>"))
    joined = profiles
    out = []
    for c in columns:
        b = F.lit(means.get(c)).cast("double")
        if c.startswith("rmean_"):
            v = F.coalesce(F.try_element_at(F.col("genre_means"), F.lit(c[len("rmean_"):])), b)
        elif c == "age_midpoint":
            v = F.coalesce(F.col("age_midpoint").cast("double"), b)
        elif c == "is_female":
            v = F.coalesce(F.col("is_female").cast("double"), b)
        elif c.startswith("occ_"):
            v = F.when(F.col("occupation_label") == c[len("occ_"):], 1.0).otherwise(0.0)
        else:
            v = b
        out.append(v.cast("double").alias(c))
    return joined.select("user_id", *out)


def valid_occupation(label: F.Column) -> F.Column:
    return label.isin(list(OCCUPATIONS.values()))
