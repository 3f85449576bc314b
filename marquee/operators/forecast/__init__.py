"""Genre popularity forecasting from quarterly rating counts.

Only the first aggregation touches rating-sized data: ratings are reduced
to (film, quarter) counts and sums before they meet the genre lists.  Every
later step works on the genre x quarter history, which is small.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import genre_list, quarter_end, utc_date
from marquee.operators.forecast import forest

FEATURES = ("year_idx", "q_sin", "q_cos", "lag_1", "lag_2", "lag_4", "roll_mean_4")
LAGS = (1, 2, 4)
TEST_QUARTERS = 4
MODEL_ORDER = ("linear", "ridge", "forest")


def film_genres(films: DataFrame) -> DataFrame:
    """(movie_id, genre): each distinct non-empty genre name of a film, as written."""
    return films.select(
        "movie_id", F.explode(F.array_distinct(genre_list("genres", drop_empty=True))).alias("genre")
    )


def genre_quarter_counts(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Count and mean rating per (genre, quarter end).

    Ratings with a null time or an unknown film drop out.  A rating counts
    once in each distinct genre of its film.
    """
    per_film = (
        ratings.filter(F.col("timestamp").isNotNull())
        .groupBy("movie_id", quarter_end(utc_date("timestamp")).alias("period"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s"))
    )
    return (
        per_film.join(film_genres(films), "movie_id")
        .groupBy("genre", "period")
        .agg(F.sum("_n").alias("n_ratings"), F.sum("_s").alias("_s"))
        .select("genre", "period", F.col("n_ratings").cast("bigint"), (F.col("_s") / F.col("n_ratings")).alias("mean_rating"))
    )


def quarter_range(counts: DataFrame) -> DataFrame:
    """One row: every quarter end from the earliest to the latest period."""
    starts = F.sequence(F.trunc(F.min("period"), "quarter"), F.trunc(F.max("period"), "quarter"), F.expr("INTERVAL 3 MONTHS"))
    return counts.agg(starts.alias("_starts")).select(
        F.transform("_starts", lambda d: F.last_day(F.add_months(d, 2))).alias("_periods")
    )


def genre_quarter_grid(counts: DataFrame) -> DataFrame:
    """Dense genre x quarter series over the global range; gaps get 0 and a null mean."""
    genres = counts.select("genre").distinct()
    grid = genres.crossJoin(F.broadcast(quarter_range(counts))).select(
        "genre", F.explode("_periods").alias("period")
    )
    return grid.join(counts, ["genre", "period"], "left").select(
        "genre", "period", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "mean_rating"
    )


def drop_partial_quarter(grid: DataFrame, low_ratio: float = 0.5, share: float = 0.5) -> DataFrame:
    """Drop the latest quarter everywhere when over ``share`` of genres fall below
    ``low_ratio`` times their own mean before it (both strict)."""
    latest = grid.agg(F.max("period").alias("_L"))
    g = grid.crossJoin(F.broadcast(latest))
    per_genre = g.groupBy("genre").agg(
        F.avg(F.when(F.col("period") < F.col("_L"), F.col("n_ratings"))).alias("_prior"),
        F.max(F.when(F.col("period") == F.col("_L"), F.col("n_ratings"))).alias("_last"),
    )
    low = F.when(F.col("_prior").isNotNull() & (F.col("_last") < low_ratio * F.col("_prior")), 1).otherwise(0)
    decision = per_genre.agg((F.sum(low) / F.count(F.lit(1)) > share).alias("_drop"))
    return (
        g.crossJoin(F.broadcast(decision))
        .filter(~(F.col("_drop") & (F.col("period") == F.col("_L"))))
        .select("genre", "period", "n_ratings", "mean_rating")
    )


def _season(period) -> list:
    q = F.quarter(period)
    angle = F.lit(2.0 * math.pi) * q / F.lit(4.0)
    return [F.sin(angle).alias("q_sin"), F.cos(angle).alias("q_cos")]


def forecast_features(history: DataFrame) -> DataFrame:
    """Seven features per genre and quarter; each genre's first four quarters drop out."""
    first_year = history.agg(F.min(F.year("period")).alias("_y0"))
    w = Window.partitionBy("genre").orderBy("period")
    y = F.col("n_ratings_log")
    base = history.withColumn("n_ratings_log", F.log1p(F.col("n_ratings").cast("double"))).crossJoin(F.broadcast(first_year))
    feats = base.select(
        "genre", "period", "n_ratings", "mean_rating", "n_ratings_log",
        (F.year("period") - F.col("_y0")).cast("int").alias("year_idx"),
        *_season(F.col("period")),
        *[F.lag(y, k).over(w).alias(f"lag_{k}") for k in LAGS],
        F.avg(y).over(w.rowsBetween(-4, -1)).alias("roll_mean_4"),
        F.count(y).over(w.rowsBetween(-4, -1)).alias("_n_prev"),
    )
    return feats.filter(
        F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_4").isNotNull() & (F.col("_n_prev") == 4)
    ).drop("_n_prev")


def period_holdout(feats: DataFrame, test_quarters: int = TEST_QUARTERS, min_periods: int = 8) -> DataFrame:
    """Label the latest ``test_quarters`` distinct periods ``test``, earlier ones ``train``.

    Fails when there are ``min_periods`` or fewer distinct periods.
    """
    periods = feats.select("period").distinct()
    n = periods.count()
    if n <= min_periods:
        raise ValueError(f"only {n} distinct periods; more than {min_periods} are needed")
    cut = periods.orderBy(F.desc("period")).limit(test_quarters).agg(F.min("period").alias("_cut"))
    return feats.crossJoin(F.broadcast(cut)).withColumn(
        "split", F.when(F.col("period") >= F.col("_cut"), "test").otherwise("train")
    ).drop("_cut")


def _moments(train: DataFrame, features=FEATURES, target: str = "n_ratings_log"):
    """Centred second moments of the train rows, from two small aggregations."""
    cols = list(features) + [target]
    means_row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    n = means_row["_n"]
    if not n:
        raise ValueError("no train rows")
    mu = np.array([means_row[c] for c in cols], dtype=float)
    centred = [(F.col(c).cast("double") - F.lit(float(mu[i]))).alias(f"_c{i}") for i, c in enumerate(cols)]
    prods = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            prods.append(F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")).alias(f"_p{i}_{j}"))
    row = train.select(*centred).agg(*prods).first()
    m = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            m[i, j] = m[j, i] = row[f"_p{i}_{j}"]
    p = len(features)
    return mu[:p], float(mu[p]), m[:p, :p], m[:p, p]


def fit_linear(train: DataFrame, alpha: float = 0.0, features=FEATURES, target: str = "n_ratings_log") -> dict:
    """Least squares (alpha = 0) or ridge with an unpenalised intercept.

    Solves (Xc'Xc + alpha I) b = Xc'yc from centred moments computed in
    Spark; with alpha = 0 the pseudo-inverse gives the minimum-norm
    coefficients when the design is rank deficient.  Returns a coefficient
    record: {"intercept", "coef", "features"}.
    """
    return _solved(*_moments(train, features, target), alpha, features)


def _solved(x_mean, y_mean, sxx, sxy, alpha: float, features) -> dict:
    if alpha > 0:
        coef = np.linalg.solve(sxx + alpha * np.eye(len(features)), sxy)
    else:
        coef = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    intercept = y_mean - float(x_mean @ coef)
    return {"intercept": float(intercept), "coef": [float(c) for c in coef], "features": list(features)}


def fit_linear_before(feats: DataFrame, periods, alphas=(0.0, 1.0), features=FEATURES, target: str = "n_ratings_log") -> dict:
    """{(period, alpha): model} fitted on all rows before each period, from one pass over the rows.

    Spark sums the second moments of every period; running sums over the
    periods then give those of all rows before each cut.
    """
    columns = [*features, target]
    centre = feats.agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in columns)).first()
    moved = [F.col(c).cast("double") - F.lit(centre[c]) for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = feats.groupBy("period").agg(F.count("*"), *(F.sum(m) for m in moved), *(F.sum(moved[i] * moved[j]) for i, j in pairs)).collect()
    p, models = len(features), {}
    for cut in periods:
        total = np.sum([r[1:] for r in rows if r[0] < cut], axis=0, dtype=float)
        n, sums, squares = total[0], total[1 : len(columns) + 1], np.zeros((len(columns), len(columns)))
        for (i, j), s in zip(pairs, total[len(columns) + 1 :]):
            squares[i, j] = squares[j, i] = s - sums[i] * sums[j] / n
        mean = sums / n + [centre[c] for c in columns]
        for alpha in alphas:
            models[cut, alpha] = _solved(mean[:p], float(mean[p]), squares[:p, :p], squares[:p, p], alpha, features)
    return models


def walk_forward(feats: DataFrame, test_quarters: int = TEST_QUARTERS, min_periods: int = 8) -> DataFrame:
    """Predict each of the latest quarters with models fitted on all rows before it.

    Returns genre, period, n_ratings, n_ratings_log and the predictions
    linear_log, ridge_log and forest_log.  Fails when there are
    ``min_periods`` or fewer distinct periods.
    """
    periods = [r[0] for r in feats.select("period").distinct().orderBy("period").collect()]  # one for each calendar quarter
    if len(periods) <= min_periods:
        raise ValueError(f"only {len(periods)} distinct periods; more than {min_periods} are needed")
    latest = periods[-test_quarters:]
    linear, found = fit_linear_before(feats, latest), None
    for cut in latest:
        rows = predict_linear(feats.where(F.col("period") == F.lit(cut)), linear[cut, 0.0], "linear_log")
        rows = predict_linear(rows, linear[cut, 1.0], "ridge_log").select("genre", "period", "n_ratings", "n_ratings_log", *FEATURES, "linear_log", "ridge_log")
        rows = forest.predict_forest(rows, fit_forest(feats.where(F.col("period") < F.lit(cut))), "forest_log")
        found = rows if found is None else found.unionByName(rows)
    return found.drop(*FEATURES)


def predict_linear(df: DataFrame, model: dict, out: str = "predicted_log") -> DataFrame:
    expr = F.lit(model["intercept"])
    for c, b in zip(model["features"], model["coef"]):
        expr = expr + F.lit(b) * F.col(c).cast("double")
    return df.withColumn(out, expr)


def fit_forest(train: DataFrame, features=FEATURES, target: str = "n_ratings_log") -> forest.Forest:
    """200 trees on bootstrap samples, every feature and every value tried at each split."""
    return forest.fit_forest(train, tuple(features), target)


def predict_forest(df: DataFrame, model: forest.Forest) -> DataFrame:
    return forest.predict_forest(df, model)


def forecast_metrics(pred: DataFrame, model_name: str) -> DataFrame:
    """Log RMSE on train and test, log MAE and count MAPE (a fraction) on test."""
    err = F.col("predicted_log") - F.col("n_ratings_log")
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    ape = F.abs(F.greatest(F.expm1("predicted_log"), F.lit(0.0)) - F.col("n_ratings")) / F.greatest(
        F.col("n_ratings").cast("double"), F.lit(1.0))
    return pred.agg(
        F.sqrt(F.avg(F.when(is_train, err * err))).alias("rmse_log_train"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("rmse_log_test"),
        F.avg(F.when(is_test, F.abs(err))).alias("mae_log_test"),
        F.avg(F.when(is_test, ape)).alias("mape_test"),
    ).select(F.lit(model_name).alias("model"), "*")


def select_model(metrics: DataFrame) -> DataFrame:
    """Mark the model with the lowest test log RMSE; ties go to linear, ridge, forest."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    w = Window.orderBy(F.col("rmse_log_test").asc_nulls_last(), order)
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)


def next_quarter_features(history: DataFrame) -> DataFrame:
    """Each genre's feature row for the quarter after its history ends.

    A lag beyond the genre's history takes the history's mean log count; the
    rolling mean covers the last four quarters or all when fewer.
    """
    first_year = history.agg(F.min(F.year("period")).alias("_y0"))
    y = F.log1p(F.col("n_ratings").cast("double"))
    w = Window.partitionBy("genre").orderBy(F.desc("period"))
    ranked = history.withColumn("_y", y).withColumn("_r", F.row_number().over(w))
    per = ranked.groupBy("genre").agg(
        F.max("period").alias("_last"),
        F.avg("_y").alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("_r") == k, F.col("_y"))).alias(f"_l{k}") for k in LAGS],
        F.avg(F.when(F.col("_r") <= 4, F.col("_y"))).alias("roll_mean_4"),
    )
    nxt = F.last_day(F.add_months(F.col("_last"), 3))
    return per.crossJoin(F.broadcast(first_year)).select(
        "genre",
        nxt.alias("next_period"),
        (F.year(nxt) - F.col("_y0")).cast("int").alias("year_idx"),
        *_season(nxt),
        *[F.when(F.col("_n") >= k, F.col(f"_l{k}")).otherwise(F.col("_mean")).alias(f"lag_{k}") for k in LAGS],
        "roll_mean_4",
    )


def forecast_rows(next_feats: DataFrame, predicted: DataFrame, history: DataFrame, model_name: str) -> DataFrame:
    """Forecast records: rounded log, half-even count, trend against the last quarter."""
    last = history.withColumn(
        "_r", F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("period")))
    ).filter(F.col("_r") == 1).select("genre", F.col("period").alias("last_period"),
                                     F.col("n_ratings").alias("last_quarter_n_ratings"))
    count = F.bround(F.greatest(F.expm1("predicted_log"), F.lit(0.0)), 0).cast("bigint")
    out = predicted.join(last, "genre").select(
        "genre", "next_period", F.bround("predicted_log", 4).alias("_plog"), count.alias("predicted_n_ratings"),
        "last_period", F.col("last_quarter_n_ratings").cast("bigint"),
    )
    trend = F.when(F.col("last_quarter_n_ratings") == 0, F.lit(None).cast("double")).otherwise(
        F.bround(F.lit(100.0) * (F.col("predicted_n_ratings") - F.col("last_quarter_n_ratings"))
                 / F.col("last_quarter_n_ratings"), 1))
    return out.select(
        "genre", "next_period", F.col("_plog").alias("predicted_log"), "predicted_n_ratings", "last_period",
        "last_quarter_n_ratings", trend.alias("trend_pct"), F.lit(model_name).alias("based_on_model"),
    )
