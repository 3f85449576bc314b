"""Genre popularity jobs: quarterly history, features, three regressors, forecast.

``fit_forecast`` runs the whole batch once per folder and keeps its outputs
(history, model comparison, winning model, forecast) in a store; the
forecast-reading jobs take them from there.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import forecast as fc
from marquee.operators.forecast.forest import Forest, forest_table
from marquee.plans.data import RatingData
from marquee.plans.segment import job_releases
from marquee.session import shared_root
from marquee.sources.store import Store


class ForecastData(RatingData):
    @cached_property
    def counts(self) -> DataFrame:
        """Genre x quarter counts: small, reused by every later step, so materialised once."""
        shared_root(self.spark)
        return fc.genre_quarter_counts(self.half_clean, self.films).checkpoint()

    @cached_property
    def grid(self) -> DataFrame:
        return fc.genre_quarter_grid(self.counts)

    @cached_property
    def history(self) -> DataFrame:
        """The trimmed history, materialised once in the checkpoint folder."""
        shared_root(self.spark)
        return fc.drop_partial_quarter(self.grid).checkpoint()

    @cached_property
    def features(self) -> DataFrame:
        return fc.forecast_features(self.history)

    @cached_property
    def holdout(self) -> DataFrame:
        return fc.period_holdout(self.features).checkpoint()

    @cached_property
    def train(self) -> DataFrame:
        return self.holdout.filter(F.col("split") == "train")

    def predictions(self, model_name: str):
        """(predictions for every holdout row, fitted model) of one model."""
        if model_name == "forest":
            model = fc.fit_forest(self.train)
            return fc.predict_forest(self.holdout, model), model
        model = fc.fit_linear(self.train, alpha=1.0 if model_name == "ridge" else 0.0)
        return fc.predict_linear(self.holdout, model), model


def _prediction_rows(pred: DataFrame) -> DataFrame:
    return pred.select("genre", "period", "split", "predicted_log")


def genre_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).counts


def genre_quarter_grid(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).grid


def drop_partial_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).history


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).features


def period_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).holdout.select("genre", "period", "split")


def list_genres(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastData(spark, folder).history.select("genre").distinct().orderBy("genre")


def next_quarter_features(spark: SparkSession, folder: str) -> DataFrame:
    return fc.next_quarter_features(ForecastData(spark, folder).history)


def forecast_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _prediction_rows(ForecastData(spark, folder).predictions("linear")[0])


def forecast_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return _prediction_rows(ForecastData(spark, folder).predictions("ridge")[0])


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _prediction_rows(ForecastData(spark, folder).predictions("forest")[0])


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = ForecastData(spark, folder)
    return fc.forecast_metrics(d.predictions("linear")[0], "linear").unionByName(
        fc.forecast_metrics(d.predictions("ridge")[0], "ridge"))


def backtest_genre_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward predictions of the last four quarters by all three models.

    The log RMSE, log MAE and count MAPE of each model over these quarters and
    the name of the best are saved with them.
    """
    def save(store: Store) -> None:
        rows = store.write("predictions", fc.walk_forward(ForecastData(spark, folder).features.checkpoint()))
        scored = [fc.forecast_metrics(rows.withColumns({"predicted_log": F.col(f"{m}_log"), "split": F.lit("test")}), m) for m in fc.MODEL_ORDER]
        report = fc.select_model(reduce(DataFrame.unionByName, scored))
        report = store.write("errors", report.select("model", "rmse_log_test", "mae_log_test", "mape_test", "is_best"))
        store.write_json("best_model", {"model": report.where("is_best").first()["model"]})

    shared_root(spark)
    return job_releases(spark, folder, "backtest_genre_forecasts").current_or_new(save, renew=True).read("predictions")


def fit_forecast(spark: SparkSession, folder: str, refit: bool = False) -> Store:
    """The current forecast of these tables, or a new one (always with ``refit``)."""
    return job_releases(spark, folder, "forecast_genre_popularity").current_or_new(
        lambda store: _save_forecast(spark, folder, store), refit)


def _save_forecast(spark: SparkSession, folder: str, store: Store) -> None:
    """The forecasting batch: history, comparison of three models, saved winner, forecast.

    The winner (lowest test log RMSE) is used as fitted on the train rows.
    Writes history, model_comparison, the winning model with its name, first
    year and feature order, next_features and forecast.
    """
    d = ForecastData(spark, folder)
    history = store.write("history", d.history)
    fitted, metrics = {}, None
    for name in fc.MODEL_ORDER:
        pred, model = d.predictions(name)
        fitted[name] = model
        m = fc.forecast_metrics(pred, name)
        metrics = m if metrics is None else metrics.unionByName(m)
    comparison = store.write("model_comparison", fc.select_model(metrics))
    best = comparison.filter("is_best").first()["model"]
    first_year = history.agg(F.min(F.year("period"))).first()[0]
    if best == "forest":
        store.write("model_forest", forest_table(spark, fitted[best]))
        params = None
    else:
        params = fitted[best]
    store.write_json("model", {"name": best, "first_year": int(first_year), "features": list(fc.FEATURES),
                               "linear": params})
    nxt = store.write("next_features", fc.next_quarter_features(history))
    store.write("forecast", fc.forecast_rows(nxt, predict_saved(spark, store, nxt), history, best))


def predict_saved(spark: SparkSession, store: Store, rows: DataFrame) -> DataFrame:
    """Score feature rows with the saved winning model."""
    meta = store.read_json("model")
    if meta["name"] == "forest":
        return fc.predict_forest(rows, Forest(tuple(meta["features"]), store.read("model_forest").toPandas()))
    return fc.predict_linear(rows, meta["linear"])


def forecast_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    return fit_forecast(spark, folder, refit=True).read("model_comparison")


def forecast_next_quarter(spark: SparkSession, folder: str, genres=None) -> DataFrame:
    """Next-quarter forecasts from the saved model; unknown requested genres fail."""
    out = fit_forecast(spark, folder).read("forecast")
    if genres is not None:
        known = {r["genre"] for r in out.select("genre").collect()}
        missing = sorted(set(genres) - known)
        if missing:
            raise KeyError(f"unknown genres: {missing}")
        out = out.filter(F.col("genre").isin(list(genres)))
    return out


def forecast_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The whole forecasting batch; returns one forecast per genre."""
    return fit_forecast(spark, folder, refit=True).read("forecast")


def top_genre_series(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """History and forecast of the n genres with most ratings, for a trend chart."""
    store = fit_forecast(spark, folder)
    history = store.read("history")
    top = history.groupBy("genre").agg(F.sum("n_ratings").alias("_t")).orderBy(F.desc("_t"), "genre").limit(n)
    hist = history.join(F.broadcast(top.select("genre")), "genre").select(
        "genre", "period", F.lit("history").alias("kind"), "n_ratings")
    fcst = store.read("forecast").join(F.broadcast(top.select("genre")), "genre").select(
        "genre", F.col("next_period").alias("period"), F.lit("forecast").alias("kind"),
        F.col("predicted_n_ratings").alias("n_ratings"))
    return hist.unionByName(fcst)
