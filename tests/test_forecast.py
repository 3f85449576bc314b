import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import forecast as fc
from marquee.operators.forecast import forest


def test_grid_fills_gaps_with_zero(spark):
    counts = spark.createDataFrame(
        [("A", dt.date(2000, 3, 31), 5, 3.0), ("A", dt.date(2000, 9, 30), 2, 4.0), ("B", dt.date(2000, 6, 30), 1, 1.0)],
        "genre string, period date, n_ratings long, mean_rating double")
    rows = {(r["genre"], r["period"]): r for r in fc.genre_quarter_grid(counts).collect()}
    assert len(rows) == 6
    assert rows[("A", dt.date(2000, 6, 30))]["n_ratings"] == 0 and rows[("A", dt.date(2000, 6, 30))]["mean_rating"] is None


def test_quarter_counts_distinct_genres_and_null_times(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, dt.datetime(2000, 1, 5)), (2, 1, 2.0, None), (3, 9, 5.0, dt.datetime(2000, 1, 5))],
        "user_id long, movie_id long, rating float, timestamp timestamp")
    films = spark.createDataFrame([(1, "Drama|drama|Drama|")], "movie_id long, genres string")
    rows = {r["genre"]: r for r in fc.genre_quarter_counts(ratings, films).collect()}
    assert set(rows) == {"Drama", "drama"} and rows["Drama"]["n_ratings"] == 1
    assert rows["Drama"]["period"] == dt.date(2000, 3, 31)


def test_features_lags_and_rolling_mean(spark):
    periods = [dt.date(2000, 3, 31), dt.date(2000, 6, 30), dt.date(2000, 9, 30), dt.date(2000, 12, 31), dt.date(2001, 3, 31)]
    counts = [np.expm1(v) for v in (1, 2, 3, 4, 5)]
    hist = spark.createDataFrame([("A", p, int(round(c)), 1.0) for p, c in zip(periods, counts)],
                                 "genre string, period date, n_ratings long, mean_rating double")
    (row,) = fc.forecast_features(hist).collect()
    y = [np.log1p(round(c)) for c in counts]
    assert abs(row["lag_1"] - y[3]) < 1e-12 and abs(row["lag_2"] - y[2]) < 1e-12 and abs(row["lag_4"] - y[0]) < 1e-12
    assert abs(row["roll_mean_4"] - np.mean(y[:4])) < 1e-12 and row["year_idx"] == 1
    assert abs(row["q_sin"] - 1.0) < 1e-12


def test_drop_partial_quarter(spark):
    rows = [("A", dt.date(2000, 3, 31), 10), ("A", dt.date(2000, 6, 30), 10), ("A", dt.date(2000, 9, 30), 1),
            ("B", dt.date(2000, 3, 31), 10), ("B", dt.date(2000, 6, 30), 10), ("B", dt.date(2000, 9, 30), 9)]
    grid = spark.createDataFrame([(g, p, n, None) for g, p, n in rows],
                                 "genre string, period date, n_ratings long, mean_rating double")
    assert fc.drop_partial_quarter(grid).count() == 6
    low = grid.withColumn("n_ratings", F.when(F.col("period") == dt.date(2000, 9, 30), F.lit(1)).otherwise(F.col("n_ratings")))
    assert fc.drop_partial_quarter(low).count() == 4


def test_linear_and_ridge_match_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 7))
    x[:, 6] = x[:, 5]
    y = x @ np.arange(1, 8) + 0.3 + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)],
                               ", ".join(f"{c} double" for c in fc.FEATURES) + ", n_ratings_log double")
    xc, yc = x - x.mean(0), y - y.mean()
    lin = fc.fit_linear(df)
    expected = np.linalg.lstsq(xc, yc, rcond=None)[0]
    assert np.allclose(lin["coef"], expected, atol=1e-8)
    ridge = fc.fit_linear(df, alpha=1.0)
    expected = np.linalg.solve(xc.T @ xc + np.eye(7), xc.T @ yc)
    assert np.allclose(ridge["coef"], expected, atol=1e-10)
    assert abs(ridge["intercept"] - (y.mean() - x.mean(0) @ expected)) < 1e-10


def test_forecast_rows_trend_and_rounding(spark):
    nxt = spark.createDataFrame([("Drama", dt.date(2015, 6, 30), float(np.log1p(98687)))], "genre string, next_period date, predicted_log double")
    hist = spark.createDataFrame([("Drama", dt.date(2015, 3, 31), 129444, 3.0)], "genre string, period date, n_ratings long, mean_rating double")
    (row,) = fc.forecast_rows(nxt, nxt, hist, "forest").collect()
    assert row["predicted_n_ratings"] == 98687 and row["trend_pct"] == -23.8 and row["based_on_model"] == "forest"


def test_period_holdout_requires_history(spark):
    import pytest

    feats = spark.createDataFrame([("A", dt.date(2000, 3, 31))], "genre string, period date")
    with pytest.raises(ValueError):
        fc.period_holdout(feats)


def split_by_hand(x, y, depth, min_leaf, node=1):
    """Every feature and every value tried, one after the other."""
    nodes, best = [], None
    error = ((y - y.mean()) ** 2).sum()
    for f in range(x.shape[1]) if node < 1 << depth else ():
        for low, high in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:]):
            left = x[:, f] <= low
            if min(left.sum(), (~left).sum()) >= min_leaf:
                rest = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
                if rest < error - 1e-9:
                    best, error = (f, (low + high) / 2, left), rest
    nodes.append((node, best[0] if best else -1, best[1] if best else 0.0, y.mean()))
    if best:
        nodes += split_by_hand(x[best[2]], y[best[2]], depth, min_leaf, 2 * node) + split_by_hand(x[~best[2]], y[~best[2]], depth, min_leaf, 2 * node + 1)
    return nodes


def test_a_tree_has_the_best_split_everywhere():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=120), rng.integers(0, 5, 120), rng.normal(size=120)])
    y = np.sin(2 * x[:, 0]) + 0.3 * x[:, 1] + rng.normal(scale=0.1, size=120)
    assert np.allclose(sorted(forest.grow_tree(x, y, 5, 4)), sorted(split_by_hand(x, y, 5, 4)))


def genre_rows(spark, quarters=24):
    rng = np.random.default_rng(7)
    ends = [r[0] for r in spark.sql(f"select last_day(add_months(date'2001-01-01', 3 * id + 2)) from range({quarters}) order by id").collect()]
    rows = [(g, p, int(50 * (i + 2) + 30 * (q % 4) + rng.integers(0, 20)), 3.5) for i, g in enumerate("ABCDE") for q, p in enumerate(ends)]
    return fc.forecast_features(spark.createDataFrame(rows, "genre string, period date, n_ratings long, mean_rating double"))


def test_the_forest_predicts_the_mean_of_its_trees(spark):
    held = fc.period_holdout(genre_rows(spark))
    model = fc.fit_forest(held.where("split = 'train'"))
    assert model.nodes["tree"].nunique() == 200 and (model.nodes["node"] < 512).all()
    rows = fc.predict_forest(held, model).toPandas()
    leaves = {(t, n): (f, c, v) for t, n, f, c, v in model.nodes[["tree", "node", "feature", "threshold", "value"]].itertuples(index=False)}
    for r in rows.head(20).to_dict("records"):
        found = []
        for t in range(200):
            n = 1
            while leaves[t, n][0] >= 0:
                n = 2 * n + (r[model.features[leaves[t, n][0]]] > leaves[t, n][1])
            found.append(leaves[t, n][2])
        assert abs(np.mean(found) - r["predicted_log"]) < 1e-9
    y = rows["n_ratings_log"][rows["split"] == "train"]
    assert rows["predicted_log"].between(y.min(), y.max()).all()
    assert np.sqrt(((rows["predicted_log"] - rows["n_ratings_log"])[rows["split"] == "train"] ** 2).mean()) < 0.2


def test_walk_forward_fits_on_earlier_quarters_only(spark):
    feats = genre_rows(spark)
    got = fc.walk_forward(feats).toPandas().sort_values(["period", "genre"], ignore_index=True)
    assert len(got) == 20 and got["period"].nunique() == 4
    for period, rows in got.groupby("period"):
        before = feats.where(F.col("period") < F.lit(period))
        y = before.agg(F.min("n_ratings_log"), F.max("n_ratings_log")).first()
        assert rows["forest_log"].between(*y).all()
        for name, alpha in (("linear_log", 0.0), ("ridge_log", 1.0)):
            want = fc.predict_linear(feats.where(F.col("period") == F.lit(period)), fc.fit_linear(before, alpha)).toPandas().sort_values("genre")
            assert np.allclose(rows[name], want["predicted_log"], atol=1e-8)
