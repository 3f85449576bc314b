import re

import numpy as np
import pyarrow as pa
import pytest

from marquee.operators.recommend import cells as C
from marquee.operators.recommend import knn as K
from marquee.operators.recommend import similarity as S
from marquee.operators.recommend import svd as V

# user -> {item: rating}; a dash in the table is an unrated cell
CASE = {1: {1: 5, 2: 3}, 2: {1: 4, 2: 2, 3: 3}, 3: {2: 4, 3: 4}}


@pytest.fixture(scope="module")
def case(spark):
    rows = [(u, i, float(r)) for u, items in CASE.items() for i, r in items.items()]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users = C.user_means(cells)
    films = C.film_means(cells)
    centred = C.centred_cells(cells, users)
    return cells, users, films, centred, C.global_mean(cells)


def _sims(df):
    return {(r["movie_id"], r["neighbour_id"]): r["sim"] for r in df.collect()}


def test_biases(case):
    cells, users, films, centred, mu = case
    assert abs(mu.first()["mu"] - 25 / 7) < 1e-12
    assert {r["user_id"]: r["m_u"] for r in users.collect()} == {1: 4.0, 2: 3.0, 3: 4.0}


def test_cosine_uses_full_norms(case):
    cells, *_ = case
    s = _sims(S.item_similarity(cells, "rating"))
    assert abs(s[(1, 2)] - 0.667017) < 1e-6 and abs(s[(1, 3)] - 0.374817) < 1e-6
    assert abs(s[(2, 3)] - 0.817059) < 1e-6 and abs(s[(2, 1)] - s[(1, 2)]) < 1e-15
    assert (1, 1) not in s


def test_adjusted_cosine_zero_norm(case):
    _, _, _, centred, _ = case
    s = _sims(S.item_similarity(centred, "c"))
    assert abs(s[(1, 2)] + 1) < 1e-12 and s[(1, 3)] == 0 and s[(3, 2)] == 0


def test_neighbours_zeros_outrank_negatives(case, spark):
    _, _, films, centred, _ = case
    edges = S.item_neighbours(S.item_similarity(centred, "c"), films, k=1).collect()
    assert edges == []
    all_edges = S.item_neighbours(S.item_similarity(centred, "c"), films, k=2).collect()
    assert {(r["movie_id"], r["neighbour_id"]) for r in all_edges} == {(1, 2), (2, 1)}


def test_knn_predict_worked_case(case, spark):
    cells, users, films, centred, mu = case
    edges = S.item_neighbours(S.item_similarity(cells, "rating"), films, k=30)
    pairs = spark.createDataFrame([(1, 3), (99, 1), (3, 1)], "user_id long, movie_id long")
    got = {(r["user_id"], r["movie_id"]): r["prediction"] for r in K.knn_predict(pairs, edges, centred, users, films, mu).collect()}
    assert abs(got[(1, 3)] - 3.628953) < 1e-6
    assert abs(got[(99, 1)] - 25 / 7) < 1e-12
    assert got[(3, 1)] == 4.0


def test_knn_top_n_skips_users_with_equal_ratings(case):
    cells, users, films, centred, mu = case
    edges = S.item_neighbours(S.item_similarity(cells, "rating"), films, k=30)
    rows = K.knn_top_n(centred, edges, users, films, n=10).collect()
    assert {r["user_id"] for r in rows} == {1}
    assert [(r["rank"], r["movie_id"]) for r in rows] == [(1, 3)]


def test_knn_top_n_fills_evidence_free_films_by_id(spark):
    # user 1 rated 1 and 2 differently; films 3..6 have no shared raters with them
    rows = [(1, 1, 5.0), (1, 2, 1.0), (2, 3, 4.0), (2, 4, 2.0), (2, 5, 3.0), (3, 6, 4.0), (3, 3, 2.0)]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users, films = C.user_means(cells), C.film_means(cells)
    centred = C.centred_cells(cells, users)
    edges = S.item_neighbours(S.item_similarity(cells, "rating"), films, k=30)
    top = [r["movie_id"] for r in K.knn_top_n(centred, edges, users, films, n=3).filter("user_id = 1").orderBy("rank").collect()]
    assert top == [3, 4, 5]


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(0)
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(12) for i in range(9) if rng.random() < 0.6]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users = C.user_means(cells)
    centred = C.centred_cells(cells, users)
    model = V.fit_svd(centred, k=4)
    us = sorted({r[0] for r in rows}); fs = sorted({r[1] for r in rows})
    m = np.zeros((len(us), len(fs)))
    means = {u: np.mean([r for uu, _, r in rows if uu == u]) for u in us}
    for u, i, r in rows:
        m[us.index(u), fs.index(i)] = r - means[u]
    uu, s, vt = np.linalg.svd(m, full_matrices=False)
    assert np.allclose(model.singular_values, s[:4], atol=1e-8)
    approx = (uu[:, :4] * s[:4]) @ vt[:4]
    p = {r["user_id"]: np.array(r["p"]) for r in V.user_factors(centred, model).collect()}
    q = {r["movie_id"]: np.array(r["q"]) for r in model.films.collect()}
    for a, u in enumerate(us):
        for b, f in enumerate(fs):
            assert abs(p[u] @ q[f] - approx[a, b]) < 1e-8


def test_user_factors_do_not_join_vectors_to_ratings(spark):
    centred = spark.createDataFrame([(u, i, float((u * i) % 5 - 2)) for u in range(1, 9) for i in range(1, 7)], "user_id long, movie_id long, c double")
    films = spark.createDataFrame([(i, [i / 2, 1.0]) for i in range(1, 7)], "movie_id long, q array<double>")
    p = V.user_factors(centred, V.SvdModel(np.array([2.0, 0.0]), films))
    assert "Join" not in p._jdf.queryExecution().executedPlan().toString()
    want = {u: sum(((u * i) % 5 - 2) * i / 4 for i in range(1, 7)) for u in range(1, 9)}
    assert {r["user_id"]: r["p"] for r in p.collect()} == {u: [pytest.approx(x), 0.0] for u, x in want.items()}


def test_svd_of_more_films_than_a_dense_matrix_would_take(spark):
    rng = np.random.default_rng(5)
    cells = {(int(u), int(f)): float(c) for u, f, c in zip(rng.integers(0, 60, 9000), rng.integers(0, 6000, 9000), rng.standard_normal(9000))}
    df = spark.createDataFrame([(u, f, c) for (u, f), c in cells.items()], "user_id long, movie_id long, c double")
    model = V.fit_svd(df, k=12)
    dense = np.zeros((60, 6000))
    for (u, f), c in cells.items():
        dense[u, f] = c
    u, s, vt = np.linalg.svd(dense, full_matrices=False)
    assert np.allclose(model.singular_values, s[:12], atol=1e-8)
    q = {r["movie_id"]: r["q"] for r in model.films.collect()}
    films = sorted(q)
    v = np.array([q[f] for f in films]) / np.sqrt(model.singular_values)
    best = dense[:, films] @ v @ v.T
    assert np.allclose(best, (u[:, :12] * s[:12]) @ vt[:12][:, films], atol=1e-4)


def test_svd_passes_write_no_tables(spark, monkeypatch):
    saved, save = [], V._saved
    monkeypatch.setattr(V, "_saved", lambda df: saved.append(df.columns) or save(df))
    monkeypatch.setattr(V, "FILMS_IN_PART", 7)
    monkeypatch.setattr(V, "EXTRA", 1)
    rng = np.random.default_rng(4)
    dense = rng.standard_normal((30, 40)) * (rng.random((30, 40)) < 0.6)
    cells = [(u, f, float(dense[u, f])) for u, f in zip(*(x.tolist() for x in np.nonzero(dense)))]
    model = V.fit_svd(spark.createDataFrame(cells, "user_id long, movie_id long, c double"), k=3)
    assert np.allclose(model.singular_values, np.linalg.svd(dense, compute_uv=False)[:3], atol=1e-8)
    assert saved == [["movie_id", "q"]]


def test_svd_lists_and_predictions_equal_dense_scores(spark, monkeypatch):
    monkeypatch.setattr(V, "USER_BLOCK", 7)
    monkeypatch.setattr(V, "FILM_BLOCK", 5)
    rng = np.random.default_rng(3)
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(25) for i in range(18) if rng.random() < 0.5]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users, films, mu = C.user_means(cells), C.film_means(cells), C.global_mean(cells)
    centred = C.centred_cells(cells, users)
    model = V.fit_svd(centred, k=3)
    p = V.user_factors(centred, model)
    r = np.full((25, 18), np.nan)
    for u, i, x in rows:
        r[u, i] = x
    m_u, m_i, mean = np.nanmean(r, axis=1), np.nanmean(r, axis=0), np.nanmean(r)
    u, s, vt = np.linalg.svd(np.nan_to_num(r - m_u[:, None]), full_matrices=False)
    score = m_u[:, None] + m_i - mean + (u[:, :3] * s[:3]) @ vt[:3]
    pairs = spark.createDataFrame([(a, b) for a in range(25) for b in range(18)] + [(99, 1)], "user_id long, movie_id long")
    for x in V.svd_predict(pairs, users, films, mu, p, model.films).collect():
        want = mean if x["user_id"] == 99 else np.clip(score[x["user_id"], x["movie_id"]], 0.5, 5)
        assert abs(x["prediction"] - want) < 1e-8
    lists = V.svd_top_n(centred, users, films, mean, p, model.films, n=4).orderBy("user_id", "rank").collect()
    want = [(a, n + 1, b) for a in range(25)
            for n, b in enumerate(sorted(np.flatnonzero(np.isnan(r[a])), key=lambda b: (-round(score[a, b], 6), b))[:4])]
    assert [(x["user_id"], x["rank"], x["movie_id"]) for x in lists] == want


@pytest.mark.parametrize("chunk", [2, 7, 1000])
def test_products_of_chunks_equal_the_dense_product(spark, chunk):
    rng = np.random.default_rng(11)
    rows = [(u, 7 * i, float(rng.integers(1, 6)), float(rng.normal())) for u in range(20) for i in range(40) if rng.random() < (1 if u == 3 else 0.2)]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, c double")
    dense = np.zeros((3, 20, 40))
    for u, i, r, c in rows:
        dense[:, u, i // 7] = r, c, 1
    want = [x.T @ x for x in dense]
    got = S.column_products(cells, ["rating", "c"], chunk).collect()
    assert len(got) == len({(r[0], r[1]) for r in got}) == (want[2] > 0).sum() - (want[2].diagonal() > 0).sum()
    for i, j, rating, c in got:
        assert i != j and abs(rating - want[0][i // 7, j // 7]) < 1e-9 and abs(c - want[1][i // 7, j // 7]) < 1e-9


def test_no_row_holds_more_than_two_chunks(spark):
    cells = spark.range(5000).selectExpr("1L as user_id", "id as movie_id", "1D as rating")
    sizes = S.chunk_pairs(cells, ["rating"]).selectExpr("max(size(left) + coalesce(size(right), 0))", "count(*)").first()
    assert sizes[0] < 2 * 2 * S.CHUNK and sizes[1] == 40 * 41 // 2


@pytest.mark.parametrize("k", [1, 3, 6, 9, 30])
def test_neighbour_lists_equal_a_full_ranking(spark, k):
    rng = np.random.default_rng(2)
    sim = np.round(rng.normal(size=(10, 10)), 1)
    sim = np.triu(sim, 1) + np.triu(sim, 1).T
    sims = spark.createDataFrame([(i, j, float(sim[i, j])) for i in range(10) for j in range(10) if i != j], "movie_id long, neighbour_id long, sim double")
    kept = 10 if k >= 9 else k
    want = {(i, j) for i in range(10) for j in sorted(range(10), key=lambda j: (-sim[i, j], j))[:kept] if sim[i, j]}
    assert {(r[0], r[1]) for r in S.item_neighbours(sims, spark.range(10), k).collect()} == want


def test_products_are_complete_where_they_are_made(spark):
    cells = spark.range(400).selectExpr("id % 20 as user_id", "id as movie_id", "1D as rating")
    plan = S.column_products(cells, ["rating"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInArrow")] and "Exchange" in plan


def test_tasks_pass_on_few_neighbours_of_each_film():
    film = np.repeat([4, 9], 500)
    batch = pa.record_batch([pa.array(film), pa.array(np.tile(np.arange(500), 2)), pa.array(np.where(film == 4, -1.0, 1.0))], ["movie_id", "neighbour_id", "sim"])
    got = S._nearest(batch, 30).to_pandas()
    assert got.groupby("movie_id")["neighbour_id"].apply(list).to_dict() == {4: list(range(30)), 9: list(range(30))}
    assert got.groupby("movie_id")["below"].sum().to_dict() == {4: 500, 9: 0}


def test_scores_of_candidates_are_summed_where_the_user_is(case):
    cells, users, films, centred, _ = case
    edges = S.item_neighbours(S.item_similarity(cells, "rating"), films, k=30)
    plan = K.knn_top_n(centred, edges, users, films, n=10)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and not re.search(r"hashpartitioning\(user_id#\d+L?, \w+#", plan)


@pytest.mark.parametrize("value", ["rating", "c"])
def test_tasks_choose_neighbours_before_they_pass_products_on(spark, value):
    rng = np.random.default_rng(8)
    rows = [(u, i, float(rng.integers(1, 6)), float(rng.integers(-2, 3))) for u in range(12) for i in range(60) if rng.random() < 0.5]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, c double")
    films, full, few = C.known_films(cells), S.item_similarity(cells, value), S.item_similarity(cells, value, nearest=2)
    lists = lambda sims: sorted(tuple(r) for r in S.item_neighbours(sims, films, 2).collect())
    # a film meets 12 blocks of films, and keeps two of each
    assert few.count() <= 60 * 12 * 2 < full.count()
    assert lists(few) == lists(full)


def test_neighbours_meet_ratings_in_parts_of_users_and_blocks_of_films(spark, monkeypatch):
    monkeypatch.setattr(K, "FILMS", 7)
    rng = np.random.default_rng(9)
    rows = [(u, i, float(rng.integers(1, 6)) if u else 3.0) for u in range(9) for i in range(25) if rng.random() < 0.4]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users, films, mu = C.user_means(cells), C.film_means(cells), C.global_mean(cells)
    near = {(i, int(j)): float(rng.normal()) for i in range(25) for j in rng.choice(25, 3, replace=False) if i != j}
    edges = spark.createDataFrame([(i, j, s) for (i, j), s in near.items()], "movie_id long, neighbour_id long, sim double")
    rated = {u: {i: r for v, i, r in rows if v == u} for u in range(9)}
    mean = {u: sum(x.values()) / len(x) for u, x in rated.items()}

    def score(u, i):
        found = [(s, rated[u][j] - mean[u]) for (a, j), s in near.items() if a == i and rated[u].get(j, mean[u]) != mean[u]]
        return mean[u] + (sum(s * c for s, c in found) / sum(abs(s) for s, _ in found) if found else 0)

    centred, pairs = C.centred_cells(cells, users), users.select("user_id").crossJoin(films.select("movie_id"))
    predicted = K.knn_predict(pairs, edges, centred, users, films, mu)
    known = sorted({i for _, i, _ in rows})
    assert {(r["user_id"], r["movie_id"]): r["prediction"] for r in predicted.collect()} == {
        (u, i): pytest.approx(np.clip(score(u, i), 0.5, 5)) for u in range(9) for i in known}
    for keep_seen in (False, True):
        lists = K.knn_top_n(centred, edges, users, films, 4, keep_seen=keep_seen)
        want = [(u, n + 1, i) for u in range(1, 9) for n, i in enumerate(
            sorted((i for i in known if keep_seen or i not in rated[u]), key=lambda i: (-round(score(u, i), 9), i))[:4])]
        assert sorted(tuple(r)[:3] for r in lists.collect()) == want
    for frame in (predicted, lists):
        assert not re.search(r"hashpartitioning\([^)]*neighbour_id|arrays_zip", frame._jdf.queryExecution().executedPlan().toString())


def test_requests_without_evidence_give_sums_of_the_right_type():
    rows = pa.table({"user_id": [1, 2], "movie_id": [5, 6], "c": pa.array([0.5, None], pa.float64())})
    films = pa.table({"movie_id": [6], "neighbours": [[5]], "sims": [[0.3]]})
    got = K._evidence_sums(rows, films)
    assert got.num_rows == 0 and got.schema.types == [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
