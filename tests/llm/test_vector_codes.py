import hashlib
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import vector_codes as V

KINDS = "vec_id long, embedding array<float>, label int, x int, code string"


def coded(rows, parts=16, entries=64, rounds=2):
    """The same codes from full distance tables."""
    kept = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int), y) for i, v, y in rows
            if v and None not in v and np.isfinite(np.array(v, dtype=float)).all()]
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0], kept[k][1].tolist()))[:entries]
    books = x[first].transpose(1, 0, 2).copy()
    apart = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(parts):
            at = apart(p).argmin(axis=1)
            for e in set(at.tolist()):
                books[p, e] = x[at == e, p].sum(axis=0) // (at == e).sum()
    tables = [apart(p) for p in range(parts)]
    error = sum(t.min(axis=1) for t in tables)
    by_label = defaultdict(int)
    for (_, _, y), e in zip(kept, error):
        by_label[y] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return Counter((i, "".join(f"{t[k].argmin():02x}" for t in tables), int(error[k]), by_label[y], digest) for k, (i, _, y) in enumerate(kept))


def vectors(n):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (7, 32))
    x = [(i, (centres[i % 7] + rng.normal(0, 0.05, 32)).astype(np.float32).tolist(), None if i % 11 == 0 else i % 3) for i in range(n)]
    return x + [(n + i, x[5][1], 1) for i in range(300)]


def run(spark, tmp_path, rows):
    spark.createDataFrame([(*r, 0, "") for r in rows], KINDS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return Counter(map(tuple, V.vector_codes(spark, str(tmp_path)).collect()))


def test_codes_equal_full_distance_tables(spark, tmp_path):
    odd = [(9000, None, 1), (9001, [], 1), (9002, [None] + [0.0] * 31, 1), (9003, [float("nan")] * 32, 1), (9004, [float("inf")] + [0.0] * 31, 1),
           (None, [0.1] * 32, 2), (9005, [0.0] * 32, None), (9005, [0.0] * 32, None), (9006, [-0.001] * 32, 1), (9006, [2.5] * 32, 1)]
    rows = vectors(1500) + odd
    assert run(spark, tmp_path, rows) == coded(rows)


def test_fewer_vectors_than_entries(spark, tmp_path):
    rows = [(3, [0.5] * 16, 1), (1, [0.25] * 16, None)]
    assert run(spark, tmp_path, rows) == coded(rows)


def test_no_vectors(spark, tmp_path):
    assert run(spark, tmp_path, [(1, None, 1)]) == Counter()


def test_blocks_along_the_curve_are_compact():
    points = np.random.default_rng(0).integers(-500, 500, (4096, 4))
    size = lambda x: np.ptp(x.reshape(-1, V.BLOCK, 4), axis=1).mean()
    assert size(points[V.hilbert_order(points)]) < 0.5 * size(points)
    square = np.stack(np.meshgrid(range(8), range(8)), axis=-1).reshape(-1, 2) * 8191
    steps = np.abs(np.diff(square[V.hilbert_order(square)], axis=0)).sum(axis=1)
    assert (steps == 8191).all()
