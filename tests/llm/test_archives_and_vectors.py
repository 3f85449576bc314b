import base64
import gzip
import hashlib
from collections import Counter

import numpy as np

from marquee.llm import archives, embedding_neighbours


def test_archives_read_back_as_one_ordered_index(spark):
    pages = [(3, "http://b.example.com/x", "same\r\n\r\nWARC/1.1"), (1, "http://a.example.com/y?q=1", "same\r\n\r\nWARC/1.1"), (2, None, None), (4, "no url \n", ""),
             (5, "http://a.example.com/y?q=1", "é🙂"), (5, "http://a.example.com/y?q=1", "é🙂"), (None, "http://[bad", "lone"), (None, "u", "é🙂"), (6, "u", "long " * 50_000)]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, sha1 string").repartition(4)
    got = archives.archive_and_index(docs).collect()
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)

    def expected(i, _, html):
        data, one = (html or "").encode(), first.get(html or "")
        again = one is not None and one != i
        return i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", one if again else None

    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == Counter(expected(*p) for p in pages)
    keys = [(r.url_key, r.captured) for r in got]
    assert keys == sorted(keys)
    assert archives.archive_and_index(docs.limit(0)).count() == 0


def test_the_index_is_enough_to_fetch_a_record(spark, tmp_path):
    path = str(tmp_path / "archives")
    html = {i: f"<p>page {i % 7}</p>" * (1 + i % 7 * 900) for i in range(40)}
    archives.write_archives(spark.createDataFrame([(i, f"http://a.example.com/{i}", h) for i, h in html.items()], "page_id long, url string, html string"), path)
    index = archives.read_index(spark, path)
    for row in index.where("page_id in (3, 6, 20)").collect():
        with open(f"{path}/{row.archive}", "rb") as file:
            file.seek(row.position)
            fields, block = archives.parse_record(gzip.decompress(file.read(row.length)))
        payload = block.partition(b"\r\n\r\n")[2].decode()
        assert fields["WARC-Target-URI"] == f"http://a.example.com/{row.page_id}"
        assert payload == ("" if row.page_id == 20 else html[row.page_id])
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit") == (row.page_id == 20)
    fetched = archives.fetch_records(index.where("record_type = 'response'"), path).collect()
    payloads = [archives.parse_record(bytes(r.record))[1].partition(b"\r\n\r\n")[2].decode() for r in fetched]
    assert sorted(payloads) == sorted(html[i] for i in range(7))


def test_loser_tree_merges_any_number_of_runs():
    for k in range(6):
        runs = [sorted((i * 7 + j * j) % 50 for i in range(j * 3)) for j in range(k)]
        assert list(archives.merge_runs(runs, key=lambda x: x)) == sorted(x for r in runs for x in r)
        dealt = [x for r in runs for x in r]
        assert list(archives.merge_runs(archives.ascending_runs(dealt, key=lambda x: x), key=lambda x: x)) == sorted(dealt)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    # a large group of near copies, some small ones, and unusable vectors
    x = np.vstack([base, base[:40] + 0.05 * rng.standard_normal((40, 16)), base[0] + 0.12 * rng.standard_normal((900, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, []), (5005, [float("inf")] * 16)]
    got = {r.vec_id: r for r in embedding_neighbours.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(20):
        group = np.array([group[row].min() for row in linked])
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_groups_whose_lists_are_full_still_link(spark):
    rng = np.random.default_rng(2)
    centre, side = np.eye(16)[0], 0.2 * np.eye(16)[1]
    x = np.vstack([centre + side + 1e-3 * rng.standard_normal((12, 16)), centre + 1e-3 * rng.standard_normal((12, 16)), -np.eye(16)])
    got = {r.vec_id: r for r in embedding_neighbours.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(24)] == [(23, 0)] * 24
    assert all(got[i].n_links == 0 and got[i].kept for i in range(24, 40))


def test_pairs_in_a_dense_region_are_found(spark):
    rng = np.random.default_rng(3)
    # all within a narrow cone, but only the two of a pair are near enough to link
    one = 10 * np.eye(64)[0] + rng.standard_normal((4000, 64))
    x = np.vstack([one, one + 0.05 * rng.standard_normal(one.shape)])
    got = embedding_neighbours.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), 0.99)
    assert got.where("n_links = 1 and component_id = vec_id % 4000").count() >= 0.99 * len(x)


def test_large_leaves_are_cut_without_parting_near_vectors(spark):
    rng = np.random.default_rng(4)
    one = 10 * np.eye(64)[0] + rng.standard_normal((4000, 64))
    x = np.vstack([one, one + 0.05 * rng.standard_normal(one.shape)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(x)], "node long, unit binary")
    parts = embedding_neighbours.leaves(vectors).toPandas()
    assert parts.groupby("part").size().max() <= embedding_neighbours.BLOCK
    together = parts.assign(pair=parts["node"] % 4000).groupby(["part", "pair"]).size()
    assert together[together == 2].reset_index()["pair"].nunique() >= 0.99 * 4000
