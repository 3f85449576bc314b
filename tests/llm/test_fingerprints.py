import numpy as np
import pyarrow as pa
from odd_rows import documents, texts, words
from pyspark.sql import functions as F

from marquee.llm import fingerprints as P


def similarity(a, b):
    a, b = ({t[i : i + 9] for i in range(max(1, len(t) - 8))} for t in (a.encode(), b.encode()))
    return len(a & b) / len(a | b)


def test_fingerprints_estimate_the_overlap(spark):
    base, other = words(50, 400)[:2000], words(51, 400)[:2000]
    mixed = {1000 + i: base[: i * 250] + other[: (8 - i) * 250] for i in range(9)}
    docs = documents(spark, texts() + list(mixed.items()))
    got = P.with_fingerprints(docs, {"text": "fingerprint"})
    assert got.columns == ["doc_id", "score", "_id", "key", "token_ids", "n_chars", "fingerprint"]
    prints = {}
    for r in got.collect():
        prints.setdefault(r["doc_id"], set()).add(r["fingerprint"])
        assert len(r["fingerprint"]) == 4 * P.HASHES
    assert prints[1] == prints[2] != prints[5] and prints[6] == prints[7]
    near = got.where("doc_id >= 1000").select("doc_id", P.likeness(F.col("fingerprint"), F.lit(*prints[1008]))).collect()
    assert len(near) == 9 and all(abs(x - similarity(mixed[i], base)) < 0.25 for i, x in near)
    assert dict(near)[1008] == 1 and dict(near)[1000] < 0.1


def test_signatures_of_batches_and_single_texts_agree():
    rows = [t for _, t in texts()]
    assert (P.signatures(pa.array(rows)) == np.concatenate([P.signatures(pa.array([t], pa.string())) for t in rows])).all()
    assert P.signatures(pa.array([], pa.string())).shape == (0, P.HASHES)


def test_near_texts_equal_all_comparisons(spark):
    base = words(60, 120).split()
    near = [" ".join(base[:i] + ["new"] * (i % 7) + base[i:]) for i in range(40)]
    rows = texts() + [(100 + i, t) for i, t in enumerate(near)] + [(200, near[3])]
    asked = texts()[:4] + [(300, near[0]), (301, near[0])]
    key = {r["text"]: r["k"] for r in documents(spark, rows).select("text", F.xxhash64("text").alias("k")).collect()}
    want = {(key[a], key[b]): similarity(a, b) for a in {t for _, t in asked} for b in {t for _, t in rows} if a and b and a != b and similarity(a, b) >= 0.8}
    got = P.near_texts(documents(spark, asked), documents(spark, rows)).collect()
    assert len(got) == len(want) > 30
    assert all(abs(want[r["query_key"], r["text_key"]] - r["similarity"]) < 1e-12 for r in got)
    assert P.near_texts(documents(spark, asked), documents(spark, [])).count() == 0
