import hashlib
import random
import re
from collections import Counter

import pytest
from odd_rows import documents, texts, words

import corpus_pipeline
from marquee.llm import near_copies, repeated_bytes, repeated_windows

WORD = r"[^\x20\x09-\x0D]+"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def expected_windows(rows):
    split = [re.findall(WORD, t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for (doc, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        yield doc, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone).encode())


def expected_bytes(rows):
    seen = set()
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        spans = sum(j - 1 not in gone for j in gone)
        yield doc, len(data), len(gone), spans, sha(bytes(b for j, b in enumerate(data) if j not in gone))


def expected_groups(rows):
    sets = []
    for _, t in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, (doc, _) in enumerate(rows):
        ids = [d for j, (d, _) in enumerate(rows) if group[j] == group[i] and d is not None]
        yield doc, len(sets[i]), min(ids, default=None), doc == min(ids, default=None)


@pytest.mark.parametrize("operator, expected, columns", [
    (repeated_windows.remove_repeats, expected_windows, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
    (repeated_bytes.remove_earlier, expected_bytes, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
    (near_copies.near_copies, expected_groups, ["doc_id", "n_shingles", "component_id", "kept"]),
])
def test_against_brute_force(spark, operator, expected, columns):
    rows = texts()
    if operator is repeated_bytes.remove_earlier:
        rows = [r for i, r in enumerate(rows) if r not in rows[:i]]  # rows alike in id and text are one document there
    got = operator(documents(spark, rows)).select(columns).collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows))
    assert operator(documents(spark, [])).count() == 0


def test_earlier_strings_of_mixed_stretches():
    a, b = bytes(range(1, 151)), bytes(range(30, 180))
    first = [((5, 0), 10), ((4, 0), 70)]
    masks = repeated_bytes.occurred_earlier([a, b], first)
    # the strings from 30 to 150 lie in both; the second text's document comes first
    assert masks == [sum(1 << i for i in range(29, 51)), 0]


def test_an_anchor_with_many_stretches_is_compared_start_by_start(spark, monkeypatch):
    footer = words(50, 12)[:70]
    rows = [(i, f"{words(100 + i // 2, 30)} {footer} {words(300 + i // 3, 30)}") for i in range(60)]
    kinds = "anchor long, whole long, stretch binary, document long, text_key long, at long"
    a, b = bytes(range(1, 151)), bytes(range(30, 180))
    mixed = spark.createDataFrame([(1, 1, a, 5, 0, 10), (1, 2, b, 4, 0, 70)], kinds)
    assert [tuple(r) for r in repeated_bytes.earlier_starts(mixed).collect()] == [(1, 1, sum(1 << i for i in range(29, 51)))]
    monkeypatch.setattr(repeated_bytes, "BATCH_BYTES", 500)
    got = repeated_bytes.remove_earlier(documents(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == Counter(expected_bytes(rows))


def test_similar_documents_share_a_band_at_any_limit():
    for percent in (50, 80, 85, 95):
        count, size = near_copies.banding(percent)
        assert count * size <= near_copies.REGISTERS and (1 - (percent / 100) ** size) ** count < 1e-6


def test_corpus_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    base = words(900, 204).split()
    other = base[:183] + words(901, 21).split()  # 179 of 221 shingles in common
    docs = documents(spark, [(1, " ".join(base)), (2, " ".join(other)), (3, words(902, 200))])
    assert {r["doc_id"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {1, 3}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = Counter(r["doc_id"] for r in left.collect())
    assert ids[1] == 1 and not {2, 3} & set(ids)
    assert ids[11] == 1 and ids[12] == 2 and ids[6] == ids[7] == ids[8] == 1


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_of_merely_similar_texts_lose_no_link(spark, percent):
    r = random.Random(12)
    template = words(90, 300).split()
    fresh = iter(words(91, 60_000).split())
    changed = lambda text, n: [next(fresh) if i in at else w for at in [set(r.sample(range(len(text)), n))] for i, w in enumerate(text)]
    similar = [changed(template, r.choice([1, 3, 5, 8, 11, 14])) for _ in range(150)]
    texts = similar + [changed(t, r.choice([0, 1, 2, 4])) for t in similar[:60]] + [t[: 300 - r.randrange(60)] for t in similar[:40]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += rows[:20]
    got = near_copies.near_copies(documents(spark, rows), percent).select("doc_id", "component_id").collect()
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert len(got) == len(rows) and {tuple(x) for x in got} == set(least.items())
    assert 5 < len(set(least.values())) < 200
