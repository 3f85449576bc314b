import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import phrases as P


def expected(rows, least=10, covered=50, top=2000):
    """The definition, phrase by phrase."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered * f[q]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def corpus():
    r = random.Random(1)
    common = ["the", "of", "New", "york", "City", "naïve", "🙂", "a b", "x\u000b", "Ä", "ä"]
    weights = [30, 20, 6, 6, 5, 3, 2, 1, 1, 1, 1]
    texts = ["".join(w + r.choice([" "] * 12 + ["  \t", ". ", ",", "\n", "!?"]) for w in r.choices(common, weights, k=r.randint(0, 60))) for _ in range(700)]
    rows = [(t, r.choice(["en", "en", "de", None, "und"])) for t in texts] + [(None, "en"), ("", None), (" .\n", "fr"), ("x" * 70_000, "en")]
    return rows + [("in new york city. ", "en")] * 40 + [("only here " * 15_000, "en")]


@pytest.mark.parametrize("limits", [(500_000, 4096), (500, 8)])
def test_phrases_equal_their_definition(spark, monkeypatch, limits):
    monkeypatch.setattr(P, "WORDS", limits[0])
    monkeypatch.setattr(P, "COMMON", limits[1])
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "") for r in rows], "text string, lang string, n int, phrase string").repartition(4)
    for top in (2000, 7):
        got = P.collocations(docs, top=top).collect()
        assert len(got) == len(set(got)) > 20 and set(map(tuple, got)) == expected(rows, top=top)
    assert P.collocations(docs.limit(0)).count() == 0
