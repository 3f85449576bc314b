"""Documents with everything that tends to go wrong, made up for the tests."""

import random

KINDS = "doc_id long, text string, score double, _id string, key int, token_ids string, n_chars int"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeilnorstuéß") for _ in range(r.randint(2, 9))) for _ in range(n))


def texts() -> list[tuple]:
    """(doc_id, text): nulls, blanks, copies, near copies, shared passages, repeated rows and ids, one long text."""
    base, passage = words(1, 220), words(2, 60)
    near = base.split()
    near[100] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, words(3, 50) + "\n" + passage + " " + words(4, 40)), (5, passage), (6, None), (7, ""),
        (8, " \t\n "), (9, "one"), (10, "one two"), (None, base), (None, words(5, 30)), (11, words(6, 20)), (11, words(6, 20)), (12, words(7, 30)),
        (12, words(8, 30)), (13, "ab" * 400), (14, words(9, 30_000) + " " + passage), (15, "x" * 50_000), (16, "漢字 ÀÉ 🙂 " * 30),
    ]


def documents(spark, rows=None):
    """The rows with extra columns whose names the operators might use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, 0.5, "x", 1, "y", len(t or "")) for i, t in rows], KINDS).repartition(3)
