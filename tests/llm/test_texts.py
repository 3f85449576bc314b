import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
from odd_rows import documents, texts, words
from tokenizers import Tokenizer, models

from marquee.llm import bpe, contamination, secrets, token_counts, toxicity


def test_codec_matches_the_tokenizers_library(spark):
    spec = bpe.tokenizer_spec()
    library = Tokenizer.from_str(spec)
    rows = texts() + [(20, "a<|endoftext|>B ΑΣ"), (21, "İ\x85x y ǅ'Ll it'S 12½")]

    def expected(doc, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = np.array(ids, dtype="<u4").tobytes()
        return doc, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()

    got = bpe.encode_and_decode(documents(spark, rows), spec).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, got.collect())) == Counter(expected(*r) for r in rows)
    assert bpe.encoded(documents(spark, []), spec).columns[-2:] == ["token_ids", "token_count"]


def test_a_piece_longer_than_the_window_streams_to_the_same_tokens():
    codec = bpe.codec_of(bpe.tokenizer_spec())
    piece = "".join(random.Random(4).choice("theinarouds") for _ in range(3_000))
    whole = list(codec.stream_piece(piece))
    bound, codec.lookahead = codec.lookahead, 200  # shorter windows than the proven bound asks for
    try:
        assert list(codec.stream_piece(piece)) == whole
    finally:
        codec.lookahead = bound


def test_token_counts_match_the_unigram_model(spark):
    vocabulary = token_counts.read_vocabulary()
    spelled = [("<unk>", 0.0), *vocabulary, *((f"<0x{b:02X}>", min(s for _, s in vocabulary)) for b in range(256))]
    library = Tokenizer(models.Unigram(spelled, 0, True))
    rows = [r for r in texts() if len(r[1] or "") < 20_000]
    count = lambda t: len(library.encode("▁" + t.replace(" ", "▁"), add_special_tokens=False).ids) if t else 0
    got = token_counts.count_tokens(documents(spark, rows), vocabulary).collect()
    assert Counter(map(tuple, got)) == Counter((i, count(t)) for i, t in rows)


# credentials made up for the test
SECRETS = ["PassWord = 'hunter22'", "token:abc", "token=token: abcdefgh", "api_key=ABCDEF, secret : x9/+=_", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15,
           "é🙂 " + "0af9" * 6, "f" * 23, "secret=" + "deadbeef" * 4, "token=AKIA" + "Z" * 16]


def spans(text):
    rules = [("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_secrets_are_found_and_removed(spark):
    rows = texts() + [(100 + i, t) for i, t in enumerate(SECRETS)] + [(200, " ; ".join(SECRETS * 30))]
    got = secrets.find_secrets(documents(spark, rows)).select("doc_id", "spans", "base_sha256").collect()
    assert Counter(map(tuple, got)) == Counter((i, s, hashlib.sha256(s.encode()).hexdigest()) for i, t in rows for s in [spans(t)])
    docs = documents(spark, rows)
    clean = secrets.remove_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert secrets.find_secrets(clean).where("spans <> ''").count() == 0


def test_trigrams_follow_from_patterns():
    assert secrets.trigram_query("ab(cd|ef)g+") == [frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_benchmark_passages_are_found(spark):
    items = [(i, words(500 + i, 30 + i)) for i in range(8)] + [(8, None), (9, "")]
    reworded = items[3][1].split()
    reworded[4], reworded[11] = "other", "thing"
    planted = [(1000, words(30, 90) + " " + items[2][1] + " " + words(31, 90)), (1001, " ".join(reworded)), (None, items[5][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts() + planted)
    assert {(r[0], r[1]) for r in contamination.find_leaks(docs, benchmark).collect()} == {(1000, 2), (1001, 3), (None, 5)}
    left = contamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(texts())
    assert contamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert contamination.drop_leaks(documents(spark, []), benchmark).count() == 0


def test_a_reworded_item_counts_beside_a_closer_stretch_without_its_answer(spark):
    question, answer = words(600, 30).split(), words(601, 10).split()
    question[-1] += "."
    item = " ".join(question + answer)
    with_answer, without = " ".join(question[:14] + answer), " ".join(question[:28])
    text = " ".join([with_answer, words(602, 150), without, words(603, 150)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = contamination.find_leaks(documents(spark, [(1, text), (2, without)]), benchmark).collect()
    assert [tuple(r) for r in got] == [(1, 1, 0.6, True)]


def test_short_items_are_found_among_other_benchmark_words(spark):
    r = random.Random(8)
    vocabulary = words(700, 4000).split()
    items = [(i, " ".join(r.choices(vocabulary, k=5 + i % 11))) for i in range(1100)]
    filler = lambda: " ".join(r.choices(vocabulary, k=100))
    docs = [(i, f"{filler()} {text} {filler()}") for i, text in items[::5]] + [(5000 + i, filler()) for i in range(50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_leaks(documents(spark, docs), benchmark).collect()
    assert {(x[0], x[1]) for x in got} == {(i, i) for i, _ in items[::5]}


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_documents(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic = scored["toxic"] == 1
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.97
    assert (scored["predicted"][toxic] == 1).mean() > 0.7 and (scored["predicted"][~toxic] == 0).mean() > 0.99


def test_toxicity_of_odd_rows(spark):
    # "vile" marks the made-up toxic rows
    rows = [(i, words(i, 20) + (" vile" if i % 2 else "")) for i in range(100, 400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = documents(spark, texts() + rows)
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(i for i, t in texts() + rows if "vile" not in (t or ""))
    assert toxicity.drop_toxic(documents(spark, []), labels).count() == 0
