"""Similarity classes against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm import chosen_path
from tillroll.llm.chosen_path import repetitions, sampled_functions, similarity_classes, word_runs

SCHEMA = "doc_id bigint, text string, class_id string, root int"


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts, similarity=0.8):
    sets, root = {i: runs(t) for i, t in texts.items()}, {i: i for i in texts}
    links = dict.fromkeys(texts, 0)
    pairs = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]]
    pairs = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    for _ in texts:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], links[i]) for i in texts}


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_classes_and_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "BLOCK", 16)  # so that buckets are split and dealt into blocks
    rng = random.Random(4)
    texts = {i: " ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for i in range(40)}
    for i in range(40, 90):
        texts[i] = changed(rng, texts[0].split(), 2)
    for i in range(90, 130):
        texts[i] = changed(rng, texts[i % 20 + 1].split(), rng.randrange(9))
    texts |= {200: texts[3], 201: texts[3].upper().replace(" ", "\n "), 202: "two words", 203: "Two  words"}
    texts |= {204: None, 205: "", 206: " \n", 207: "", 208: "a " * 30_000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs).collect()}
    assert got == expected(texts)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "one two three", None, None)] * 3 + [(None, "one two three", None, None), (None, None, None, None)]
    got = sorted(((r.doc_id or 0, r.class_id, r.n_links) for r in similarity_classes(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(0, 1, 3), (0, None, 0), (1, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert similarity_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_ids_are_read_once_each(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(100)]
    texts = {changed(rng, base, 1) for _ in range(60)} | {" ".join(f"v{i}x{k}" for k in range(9)) for i in range(60)}
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id bigint, text string")
    dealt = chosen_path.first_buckets(docs, 0.8, 0.9)
    wanted = dealt.selectExpr("text_key", "1L AS copies", "document")
    assert chosen_path.with_runs(docs, wanted).count() == chosen_path.with_runs(docs, wanted).distinct().count() == len(texts)
    links = sorted(r.n_links for r in similarity_classes(docs).collect())
    assert links == sorted(n for _, n in expected(dict(enumerate(texts))).values())


def test_words_of_all_scripts_are_told_apart():
    # Made-up words of Georgian, Amharic and Vietnamese letters, and words before quotes and wide spaces.
    words = ["".join(chr(0x10D0 + (7 * i + k * k) % 33) for k in range(5)) + str(i) + "ა" for i in range(40)]
    texts = [" ".join(words), "ሀለ ሐመ ሠረ ሰሸ ቀበ ተቸ ኀነ", "thế kỷ mới về một nước Việt", "“one” “two” ‘three’ four… five” six”", "a\u3000b\xa0c\u2003d\x0be f\x85g"]
    _, bounds = word_runs(pa.array(texts))
    assert np.diff(bounds).tolist() == [len(runs(t)) for t in texts]


def test_repetitions_reach_the_recall():
    rng = np.random.default_rng(3)
    for similarity, recall in ((0.8, 0.9), (0.8, 0.999), (0.5, 0.99)):
        drawn = np.concatenate([sampled_functions(r, similarity) for r in range(repetitions(similarity, recall))])
        agree = rng.random((100_000, chosen_path.FUNCTIONS)) < similarity
        assert (agree[:, drawn].sum(1) >= 2).mean() >= recall - 0.001
    assert repetitions(0.8, 0.9) < repetitions(0.8, 0.99999) < repetitions(0.5, 0.99999)
    assert repetitions(0.05, 1.0) > 0
