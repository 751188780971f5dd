"""Held-out accuracy of the text models on made-up texts, and odd rows."""

import random

from tillroll.llm import quality_fm
from tillroll.llm.language_gru import identify_language, train
from tillroll.llm.quality_fm import score_quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "tun"], "bb": ["sch", "ert", "ung", "ein"]}


def prose(rng, kind, words=80):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(words))


def test_quality_is_learned_and_odd_rows_are_scored(spark):
    rng = random.Random(1)
    good = [prose(rng, "aa") + "." for _ in range(150)]
    bad = [prose(rng, "aa").upper().replace(" ", "!! $$ ") for _ in range(150)]
    docs = [(i, t, len(t), "x") for i, t in enumerate(good + bad)] + [(900, None, None, None), (901, "", 0, "x"), (None, "k" * 200_000, 1, "x")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, n_chars bigint, score string").drop("score")
    labels = [(i, int(i < 150), None) for i in range(300) if i % 3] + [(900, None, None), (None, 1, None)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, text string")
    found = {r.doc_id: r for r in score_quality(table, labels).collect()}
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == (i < 150) for i in range(0, 300, 3)) >= 95
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    docs = [(i, prose(rng, k), k, "x") for i, k in enumerate(["aa", "bb"] * 40)]
    docs += [(100, None, "aa", "x"), (101, "12 -- 3", None, "x"), (102, "", "aa", None), (103, prose(rng, "bb", 1).replace(" ", "") * 3000, None, "x")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, found string")
    net = train(table.filter("doc_id < 40"))
    found = {r.doc_id: r for r in identify_language(table, net).collect()}
    assert all(found[i].lang_pred == docs[i][2] for i in range(40, 80))
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "bb"]
    assert {r.lang_pred for r in identify_language(table, train(table.limit(0))).collect()} == {"und"}


def test_repeated_rows_are_learned_from_once(spark, monkeypatch):
    sizes, fit = [], quality_fm.fit
    monkeypatch.setattr(quality_fm, "fit", lambda words, statistics, labels: sizes.append(len(labels)) or fit(words, statistics, labels))
    docs = spark.createDataFrame([(1, "good text", 9)] * 500 + [(2, "bad text", 8), (2, None, 0)], "doc_id bigint, text string, n_chars bigint")
    quality_fm.train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int"))
    assert sizes == [3]
