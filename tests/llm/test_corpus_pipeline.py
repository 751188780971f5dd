"""Stages of the corpus pipeline on rows without ids and with repeated ones."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, source string"


def prose(seed):
    return " ".join(f"w{seed}x{k}" for k in range(80))


def test_only_rejected_rows_are_dropped(spark):
    good = [(None, prose(1), "a"), (-1, prose(2), "a"), (5, prose(3), None), (5, prose(3), None)]
    docs = spark.createDataFrame([*good, (None, "too short", "a"), (5, "short", "a"), (6, None, "a")], SCHEMA)
    kept = corpus_pipeline.sound_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(good, key=str)


def test_one_row_of_each_class_stays(spark):
    rows = [(1, prose(1), "a")] * 3 + [(None, prose(2), "a")] * 3 + [(7, prose(1), "b"), (7, prose(3), "b")]
    rows += [(None, prose(4), "a"), (None, None, "a")]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r.text or "") for r in kept.collect()) == ["", *(prose(i) for i in range(1, 5))]


def test_good_documents_keep_all_their_columns(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").withColumns({"score": F.lit("own"), "predicted": F.lit(7)})
    kept = corpus_pipeline.good_documents(spark, docs, data_dir("sf0.001"))
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert kept.select("score", "predicted").distinct().collect() == [("own", 7)]
