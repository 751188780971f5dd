"""Prepares a corpus for training: drop poor and repeated documents, then pack the rest.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``.  ``run`` stores the result of each
stage under the session's checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import chosen_path, genetic_packing, line_rules, quality_fm
from tillroll.llm.queries import read, tokenizer_file
from tillroll.session import warehouse


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    rows = docs.select("doc_id", "text", "n_chars", F.struct("*").alias("row"))
    return quality_fm.score_quality(rows, read(spark, source_dir, "labels")).filter("predicted = 1").select("row.*")


def sound_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are neither too short, nor repetitive, nor mostly boilerplate."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return line_rules.apply_line_rules(rows, carried=["row"]).filter("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the first one.

    Ids may be missing or repeat, so the rows are numbered, and stored once for
    the numbers to stay the same.
    """
    path = f"{warehouse(spark)}/numbered-{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = chosen_path.similarity_classes(rows.select(F.col("number").alias("doc_id"), "row.text"))
    copies = classes.filter("doc_id != class_id").select(F.col("doc_id").alias("number"))
    return rows.join(copies, "number", "left_anti").select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into training sequences."""
    return genetic_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", sound_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = f"{warehouse(spark)}/corpus-{uuid.uuid4().hex}", read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
