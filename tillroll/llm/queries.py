"""Corpus jobs over a folder of Parquet tables, each a function of (spark, source_dir).

Every job reads its whole table.  Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    chosen_path,
    genetic_packing,
    histogram_shards,
    language_gru,
    learned_partitions,
    licences,
    packed_ids,
    quality_fm,
    term_tree,
    token_counts,
)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    return token_counts.count_tokens(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def document_byte_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(
        read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 4096."""
    return genetic_packing.pack_documents(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_id_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document in packed binary rows of 2048."""
    return packed_ids.packed_ids(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def fold(parts: int) -> Column:
    """A stable fold of each document, told by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    labels = read(spark, source_dir, "labels").filter(fold(5) != 0)
    scored = quality_fm.score_quality(read(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = read(spark, source_dir, "documents")
    found = language_gru.identify_language(docs.select("doc_id", "text"), language_gru.train(docs.filter(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest other vectors to every hundredth one."""
    return learned_partitions.nearest_neighbours(read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence family."""
    docs = read(spark, source_dir, "documents")
    return licences.scan_licences(docs, licences.train(docs))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies and number of similar documents for every document."""
    return chosen_path.similarity_classes(read(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes."""
    sharded = histogram_shards.shard_documents(read(spark, source_dir, "documents"))
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 documents that best match the terms of each benchmark item."""
    return term_tree.rank_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
