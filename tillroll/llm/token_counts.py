"""Token counts of whole texts without materialising token ids.

Each distinct pre-token of a task is counted once.  The counts are joined to
the per-document pre-token frequencies by code and summed, inside the task
that read the texts, so no text and no frequency is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.units import Remembered, blocks, cut_units


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def separate_marks(tokenizer) -> bytes:
    """Marks that byte-level pre-tokenizers split off words and no added token contains."""
    added = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return "".join(m for m in ".,;:!?" if m not in added).encode()


@lru_cache(maxsize=2)
def piece_counts(path: str) -> tuple[Remembered, bytes]:
    """Token counts by unit, kept for the life of the worker, and the marks to cut at."""
    tokenizer = load_tokenizer(path)

    def count(units: pa.Array) -> pa.Array:
        found = tokenizer.encode_batch(units.to_pylist(), add_special_tokens=False)
        return pa.array([len(e) for e in found], pa.int64())

    return Remembered(count), separate_marks(tokenizer)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text``, without begin, end or other added special tokens.

    The tokenizer must split words from marks, as byte-level ones do.  Strings
    of special tokens inside a text are handled as it does by default.  A null
    or empty text has 0 tokens.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, marks = piece_counts(tokenizer_path)
        for texts in batches:
            for block in blocks(texts):
                units = cut_units(block, marks)
                counts = pieces.of(units).to_numpy() if len(units.keys) else np.zeros(0, np.int64)
                yield pa.array(units.totals(counts))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, context: int = 512) -> DataFrame:
    """``doc_id``, UTF-8 length, token count and whether it exceeds ``context``.

    One row per input row: repeated rows stay, a null id stays null, a null
    text counts as empty.  Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
