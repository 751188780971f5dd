"""Byte-level BPE encoding and decoding of whole texts from a rank file.

The distinct words of a batch of texts form a small corpus, over which all
merges are replayed together; see ``merge_replay``.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.merge_replay import MergeReplay, joined
from tillroll.llm.units import Remembered, blocks, cut_units

#: The published split pattern of the rank files; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """A byte-level vocabulary given as the rank of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        spelled = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([spelled.get(i, b"") for i in range(max(ranks.values()) + 1)], pa.binary())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.replay = MergeReplay(merges, np.arange(max(ranks.values()) + 1, dtype=np.int32))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word; a word that is itself a token has that id."""
        spelled = [w.encode() for w in words.to_pylist()]
        whole = np.array([self.ranks.get(w, -1) for w in spelled], np.int32)
        rest = np.flatnonzero(whole < 0)
        single = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1), pa.int32()), pa.array(whole))
        if not len(rest):
            return single
        split = [spelled[i] for i in rest]
        symbols = self.byte_ids[np.frombuffer(b"".join(split), np.uint8)]
        place = np.arange(len(whole))
        place[rest] = len(whole) + np.arange(len(rest))
        found = self.replay.replay(symbols, np.array([len(w) for w in split]))
        return pc.take(pa.concat_arrays([single, found]), pa.array(place))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class TextEncoder:
    """Encodes batches of texts, remembering the ids of the units it has seen."""

    def __init__(self, bpe: ByteBpe, split_pattern: str):
        self.bpe, self.pattern = bpe, regex.compile(split_pattern)
        self.known = Remembered(self.encode_units)

    def encode_units(self, units: pa.Array) -> pa.ListArray:
        matches = [self.pattern.findall(u) for u in units.to_pylist()]
        words = pa.array([w for found in matches for w in found], pa.string()).dictionary_encode()
        per_word = pc.take(self.bpe.encode(words.dictionary), words.indices)
        # The words of a unit follow each other, so its ids are one stretch of the flattened lists.
        return joined(per_word, np.concatenate([[0], np.cumsum([len(m) for m in matches])]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of a batch; a null text has none."""
        return pa.concat_arrays([self.encode_block(b) for b in blocks(texts)] or [pa.array([], pa.list_(pa.int32()))])

    def encode_block(self, texts: pa.StringArray) -> pa.ListArray:
        units = cut_units(texts, b".,;:!?")
        if not len(units.keys):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        return joined(pc.take(self.known.of(units), pa.array(units.codes)), units.bounds)


@lru_cache(maxsize=2)
def text_encoder(ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> TextEncoder:
    return TextEncoder(load_ranks(ranks_path), split_pattern)


def encode(text: Column, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` by a rank file, without special tokens; null: none."""

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(ranks_path, split_pattern)
        for texts in batches:
            yield encoder.encode(texts)

    return to_ids(text)


def spell(table: pa.Array, lists: pa.ListArray) -> pa.BinaryArray:
    """Join, for each list of ids, their entries of ``table``; a null list gives no bytes."""
    lists = pc.fill_null(lists, pa.scalar([], lists.type))
    # The entries of a batch lie one after another: a text is the stretch between two of their edges.
    pieces = pc.take(table, lists.flatten())
    sizes = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    edges = np.frombuffer(pieces.buffers()[1], np.int32)[sizes.astype(np.int64)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges), pieces.buffers()[2]])


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; a null list decodes to no bytes."""

    @F.arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_ranks(ranks_path).tokens
        for lists in batches:
            yield spell(table, lists)

    return to_bytes(ids)


def round_trip_digests(docs: DataFrame, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every text, keeping only digests of the ids and the bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256``, one row per input row.  A null text
    counts as empty: no tokens, and the digest of nothing.  Only ``doc_id`` and
    ``text`` are read, and the ids never leave the task.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(ranks_path, split_pattern)
        tokens = encoder.bpe.tokens
        numbers = pa.array([b"%d," % i for i in range(len(tokens))], pa.binary())

        def sha256(values: pa.BinaryArray, cut: int = 0) -> pa.Array:
            views = (memoryview(v.as_buffer()) for v in values)
            return pa.array([hashlib.sha256(v[: len(v) - cut]).hexdigest() for v in views], pa.string())

        for texts in (block for batch in batches for block in blocks(batch)):
            ids = encoder.encode(texts)
            counts = pc.list_value_length(ids).cast(pa.int64())
            found = [counts, sha256(spell(numbers, ids), cut=1), sha256(spell(tokens, ids))]
            yield pa.StructArray.from_arrays(found, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
