"""Packed token id matrices for training, in fixed-width binary.

Each task tokenises its documents and packs them in blocks by best fit over
falling lengths, so no token id is shuffled.  A block ends after a set number
of tokens, which bounds memory and leaves at most one row in it poorly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.units import blocks
from tillroll.llm.word_bpe import load_word_bpe

BLOCK_TOKENS = 6_000_000

PACKED_COLUMNS = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, "
    "doc_starts array<bigint>"
)


class CapacityTree:
    """Rows by free space, under a segment tree that counts them over ranges of space."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a row with the least space of ``length`` or more, and that space."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies under a higher ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each item; every length lies between 1 and ``capacity``."""
    tree, rows, n = CapacityTree(capacity), np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if length == capacity:
            rows[item], n = n, n + 1
            continue
        found = tree.take(length)
        if found is None:
            found, n = (n, capacity), n + 1
        rows[item] = found[0]
        tree.add(found[1] - length, found[0])
    return rows


def pack_block(ids: list[np.ndarray], doc_ids: list[int | None], capacity: int, pad_id: int, width: str) -> pa.RecordBatch:
    """Rows of ``capacity`` ids that together hold all ``ids`` (none is empty), cut where too long."""
    sizes = np.array([len(i) for i in ids])
    parts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(ids)), parts)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
    length = np.minimum(sizes[document] - start, capacity)

    row = best_fit_decreasing(length, capacity)
    order = np.argsort(row, kind="stable")
    document, start, length, row = document[order], start[order], length[order], row[order]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    before = np.cumsum(length) - length
    offset = before - np.repeat(before[first], np.diff(first, append=len(row)))

    matrix = np.full((len(first), capacity), pad_id, width)
    positions = np.zeros((len(first), capacity), width)
    counting = np.arange(capacity, dtype=width)
    for r, o, d, s, n in zip(*(x.tolist() for x in (row, offset, document, start, length)), strict=True):
        matrix[r, o : o + n] = ids[d][s : s + n]
        positions[r, o : o + n] = counting[:n]

    bounds = pa.array(np.append(first, len(row)), pa.int32())
    filled = np.add.reduceat(length, first)
    # Each row has the start of every document in it and the end of the last one.
    edges = np.insert(offset, np.append(first[1:], len(row)), filled)
    edge_bounds = pa.array(np.append(first, len(row)) + np.arange(len(first) + 1), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(filled, pa.int32()),
            pa.array([r.tobytes() for r in matrix], pa.binary()),
            pa.array([r.tobytes() for r in positions], pa.binary()),
            pa.ListArray.from_arrays(edge_bounds, pa.array(edges, pa.int32())),
            pa.ListArray.from_arrays(bounds, pa.array([doc_ids[d] for d in document.tolist()], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array(start, pa.int64())),
        ],
        ["n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"],
    )


def packed_ids(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Token ids of all ``docs``, packed into rows of ``capacity`` ids.

    A document is the ids of its text and ``end_id``; a null or empty text is
    ``end_id`` alone.  Longer ones are cut into pieces of ``capacity``, of which
    only the last is shorter, and no id is lost.  Columns:

    - ``n_tokens``: ids in the row before the padding with ``pad_id``
    - ``input_ids``, ``position_ids``: ``capacity`` little-endian unsigned
      integers, of 2 bytes if the vocabulary and the capacity allow and else
      of 4; positions start again from 0 with each document or piece
    - ``cu_seqlens``: where each document in the row starts, and ``n_tokens``
    - ``doc_ids``, ``doc_starts``: the document of each and the ids of it that
      lie in other rows before

    Repeated rows are packed as often as they occur.  No documents give no rows.
    """

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list]]:
        at = 0
        for texts in blocks(batch["text"]):
            yield texts, batch["doc_id"].slice(at, len(texts)).to_pylist()
            at += len(texts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_word_bpe(tokenizer_path)
        width = "<u2" if max(bpe.tokenizer.get_vocab_size(), capacity, end_id + 1, pad_id + 1) <= 1 << 16 else "<u4"
        ids, doc_ids, held = [], [], 0
        for texts, names in ((t, n) for batch in batches for t, n in parts(batch)):
            found = bpe.encode(texts)
            edges, values = found.offsets.to_numpy(), found.values.to_numpy().astype(width)
            with_ends = np.insert(values, edges[1:], end_id)
            edges = edges + np.arange(len(edges))
            for doc_id, a, b in zip(names, edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                ids.append(with_ends[a:b])
                doc_ids.append(doc_id)
                held += b - a
                if held >= BLOCK_TOKENS:
                    yield pack_block(ids, doc_ids, capacity, pad_id, width)
                    ids, doc_ids, held = [], [], 0
        if ids:
            yield pack_block(ids, doc_ids, capacity, pad_id, width)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_COLUMNS)
