"""Packing documents into fixed-length sequences with a grouping genetic algorithm.

Items are dealt at random into shards of bounded size, and each shard is packed
on its own.  Several islands, each its own group in Spark, breed packings of a
shard and pass their best on to the next island between epochs.  A packing
says for each item of the shard, longest first, which sequence holds it.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.llm.units import blocks
from tillroll.llm.word_bpe import load_word_bpe
from tillroll.session import ensure_checkpoint_dir

SHARD_SIZE = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4

_PACKINGS = "shard bigint, island int, lengths binary, packing binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Lengths and checksums of every document's token ids, cut where too long.

    A document is the ids of its text and ``end_id``.  One longer than
    ``capacity`` is cut into pieces of that length; its last piece may be
    shorter.  A null text counts as empty, so it is ``end_id`` alone.  Returns
    ``doc_id, piece, start, length, ids_crc32``; repeated rows give repeated
    pieces.
    """

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, end = load_word_bpe(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for texts in (block for batch in batches for block in blocks(batch)):
            ids = bpe.encode(texts)
            data = ids.values.to_numpy().astype("<u4").tobytes()
            edges = ids.offsets.to_numpy().astype(np.int64)
            sizes = np.diff(edges) + 1
            counts = -(-sizes // capacity)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            start = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)) * capacity
            length = np.minimum(np.repeat(sizes, counts) - start, capacity)
            at = (np.repeat(edges[:-1], counts) + start) * 4
            to = np.minimum(at + 4 * length, np.repeat(edges[1:], counts) * 4)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), to.tolist(), strict=True)]
            for last in (bounds[1:] - 1).tolist():
                crc[last] = zlib.crc32(end, crc[last])
            columns = [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            pieces = pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces)

    cut_docs = docs.select("doc_id", cut("text").alias("pieces"))
    # Every document has a piece.  The outer form says so; else Spark cuts each text twice, first to look for empty lists.
    parts = F.posexplode_outer("pieces").alias("piece", "part")
    return cut_docs.select("doc_id", parts).select("doc_id", "piece", "part.*")


class Room:
    """Open sequences by free space; the bits of ``present`` tell which amounts occur."""

    def __init__(self, free: np.ndarray):
        self.by_free, self.present, self.n = defaultdict(list), 0, len(free)
        for sequence, space in enumerate(free.tolist()):
            self.put(sequence, space)

    def put(self, sequence: int, space: int) -> None:
        if space:
            self.by_free[space].append(sequence)
            self.present |= 1 << space

    def best_fit(self, length: int, capacity: int) -> int:
        """Place an item where it leaves least space, else in a new sequence."""
        fitting = self.present >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self.by_free[space].pop()
            if not self.by_free[space]:
                self.present ^= 1 << space
        else:
            sequence, space = self.n, capacity
            self.n += 1
        self.put(sequence, space - length)
        return sequence


def insert(packing: np.ndarray, items: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit ``items`` in their order into the sequences of ``packing`` (-1: not placed)."""
    placed = packing >= 0
    _, packing[placed] = np.unique(packing[placed], return_inverse=True)
    fill = np.bincount(packing[placed], weights=lengths[placed]).astype(np.int64)
    room = Room(capacity - fill)
    packing[items] = [room.best_fit(length, capacity) for length in lengths[items].tolist()]
    return packing


def fitness(packing: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; among equals, unevenly filled ones are."""
    fill = np.bincount(packing, weights=lengths)
    return -len(fill), float(np.square(fill).sum())


def cross(
    receiver: np.ndarray, giver: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """Inject well-filled sequences of ``giver`` whole into ``receiver``.

    Sequences of the receiver that hold an injected item are dissolved, and so
    is its emptiest one; their other items are best-fitted again.
    """
    fill = np.bincount(giver, weights=lengths)
    best = np.argsort(-fill, kind="stable")[: max(1, len(fill) // 2)]
    injected = np.zeros(len(fill), bool)
    injected[rng.choice(best, max(1, len(fill) // 16), replace=False)] = True
    moved = injected[giver]
    own = np.bincount(receiver, weights=lengths)
    dissolved = np.zeros(len(own), bool)
    dissolved[receiver[moved]] = True
    dissolved[own.argmin()] = True
    displaced = dissolved[receiver] & ~moved
    child = np.where(moved, giver + len(own), np.where(displaced, -1, receiver))
    items = np.flatnonzero(displaced)  # longest first, but for some shuffling among similar lengths
    items = items[np.argsort(-lengths[items] * rng.uniform(0.9, 1.0, len(items)), kind="stable")]
    return insert(child, items, lengths, capacity)


def breed(
    population: list[np.ndarray], lengths: np.ndarray, capacity: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run the generations of one epoch; stops early once no packing can use fewer sequences."""
    bound = -math.ceil(lengths.sum() / capacity)
    ranked = sorted(population, key=lambda p: fitness(p, lengths), reverse=True)
    for _ in range(GENERATIONS):
        if fitness(ranked[0], lengths)[0] == bound or len(ranked) < 2:
            break
        first, second = rng.choice(len(ranked), 2, replace=False)
        ranked.append(cross(ranked[min(first, second)], ranked[max(first, second)], lengths, capacity, rng))
        ranked = sorted(ranked, key=lambda p: fitness(p, lengths), reverse=True)[:POPULATION]
    return ranked


def found(lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """First packings: best fit by falling length, and the same with some disorder if it can be beaten."""
    first = insert(np.full(len(lengths), -1), np.arange(len(lengths)), lengths, capacity)
    if fitness(first, lengths)[0] == -math.ceil(lengths.sum() / capacity):
        return [first]
    orders = [np.argsort(-lengths * rng.uniform(0.8, 1.0, len(lengths))) for _ in range(POPULATION - 1)]
    return [first, *(insert(np.full(len(lengths), -1), order, lengths, capacity) for order in orders)]


def by_length(items: pa.Table) -> pa.Table:
    return items.take(pc.sort_indices(items, [("length", "descending"), ("row", "ascending")]))


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Pack all ``items`` by their ``length`` into few sequences of ``capacity``.

    Returns every input row with ``sequence_id`` and ``offset``, its place in
    the sequence; sequences are gapless from 0.  Lengths lie between 1 and
    ``capacity``.  Other columns may have any name but these two, and repeated
    rows are packed separately.  An empty table stays empty.

    Shards bound the memory of a task whatever the input size, at a cost of at
    most one partly filled sequence in each.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    rows = items.select(F.struct("*").alias("item"), F.col("length").cast("bigint").alias("length"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # row numbers must not change
    shards = max(1, round(rows.filter(F.col("length") < capacity).count() / SHARD_SIZE))
    rows = rows.withColumn("shard", F.when(F.col("length") < capacity, F.pmod(F.xxhash64("row"), F.lit(shards))))
    shared, tasks = rows.filter("shard is not null"), min(shards * ISLANDS, 4096)

    def packings(shard: int, island: int, lengths: np.ndarray, ranked: list[np.ndarray]) -> pa.Table:
        """The island's packings, and its best once more for the next island."""
        best_known = fitness(ranked[0], lengths)[0] == -math.ceil(lengths.sum() / capacity)
        kept = ranked[:1] if best_known else [*ranked, ranked[0]]
        places = [island] * (len(kept) - (not best_known)) + [(island + 1) % ISLANDS] * (not best_known)
        return pa.table(
            {
                "shard": pa.array([shard] * len(kept), pa.int64()),
                "island": pa.array(places, pa.int32()),
                "lengths": pa.array([lengths.astype(np.int32).tobytes()] * len(kept), pa.binary()),
                "packing": pa.array([p.astype(np.int32).tobytes() for p in kept], pa.binary()),
            }
        )

    def settle(key: tuple, group: pa.Table) -> pa.Table:
        shard, island = (k.as_py() for k in key)
        rng = np.random.default_rng([shard, island])
        lengths = by_length(group)["length"].to_numpy()
        return packings(shard, island, lengths, breed(found(lengths, capacity, rng), lengths, capacity, rng))

    def evolve(key: tuple, group: pa.Table) -> pa.Table:
        shard, island = (k.as_py() for k in key)
        lengths = np.frombuffer(group["lengths"][0].as_py(), np.int32).astype(np.int64)
        population = [np.frombuffer(p, np.int32).astype(np.int64) for p in group["packing"].to_pylist()]
        rng = np.random.default_rng([shard, island, len(population)])
        return packings(shard, island, lengths, breed(population, lengths, capacity, rng))

    def place(key: tuple, group: pa.Table, found: pa.Table) -> pa.Table:
        group = by_length(group)
        lengths = group["length"].to_numpy()
        choices = [np.frombuffer(p, np.int32) for p in found["packing"].to_pylist()]
        packing = max(choices, key=lambda p: fitness(p, lengths))
        order = np.argsort(packing, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(packing[order], packing[order])
        offset = np.empty_like(lengths)
        offset[order] = before - before[first]
        sequence = (key[0].as_py() << 32) + packing.astype(np.int64)
        return pa.table({"item": group["item"], "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    islands = shared.select("shard", "length", "row", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    bred = islands.repartition(tasks, "shard", "island").groupBy("shard", "island").applyInArrow(settle, _PACKINGS)
    for _ in range(EPOCHS - 1):
        bred = bred.repartition(tasks, "shard", "island").groupBy("shard", "island").applyInArrow(evolve, _PACKINGS)
    places = StructType([rows.schema["item"]]).add("sequence_id", LongType()).add("offset", LongType())
    packed = shared.groupBy("shard").cogroup(bred.groupBy("shard")).applyInArrow(place, places)
    whole = rows.filter("shard is null").select(
        "item", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    return packed.unionByName(whole).select("item.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Token pieces of ``docs`` with their place in packed sequences; see the functions above."""
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
