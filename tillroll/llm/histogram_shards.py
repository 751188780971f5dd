"""Cuts a corpus into shards of near equal bytes by a histogram sort.

Documents are sorted by hash, so each shard is a fair mixture.  The places of
the cuts are searched before any text moves: all tasks count the exact bytes
below some candidate boundaries, and the candidates around each cut are refined
until a boundary lies near enough.  Then the documents are sorted once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.tiles import global_positions
from tillroll.session import ensure_checkpoint_dir

# Low bits of the text's and of the row's key that a boundary leaves out, step by step.
# Each step makes 4096 candidates of one, so the driver gets at most that many counts for each cut.
STEPS = [(bits, 64) for bits in (52, 40, 28, 16, 4, 0)] + [(0, bits) for bits in (52, 40, 28, 16, 4, 0)]


def cell(text_bits: int, row_bits: int) -> list[Column]:
    """The keys of a row without their low bits."""
    bits = {"text_key": text_bits, "row_key": row_bits}
    return [(F.lit(0) if b == 64 else F.shiftright(key, b)).cast("long") for key, b in bits.items()]


def cut_places(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """How many of the sorted rows lie before each cut, for rows of ``text_key, row_key, size``.

    A cut may miss its place by ``tolerance`` of a shard.  Equal texts are kept together where that allows it.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    # For each cut the bytes wanted below it, with the cell that it lies in and the bytes and rows below that.
    searched, places = {total * i // shards: ((0, 0), 0, 0) for i in range(1, shards) if total}, {}
    cuts, before = sorted(searched), (64, 64)
    for step in STEPS:
        if not searched:
            break
        parent, child = (F.struct(*[c.alias(n) for c, n in zip(cell(*bits), "tr", strict=True)]) for bits in (before, step))
        opened = {found[0] for found in searched.values()}
        text_cell, row_cell = cell(*before)
        rows = keys.filter(reduce(or_, [(text_cell == t) & (row_cell == r) for t, r in opened]))
        counts = rows.groupBy(parent.alias("parent"), child.alias("child")).agg(F.sum("size"), F.count("*")).collect()
        children = defaultdict(list)
        for above, below, size, n in counts:
            children[tuple(above)].append((tuple(below), size, n))
        still = {}
        for wanted, (above, size, n) in searched.items():
            for below, more, rows_more in sorted(children[above]):
                if size + more > wanted:
                    break
                size, n = size + more, n + rows_more
            missed, place = min((wanted - size, n), (size + more - wanted, n + rows_more))
            if missed <= tolerance * total / shards:
                places[wanted] = place
            elif step == STEPS[-1]:  # only equal rows are left, which can be cut anywhere
                places[wanted] = n + round((wanted - size) * rows_more / more)
            else:
                still[wanted] = (below, size, n)
        searched, before = still, step
    return [places[wanted] for wanted in cuts]


def shard_documents(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.02, carried: Sequence[str] = ()
) -> DataFrame:
    """Every document's shard, from 0, and its place in it: ``doc_id, text``, the columns ``carried``, ``size, shard, slot``.

    ``size`` are the text's UTF-8 bytes and one more; a null text has none.  All
    shards are within about ``tolerance`` of equal size, or half a document
    where that is more.  Slots run from 0 without gaps.  Equal texts lie
    together and mostly share a shard.

    One row per input row; repeated rows and rows without an id are documents of
    their own.  With fewer documents than shards, or one longer than a shard,
    some shards stay empty.  The result is stored, so reading it twice gives the
    same shards.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        "text",
        *carried,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.xxhash64("doc_id", "text", *carried).alias("row_key"),
    )
    cuts = cut_places(rows.select("text_key", "row_key", "size").checkpoint(), shards, tolerance)
    # The number only spreads repeated rows over several tasks.
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    placed = global_positions(numbered, [F.col(c) for c in ("text_key", "row_key", "number")], "place", "rows")
    shard = reduce(lambda count, cut: count + (F.col("place") >= cut).cast("int"), cuts, F.lit(0))
    starts = F.array(*[F.lit(cut).cast("long") for cut in [0, *cuts]])
    placed = placed.withColumn("shard", shard)
    return placed.select(
        "doc_id", "text", *carried, "size", "shard", (F.col("place") - F.get(starts, F.col("shard"))).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder ``shard=N`` of its own; its files hold the documents in order of their slots."""
    sharded.write.partitionBy("shard").parquet(folder)
