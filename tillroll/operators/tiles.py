"""Exact NTILE and percentiles without gathering rows into one partition.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row to a
single task.  Instead the rows are range-partitioned and sorted by the
ordering (a distributed sort), each row records its partition and its
position inside it, and the result is checkpointed so the sampled range
bounds cannot change between the steps that follow.  The per-partition
row counts form a table with one row per partition, so their running
offsets are computed on that tiny table and broadcast back; a row's global
position is its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ensure_checkpoint_dir

# Lower 33 bits of monotonically_increasing_id() count rows within a partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "_pos", total: str = "_n") -> DataFrame:
    """``df`` plus the 0-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .select(
            "_part",
            F.coalesce(
                F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
            F.sum("_cnt").over(Window.partitionBy()).alias(total),
        )
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_row"))
        .drop("_part", "_row", "_offset")
    )


def tile_of(position: Column, n: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among ``n`` rows.

    With q = n div tiles and r = n mod tiles, the first r buckets hold q + 1
    rows and the rest q.
    """
    k = F.lit(tiles).cast("long")
    q = F.floor(n / k).cast("long")
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1)
        .cast(T.IntegerType())
    )


def ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """``df`` plus column ``name``: the NTILE(tiles) bucket of each row in ``order``."""
    placed = global_positions(df, order)
    return placed.withColumn(name, tile_of(F.col("_pos"), F.col("_n"), tiles)).drop("_pos", "_n")


def weighted_positions(df: DataFrame, order: Sequence[Column], weight: str) -> DataFrame:
    """``df`` plus ``_start``: the total ``weight`` of all rows before each row in ``order``.

    Like ``global_positions``, but each row stands for ``weight`` rows.  The
    running weight inside a partition is a window over that partition's
    rows only, so no window spans more than one sorted partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)))
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.withColumn("_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    offsets = (
        placed.groupBy("_part")
        .agg(F.sum(weight).alias("_w"))
        .select(
            "_part",
            F.coalesce(
                F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset"),
            F.sum("_w").over(Window.partitionBy()).alias("_n"),
        )
    )
    return (
        before.join(F.broadcast(offsets), "_part")
        .withColumn("_start", F.col("_offset") + F.col("_before"))
        .drop("_part", "_row", "_offset", "_before")
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """One row of continuous (interpolated) percentiles of the non-null ``value``.

    Position h = p (n - 1); the result is v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
    Values are first reduced to (value, count), combined map-side, so only
    distinct values are sorted; a value covers positions [start, start +
    count).  The final aggregate sees at most two rows per percentile.  All
    null without values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    placed = weighted_positions(counts, [F.col(value).asc()], "_w")
    end = F.col("_start") + F.col("_w")
    h = {p: F.lit(float(p)) * (F.col("_n") - 1).cast("double") for p in probabilities}
    lo = {p: F.floor(h[p]).cast("long") for p in probabilities}

    def covers(k):
        return (F.col("_start") <= k) & (k < end)

    wanted = F.lit(False)
    for p in probabilities:
        wanted = wanted | covers(lo[p]) | covers(lo[p] + 1)
    picked = placed.filter(wanted)
    aggs = []
    for p, name in zip(probabilities, names):
        v_lo = F.max(F.when(covers(lo[p]), F.col(value)))
        v_hi = F.max(F.when(covers(lo[p] + 1), F.col(value)))
        frac = F.max(h[p] - F.floor(h[p]))
        aggs.append((v_lo + frac * (F.coalesce(v_hi, v_lo) - v_lo)).alias(name))
    return picked.agg(*aggs)
