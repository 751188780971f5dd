"""Approximate nearest neighbours with partitions learned from a neighbour graph.

A sample of the vectors gives a graph of near neighbours, which is cut into
parts of equal size that keep neighbours together.  A small network learns to
tell the part of any vector.  Every vector is indexed under its likeliest part,
and a query is compared exactly with all vectors of its several likeliest ones.
In large tables each part is cut again in the same way, so parts keep their size.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.drawing import draw
from tillroll.session import ensure_checkpoint_dir

PART_SIZE = 2000
MOST_PARTS = 200
CELL_ROWS = 20_000


@dataclass
class Router:
    """A network with one hidden layer that ranks the parts for a vector."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    probes: int

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack([(vectors - self.centre) / self.scale, np.ones(len(vectors))])
        h = np.column_stack([np.maximum(x @ self.hidden, 0), np.ones(len(vectors))])
        return x, h, h @ self.output

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.layers(vectors)[2], axis=1, kind="stable")


@dataclass
class Routes:
    """The router of the whole table and, for large tables, one inside each of its parts."""

    top: Router
    inner: dict[int, Router] = field(default_factory=dict)

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The parts to search for each vector; the first is its own."""
        tops = self.top.ranked(vectors)[:, : self.top.probes]
        if not self.inner:
            return list(tops.astype(np.int32))
        found = [[] for _ in vectors]
        for column in tops.T:
            for part in np.unique(column).tolist():
                rows, router = np.flatnonzero(column == part), self.inner.get(part)
                inside = router.ranked(vectors[rows])[:, : router.probes] if router else np.zeros((len(rows), 1), int)
                for row, some in zip(rows.tolist(), part * MOST_PARTS + inside, strict=True):
                    found[row].append(some)
        return [np.concatenate(some).astype(np.int32) for some in found]


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    squares, found = np.square(vectors).sum(1), []
    for at in range(0, len(vectors), 128):
        part = vectors[at : at + 128]
        apart = squares - 2 * part @ vectors.T
        apart[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        found.append(np.argpartition(apart, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph into parts of nearly equal size, moving nodes to where most neighbours are."""
    seeds = vectors[rng.choice(len(vectors), parts, replace=False)]
    wish = 2 * vectors @ seeds.T - np.square(seeds).sum(1)
    room = int(np.ceil(1.05 * len(vectors) / parts))
    part = np.empty(len(vectors), np.int64)
    for turn in range(12):
        if turn:
            near = np.zeros((len(vectors), parts))
            np.add.at(near, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph].ravel()), 1)
            np.add.at(near, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
            wish = near + 0.5 * (part[:, None] == np.arange(parts))
        free, ranked = [room] * parts, np.argsort(-wish, axis=1, kind="stable")
        top = np.partition(wish, -2, axis=1)[:, -2:]
        for node in np.argsort(top[:, 0] - top[:, 1], kind="stable").tolist():  # the surest first
            part[node] = next(p for p in ranked[node].tolist() if free[p])
            free[part[node]] -= 1
    return part


def fit(vectors: np.ndarray, parts: int, k: int = 10, width: int = 64, steps: int = 1500, reach: float = 0.98) -> Router:
    """Learn the parts of a sample; ``probes`` is set so that ``reach`` of its neighbours lie in the parts searched."""
    rng = np.random.default_rng(11)
    vectors = vectors.astype(np.float64)
    dims, parts = vectors.shape[1], max(1, min(parts, len(vectors) // (4 * k)))
    scale = float(vectors.std()) or 1.0
    tables = [rng.normal(0, np.sqrt(2 / dims), (dims + 1, width)), rng.normal(0, 0.1, (width + 1, parts))]
    router = Router(vectors.mean(0), scale, *tables, probes=1)
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, k)
    part = balanced_parts(vectors, graph, parts, rng)
    mean, spread = [np.zeros_like(t) for t in tables], [np.zeros_like(t) for t in tables]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), 256)
        x, h, raw = router.layers(vectors[rows])
        error = np.exp(raw - raw.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(rows)), part[rows]] -= 1
        slopes = [x.T @ ((error @ router.output[:-1].T) * (h[:, :-1] > 0)), h.T @ error]
        for table, slope, m, s in zip(tables, slopes, mean, spread, strict=True):
            m += 0.1 * (slope / len(rows) - m)
            s += 0.01 * (np.square(slope / len(rows)) - s)
            table -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    ranked = router.ranked(vectors)
    place = np.argsort(ranked, axis=1)[np.arange(len(vectors))[:, None], ranked[graph, 0]]
    router.probes = int(np.quantile(place, reach, method="higher")) + 1
    return router


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_in_cell(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` to each query, by exact distance and then id, but for itself."""
    rows = rows.sort_by("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
    squares, found = np.square(vectors).sum(1), []
    wanted, points = queries["query_id"].to_numpy(), matrix(queries["point"])
    for at in range(0, len(wanted), 64):
        rough = squares - 2 * points[at : at + 64] @ vectors.T
        for query, point, apart in zip(wanted[at : at + 64], points[at : at + 64], rough, strict=True):
            apart[ids == query] = np.inf
            last = np.partition(apart, min(k, len(apart)) - 1)[min(k, len(apart)) - 1]
            # Rounding may swap near ties, so all rows about as near as the last one are measured exactly.
            slack = 1e-9 * (squares.max() + np.square(point).sum())
            near = np.flatnonzero((apart <= last + slack) & (apart < np.inf))
            exact = np.sqrt(np.square(vectors[near] - point).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append((np.full(len(best), query), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def fit_inside(rows: DataFrame, top: Router, parts: int, sample: int) -> dict[int, Router]:
    """A router into ``parts`` for every part of ``top``, each fitted in a task of its own on up to ``sample`` vectors."""

    @F.arrow_udf("int")
    def own_part(vectors: pa.Array) -> pa.Array:
        return pa.array(top.ranked(matrix(vectors))[:, 0], pa.int32())

    def learn(drawn: pa.Table) -> pa.Table:
        router = fit(matrix(drawn["vector"]), parts)
        return pa.table({"part": drawn["part"][:1].cast(pa.int32()), "router": pa.array([pickle.dumps(router)], pa.binary())})

    drawn_first = Window.partitionBy("part").orderBy(F.xxhash64("vec_id"), "vec_id")
    drawn = rows.select("vec_id", "vector", own_part("vector").alias("part"))
    drawn = drawn.withColumn("place", F.row_number().over(drawn_first)).filter(F.col("place") <= sample).drop("place")
    learned = drawn.groupBy("part").applyInArrow(learn, "part int, router binary").collect()
    return {part: pickle.loads(router) for part, router in learned}


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 10, sample: int = 8192, vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows to each row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the exact Euclidean distance; equal ones are ranked by
    ``vec_id``.  Vectors that are null, zero, of another length than most in the
    sample, or hold null or non-finite components take no part, and neither do
    rows without an id.  Rows with the same id count as one, with the least of
    their vectors.  The router is fitted on ``sample`` vectors drawn by a
    hash of their id; all rows are indexed.  With more than ``MOST_PARTS`` parts
    of ``PART_SIZE`` vectors, each part gets a router of its own, fitted alike.
    Large parts are searched in cells of bounded size, so a vector that occurs
    very often does no harm.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.filter(usable(F.col(vector)) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    rows = rows.checkpoint()
    drawn = draw(rows.select("vec_id", "vector"), sample, "vec_id").toArrow()["vector"].combine_chunks()
    dims = pc.mode(pc.list_value_length(drawn))[0]["mode"].as_py() if len(drawn) else 0
    rows = rows.filter(F.size("vector") == dims)
    learned = drawn.filter(pc.equal(pc.list_value_length(drawn), dims))
    if not dims:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    parts = max(1, round(rows.count() / PART_SIZE))
    tops = parts if parts <= MOST_PARTS else min(MOST_PARTS, math.isqrt(parts) + 1)
    routes = Routes(fit(matrix(learned), tops))
    if tops < parts:
        routes.inner = fit_inside(rows, routes.top, min(MOST_PARTS, -(-parts // tops)), sample)

    @F.arrow_udf("array<int>")
    def parts_of(vectors: pa.Array) -> pa.Array:
        return pa.array(routes.parts(matrix(vectors)), pa.list_(pa.int32()))

    routed = rows.withColumn("parts", parts_of("vector"))
    index = routed.select(F.col("parts")[0].alias("part"), "vec_id", "vector")
    asking = F.explode("parts").alias("part"), F.col("vec_id").alias("query_id"), F.col("vector").alias("point")
    queries = routed.filter("is_query").select(*asking)
    # A part is dealt into cells: its rows one way and the queries that reach it another.
    rows_in, searches = (
        some.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).alias(name)) for some, name in ((index, "owns"), (queries, "asks"))
    )
    cells = rows_in.join(searches, "part")
    index = index.join(cells, "part").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("owns")).cast("int"))
    index = index.withColumn("asked", F.explode(F.sequence(F.lit(0), (F.col("asks") - 1).cast("int")))).drop("owns", "asks")
    queries = queries.join(cells, "part").withColumn("asked", F.pmod(F.xxhash64("query_id"), F.col("asks")).cast("int"))
    queries = queries.withColumn("own", F.explode(F.sequence(F.lit(0), (F.col("owns") - 1).cast("int")))).drop("owns", "asks")

    columns = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    none = pa.schema(columns).empty_table()

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        return nearest_in_cell(asking, held, k) if len(asking) and len(held) else none

    keys = ["part", "own", "asked"]
    near = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
