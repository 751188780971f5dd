"""Neighbours found by learned partitions against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import learned_partitions
from tillroll.llm.learned_partitions import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, part string"


def brute(vectors, query, k):
    apart = {i: float(np.sqrt(np.square(v - vectors[query]).sum())) for i, v in vectors.items() if i != query}
    return sorted(apart, key=lambda i: (apart[i], i))[:k]


@pytest.mark.parametrize("part_size, most_parts", [(2000, 200), (250, 10)])  # one level of parts, and two
def test_recall_over_clustered_vectors(spark, monkeypatch, part_size, most_parts):
    monkeypatch.setattr(learned_partitions, "PART_SIZE", part_size)
    monkeypatch.setattr(learned_partitions, "MOST_PARTS", most_parts)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (60, 16))
    vectors = {i: (centres[i % 60] + rng.normal(0, 0.4, 16)).astype(np.float32).astype(float) for i in range(12_000)}
    vectors |= {i: vectors[0] for i in range(12_000, 15_000)}  # one vector occurs very often
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA)
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len(set(brute(vectors, q, 10)) & set(found[q])) / 10 for q in range(0, 15_000, 100)]
    assert np.mean(hits) >= 0.9
    assert found[0] == list(range(12_000, 12_010))


def test_odd_vectors_take_no_part_and_small_tables_are_searched_whole(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0], "a"), (1, [1.0, 2.0], None), (2, [1.0, 0.0], "a"), (3, None, "a"), (4, [0.0, 0.0], "a")]
    rows += [(5, [nan, 1.0], "a"), (6, [inf, 1.0], "a"), (7, [None, 1.0], "a"), (None, [1.0, 1.0], "a"), (8, [1.0], "a"), (9, [], "a")]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0], None) for i in range(30)] * 2 + [(0, [0.0, 1.0], None)] * 5 + [(40, [9.0, 9.0], None), (40, [50.0, 9.0], None)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 40)).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 40)}
    assert found == {0: list(range(1, 11)), 40: [9, 8, 10, 7, 11, 6, 12, 5, 13, 4]}
