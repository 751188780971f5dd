"""Shards of near equal bytes: balance, gapless slots and exact contents."""

import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.histogram_shards import cut_places, shard_documents, write_shards

SCHEMA = "doc_id bigint, text string, shard string, size string"


def shards_of(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.shard].append(row)
    for some in found.values():
        assert sorted(row.slot for row in some) == list(range(len(some)))
    return found


def test_shards_are_even_and_keep_every_row(spark):
    random.seed(1)
    rows = [(i, "é" * random.randint(0, 60) + f" {i}", "x", None) for i in range(4000)]
    rows += [(10_000 + i, "a copied text " * 3, "x", None) for i in range(1500)]  # more than three shards hold
    rows += [(5, "a repeated row " * 3, "x", None)] * 1500 + [(None, None, None, None)] * 3
    sharded = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(7))
    found = sharded.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, text) for i, text, *_ in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in found)
    sizes = [sum(r.size for r in some) for some in shards_of(found).values()]
    assert len(sizes) == 16
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 16

    folder = tempfile.mkdtemp() + "/shards"
    write_shards(sharded, folder)
    stored = spark.read.parquet(folder)
    assert Counter((r.shard, r.slot, r.text) for r in stored.collect()) == Counter((r.shard, r.slot, r.text) for r in found)


def test_equal_texts_stay_together_where_balance_allows(spark):
    rows = [(i, f"text {i // 4} " * 5, None, None) for i in range(8000)]
    together = defaultdict(set)
    for row in shard_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        together[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in together.values())


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_documents(spark, count):
    rows = [(i, "text", None, None) for i in range(count)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == count
    shards_of(found)


def test_cuts_equal_a_plain_search(spark):
    random.seed(2)
    rows = sorted((random.choice([1, 2, random.getrandbits(62)]), random.getrandbits(63) - 2**62, random.randint(1, 99)) for _ in range(3000))
    keys = spark.createDataFrame(rows, "text_key bigint, row_key bigint, size bigint")
    total, below, cuts = sum(size for *_, size in rows), [0], []
    for *_, size in rows:
        below.append(below[-1] + size)
    for i in range(1, 8):
        wanted = total * i // 8
        cuts.append(min(range(len(below)), key=lambda k: abs(below[k] - wanted)))
    assert cut_places(keys, 8, 0.0) == pytest.approx(cuts, abs=0)
    assert keys.agg(F.sum("size")).first()[0] == total
