"""Ranks the best documents for each of many items by the terms that they share.

Of every document only the terms of the items are kept.  In the order of their
frequency these make paths of a tree, which similar documents share.  Each node
knows the most occurrences of every term below it and the least length, so it
bounds the score of all its documents, and a depth-first search leaves out what
cannot enter an item's best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.session import ensure_checkpoint_dir

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; in UTF-8 the latter have high bytes.
TERM_BYTES = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower()
CELLS = 1 << 23  # counts in one tree's table of documents and terms
LEAF = 32  # documents that are scored together


def terms_of(text: str | bytes | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The items with their terms, in blocks of at most ``most_terms`` terms or one item."""
    block, size = [], 0
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator(prefetchPartitions=False)
    for item, texts in groupby(rows, itemgetter(0)):
        terms = {term for row in texts for term in terms_of(row[1])}
        if block and size + len(terms) > most_terms:
            yield block
            block, size = [], 0
        block.append((item, terms))
        size += len(terms)
    if block:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n`` and, for the terms in ``numbers``, their number and occurrences."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("terms", T.ArrayType(T.IntegerType())),
            T.StructField("times", T.ArrayType(T.IntegerType())),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            columns = [batch.column(0), *(pa.array(c, f.type) for c, f in zip((lengths, terms, times), list(arrow)[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, schema)


def grow(paths: list[list[int]], leaf: int) -> list[tuple[int, int, int]]:
    """Nodes of the tree over sorted ``paths``, each before its children: its first path, the one after its last, its parent.

    A node of more than ``leaf`` different paths is split where they part; small neighbours stay together.
    """
    nodes, waiting = [], [(0, len(paths), 0, -1)]
    while waiting:
        first, end, depth, parent = waiting.pop()
        nodes.append((first, end, parent))
        low, high = paths[first], paths[end - 1]
        if end - first <= leaf or low == high:
            continue
        while depth < len(low) and low[depth] == high[depth]:
            depth += 1
        sizes = []
        for _, same in groupby(paths[first:end], lambda path: path[depth] if len(path) > depth else -1):
            size = len(list(same))
            if sizes and sizes[-1] + size <= leaf:
                sizes[-1] += size
            else:
                sizes.append(size)
        children = []
        for size in sizes:
            children.append((first, first + size, depth, len(nodes) - 1))
            first += size
        waiting += reversed(children)
    return nodes


class TermTree:
    """The tree over a block of documents, with ``terms`` numbered from the most frequent on."""

    def __init__(self, ids: list, lengths: np.ndarray, times: np.ndarray):
        paths = [np.flatnonzero(row).tolist() for row in times]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.lengths, self.times = [ids[i] for i in order], lengths[order], times[order]
        nodes = grow([paths[i] for i in order], LEAF)
        self.ranges = [node[:2] for node in nodes]
        self.after = list(range(1, len(nodes) + 1))  # the node to visit when one is left out
        self.most = np.zeros((len(nodes), times.shape[1]), times.dtype)
        self.least = np.full(len(nodes), np.iinfo(np.int64).max)
        self.inner = {parent for *_, parent in nodes}
        for i in range(len(nodes) - 1, -1, -1):
            first, end, parent = nodes[i]
            if i not in self.inner:
                self.most[i], self.least[i] = self.times[first:end].max(0), self.lengths[first:end].min()
            if parent >= 0:
                np.maximum(self.most[parent], self.most[i], out=self.most[parent])
                self.least[parent] = min(self.least[parent], self.least[i])
                self.after[parent] = max(self.after[parent], self.after[i])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], top: int) -> list[tuple]:
        """The ``top`` best of ``best`` and the documents here, as (-score, id is null, id)."""
        bounds, node = scores(self.most[:, terms], self.least, weights), 0
        while node < len(bounds):
            least = -best[-1][0] if len(best) == top else 1
            if bounds[node] < least:
                node = self.after[node]
                continue
            if node not in self.inner:
                first, end = self.ranges[node]
                found = scores(self.times[first:end, terms], self.lengths[first:end], weights)
                good = np.flatnonzero(found >= least).tolist()
                if good:
                    ids = [self.ids[first + i] for i in good]
                    new = [(-int(found[i]), doc is None, doc) for i, doc in zip(good, ids, strict=True)]
                    best = sorted(best + new, key=lambda x: (*x[:2], 0 if x[1] else x[2]))[:top]
            node += 1
        return best


def scores(times: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term ``times``; it rises with them and falls with the length."""
    times = times.astype(np.int64)
    return (1_000_000_000 * times // (1000 * times + 8 * lengths[:, None])) @ weights


def best_of_tasks(counts: DataFrame, items: list, frequencies: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """The ``top`` documents for each of ``items`` in every task, as ``item_id, doc_id, score``."""
    place = np.empty(len(frequencies), np.int64)
    place[np.argsort(-frequencies, kind="stable")] = np.arange(len(frequencies))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
    searches = [(place[terms], weight[terms]) for _, terms in items]
    schema = T.StructType(
        [T.StructField("item_id", T.LongType()), counts.schema["doc_id"], T.StructField("score", T.LongType())]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = [[] for _ in items], max(64, min(4096, CELLS // max(1, len(place))))
        for batch in batches:
            for start in range(0, len(batch), rows):
                ids, n, terms, times = batch.slice(start, rows).columns
                table = np.zeros((len(ids), len(place)), np.int32)
                row = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy(zero_copy_only=False))
                table[row, place[terms.flatten().to_numpy()]] = times.flatten().to_numpy()
                lengths = 10 + 90 * n.to_numpy() * documents // total
                tree = TermTree(ids.to_pylist(), lengths, table)
                best = [tree.search(*item, found, top) for item, found in zip(searches, best, strict=True)]
        found = [(items[i][0], doc, -score) for i, some in enumerate(best) for score, _, doc in some]
        if found:
            columns = zip(zip(*found, strict=True), to_arrow_schema(schema), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=to_arrow_schema(schema))

    return counts.filter(F.size("terms") > 0).mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, most_terms: int = 20_000) -> DataFrame:
    """The ``top`` documents for each item that share its terms: ``item_id, rank, doc_id, score``.

    ``docs`` have ``doc_id, text`` and ``items`` a bigint ``item_id`` and ``text``.  Terms
    are compared without ASCII case.  A term weighs more the fewer documents
    hold it, and counts less the longer a document is and the more often it
    occurs.  Equal scores are ranked by ``doc_id``, nulls last; documents that
    score 0 are left out.

    Texts under one ``item_id`` are one item, a null id included.  A null text
    has no terms.  Repeated documents are ranked each.  The items are searched
    in blocks of ``most_terms``, each in one pass over the documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = []
    for block in item_blocks(items, most_terms):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        counts = term_counts(docs, numbers).checkpoint()
        documents, total = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        frequencies = np.zeros(len(numbers), np.int64)
        for term, count in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequencies[term] = count
        numbered = [(item, np.array([numbers[term] for term in sorted(terms)], np.int64)) for item, terms in block]
        found.append(best_of_tasks(counts, numbered, frequencies, documents, total or 1, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
