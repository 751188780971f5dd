"""Similarity join of texts by chosen paths.

A text is the set of its runs of five words.  Each repetition samples a few
hash functions and deals the texts into buckets by the least hash of their set,
so similar texts tend to meet.  Buckets that stay large are split again by
functions sampled for that bucket, and all others are compared exactly, text by
text.  Repetitions make up for pairs that one of them separates, and go on until
a given share of the pairs is expected to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.units import blocks, cut_units
from tillroll.session import ensure_checkpoint_dir

WORDS = 5
FUNCTIONS = 64
MOST_SPLITS = 8
BLOCK = 512  # texts compared with each other at a time
TEXT_BYTES = 4_000_000  # text cut into words at a time, which takes some twenty times its size
WHITE_SPACE = r"[\s\v\x1C-\x1F\x{85}\p{Z}]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4096)
def sampled_functions(path: int, similarity: float) -> np.ndarray:
    """The hash functions by which a bucket is split: on average, similar texts agree on one of them."""
    chance = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * _ODD + np.uint64(path % 2**64))
    return np.flatnonzero(chance < np.uint64(2**64 / (similarity * FUNCTIONS)))


def repetitions(similarity: float, recall: float) -> int:
    """How many repetitions let at least ``recall`` of the pairs that are just similar meet in two first buckets.

    Once every function was drawn twice, more repetitions would find no more pairs.
    """
    drawn, n, apart = np.zeros(FUNCTIONS, np.int64), 0, 1 - similarity
    while (drawn < 2).any():
        drawn[sampled_functions(n, similarity)] += 1
        n, some, once = n + 1, int((drawn > 0).sum()), int((drawn == 1).sum())
        # A pair is lost if it agrees on no function, or only on one that was drawn once.
        if some and apart**some + once * similarity * apart ** (some - 1) <= 1 - recall:
            break
    return n


def least_hashes(values: np.ndarray, first: np.ndarray, function: int) -> np.ndarray:
    """The least hash of each set by one function; sets start at ``first``."""
    return np.minimum.reduceat(mixed(values + np.uint64(function + 1) * _ODD), first)


def word_runs(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of words, sorted and distinct, and the bounds of each text.

    Case and white space don't matter.  A text of fewer words is a single run.
    """
    plain = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), WHITE_SPACE, " "))
    spaced = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise("", plain, " "))
    units = cut_units(spaced, single_spaced=True)
    words, end = units.keys.view(np.uint64)[units.codes], np.repeat(units.bounds[1:], np.diff(units.bounds))
    at, runs = np.arange(len(words)), np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        runs = runs * _ODD + np.where(at + k < end, padded[k : k + len(words)], np.uint64(0))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(units.bounds))
    starts = (at + WORDS <= end) | (at == units.bounds[:-1][text.astype(np.int64)])
    runs = np.unique((text[starts] << np.uint64(32)) | (mixed(runs[starts]) >> np.uint64(32)))
    bounds = np.searchsorted(runs, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return runs & np.uint64(2**32 - 1), bounds


def set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; texts with equal sets are copies."""
    return np.add.reduceat(mixed(values * _ODD), first).view(np.int64) if len(first) else np.zeros(0, np.int64)


def document_key() -> Column:
    """Tells rows apart by id and text, so that rows without ids don't all look the same."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def first_buckets(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``doc_id``, the ``text_key`` of its set of runs, and its ``paths`` into the first buckets of all repetitions.

    A text without words has neither.  ``document`` is a hash of id and text.
    """

    roots = [(r, f) for r in range(repetitions(similarity, recall)) for f in sampled_functions(r, similarity).tolist()]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"], TEXT_BYTES):
                ids, documents = (batch[c].slice(at, len(texts)) for c in ("doc_id", "document"))
                at += len(texts)
                values, bounds = word_runs(texts)
                filled = np.diff(bounds) > 0
                first, place = bounds[:-1][filled], np.cumsum(filled) - 1
                keys, paths = set_keys(values, first), np.zeros((len(first), len(roots)), np.int64)
                for i, (repetition, function) in enumerate(roots if len(first) else []):
                    seed = np.uint64(repetition * FUNCTIONS + function + 1)
                    paths[:, i] = mixed(least_hashes(values, first, function) * _ODD + seed).view(np.int64)
                absent = pa.array(np.where(filled, place, -1)).cast(pa.int64())
                absent = pc.if_else(pa.array(filled), absent, pa.scalar(None, pa.int64()))
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(first) + 1) * len(roots), pa.int32()), pa.array(paths.ravel())
                )
                found = [ids, documents, pc.take(pa.array(keys), absent), pc.take(listed, absent)]
                yield pa.RecordBatch.from_arrays(found, ["doc_id", "document", "text_key", "paths"])

    return docs.select(F.col("doc_id").cast("bigint"), document_key().alias("document"), "text").mapInArrow(
        deal, "doc_id bigint, document bigint, text_key bigint, paths array<bigint>"
    )


def agreeing_twice(meeting: DataFrame) -> DataFrame:
    """The ``text_key`` of texts that meet another one in two first buckets or more.

    Texts that only share a passage mostly meet once, and similar ones nearly
    always in most buckets, so few texts need an exact comparison.
    """
    met = meeting.groupBy("text_key").agg(F.sort_array(F.collect_set("path")).alias("met")).filter(F.size("met") > 1)
    pairs = F.expr("flatten(transform(met, (x, i) -> transform(slice(met, i + 2, size(met)), y -> xxhash64(x, y))))")
    both = met.select("text_key", F.explode(pairs).alias("both"))
    return both.join(both.groupBy("both").count().filter("count > 1"), "both").select("text_key").distinct()


def with_runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key``, ``copies`` and the binary ``runs`` of the texts that ``wanted`` names by key and a document."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"], TEXT_BYTES):
                part = batch.slice(at, len(texts))
                at += len(texts)
                values, bounds = word_runs(texts)
                keys = np.zeros(len(texts), np.int64)
                filled = np.diff(bounds) > 0
                keys[filled] = set_keys(values, bounds[:-1][filled])
                right = np.flatnonzero(filled & (keys == part["text_key"].to_numpy()))
                data = values.astype("<u4")
                runs = [data[bounds[i] : bounds[i + 1]].tobytes() for i in right.tolist()]
                chosen = part.select(["text_key", "copies"]).take(pa.array(right))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(runs, pa.binary())], ["text_key", "copies", "runs"])

    named = docs.select(document_key().alias("document"), "text").join(wanted, "document")
    return named.select("text_key", "copies", "text").mapInArrow(gather, "text_key bigint, copies bigint, runs binary")


def split_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """Deal the members (``path, text_key, runs``) of large buckets by functions sampled for each bucket.

    Returns ``parent, path, text_key`` for each bucket inside a parent.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, key, runs in zip(*(batch[c].to_pylist() for c in ("path", "text_key", "runs")), strict=True):
                values = np.frombuffer(runs, "<u4").astype(np.uint64)
                for f in sampled_functions(path, similarity).tolist():
                    least = least_hashes(values, np.zeros(1, np.int64), f)
                    inner = mixed(least * _ODD + np.uint64(path % 2**64) + np.uint64(f + 1))
                    found.append((path, int(inner.view(np.int64)[0]), key))
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["parent", "path", "text_key"])

    return members.select("path", "text_key", "runs").mapInArrow(deal, "parent bigint, path bigint, text_key bigint")


def in_common(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the lists share; a list holds none twice."""
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, column, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    holds = np.zeros((len(lists), column.max(initial=-1) + 1), np.float32)
    holds[owner[shared], column] = 1
    return holds @ holds.T


def compare(bucket: int, members: list[tuple], apart: bool, similarity: float) -> list[tuple[int, int, int]]:
    """Links within a bucket: each text's key, the least key it is connected to, and its linked documents.

    Members are ``(text_key, copies, runs, buckets, block)``.  A pair counts as
    a link only in the first bucket that both texts share.  With ``apart``, only
    texts of different blocks are compared.
    """
    keys, copies, runs, buckets, block = zip(*members, strict=True)
    sets = [np.frombuffer(r, "<u4") for r in runs]
    sizes, common = np.array([len(s) for s in sets]), in_common(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    if apart:
        linked &= np.not_equal.outer(np.array(block), np.array(block))
    if not linked.any():
        return []
    earlier = in_common([np.array([b for b in own if b < bucket], np.int64) for own in buckets]) > 0
    links = (linked & ~earlier) @ np.array(copies)
    root = np.array(keys)
    while True:  # spread the least key over all that are connected
        near = np.where(linked, root, np.iinfo(np.int64).max).min(1)
        if (near >= root).all():
            break
        root = np.minimum(root, near)
    some = np.flatnonzero(linked.any(1)).tolist()
    return [(keys[i], int(root[i]), int(links[i])) for i in some]


def similar_texts(leaves: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each bucket (``path, text_key``): rows of ``text_key, root, links``."""
    # Repetitions often make the same bucket; its members give it a name, so it is compared once.
    hashed = F.xxhash64("text_key")
    named = leaves.groupBy("path").agg(
        F.xxhash64(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftrightunsigned(hashed, 24))).alias("bucket"),
        F.count("*").alias("size"),
    )
    members = leaves.join(named.filter("size > 1"), "path").select("bucket", "size", "text_key").distinct()
    per_text = members.groupBy("text_key").agg(F.collect_list(F.struct("bucket", "size")).alias("own"))
    rows = per_text.join(texts, "text_key").select(
        "text_key", "copies", "runs", F.col("own.bucket").alias("buckets"), F.inline("own")
    )
    # A large bucket is dealt into blocks, and each two blocks meet in a cell; small ones share cells.
    blocks_of = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = rows.withColumn("n", blocks_of).withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("n")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    cells = F.when(F.col("n") > 1, F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    rows = rows.withColumn("cell", F.coalesce(cells, F.pmod("bucket", F.lit(1 << 12))))

    def compare_cell(cell: pa.Table) -> pa.Table:
        order = pc.sort_indices(cell, [("bucket", "ascending"), ("text_key", "ascending")])
        cell = cell.take(order)
        buckets, found = cell["bucket"].to_numpy(), []
        edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
        for a, b in zip(edges, edges[1:], strict=False):
            part = cell.slice(a, b - a)
            columns = [part[c].to_pylist() for c in ("text_key", "copies", "runs", "buckets", "block", "other")]
            members = {row[0]: row[:5] for row in zip(*columns, strict=True)}  # a repeated row counts once
            apart = any(x != y for x, y in zip(columns[4], columns[5], strict=True))
            found += compare(int(buckets[a]), list(members.values()), apart, similarity)
        keys, roots, links = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({"text_key": pa.array(keys, pa.int64()), "root": pa.array(roots, pa.int64()), "links": pa.array(links, pa.int64())})

    return rows.groupBy("cell").applyInArrow(compare_cell, "text_key bigint, root bigint, links bigint")


def similarity_classes(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Classes of documents whose texts share at least ``similarity`` of their runs of words (Jaccard).

    Returns ``doc_id``, ``class_id`` (the least id among all documents that
    chains of links connect) and ``n_links`` (the other documents that are
    similar to it, copies included), one row per input row.  Null, empty and
    blank texts are similar to none.  Rows may repeat and ids may be null.
    At least ``recall`` of the pairs at the limit are expected to meet in the
    first buckets, and more of those that are more similar.

    Copies are joined by one representative.  A bucket that cannot be split,
    as all its texts are alike, is compared in blocks, so tasks stay bounded.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dealt = first_buckets(docs, similarity, recall).checkpoint()
    known = dealt.filter("text_key is not null")
    texts = known.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        F.min("paths").alias("paths"),
    )
    texts = texts.checkpoint()
    level = texts.select(F.explode("paths").alias("path"), "text_key")
    meeting = level.join(level.groupBy("path").count().filter("count > 1"), "path").checkpoint()
    promising = agreeing_twice(meeting).checkpoint()
    meeting = meeting.join(promising, "text_key", "leftsemi")
    wanted = texts.join(promising, "text_key", "leftsemi").select("text_key", "copies", "document")
    sets = with_runs(docs, wanted).checkpoint()

    leaves = meeting.filter(F.col("count") <= BLOCK).select("path", "text_key")
    large = meeting.filter(F.col("count") > BLOCK)
    for _ in range(MOST_SPLITS):
        if large.isEmpty():
            break
        inner = split_buckets(large.join(sets, "text_key"), similarity).checkpoint()
        sizes = inner.groupBy("parent", "path").count()
        # Where most texts stay together they are alike: the bucket is compared as it is.
        parents = large.groupBy(F.col("path").alias("parent")).agg(F.count("*").alias("whole"))
        alike = parents.join(sizes.groupBy("parent").agg(F.max("count").alias("most")), "parent", "left")
        alike = alike.filter("most is null or 2 * most > whole").select("parent")
        leaves = leaves.unionByName(large.join(alike, large.path == alike.parent, "leftsemi").select("path", "text_key"))
        inner = inner.join(alike, "parent", "leftanti").join(sizes.filter("count > 1").drop("parent"), "path").checkpoint()
        leaves = leaves.unionByName(inner.filter(F.col("count") <= BLOCK).select("path", "text_key"))
        large = inner.filter(F.col("count") > BLOCK).select("path", "text_key", "count")
    found = similar_texts(leaves.unionByName(large.select("path", "text_key")), sets, similarity).checkpoint()

    roots = connected_components(found.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    joined = texts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").join(links, "text_key", "left")
    joined = joined.withColumn("root", F.coalesce("root", "text_key"))
    least = joined.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = joined.join(least, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return dealt.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )
