"""Text quality by a factorisation machine over words, structure and metadata.

A text's features are its hashed words, weighted by the root of their share,
and one indicator per structure statistic for the range it falls in.  Besides a
weight, each feature has a short vector, and a pair of features adds the
product of their vectors.  The sum over all pairs is half the difference of the
squared sum and the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.drawing import draw
from tillroll.llm.units import blocks, cut_units

WORD_BUCKETS = 1 << 16
RANGES = 10
STATISTICS = 11  # as text_statistics gives them, with one of metadata
SHAPE_VALUE = 0.3
TEXT_BLOCK = 3_000_000  # bytes of text whose features are held at a time


@dataclass
class Sparse:
    """Feature lists of many texts: text i has the entries ``bounds[i]:bounds[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def byte_shares(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, characters: bytes) -> np.ndarray:
    chosen = np.zeros(256, np.int32)
    chosen[list(characters)] = 1
    running = np.concatenate([[0], np.cumsum(chosen[data], dtype=np.int64)])
    return (running[starts[1:]] - running[starts[:-1]]) / np.maximum(sizes, 1)


def text_features(texts: pa.StringArray, metadata: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """Word features of each text, and a row of statistics with ``metadata`` (NaN: missing) last."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    sizes = np.diff(starts)
    units = cut_units(texts, b".,;:")
    bucket = (units.keys.view(np.uint64) >> np.uint64(48)).astype(np.int64)[units.codes]
    counts = np.diff(units.bounds)
    pairs, times = np.unique(np.repeat(np.arange(len(texts)), counts) * WORD_BUCKETS + bucket, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * WORD_BUCKETS)
    share = times / np.maximum(np.repeat(counts, np.diff(bounds)), 1)
    most = np.zeros(len(texts))
    np.maximum.at(most, pairs // WORD_BUCKETS, share)
    kinds = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@{}[]=_\\/~^+", b"!?", b"\n", b".,;:")
    statistics = [byte_shares(data, starts, sizes, k) for k in kinds]
    statistics += [np.log1p(counts), sizes / np.maximum(counts, 1), np.diff(bounds) / np.maximum(counts, 1), most]
    words = Sparse(pairs % WORD_BUCKETS, np.sqrt(share).astype(np.float32), bounds)
    return words, np.column_stack([*statistics, np.log1p(metadata)])


@dataclass
class FactorisationMachine:
    """Weights and vectors of the features, and the limits of each statistic's ranges."""

    limits: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def with_shape(self, words: Sparse, statistics: np.ndarray) -> Sparse:
        """Add an indicator per statistic to the words of each text; a missing one has its own."""
        ranges = [np.where(np.isnan(s), RANGES, np.searchsorted(c, s)) for s, c in zip(statistics.T, self.limits, strict=True)]
        shape = WORD_BUCKETS + np.column_stack(ranges) + np.arange(len(ranges)) * (RANGES + 1)
        at = np.repeat(words.bounds[1:], len(ranges))
        index = np.insert(words.index, at, shape.ravel())
        value = np.insert(words.value, at, np.float32(SHAPE_VALUE))
        return Sparse(index, value, words.bounds + np.arange(len(words.bounds)) * len(ranges))

    def sums(self, x: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score before the logistic curve, the summed vectors, and each entry's vector."""
        first, vectors = x.bounds[:-1], self.vectors[x.index] * x.value[:, None]
        total = np.add.reduceat(vectors, first)
        pairs = 0.5 * (np.square(total) - np.add.reduceat(np.square(vectors), first)).sum(1)
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, first) + pairs, total, vectors

    def score(self, x: Sparse) -> np.ndarray:
        return 1 / (1 + np.exp(-self.sums(x)[0].astype(np.float64)))


def rows_of(x: Sparse, rows: np.ndarray) -> Sparse:
    sizes = np.diff(x.bounds)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes) + np.repeat(x.bounds[rows], sizes)
    return Sparse(x.index[at], x.value[at], bounds)


def fit(words: Sparse, statistics: np.ndarray, labels: np.ndarray, factors: int = 8, steps: int = 1200) -> FactorisationMachine:
    """Learn from labelled texts by gradient steps on small batches, scaled per feature."""
    rng = np.random.default_rng(7)
    known = np.nan_to_num(statistics)
    limits = np.quantile(known, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    size = WORD_BUCKETS + statistics.shape[1] * (RANGES + 1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    vectors = rng.normal(0, 0.05, (size, factors)).astype(np.float32)
    model = FactorisationMachine(limits, float(np.log(share / (1 - share))), np.zeros(size, np.float32), vectors)
    x = model.with_shape(words, statistics)
    seen_w, seen_v = np.full(size, 1e-4, np.float32), np.full((size, factors), 1e-4, np.float32)
    batches = max(1, len(labels) // 64)
    for _ in range(-(-steps // batches)):
        for rows in np.array_split(rng.permutation(len(labels)), batches):
            batch = rows_of(x, rows)
            raw, total, own = model.sums(batch)
            error = (1 / (1 + np.exp(-raw)) - labels[rows]).astype(np.float32) / len(rows)
            spread = np.repeat(np.arange(len(rows)), np.diff(batch.bounds))
            touched, place = np.unique(batch.index, return_inverse=True)
            slope = error[spread] * batch.value
            step_w = np.bincount(place, weights=slope) + 1e-5 * model.weights[touched]
            step_v = np.zeros((len(touched), factors), np.float32)
            np.add.at(step_v, place, slope[:, None] * (total[spread] - own))
            step_v += 1e-4 * model.vectors[touched]
            seen_w[touched] += np.square(step_w)
            seen_v[touched] += np.square(step_v)
            model.weights[touched] -= 0.1 * step_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= 0.02 * step_v / np.sqrt(seen_v[touched])
            model.bias -= 0.1 * float(error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: str = "n_chars", most_labels: int = 10_000) -> FactorisationMachine:
    """Fit a model on up to ``most_labels`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows where either is
    null are left out.  Repeated rows of a document count once.  Without any labelled document every score is 0.5.
    """
    drawn = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    drawn = draw(drawn, most_labels, "doc_id", "quality")  # bounded, so it may be broadcast
    rows = docs.select("doc_id", "text", F.col(metadata).cast("double").alias("metadata"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"], TEXT_BLOCK):
                part = batch.slice(at, len(texts))
                at += len(texts)
                words, statistics = text_features(texts, part["metadata"].to_numpy(zero_copy_only=False).astype(float))
                bounds = pa.array(words.bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["quality"].cast(pa.int32()),
                        pa.ListArray.from_arrays(bounds, pa.array(words.index, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(words.value, pa.float32())),
                        pa.array(list(statistics), pa.list_(pa.float64())),
                    ],
                    ["quality", "words", "shares", "statistics"],
                )

    columns = "quality int, words array<int>, shares array<float>, statistics array<double>"
    known = rows.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "text", "quality").agg(F.min("metadata").alias("metadata"))
    known = known.orderBy("doc_id", "quality", F.xxhash64("text"))  # the model depends on the order
    found = known.mapInArrow(extract, columns).toArrow().combine_chunks()
    if not len(found):
        size = WORD_BUCKETS + STATISTICS * (RANGES + 1)
        return FactorisationMachine(np.zeros((STATISTICS, RANGES - 1)), 0.0, np.zeros(size), np.zeros((size, 1)))
    sizes = found["words"].combine_chunks().value_lengths().to_numpy()
    words = Sparse(
        found["words"].combine_chunks().flatten().to_numpy(),
        found["shares"].combine_chunks().flatten().to_numpy(),
        np.concatenate([[0], np.cumsum(sizes)]),
    )
    statistics = found["statistics"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    return fit(words, statistics, found["quality"].to_numpy().astype(float))


def quality_score(text: Column, metadata: Column, model: FactorisationMachine) -> Column:
    """Chance from 0 to 1 that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in batches:
            at = 0
            for block in blocks(texts, TEXT_BLOCK):
                values = known.slice(at, len(block)).to_numpy(zero_copy_only=False).astype(float)
                at += len(block)
                yield pa.array(model.score(model.with_shape(*text_features(block, values))), pa.float64())

    return score(text, metadata.cast("double"))


def score_quality(docs: DataFrame, labels: DataFrame, metadata: str = "n_chars", accept: float = 0.3) -> DataFrame:
    """Score all ``docs`` by a model learned from ``labels``: their columns, ``score`` and ``predicted`` (1: good).

    A document is good from a score of ``accept``.  Texts may be null or empty
    and documents may repeat; each row gets its own score.
    """
    model = train(docs, labels, metadata)
    scored = docs.withColumn("score", quality_score(F.col("text"), F.col(metadata), model))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
