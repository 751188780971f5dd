"""Language identification by a bidirectional recurrent network over bytes.

Gated recurrent units read each word forwards and backwards, and every byte
gets a probability per language from both states.  A document's probability is
the mean over its bytes.  The state starts anew with each word, so a word that
a worker has met before need not be read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.drawing import draw
from tillroll.llm.units import Remembered, blocks, cut_units

HIDDEN = 16
WINDOW = 24  # bytes read at a time; longer words are read in several windows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def byte_windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each window (rows padded with 0), its length, and the word it belongs to."""
    words = pc.cast(words, pa.binary())
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    parts = np.maximum(-(-sizes // WINDOW), 1)
    word = np.repeat(np.arange(len(words)), parts)
    start = (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
    length = np.clip(sizes[word] - start, 0, WINDOW)
    at = (np.cumsum(sizes) - sizes)[word] + start
    inside = np.arange(WINDOW) < length[:, None]
    symbols = np.zeros((len(word), WINDOW), np.uint8)
    symbols[inside] = data[(at[:, None] + np.arange(WINDOW))[inside]]
    return symbols, length, word


class Direction:
    """A layer of gated recurrent units; gates are ordered update, reset, candidate."""

    def __init__(self, rng: np.random.Generator):
        self.of_byte = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.recurrent = (rng.normal(0, 1, (HIDDEN, 3 * HIDDEN)) / np.sqrt(HIDDEN)).astype(np.float32)

    def read(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte, and what the way back needs; windows come longest first."""
        states = np.zeros((WINDOW, len(length), HIDDEN), np.float32)
        before, steps = np.zeros((len(length), HIDDEN), np.float32), []
        for t in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -t))  # windows that have a byte here
            state, given = before[:n], self.of_byte[symbols[:n, t]]
            carried = state @ self.recurrent
            gates = sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
            before = state + update * (candidate - state)
            states[t, :n] = before
            steps.append((n, state, carried[:, 2 * HIDDEN :], update, reset, candidate))
        return states, steps

    def back(self, symbols: np.ndarray, steps: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both tables, from those of the states, through time."""
        of_byte, recurrent = np.zeros_like(self.of_byte), np.zeros_like(self.recurrent)
        later = np.zeros(slopes.shape[1:], np.float32)
        for t in range(len(steps) - 1, -1, -1):
            n, state, carried, update, reset, candidate = steps[t]
            slope = slopes[t, :n] + later[:n]
            inner = slope * update * (1 - candidate**2)
            gates = np.concatenate(
                [slope * (candidate - state) * update * (1 - update), inner * carried * reset * (1 - reset), inner], 1
            )
            np.add.at(of_byte, symbols[:n, t], gates)
            gates[:, 2 * HIDDEN :] *= reset
            recurrent += state.T @ gates
            later[:n] = slope * (1 - update) + gates @ self.recurrent.T
        return of_byte, recurrent


@dataclass
class LanguageNetwork:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    output: np.ndarray  # both states and a constant, to the languages

    def label(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of each language at every byte: windows, bytes, languages."""
        turned = np.take_along_axis(symbols, np.maximum(length[:, None] - 1 - np.arange(WINDOW), 0), 1)
        ahead, steps = self.forwards.read(symbols, length)
        behind, steps_back = self.backwards.read(turned, length)
        place = np.maximum(length[:, None] - 1 - np.arange(WINDOW), 0)
        rows = np.arange(len(length))[:, None]
        both = np.concatenate([ahead.transpose(1, 0, 2), behind[place, rows], np.ones((*symbols.shape, 1), np.float32)], 2)
        raw = both @ self.output
        chance = np.exp(raw - raw.max(2, keepdims=True))
        return chance / chance.sum(2, keepdims=True), (both, turned, place, steps, steps_back)

    def word_sums(self, words: pa.Array) -> pa.Array:
        """Per word, the summed probabilities of its bytes and their number."""
        symbols, length, word = byte_windows(words)
        order = np.argsort(-length, kind="stable")
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for rows in np.array_split(order, max(1, len(order) // 8192)):
            chance, _ = self.label(symbols[rows], length[rows])
            inside = np.arange(WINDOW) < length[rows][:, None]
            np.add.at(sums[:, :-1], word[rows], (chance * inside[:, :, None]).sum(1))
            np.add.at(sums[:, -1], word[rows], length[rows])
        return pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), sums.shape[1])


def fit(words: pa.Array, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 512) -> LanguageNetwork:
    """Learn from words of documents in known languages by backpropagation through time."""
    rng = np.random.default_rng(3)
    output = rng.normal(0, 0.1, (2 * HIDDEN + 1, len(languages))).astype(np.float32)
    net = LanguageNetwork(languages, Direction(rng), Direction(rng), output)
    tables = [net.forwards.of_byte, net.forwards.recurrent, net.backwards.of_byte, net.backwards.recurrent, output]
    mean, spread = [np.zeros_like(t) for t in tables], [np.zeros_like(t) for t in tables]
    symbols, length, word = byte_windows(words)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(length), batch)
        rows = rows[np.argsort(-length[rows], kind="stable")]
        chance, (both, turned, place, ahead, behind) = net.label(symbols[rows], length[rows])
        inside = (np.arange(WINDOW) < length[rows][:, None])[:, :, None]
        error = chance.copy()
        np.put_along_axis(error, labels[word[rows]][:, None, None], np.take_along_axis(error, labels[word[rows]][:, None, None], 2) - 1, 2)
        error = (error * inside / max(inside.sum(), 1)).astype(np.float32)
        states = error @ output.T
        later = np.zeros((WINDOW, len(rows), HIDDEN), np.float32)
        np.add.at(later, (place, np.arange(len(rows))[:, None]), states[:, :, HIDDEN : 2 * HIDDEN] * inside)
        slopes = [
            *net.forwards.back(symbols[rows], ahead, states[:, :, :HIDDEN].transpose(1, 0, 2)),
            *net.backwards.back(turned, behind, later),
            np.tensordot(both, error, ((0, 1), (0, 1))),
        ]
        for table, slope, m, s in zip(tables, slopes, mean, spread, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            table -= 0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def train(docs: DataFrame, most_documents: int = 1500, most_words: int = 100_000) -> LanguageNetwork | None:
    """Learn from words of up to ``most_documents`` documents with ``text`` and ``lang``, drawn by a hash.

    At most ``most_words`` of their words are used.  Returns None if there is no such document.
    """
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    drawn = draw(known, most_documents, "doc_id", "lang")
    words = drawn.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
    words = words.filter(F.col("word").rlike(r"\p{L}")).orderBy(F.xxhash64("word", "lang")).limit(most_words).toArrow()
    if not len(words):
        return None
    coded = words["lang"].combine_chunks().dictionary_encode()
    return fit(words["word"].combine_chunks(), coded.indices.to_numpy(), coded.dictionary.to_pylist())


def identify_language(docs: DataFrame, net: LanguageNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and its mean probability ``score`` to every row of ``docs``.

    A text that is null or has no letter is ``und`` with a score of 0, and so is
    every text if there is no network.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, known = pa.array(net.languages), Remembered(lambda words: net.word_sums(pc.utf8_trim_whitespace(words)))
        for texts in batches:
            for block in blocks(pc.utf8_lower(texts), 3_000_000):
                units, sums = cut_units(block, b".,;:!?"), np.zeros((0, len(names) + 1))
                if len(units.keys):
                    sums = known.of(units).flatten().to_numpy().reshape(-1, len(names) + 1).astype(np.float64)
                totals = units.totals(sums)
                chance = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
                best = pc.take(names, pa.array(chance.argmax(1)))
                yield pa.StructArray.from_arrays([best, pa.array(np.minimum(chance.max(1), 1.0))], ["lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = none if net is None else F.when(letters, predict("text")).otherwise(none)
    return docs.withColumn("_found", found).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}
    ).drop("_found")
