"""Cut batches of texts into units that tokenizers and word statistics share.

A unit is a stretch of text that starts where white space starts (``"The"``,
``" cat"``, ``" sat.\\n"`` ...).  Pre-tokenizers never join characters across
the start of a run of white space, so whatever is worked out for a unit alone
holds wherever it occurs.  Texts repeat their units, so each distinct unit of
a batch is handled once and its result is joined back by code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Units:
    """The units of a batch: every occurrence, a 64-bit key per distinct unit, a code per occurrence."""

    occurrences: pa.StringArray
    keys: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray  # text i has the occurrences bounds[i]:bounds[i + 1]

    @property
    def first(self) -> np.ndarray:
        """An occurrence of each distinct unit."""
        first = np.empty(len(self.keys), np.int64)
        first[self.codes[::-1]] = np.arange(len(self.codes) - 1, -1, -1)
        return first

    def distinct(self) -> pa.StringArray:
        return pc.take(self.occurrences, pa.array(self.first))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` (one per distinct unit, or a row of them) over each text."""
        per_unit = values[self.codes]
        running = np.zeros((len(per_unit) + 1, *per_unit.shape[1:]), per_unit.dtype)
        np.cumsum(per_unit, axis=0, out=running[1:])
        return running[self.bounds[1:]] - running[self.bounds[:-1]]


class SpanKeys:
    """64-bit keys of stretches of bytes: random numbers per byte, times powers of an odd number, summed."""

    def __init__(self):
        rng = np.random.default_rng(20)
        self.of_byte = rng.integers(1, 2**63, 256, np.uint64)
        self.base = rng.integers(1, 2**63, 1, np.uint64) | np.uint64(1)
        self.powers = np.ones(1, np.uint64)

    def of(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sizes = np.diff(edges)
        if sizes.max() > len(self.powers):
            self.powers = np.cumprod(np.repeat(self.base, sizes.max()))
        inside = np.arange(len(data), dtype=np.int32) - np.repeat(edges[:-1], sizes)
        return np.add.reduceat(self.of_byte[data] * self.powers[inside], edges[:-1]).view(np.int64)


_KEYS = SpanKeys()


def blocks(texts: pa.Array, most: int = 8_000_000) -> Iterator[pa.StringArray]:
    """Neighbouring texts of about ``most`` bytes together, to bound the memory that a batch needs.

    Nulls become empty texts.  A longer text is a block of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield texts.slice(at, to - at)
        pa.default_memory_pool().release_unused()
        at = to


def cut_units(texts: pa.StringArray, apart: bytes = b"", single_spaced: bool = False) -> Units:
    """Cut each text before white space that follows a visible character.

    ``apart`` names ASCII marks that a pre-tokenizer always separates from a
    letter before them; texts are cut there too, which leaves fewer distinct
    units.  An empty text has no units.  The cut is left out where the
    character before might itself be white space outside ASCII, which only
    makes a unit longer.  Texts that are ``single_spaced``, with no other white
    space than that, are cut before every space.
    """
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if starts[-1] == starts[0]:
        return Units(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(len(starts), np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]

    blank = (data == 32) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(blank[1:] & (data[:-1] > 32)) + 1
    if not single_spaced:
        wide = data[at - 1] >= 128
        before = at[wide]
        unclear = (data[before - 2] == 0xC2) | np.isin(data[np.maximum(before - 3, 0)], (0xE1, 0xE2, 0xE3))
        at = np.concatenate([at[~wide], before[~unclear]])

    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    if apart:
        marks = np.zeros(256, bool)
        marks[list(apart)] = True
        cut[1:-1] |= ((data[:-1] | 32) - 97 < 26) & marks[data[1:]]
    cut[starts] = True
    edges = np.flatnonzero(cut).astype(np.int32)
    occurrences = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
    coded = pa.array(_KEYS.of(data, edges)).dictionary_encode()
    return Units(occurrences, coded.dictionary.to_numpy(), coded.indices.to_numpy(), np.searchsorted(edges, starts))


class Remembered:
    """Results by unit, kept over the batches and tasks of a worker and dropped when too many."""

    def __init__(self, work_out: Callable[[pa.Array], pa.Array], most: int = 500_000):
        self.work_out, self.most = work_out, most
        self.keys = np.zeros(0, np.int64)
        self.results = None

    def of(self, units: Units) -> pa.Array:
        """The result of each distinct unit."""
        if len(self.keys) + len(units.keys) > self.most:
            self.keys, self.results = self.keys[:0], None
        found = pc.index_in(pa.array(units.keys), value_set=pa.array(self.keys))
        at = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.keys) + np.arange(len(new))
            self.keys = np.concatenate([self.keys, units.keys[new]])
            results = self.work_out(pc.take(units.occurrences, pa.array(units.first[new])))
            self.results = results if self.results is None else pa.concat_arrays([self.results, results])
        return pc.take(self.results, pa.array(at))
