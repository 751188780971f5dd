"""Byte pair encoding of many words at once by replaying the merges in order.

The words lie in one array of symbols.  An inverted index leads from the rank
of a mergeable pair to the positions where it occurs.  Ranks are applied in
order, each to all of its positions together, and only the pairs next to a
merged position are looked up again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NO_MERGE = np.int32(2**31 - 1)


def starts_run(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def without_repeats(positions: np.ndarray) -> np.ndarray:
    positions = np.sort(positions)
    return positions[starts_run(positions)]


class MergeReplay:
    """Applies the merges of a vocabulary to many words at a time.

    ``merges`` maps a pair of ids to the rank of its merge, and ``merged`` maps
    that rank to the id of the joined token.
    """

    def __init__(self, merges: dict[tuple[int, int], int], merged: np.ndarray):
        ranks = {(left << 32) | right: rank for (left, right), rank in merges.items()}
        self.pairs = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[p] for p in self.pairs.tolist()], np.int32)
        self.merged = merged

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair joined together, or ``_NO_MERGE``."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NO_MERGE)

    def replay(self, symbols: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Ids of each word, from its first symbols; ``sizes`` counts them and none is 0."""
        ends, n = np.cumsum(sizes), len(symbols)
        after = np.arange(1, n + 1, dtype=np.int32)  # position of the next symbol of the word; n: none
        after[ends - 1] = n
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[ends - sizes] = -1
        alive, chosen = np.ones(n, bool), np.zeros(n, bool)
        rank_at = np.full(n, _NO_MERGE)  # rank of the pair that starts at a position
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def look_up(at: np.ndarray) -> None:
            following = after[at]
            whole = following < n
            rank_at[at[~whole]] = _NO_MERGE
            at, following = at[whole], following[whole]
            rank_at[at] = found = self.pair_ranks(symbols[at], symbols[following])
            at, found = at[found != _NO_MERGE], found[found != _NO_MERGE]
            if len(at):
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                first = np.flatnonzero(starts_run(found))
                for rank, positions in zip(found[first].tolist(), np.split(at, first[1:]), strict=True):
                    if rank not in index:
                        heapq.heappush(waiting, rank)
                    index[rank].append(positions)

        look_up(np.arange(n, dtype=np.int32))
        while waiting:
            rank = heapq.heappop(waiting)
            at = without_repeats(np.concatenate(index.pop(rank)))
            while len(at := at[alive[at] & (rank_at[at] == rank)]):
                chosen[at] = True  # of overlapping pairs, as in "aaa", the left one goes first
                now = at[(before[at] < 0) | ~chosen[before[at]]]
                chosen[at] = False
                gone = after[now]
                symbols[now] = self.merged[rank]
                alive[gone] = False
                after[now] = after[gone]
                inner = after[now] < n
                before[after[now][inner]] = now[inner]
                left = before[now]
                look_up(without_repeats(np.concatenate([now, left[left >= 0]])))
        kept = np.concatenate([[0], np.cumsum(alive)])
        return pa.ListArray.from_arrays(pa.array(kept[np.concatenate([[0], ends])], pa.int32()), pa.array(symbols[alive]))


def joined(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Join neighbouring lists: result i holds the values of ``lists[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pc.take(lists.offsets, pa.array(bounds)), lists.values)
