"""A suffix array over word ids, with vectorised search for many test suffixes at once.

Id 0 is a sentinel that terminates a suffix. It separates texts and replaces every word that does
not appear in any test text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanbook.llm.arrays import run_starts


class Matches(NamedTuple):
    """The first ``length`` words at ``tests[i]`` match suffix array range ``low[i]:high[i]``."""

    length: int
    tests: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Return the positions of all non-zero ids in suffix order, using prefix doubling."""
    order = np.flatnonzero(ids)
    sentinels = np.flatnonzero(ids == 0)
    next_sentinel = np.repeat(sentinels, np.diff(sentinels, prepend=-1))
    rank = np.zeros(len(ids), np.int64)
    active = np.arange(len(order))
    keys = ids[order].astype(np.int64)
    depth = 1
    while len(active):
        key_order = np.argsort(keys)
        suffixes = order[active] = order[active[key_order]]
        is_first = run_starts(keys[key_order])
        rank[suffixes] = 1 + np.maximum.accumulate(np.where(is_first, active, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True)) & (
            suffixes + depth <= next_sentinel[suffixes]
        )
        active = active[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth *= 2
    return order


def search(
    ids: np.ndarray, order: np.ndarray, test_ids: np.ndarray
) -> Iterator[Matches]:
    """Yield the match ranges of all test suffixes, adding one word at a time until none match."""

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = ids[order[middle] + length] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    length, positions = 0, np.flatnonzero(test_ids)
    low, high = np.zeros(len(positions), np.int64), np.full(len(positions), len(order))
    while len(positions):
        next_ids = test_ids[positions + length]
        low = lower_bound(next_ids, low, high)
        high = lower_bound(next_ids + 1, low, high)
        has_match = (low < high) & (next_ids > 0)
        length, positions, low, high = (
            length + 1,
            positions[has_match],
            low[has_match],
            high[has_match],
        )
        yield Matches(length, positions, low, high)
