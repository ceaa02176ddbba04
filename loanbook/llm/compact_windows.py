"""Compact windows: all long subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, a node is the smallest hash of its subtree's range.
So every subsequence that lies in that range and includes the node has the node's hash as its
min-hash. A text of n tokens has n * n / 2 subsequences, but only about 2 * n / width nodes whose
range is at least ``width`` long (Feng and Deng, 2021; Peng, Wang and Deng, 2023).
"""

from typing import NamedTuple

import numpy as np

# An odd multiplier and its inverse modulo 2**32. Breaking ties by position * multiplier keeps the
# tree as shallow for repetitive text as for any other.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Windows(NamedTuple):
    """The subsequences of ``left:right`` that include ``centre``, in the text at index ``text``."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Find the tree nodes spanning at least ``width`` tokens, breadth-first across all texts.

    Returned positions index into ``hashes``. Only the high 32 bits of each hash are compared.
    """
    keys = np.append(hashes & ~_LOW_32_MASK, _LOW_32_MASK)
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys[:-1] |= positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)

    text_ids = np.arange(len(offsets) - 1)
    ranges = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide_enough := ranges[:, 1] - ranges[:, 0] >= width).any():
        text_ids = text_ids[is_wide_enough]
        ranges = ranges[is_wide_enough]
        min_keys = np.minimum.reduceat(keys, ranges.ravel())[::2]
        centre = offsets[text_ids] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        left, right = ranges.T
        levels.append(np.stack([text_ids, left, centre, right]))
        text_ids = np.repeat(text_ids, 2)
        ranges = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return Windows(*np.concatenate(levels, axis=1))
