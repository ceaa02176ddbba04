"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor, about half of all) are sorted by byte
comparison. The order of the remaining L-type suffixes is induced from them in a single pass over
the first-byte buckets. The text is treated as zero-padded past its end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanbook.llm import arrays


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions in ``text`` (bytes), sorted by their first ``depth`` bytes."""
    s_type = np.flatnonzero(_smaller_than_successor(text))
    prefixes = sliding_window_view(np.pad(text, (0, depth)), depth)[s_type]
    return _induce(
        text, s_type[np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")]
    )


def adjacent_common_prefixes(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array for ``order``, capped at ``depth`` bytes.

    Each entry compares a suffix with the one before it in ``order``.
    """
    chunks = arrays.sliding_uint64_view(np.pad(text, (0, depth + 8))).copy()
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = depth
    active = np.arange(1, len(order))
    previous = order[:-1]
    current = order[1:]
    for offset in range(0, depth, 8):
        xor = chunks[offset:][previous] ^ chunks[offset:][current]
        is_equal = xor == 0
        mismatches = xor[~is_equal]
        trailing_zeros = np.bitwise_count(~mismatches & (mismatches - 1))
        lcp[active[~is_equal]] = offset + trailing_zeros.astype(np.int64) // 8
        active = active[is_equal]
        previous = previous[is_equal]
        current = current[is_equal]
    return np.minimum(lcp, depth)


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose leading byte run is followed by a larger byte."""
    run_offsets = arrays.run_offsets(text)
    run_values = text[run_offsets[:-1]]
    return np.repeat(run_values < np.append(run_values[1:], 0), np.diff(run_offsets))


def _induce(text: np.ndarray, s_type: np.ndarray) -> np.ndarray:
    """Induce the full suffix array from the sorted ``s_type`` suffixes.

    Within a bucket, L-type suffixes come first, ordered by their successors. Those successors
    appear earlier in the array, so each sorted part queues its predecessors in their own buckets.
    """
    bounds = np.searchsorted(text[s_type], np.arange(257))
    queues = {byte: [s_type[:0]] for byte in np.flatnonzero(np.bincount(text)).tolist()}
    if len(text):
        queues[text[-1]].append(np.array([len(text) - 1]))
    buckets = [s_type[:0]]
    for byte, queue in queues.items():
        parts = [np.concatenate(queue)]
        while len(previous := parts[-1][parts[-1] > 0] - 1):
            parts.append(previous[text[previous] == byte])
        bucket = np.concatenate([*parts, s_type[bounds[byte] : bounds[byte + 1]]])
        buckets.append(bucket)

        previous = bucket[bucket > 0] - 1
        previous = previous[text[previous] > byte]
        previous = previous[np.argsort(text[previous], kind="stable")]
        runs = arrays.run_offsets(text[previous]).tolist()
        for target_byte, start, end in zip(
            text[previous[runs[:-1]]].tolist(), runs, runs[1:]
        ):
            queues[target_byte].append(previous[start:end])
    return np.concatenate(buckets)
