"""Segment texts so that identical byte windows fall in segments with the same signature.

A window's anchor is its minimizer (Roberts et al., 2004): the k-gram with the smallest hash, which
depends only on the window's contents. Adjacent windows usually share an anchor, and each such run
of windows forms a segment.
"""

from typing import NamedTuple

import numpy as np

from loanbook.llm import arrays

# Windows per chunk: small enough to fit in the CPU cache and to index with 16 bits.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)
MIN_WINDOW, MAX_WINDOW = 8, _STRIDE
# Periodic text repeats one anchor indefinitely, so cap its segments at about this many windows.
_MAX_RUN = 1024


class Segments(NamedTuple):
    """Parallel arrays of segments: the windows starting in ``start:stop`` of ``texts[text]``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    signature: np.ndarray
    # Whether the anchor occurs more than once, in which case windows may repeat in the segment.
    periodic: np.ndarray


def segments(texts: list[bytes], window: int) -> Segments:
    """Group the sliding windows of each text into segments, in order."""
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(b"".join([*texts, bytes(window)]), np.uint8)
    chunk_runs = [
        _anchor_runs(data, offset, window)
        for offset in range(0, offsets[-1] + 1, _STRIDE)
    ]
    run_starts, signatures = (np.concatenate(column) for column in zip(*chunk_runs))

    # Runs are computed over the concatenated texts, so clip them to each text's own windows.
    eligible_ids = np.flatnonzero(np.diff(offsets) >= window)
    begins = offsets[eligible_ids]
    ends = offsets[eligible_ids + 1] - window + 1
    first_runs = arrays.parent_indices_at(run_starts, begins)
    run_counts = np.searchsorted(run_starts, ends) - first_runs
    runs = arrays.expand_ranges(first_runs, run_counts)
    text_ids = np.repeat(eligible_ids, run_counts)
    start = np.maximum(run_starts[runs] - offsets[text_ids], 0)
    stop = np.minimum(
        np.append(run_starts, len(data))[runs + 1], np.repeat(ends, run_counts)
    )
    stop -= offsets[text_ids]

    anchor_offsets = arrays.run_offsets(text_ids, signatures[runs])
    position_in_run = start - np.repeat(
        start[anchor_offsets[:-1]], np.diff(anchor_offsets)
    )
    segment_offsets = arrays.run_offsets(
        text_ids, signatures[runs], position_in_run // _MAX_RUN
    )
    first = segment_offsets[:-1]
    last = segment_offsets[1:] - 1
    signature = signatures[runs[first]].view(np.int64)
    return Segments(text_ids[first], start[first], stop[last], signature, last > first)


def _anchor_runs(
    data: np.ndarray, offset: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor hash of each run in one chunk of windows."""
    chunk = data[offset : offset + _STRIDE + window - 1]
    hashes = arrays.mix64(arrays.sliding_uint64_view(chunk))
    width = 8
    while 4 * width <= window:
        hashes = (
            hashes[:-width] * (arrays.GOLDEN_GAMMA + np.uint64(width)) + hashes[width:]
        )
        width *= 2
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - width + 1 - span):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    run_starts = np.flatnonzero(arrays.run_starts(min_keys))
    return offset + run_starts, hashes[min_keys[run_starts] & _POSITION_MASK]
