"""Exact Jaccard similarity between the passages of two regions, given as arrays of shingles."""

from itertools import groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanbook.llm import arrays
from loanbook.llm.passage_candidates import PassageRules

Span = tuple[int, int]

# Number of passages compared per batch, which bounds memory use for very long duplicates.
_PASSAGE_BATCH_SIZE = 1 << 14
# Maximum number of matrix cells worth computing for a tighter upper bound.
_BOUND_CELLS = 1 << 20


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, rules: PassageRules
) -> list[Span]:
    """Return the word ranges of ``target`` covered by passages similar to one in ``source``.

    Each passage is compared with the source after aligning on its first and on its last shared
    shingle. Shingles repeated in the source are matched occurrence by occurrence. Longer passages
    are compared whole, since one can be similar even if none of its minimum-length passages is.
    """
    if np.array_equal(target, source):
        return [(0, len(target) + rules.shingle_words - 1)]
    target_order = target.argsort(kind="stable")
    source_order = source.argsort(kind="stable")
    sorted_target = target[target_order]
    sorted_source = source[source_order]
    first_match = sorted_source.searchsorted(sorted_target)
    match_counts = sorted_source.searchsorted(sorted_target, "right") - first_match
    if 100 * np.count_nonzero(match_counts) < rules.min_percent * rules.width:
        return []

    in_target = (
        sorted_target.take(sorted_target.searchsorted(sorted_source), mode="clip")
        == sorted_source
    )
    target_counter = _RegionShingleCounter(target, target_order, match_counts > 0)
    source_counter = _RegionShingleCounter(source, source_order, in_target)
    occurrence_idx = np.arange(len(target)) - sorted_target.searchsorted(sorted_target)
    source_positions = np.empty(len(target), np.int64)
    source_positions[target_order] = source_order.take(
        first_match + occurrence_idx % np.maximum(match_counts, 1), mode="clip"
    )
    (shared,) = target_counter.is_shared.nonzero()
    shift = source_positions[shared] - shared
    spans = _match_min_length_passages(
        target_counter, source_counter, shared, shift, rules
    )
    if filter_uncovered_spans(upper_bound_spans(shared, rules), spans):
        spans = _with_longer_passages(
            spans, target_counter, source_counter, shared, shift, rules
        )
    return spans


class _RegionShingleCounter:
    """Counts distinct shingles in ranges of a region, and those shared with another region."""

    def __init__(
        self, shingles: np.ndarray, order: np.ndarray, is_shared: np.ndarray
    ) -> None:
        """``order`` is the stable argsort of ``shingles``; ``is_shared`` is given in that order."""
        self.shingles = shingles
        self._previous = previous_occurrences(shingles, order)
        self.is_shared = np.empty(len(shingles), bool)
        self.is_shared[order] = is_shared

    def between(self, start: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(start, ends.max())
        last_idx = ends - (start + 1)
        is_first = self._previous[segment] < start
        return (
            is_first.cumsum()[last_idx],
            (is_first & self.is_shared[segment]).cumsum()[last_idx],
        )

    def repeats(
        self, starts: np.ndarray, width: int, among: np.ndarray | bool = True
    ) -> np.ndarray:
        """Count duplicate shingles within each passage, at the positions selected by ``among``."""
        (positions,) = ((self._previous >= 0) & among).nonzero()
        positions = positions[positions - self._previous[positions] < width]
        prev_positions = np.sort(self._previous[positions])
        return positions.searchsorted(starts + width) - prev_positions.searchsorted(
            starts
        )


def _min_intersection_size(
    target_size: np.ndarray, source_size: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return the intersection size that sets of these sizes need to meet the similarity threshold."""
    return -(
        -rules.min_percent * (target_size + source_size) // (100 + rules.min_percent)
    )


def _match_min_length_passages(
    target_counter: _RegionShingleCounter,
    source_counter: _RegionShingleCounter,
    shared: np.ndarray,
    shift: np.ndarray,
    rules: PassageRules,
) -> list[Span]:
    """Return the spans covered by similar minimum-length passages.

    ``shared + shift`` gives the source positions. Counts suffice if a passage's shared shingles are
    too few or all aligned with their matches. Only the rest are sorted with their source passage.
    """
    target = target_counter.shingles
    source = source_counter.shingles
    width = rules.width
    prefix_counts = arrays.lengths_to_offsets(target_counter.is_shared)
    (starts,) = (
        100 * (prefix_counts[width:] - prefix_counts[:-width])
        >= rules.min_percent * width
    ).nonzero()
    if not len(starts):
        return []
    first = prefix_counts[starts]
    last = prefix_counts[starts + width] - 1
    alignment_ids = arrays.run_starts(shift).cumsum()
    is_aligned = alignment_ids[first] == alignment_ids[last]
    target_size = width - target_counter.repeats(starts, width)
    target_shared = (
        last
        - first
        + 1
        - target_counter.repeats(starts, width, target_counter.is_shared)
    )
    is_similar = np.zeros(len(starts), bool)
    is_pending = np.ones(len(starts), bool)
    for anchor in (first, last):
        shifted_starts = starts + shift[anchor]
        source_starts = np.minimum(np.maximum(shifted_starts, 0), len(source) - width)
        source_size = width - source_counter.repeats(source_starts, width)
        min_intersection = _min_intersection_size(target_size, source_size, rules)
        is_candidate = is_pending & (target_shared >= min_intersection)
        is_similar |= is_candidate & is_aligned & (shifted_starts == source_starts)
        (unverified,) = (is_candidate & ~is_similar).nonzero()
        for batch_start in range(0, len(unverified), _PASSAGE_BATCH_SIZE):
            batch = unverified[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            offsets = np.arange(width)
            passages = (
                target[starts[batch, None] + offsets],
                source[source_starts[batch, None] + offsets],
            )
            intersection_size = (
                target_size[batch]
                + source_size[batch]
                - _set_sizes(np.hstack(passages))
            )
            is_similar[batch] = intersection_size >= min_intersection[batch]
        is_pending = ~is_similar & (shift[first] != shift[last])
        if not is_pending.any():
            break
    spans = merge_spans(
        shared[first[is_similar]], shared[last[is_similar]] + rules.shingle_words
    )
    return [(start, end) for start, end in spans if end - start >= rules.min_words]


def _with_longer_passages(
    spans: list[Span],
    target_counter: _RegionShingleCounter,
    source_counter: _RegionShingleCounter,
    shared: np.ndarray,
    shift: np.ndarray,
    rules: PassageRules,
) -> list[Span]:
    """Add the longest similar passage from the start of each matching run to the end of any run.

    Extending to a run's endpoints never lowers the similarity, so other bounds need no check. The
    two runs may have different shifts, for example where words were inserted or deleted.
    """
    target = target_counter.shingles
    source = source_counter.shingles
    min_percent = rules.min_percent
    starts, ends, shifts = _matching_runs(target, source, shared, shift)
    start_scores, end_scores = (
        100 * shared.searchsorted(bounds) - min_percent * bounds
        for bounds in (starts, ends)
    )
    word_ends = ends + rules.shingle_words - 1
    source_ends = ends + shifts
    max_end = word_ends.max()
    for start, source_start, start_score in np.transpose(
        [starts, starts + shifts, start_scores]
    ).tolist():
        covered_end = max(
            (end for span_start, end in spans if span_start <= start), default=0
        )
        min_end = max(covered_end + 1, start + rules.min_words)
        if min_end > max_end:
            break
        (eligible_runs,) = (
            (word_ends >= min_end)
            & (source_ends > source_start)
            & (end_scores >= start_score)
        ).nonzero()
        if not len(eligible_runs):
            continue
        target_size, target_shared = target_counter.between(start, ends[eligible_runs])
        source_size, source_shared = source_counter.between(
            source_start, source_ends[eligible_runs]
        )
        min_intersection = _min_intersection_size(target_size, source_size, rules)
        (candidates,) = (
            np.minimum(target_shared, source_shared) >= min_intersection
        ).nonzero()
        for idx in candidates[(-ends[eligible_runs[candidates]]).argsort()]:
            run = eligible_runs[idx]
            passages = (
                target[start : ends[run]],
                source[source_start : source_ends[run]],
            )
            union_size = np.count_nonzero(
                arrays.run_starts(np.sort(np.concatenate(passages)))
            )
            if (
                target_size[idx] + source_size[idx] - union_size
                >= min_intersection[idx]
            ):
                spans = merge_spans(*np.transpose([*spans, (start, word_ends[run])]))
                break
    return spans


def _matching_runs(
    target: np.ndarray, source: np.ndarray, shared: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return the start, end and shift of each maximal exact match containing a shared position."""
    is_run_start = arrays.run_starts(shared - np.arange(len(shared)), shift)
    matches = sorted(zip(shift[is_run_start].tolist(), shared[is_run_start].tolist()))
    runs = set()
    for run_shift, group in groupby(matches, lambda match: match[0]):
        low = max(0, -run_shift)
        high = min(len(target), len(source) - run_shift)
        match_mask = (
            target[low:high] == source[low + run_shift : high + run_shift]
        ).tobytes() + b"\0"
        for _, position in group:
            start = match_mask.rfind(0, 0, position - low) + 1
            end = match_mask.find(0, position - low)
            runs.add((low + start, low + end, run_shift))
    return np.transpose(sorted(runs))


def upper_bound_spans(shared: np.ndarray, rules: PassageRules) -> list[Span]:
    """Return the widest word ranges similar passages could cover, given shared shingle positions."""
    scores = 100 * np.arange(len(shared)) - rules.min_percent * shared
    suffix_max = np.maximum.accumulate(scores[::-1])
    last = shared[::-1][np.searchsorted(suffix_max, scores - (100 - rules.min_percent))]
    is_long_enough = last - shared + 1 >= rules.width
    return merge_spans(
        shared[is_long_enough], last[is_long_enough] + rules.shingle_words
    )


def previous_occurrences(
    shingles: np.ndarray, order: np.ndarray | None = None
) -> np.ndarray:
    """Return each shingle's previous position, or -1 if none. ``order`` is their stable argsort."""
    order = shingles.argsort(kind="stable") if order is None else order
    sorted_shingles = shingles[order]
    previous = np.full(len(shingles), -1)
    (duplicate_idx,) = (sorted_shingles[1:] == sorted_shingles[:-1]).nonzero()
    previous[order[duplicate_idx + 1]] = order[duplicate_idx]
    return previous


def refine_by_distinct_shingles(
    span: Span, shared: np.ndarray, previous: np.ndarray, rules: PassageRules
) -> list[Span]:
    """Tighten a span from :func:`upper_bound_spans` by counting each repeated shingle once.

    In repetitive text, one shingle fills most positions but is a small part of a passage's set.
    ``previous`` is the result of :func:`previous_occurrences` for the whole region.
    """
    width, min_percent, low, high = rules.width, rules.min_percent, *span
    high -= rules.shingle_words - 1
    if 100 * np.count_nonzero(previous[low:high] < low) >= min_percent * (high - low):
        return [span]
    low = max(low - width, 0)
    high = min(high + width, len(previous))
    shared = shared[(low <= shared) & (shared < high)] - low
    previous = previous[low:high] - low
    run_offsets = arrays.run_offsets(shared - np.arange(len(shared)))
    if max(len(run_offsets), width) * len(previous) > _BOUND_CELLS:
        return [span]
    positions = np.arange(len(previous))
    weights = np.full(len(previous), -min_percent)
    weights[shared] = 100 - min_percent

    windows = sliding_window_view(positions, width)
    meets_threshold = (
        np.sum(weights[windows] * (previous[windows] < windows[:, :1]), axis=1) >= 0
    )
    first, stop = np.searchsorted(
        shared, np.flatnonzero(meets_threshold) + [[0], [width]]
    )
    is_dense = 100 * (stop - first) >= max(min_percent * width, 1)

    starts = shared[run_offsets[:-1], None]
    ends = shared[run_offsets[1:] - 1]
    scores = np.cumsum(weights * ((previous < starts) & (positions >= starts)), axis=1)[
        :, ends
    ]
    max_ends = np.where((scores >= 0) & (ends - starts + 1 >= width), ends, -1).max(
        axis=1
    )

    starts = np.append(shared[first[is_dense]], starts[max_ends >= 0]) + low
    ends = (
        np.append(shared[stop[is_dense] - 1], max_ends[max_ends >= 0])
        + low
        + rules.shingle_words
    )
    spans = merge_spans(np.clip(starts, *span), np.clip(ends, *span))
    return [(start, end) for start, end in spans if end - start >= rules.min_words]


def filter_uncovered_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    return [
        (start, end)
        for start, end in spans
        if not any(low <= start and end <= high for low, high in covering_spans)
    ]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[Span]:
    return list(zip(*(bounds.tolist() for bounds in arrays.merge_ranges(starts, ends))))


def _set_sizes(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)
