"""Exact substring deduplication: remove long substrings that occurred earlier in the corpus.

A corpus-wide suffix array would not fit on one machine, so the work is sharded by content:

1. Split texts into segments by anchor. Identical windows have identical anchors, so a segment with
   a unique anchor cannot contain a duplicate. This step shuffles only signatures.
2. Deduplicate the candidate segments, keeping the earliest occurrence, and shuffle them by anchor.
3. Build a suffix array per shard with a two-stage sort. Adjacent suffixes that share a prefix of a
   full window are duplicate windows, and only the first occurrence counts as original.
4. Remove the bytes covered by candidate windows that are not first occurrences.

Hashes are used only for partitioning. Windows are compared byte by byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InvalidSettings
from loanbook.llm import anchors, arrays
from loanbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    distinct_documents,
    with_document_key,
    find_duplicate_signatures,
    store,
    store_small,
)
from loanbook.llm.texts import split_batches, text_udf
from loanbook.llm.two_stage_sort import adjacent_common_prefixes, suffix_array
from loanbook.operators.joins import broadcast_if_small

WINDOW = 100
HOT_SEGMENT_THRESHOLD = 2048
_SHARD_BYTES = 1 << 18
_RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"


def remove_exact_repeats(
    docs: DataFrame, window: int = WINDOW, skew_threshold: int = HOT_SEGMENT_THRESHOLD
) -> DataFrame:
    """Remove duplicate substrings from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte is removed if it is part of a sequence of ``window`` UTF-8 bytes that also starts earlier
    in the same document or in one with a smaller id. Spans are maximal, have ``start`` and
    exclusive ``end`` byte offsets, and may split a character. An anchor with more than
    ``skew_threshold`` distinct segments is spread across tasks, which does not affect the result.

    Null text is treated as empty, and text shorter than a window is unchanged. Null and duplicate
    ids are handled as in ``frames.with_document_key``: duplicate rows get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    if not anchors.MIN_WINDOW <= window <= anchors.MAX_WINDOW:
        raise InvalidSettings(
            f"window must be from {anchors.MIN_WINDOW} to {anchors.MAX_WINDOW}"
        )
    keyed_df = with_document_key(docs)
    texts_df = distinct_documents(keyed_df.select(*DOC_KEY, "text"))
    signatures_df = find_duplicate_signatures(
        texts_df, partial(_compute_anchor_signatures, window), "start int, stop int"
    )
    candidates_df = store_small(
        _collect_range_boundaries(signatures_df, "suspect"), "suspects"
    )

    segments_df = texts_df.join(broadcast_if_small(candidates_df), DOC_KEY).mapInArrow(
        partial(_extract_candidate_segments, window),
        f"{DOC_KEY_SCHEMA}, start int, signature long, bytes binary",
    )
    distinct_df = _split_skewed_segments(
        store(_get_earliest_segments(segments_df), "segments"), window, skew_threshold
    )
    partitioned_df = distinct_df.repartition("signature").sortWithinPartitions(
        "signature"
    )
    originals_df = _collect_range_boundaries(
        partitioned_df.mapInArrow(
            partial(_find_first_occurrences, window), _RANGE_SCHEMA
        ),
        "original",
    )

    # Originals are a subset of the candidates, so the symmetric difference of their boundaries
    # gives the boundaries of the duplicate ranges.
    original_bounds = F.coalesce("original", F.array())
    duplicate_bounds = F.concat(
        F.array_except("suspect", original_bounds),
        F.array_except(original_bounds, "suspect"),
    )
    duplicates_df = candidates_df.join(originals_df, DOC_KEY, "left").select(
        *DOC_KEY, F.sort_array(duplicate_bounds).alias("edges")
    )
    duplicates_df = broadcast_if_small(
        store_small(duplicates_df.filter(F.size("edges") > 0), "repeats")
    )

    remove_spans_udf = text_udf(
        partial(_remove_spans, window),
        "spans array<struct<start long, end long>>, kept binary",
    )
    return (
        keyed_df.join(duplicates_df, DOC_KEY, "left")
        .withColumn("cut", remove_spans_udf("text", "edges"))
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")
    )


def _collect_range_boundaries(ranges_df: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's disjoint ranges as sorted boundaries, merging adjacent ranges."""
    grouped_df = ranges_df.groupBy(*DOC_KEY).agg(
        *[F.collect_list(name).alias(name) for name in ("start", "stop")]
    )
    bounds = F.concat(F.array_except("start", "stop"), F.array_except("stop", "start"))
    return grouped_df.select(*DOC_KEY, F.sort_array(bounds).alias(output_col))


def _compute_anchor_signatures(window: int, texts: pa.Array) -> dict[str, np.ndarray]:
    text_indices, starts, stops, signatures, is_periodic = anchors.segments(
        texts.to_pylist(), window
    )
    bounds = {"start": starts.astype(np.int32), "stop": stops.astype(np.int32)}
    return {
        "text": text_indices,
        "signature": signatures,
        **bounds,
        "shared": is_periodic,
    }


def _extract_candidate_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        bounds = batch["suspect"]
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(bounds).to_numpy() // 2
        )
        starts, stops = bounds.flatten().to_numpy().reshape(-1, 2).T
        candidate_bytes = _extract_segment_bytes(
            texts, row_indices, starts, stops, window
        )
        segments = anchors.segments(candidate_bytes, window)
        segment_bytes = _extract_segment_bytes(
            candidate_bytes, segments.text, segments.start, segments.stop, window
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices[segments.text])
                    for name in DOC_KEY
                },
                "start": (starts[segments.text] + segments.start).astype(np.int32),
                "signature": segments.signature,
                "bytes": pa.array(segment_bytes, pa.binary()),
            }
        )


def _extract_segment_bytes(
    texts: list[bytes],
    text_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    window: int,
) -> list[bytes]:
    spans = zip(text_indices.tolist(), starts.tolist(), (stops + window - 1).tolist())
    return [texts[index][start:end] for index, start, end in spans]


def _get_earliest_segments(segments_df: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*DOC_KEY, "start")).alias("first")
    return (
        segments_df.groupBy("signature", "bytes")
        .agg(first_occurrence)
        .select("first.*", "signature", "bytes")
    )


def _split_skewed_segments(
    segments_df: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Split the segments of skewed anchors into individual windows, keyed by content hash."""
    hot_keys_df = (
        segments_df.groupBy("signature").count().filter(F.col("count") > skew_threshold)
    )
    hot_keys_df = broadcast_if_small(store_small(hot_keys_df.drop("count"), "hot"))
    window_offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - window))
    windows_df = (
        segments_df.join(hot_keys_df, "signature")
        .withColumn("skip", window_offset)
        .withColumn("start", F.col("start") + F.col("skip"))
        .withColumn("bytes", F.substring("bytes", F.col("skip") + 1, window))
        .withColumn("signature", F.xxhash64("bytes"))
    )
    return segments_df.join(hot_keys_df, "signature", "left_anti").unionByName(
        _get_earliest_segments(windows_df)
    )


def _find_first_occurrences(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        # Sort in corpus order so that a window's first occurrence has the smallest offset.
        shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        offsets = arrays.lengths_to_offsets(pc.binary_length(shard["bytes"]).to_numpy())
        text = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
        suffixes = suffix_array(text, window)
        group_starts = np.flatnonzero(
            adjacent_common_prefixes(text, suffixes, window) < window
        )

        is_window = np.arange(len(text)) + window <= np.repeat(
            offsets[1:], np.diff(offsets)
        )
        is_original = np.zeros(len(text) + 1, bool)
        is_original[
            np.minimum.reduceat(
                np.where(is_window[suffixes], suffixes, len(text)), group_starts
            )
        ] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_original[:-1], prepend=False)).reshape(-1, 2).T
        )
        segment_indices = arrays.parent_indices_at(offsets, starts)
        shift = shard["start"].to_numpy()[segment_indices] - offsets[segment_indices]
        yield pa.record_batch(
            {
                **{name: shard[name].take(segment_indices) for name in DOC_KEY},
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
        )


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by signature into small shards, never splitting a signature."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_offsets(batch["signature"].to_numpy())[:-1]
        byte_offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch["bytes"]).to_numpy()
        )[group_starts]
        shard_starts = group_starts[
            arrays.run_starts(byte_offsets // _SHARD_BYTES)
        ].tolist()
        shards = [
            batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _remove_spans(window: int, texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    spans, deduplicated_texts = [], []
    for text, bounds in zip(texts.to_pylist(), repeats.to_pylist()):
        starts, ends = [], []
        if bounds:
            merged_ranges = arrays.merge_ranges(
                np.array(bounds[::2]), np.array(bounds[1::2]) + window - 1
            )
            starts, ends = (offsets.tolist() for offsets in merged_ranges)
        spans.append(list(zip(starts, ends)))
        deduplicated_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return arrays.struct_array(
        spans=pa.array(spans, pa.list_(span_type)), kept=pa.array(deduplicated_texts)
    )
