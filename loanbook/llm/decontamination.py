"""Find and remove training documents that contain benchmark passages.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then looked up by binary search, which gives the length and
position of all exact matches. Documents are never shuffled, and the benchmark is broadcast one
size-limited block at a time.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays
from loanbook.llm.frames import store
from loanbook.llm.texts import NOT_ALPHANUMERIC, SLICE_BYTES, WordSpans, text_udf, utf8
from loanbook.llm.word_suffix_array import search, suffix_array
from loanbook.operators.ordering import running_totals

WINDOW = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_OVERLAP_SCHEMA = """hit_words array<int>, item_ids array<string>,
    longest struct<words: int, word: int, item_id: string, item_word: int>"""


class _BenchmarkIndex(NamedTuple):
    """An indexed benchmark block. Word ids start at 1, and each item is terminated by a 0."""

    vocabulary: pa.Array
    names: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    # The length of the window that starts at each position, or 0 if none does.
    windows: np.ndarray


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark.

    ``docs`` needs ``doc_id`` and ``text`` columns; ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    windows are its n-grams of ``window`` words, or the whole item if it is shorter. Output columns:

    - ``doc_id`` and ``n_words``;
    - ``hit_words``: positions of the words covered by a matching window;
    - ``item_ids``: the distinct ids, as sorted strings, of the items with a matching window;
    - ``contaminated``: whether hits exist and cover at least ``min_hit_percent`` of the words;
    - ``longest``: the length (``words``) of the longest exact match, and its start in the document
      (``word``) and the benchmark (``item_id``, ``item_word``). Ties resolve to the last match.

    Null or empty text has no words and no match. Rows with a null or duplicate ``doc_id`` are
    processed normally. An item with a null id can match but is not listed, a duplicate id is listed
    once, and an empty benchmark matches nothing. Other columns are ignored.
    """
    rows_df = docs.select(F.struct("doc_id", "text").alias("row"))
    return _search_blocks(rows_df, benchmark, window, block_bytes).select(
        "row.doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        F.sort_array("item_ids").alias("item_ids"),
        _is_contaminated(min_hit_percent).alias("contaminated"),
        F.when(F.col("longest.words") > 0, F.col("longest")).alias("longest"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that :func:`benchmark_overlap` flags as contaminated, keeping all columns."""
    overlap_df = _search_blocks(
        docs.select(F.struct("*").alias("row")), benchmark, window, block_bytes
    )
    return overlap_df.filter(~_is_contaminated(min_hit_percent)).select("row.*")


def _is_contaminated(min_hit_percent: int) -> Column:
    hit_count = F.size("hit_words").cast("long")
    return (hit_count > 0) & (100 * hit_count >= min_hit_percent * F.col("n_words"))


def _search_blocks(
    df: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Scan the documents once per benchmark block, merging the matches across blocks."""
    merge_funcs = {
        "hit_words": F.array_union,
        "item_ids": F.array_union,
        "longest": F.greatest,
    }
    for block_id, block in enumerate(_blocks(benchmark, block_bytes)):
        broadcast_index = df.sparkSession.sparkContext.broadcast(
            tuple(_index_items(block, window))
        )
        # A shard uses many times its size in memory, so large shards only pay off for large blocks.
        shard_bytes = min(max(8 * block.nbytes, SLICE_BYTES), SHARD_BYTES)
        search_udf = text_udf(
            partial(_search_shard, broadcast_index),
            f"n_words long, {_OVERLAP_SCHEMA}",
            shard_bytes,
        )
        overlap = search_udf(utf8("row.text"))
        if block_id == 0:
            df = df.select("row", overlap.alias("found")).select("row", "found.*")
        else:
            merged_cols = {
                name: merge(name, overlap[name]) for name, merge in merge_funcs.items()
            }
            df = store(df, "overlap").withColumns(merged_cols)
    return df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark items sorted by id, in blocks of at most ``block_bytes`` plus one item."""
    items_df = benchmark.select(F.col("item_id").cast("string"), utf8().alias("text"))
    item_bytes = F.octet_length("text").cast("long") + 16
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    blocks = [items_df]
    if total_bytes > block_bytes:
        cumulative_df = store(
            running_totals(items_df.distinct(), items_df.columns, {"size": item_bytes}),
            "items",
        )
        block_id = F.floor((F.col("running_size") - item_bytes) / block_bytes)
        blocks = [
            cumulative_df.filter(block_id == i)
            for i in range(total_bytes // block_bytes + 1)
        ]
    for block in blocks:
        yield block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])


def _add_zero_terminators(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, offsets[1:], 0), offsets + np.arange(len(offsets))


def _index_items(block: pa.Table, window: int) -> _BenchmarkIndex:
    words = WordSpans(block["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    word_ids, offsets = _add_zero_terminators(
        encoded.indices.to_numpy() + 1, words.offsets
    )
    widths = np.minimum(words.counts, window)
    window_counts = words.counts - widths + 1
    window_lengths = np.zeros(len(word_ids), np.int32)
    window_lengths[arrays.expand_ranges(offsets[:-1], window_counts)] = np.repeat(
        widths, window_counts
    )
    return _BenchmarkIndex(
        encoded.dictionary,
        block["item_id"].combine_chunks(),
        word_ids,
        offsets,
        window_lengths,
    )


def _search_shard(block: Broadcast, texts: pa.Array) -> pa.StructArray:
    benchmark = _BenchmarkIndex(*block.value)
    words = WordSpans(texts, NOT_ALPHANUMERIC, lower=True)
    vocab_ids = (
        pc.index_in(words.strings(), benchmark.vocabulary).fill_null(-1).to_numpy() + 1
    )
    word_ids, offsets = _add_zero_terminators(vocab_ids, words.offsets)
    suffixes = suffix_array(word_ids)
    doc_indices = arrays.parent_indices(offsets)

    # Per start position: the longest window, the longest match, and that match's benchmark offset.
    window_lengths, match_lengths, match_query_starts = np.zeros(
        (3, len(word_ids)), np.int64
    )
    item_ids = [set() for _ in range(len(texts))]
    for length, query_starts, low, high in search(word_ids, suffixes, benchmark.ids):
        # Benchmark suffixes with a common prefix share a suffix array range; visit it only once.
        range_order = np.argsort(low, kind="stable")
        run_offsets = arrays.run_offsets(low[range_order])
        last = range_order[run_offsets[1:] - 1]
        positions = suffixes[arrays.expand_ranges(low[last], (high - low)[last])]
        match_lengths[positions] = length
        match_query_starts[positions] = np.repeat(
            query_starts[last], (high - low)[last]
        )

        full_matches = range_order[
            benchmark.windows[query_starts[range_order]] == length
        ]
        matched_ids = benchmark.names.take(
            arrays.parent_indices_at(benchmark.offsets, query_starts[full_matches])
        ).to_pylist()
        bounds = arrays.run_offsets(low[full_matches])
        for start, end in zip(bounds[:-1], bounds[1:]):
            positions = suffixes[low[full_matches[start]] : high[full_matches[start]]]
            window_lengths[positions] = length
            for doc_index in set(doc_indices[positions].tolist()):
                item_ids[doc_index].update(matched_ids[start:end])

    all_positions = np.arange(len(word_ids))
    hits = np.flatnonzero(
        np.maximum.accumulate(all_positions + window_lengths) > all_positions
    )
    longest_starts = (
        np.maximum.reduceat(match_lengths << 32 | all_positions, offsets[:-1])
        & 0xFFFFFFFF
    )
    item_indices = arrays.parent_indices_at(
        benchmark.offsets, match_query_starts[longest_starts]
    )
    return arrays.struct_array(
        n_words=words.counts,
        hit_words=arrays.list_array(
            hits - offsets[doc_indices[hits]], np.searchsorted(hits, offsets)
        ),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        longest=arrays.struct_array(
            words=match_lengths[longest_starts],
            word=longest_starts - offsets[:-1],
            item_id=benchmark.names.take(
                pa.array(item_indices, mask=match_lengths[longest_starts] == 0)
            ),
            item_word=match_query_starts[longest_starts]
            - benchmark.offsets[item_indices],
        ),
    )
