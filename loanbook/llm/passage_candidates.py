"""Find candidate near-duplicate passages using interval joins over compact windows.

A window is a document key, a ``signature``, and the ``first`` and ``last`` start position of the
minimum-length passages with that signature. A region is a document key, a ``start`` and an ``end``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.llm import arrays
from loanbook.llm.compact_windows import compact_windows
from loanbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    group_by_shard,
    store,
    store_small,
    join_group_aggregates,
)
from loanbook.llm.shingle_counts import unpack_arrays
from loanbook.llm.texts import WordSpans, split_batches

_Columns = dict[str, np.ndarray]

_POSITION_COLUMNS = [*DOC_KEY, "first", "last"]
_SOURCE_KEY = [f"source_{name}" for name in DOC_KEY]
# A window's first and last start positions are packed into one integer for the shuffle.
_WINDOW_COLUMNS = ["signature", *DOC_KEY, "starts"]
_SOURCE_COLUMNS = [*_SOURCE_KEY, "source_starts"]
_PACKED_WINDOW_SCHEMA = pa.schema(
    dict(shard=pa.int64(), role=pa.int64())
    | dict.fromkeys(_WINDOW_COLUMNS, pa.binary())
)
_PAIRED_WINDOW_SCHEMA = pa.schema(
    dict.fromkeys([*_WINDOW_COLUMNS, *_SOURCE_COLUMNS], pa.int64())
)
# Number of windows a task buffers per chunk, and the approximate maximum per shard.
_WINDOWS_PER_CHUNK = 1 << 19
_SHARD_WINDOWS = 1 << 20
# A signature with more windows than this in a chunk is a hot key. Its earliest window is the
# representative (_LEADING); the rest are deferred to a later join (_WAITING).
_FEW_WINDOWS_THRESHOLD = 4
_ROLES = _PLAIN, _LEADING, _WAITING = range(3)


@dataclass(frozen=True)
class PassageRules:
    """Near-duplicate criteria: at least ``min_words`` words and ``min_percent`` shingle similarity."""

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    # At a similarity of 0.8, fewer than 2 of 6 min-hashes match with probability 1/625.
    hash_functions: int = 6
    min_agreeing: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_paired_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Compute compact windows and pair them by min-hash signature, as in :func:`with_sources`.

    Most signatures are unique, so windows are sharded by signature and packed into a row per chunk
    and shard. For a hot key, only the earliest window goes to its shard. The rest are paired by a
    join that Spark can split, so shards stay small regardless of skew.
    """
    total_bytes = texts.agg(or_zero(F.sum(F.octet_length("text")))).first()[0]
    shards = total_bytes * rules.hash_functions // (rules.width * _SHARD_WINDOWS) + 1
    packed = texts.mapInArrow(
        partial(_shard_windows, rules, shards), from_arrow_schema(_PACKED_WINDOW_SCHEMA)
    )
    shard_pairs = store(
        group_by_shard(packed, shards).applyInArrow(
            _pair_shard_windows, from_arrow_schema(_PAIRED_WINDOW_SCHEMA)
        ),
        "windows",
    )

    def unpack_position(names: list[str]) -> list[Column]:
        *key, starts = map(F.col, names)
        first = F.call_function("div", starts, F.lit(rules.width))
        return alias_columns(
            dict(zip(DOC_KEY, key)), first=first, last=first + starts % rules.width
        )

    target_cols = unpack_position(_WINDOW_COLUMNS[1:])
    source_col = F.struct(*unpack_position(_SOURCE_COLUMNS)).alias("source")
    hot_windows = shard_pairs.where("signature IS NOT NULL").select(
        "signature", *target_cols
    )
    return (
        shard_pairs.where("signature IS NULL")
        .select(*target_cols, source_col)
        .union(with_sources(hot_windows))
    )


def _compute_windows(
    rules: PassageRules, texts: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield one matrix per hash function, with one column per window."""
    shingles, offsets = WordSpans(texts["text"], lower=True).shingles(
        rules.shingle_words
    )
    ids, variants = (texts[name].to_numpy() for name in DOC_KEY)
    for seed in arrays.mix64(np.arange(1, rules.hash_functions + 1)):
        hashes = (shingles ^ seed) * (seed | 1)
        text_idx, left, centre, right = compact_windows(hashes, offsets, rules.width)
        first = np.maximum(left, centre - rules.width + 1)
        last = np.minimum(centre, right - rules.width)
        starts = (first - offsets[text_idx]) * rules.width + last - first
        yield np.stack(
            [hashes[centre].view(np.int64), ids[text_idx], variants[text_idx], starts]
        )


def _shard_windows(
    rules: PassageRules, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in split_batches(batches):
        chunk.extend(_compute_windows(rules, batch))
        if sum(matrix.shape[1] for matrix in chunk) >= _WINDOWS_PER_CHUNK:
            yield _pack_windows(np.hstack(chunk), shards)
            chunk = []
    if chunk:
        yield _pack_windows(np.hstack(chunk), shards)


def _pack_windows(windows: np.ndarray, shards: int) -> pa.RecordBatch:
    signatures = windows[0]
    hot_idx = np.flatnonzero(
        arrays.count_occurrences(signatures)[0] > _FEW_WINDOWS_THRESHOLD
    )
    hot_idx = hot_idx[np.lexsort(windows[::-1, hot_idx])]
    role = np.full(len(signatures), _PLAIN)
    role[hot_idx] = np.where(arrays.run_starts(signatures[hot_idx]), _LEADING, _WAITING)
    shard = (
        np.where(role == _WAITING, signatures + np.arange(len(role)), signatures)
        % shards
    )
    row_key = (shard * len(_ROLES) + role).astype(
        np.min_scalar_type(shards * len(_ROLES))
    )
    order = np.argsort(row_key, kind="stable")
    offsets = arrays.run_offsets(row_key[order])
    packed = [arrays.binary_array(field[order], offsets) for field in windows]
    return pa.record_batch(
        [shard[order[offsets[:-1]]], role[order[offsets[:-1]]], *packed],
        _PACKED_WINDOW_SCHEMA,
    )


def _pair_shard_windows(sent: pa.Table) -> pa.Table:
    """Pair the windows in a shard. Only deferred windows and their sources keep their signature."""
    values, offsets = zip(*(unpack_arrays(sent[name]) for name in _WINDOW_COLUMNS))
    role = np.repeat(sent["role"].to_numpy(), np.diff(offsets[0]))
    is_shared = (arrays.count_occurrences(values[0])[0] > 1) | (role != _PLAIN)
    windows = np.stack([field[is_shared] for field in (*values, role)])
    signatures, ids, variants, starts, role = windows[:, np.lexsort(windows[::-1])]

    group_offsets = arrays.run_offsets(signatures)
    source_idx = group_offsets[arrays.parent_indices(group_offsets)]
    needs_join = role == _WAITING
    needs_join[source_idx[role == _LEADING]] = True
    target_cols = [pa.array(signatures, mask=~needs_join), ids, variants, starts]
    pairs = pa.table(
        [*target_cols, ids[source_idx], variants[source_idx], starts[source_idx]],
        _PAIRED_WINDOW_SCHEMA,
    )
    return pairs.filter(
        needs_join | (ids != ids[source_idx]) | (variants != variants[source_idx])
    )


def with_sources(windows: DataFrame) -> DataFrame:
    """Add the earliest window per signature as ``source``, keeping only cross-document pairs."""
    earliest = windows.groupBy("signature").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("source")
    )
    paired = join_group_aggregates(windows, earliest, "signature").select(
        *_POSITION_COLUMNS, "source"
    )
    return paired.where("id != source.id OR variant != source.variant")


def _map_by_document(
    paired: DataFrame,
    sort_cols: list[str],
    func: Callable[[_Columns], _Columns],
    schema: str,
) -> DataFrame:
    """Flatten ``source`` and apply ``func`` to sorted window batches that never split a document."""

    def apply_func(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(parts)
        return pa.record_batch(
            func({name: rows[name].to_numpy() for name in rows.column_names})
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            if last_doc_start := arrays.run_offsets(
                *(batch[name].to_numpy() for name in DOC_KEY)
            )[-2]:
                yield apply_func([*pending, batch[:last_doc_start]])
                pending = []
            pending.append(batch[last_doc_start:])
        if pending:
            yield apply_func(pending)

    flattened = paired.withColumns(
        {f"source_{name}": F.col("source")[name] for name in _POSITION_COLUMNS}
    )
    ordered = (
        flattened.drop("source")
        .repartition(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, *sort_cols)
    )
    return ordered.mapInArrow(
        process_partition, f"{DOC_KEY_SCHEMA}, first long, last long, {schema}"
    )


def find_candidate_regions(
    paired: DataFrame, width: int, min_agreeing: int
) -> DataFrame:
    """Return ``target``/``source`` region pairs where at least ``min_agreeing`` windows overlap."""

    def build_region(prefix: str) -> Column:
        *key, first, last = (F.col(prefix + name) for name in _POSITION_COLUMNS)
        padded_bounds = alias_columns(
            start=F.greatest(first - width, F.lit(0)), end=last + 2 * width
        )
        return F.struct(*alias_columns(dict(zip(DOC_KEY, key))), *padded_bounds)

    find_chains = partial(_find_matching_chains, width, min_agreeing)
    schema = ", ".join(f"source_{name} long" for name in _POSITION_COLUMNS)
    windows = paired.select(*_POSITION_COLUMNS, "source")
    chains = _map_by_document(windows, [*_SOURCE_KEY, "first"], find_chains, schema)
    return chains.select(
        *alias_columns(target=build_region(""), source=build_region("source_"))
    )


def _find_matching_chains(width: int, min_agreeing: int, windows: _Columns) -> _Columns:
    """Chain nearby windows per document pair and return the bounds of chains with enough matches."""
    pair_offset = (
        arrays.run_starts(
            *(windows[name] for name in [*DOC_KEY, *_SOURCE_KEY])
        ).cumsum()
        << 32
    )
    max_last = np.maximum.accumulate(pair_offset + windows["last"])
    is_chain_start = np.append(
        True, (pair_offset + windows["first"])[1:] > max_last[:-1] + width
    )
    chain_ids = is_chain_start.cumsum() - 1
    # Intervals from one hash function are disjoint, so k functions match at some position if and
    # only if, for some i, the (i + k - 1)th interval starts no later than the ith ends.
    interval_starts = ((chain_ids << 32) + windows["first"])[min_agreeing - 1 :]
    interval_ends = np.sort((chain_ids << 32) + windows["last"])[: len(interval_starts)]
    matching_ids = np.unique(
        chain_ids[np.flatnonzero(interval_starts <= interval_ends)]
    )
    reducers = {
        name: np.maximum if name.endswith("last") else np.minimum for name in windows
    }
    chain_starts = np.flatnonzero(is_chain_start)
    return {
        name: reducer.reduceat(windows[name], chain_starts)[matching_ids]
        for name, reducer in reducers.items()
    }


def filter_unverified_windows(
    paired: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the paired windows that have a passage outside the ``verified`` word ranges."""
    return (
        _with_verified_bound(paired, verified, rules)
        .where("last > settled")
        .drop("settled")
    )


def _with_verified_bound(
    windows: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add ``settled``, the start position up to which a verified range covers a window's passages."""
    verified_bounds = verified.select(
        *DOC_KEY, *alias_columns(first="start", settled=F.col("end") - rules.min_words)
    )
    running_max = F.max("settled").over(Window.partitionBy(*DOC_KEY).orderBy("first"))
    return (
        windows.unionByName(verified_bounds, allowMissingColumns=True)
        .withColumn("settled", F.coalesce(running_max, F.lit(-1)))
        .where("last IS NOT NULL")
    )


def build_joint_windows(paired: DataFrame) -> DataFrame:
    """Intersect overlapping windows in a document, combining both min-hashes into one signature.

    In a large corpus, most single shingles first occur in unrelated texts, but a given pair rarely
    co-occurs there. Each min-hash is identified by its earliest window, which is also included.
    A window starts inside at most one window per other hash function, so the pair count stays low.
    """
    windows = paired.union(paired.select("source.*", "source").distinct())
    return _find_window_overlaps(windows).where("NOT together").drop("together")


def _find_window_overlaps(windows: DataFrame, *keep: str) -> DataFrame:
    """Return all joint windows; ``together`` is true if both min-hashes first occur in one passage.

    The integer columns in ``keep`` are taken from the window that starts later.
    """
    schema = ", ".join(
        ["signature long, together boolean", *(f"{name} long" for name in keep)]
    )
    return _map_by_document(
        windows, ["first"], partial(_intersect_windows, keep), schema
    )


def _intersect_windows(keep: Iterable[str], windows: _Columns) -> _Columns:
    doc_offset = arrays.run_starts(*(windows[name] for name in DOC_KEY)).cumsum() << 32
    first = doc_offset + windows["first"]
    last = doc_offset + windows["last"]
    source_cols = [windows[f"source_{name}"] for name in _POSITION_COLUMNS]
    source_hash = np.uint64(0)
    for field in source_cols:
        source_hash = arrays.mix64(
            field.view(np.uint64) + source_hash + arrays.GOLDEN_GAMMA
        )

    indices = np.arange(len(first))
    overlap_counts = first.searchsorted(last, "right") - indices - 1
    left, right = np.repeat(indices, overlap_counts), arrays.expand_ranges(
        indices + 1, overlap_counts
    )
    is_distinct = (
        (source_hash[left] != source_hash[right])
        | (first[left] != first[right])
        | (last[left] != last[right])
    )
    left, right = left[is_distinct], right[is_distinct]
    ids, variants, source_first, source_last = source_cols
    same_document = (ids[left] == ids[right]) & (variants[left] == variants[right])
    return {
        **{name: windows[name][right] for name in [*DOC_KEY, "first"]},
        "last": np.minimum(windows["last"][left], windows["last"][right]),
        "signature": (source_hash[left] + source_hash[right]).view(np.int64),
        "together": same_document
        & (source_first[left] <= source_last[right])
        & (source_first[right] <= source_last[left]),
        **{name: windows[name][right] for name in keep},
    }


def find_unresolved_regions(
    paired: DataFrame, unverified: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return disjoint regions around ``unverified`` windows and all earlier windows that match one.

    Earlier windows may already be verified: a removed duplicate can be the source of another.
    """
    sources = store_small(
        unverified.groupBy("source").agg(F.max("id").alias("latest")), "sources"
    )
    same_source = (
        paired.join(sources, "source")
        .where("id <= latest OR variant != 0")
        .drop("latest")
    )
    windows = _with_verified_bound(
        same_source.unionByName(sources.select("source.*", "source")), verified, rules
    )
    if rules.min_agreeing > 1:
        windows = _find_window_overlaps(windows, "settled")
    else:
        windows = windows.withColumn("signature", F.xxhash64("source"))
    is_unverified = (F.col("last") > F.col("settled")).alias("open")
    windows = store(
        windows.select(*_POSITION_COLUMNS, "signature", is_unverified), "mates"
    )

    latest_unverified = F.max(F.when(F.col("open"), F.col("id")))
    agg_cols = alias_columns(
        earliest=F.min("id"),
        varied=F.bool_or(F.col("variant") != 0),
        latest=latest_unverified,
    )
    buckets = windows.groupBy("signature").agg(*agg_cols).where("latest IS NOT NULL")
    buckets = buckets.where("earliest < latest OR varied").select("signature", "latest")
    bucket_windows = join_group_aggregates(windows, buckets, "signature").where(
        "id <= latest"
    )

    start = F.greatest(F.col("first") - rules.width, F.lit(0))
    end = F.col("last") + 2 * rules.width
    # Regions around windows in the same bin all overlap, so they can be merged without a sort.
    position_bin = F.floor(F.col("first") / (3 * rules.width))
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucket_windows.groupBy(*DOC_KEY, position_bin)
        .agg(*alias_columns(start=F.min(start), end=F.max(end)))
        .withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("apart").over(window_spec))
        .groupBy(*DOC_KEY, "chain")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end")))
        .drop("chain")
    )


def find_ambiguous_regions(
    paired: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return regions of unverified passages with too few new min-hashes to be matched as a source."""

    def build_sweep_events(start: Column, stop: Column, weight: int) -> Column:
        events = [
            alias_columns(start=start, change=F.lit(weight)),
            alias_columns(start=stop, change=F.lit(-weight)),
        ]
        return F.inline(F.array(*[F.struct(*event) for event in events]))

    paired_events = build_sweep_events(F.col("first"), F.col("last") + 1, 1)
    verified_events = build_sweep_events(
        F.col("start"), F.col("end") - rules.min_words + 1, -rules.hash_functions
    )
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start")
    sweep_cols = alias_columns(
        stop=F.lead("start").over(window_spec), taken=F.sum("change").over(window_spec)
    )
    return (
        paired.select(*DOC_KEY, paired_events)
        .union(verified.select(*DOC_KEY, verified_events))
        .select(*DOC_KEY, "start", *sweep_cols)
        .where(f"stop > start AND taken > {rules.hash_functions - rules.min_agreeing}")
        .select(*DOC_KEY, "start", (F.col("stop") + rules.width - 1).alias("end"))
    )
