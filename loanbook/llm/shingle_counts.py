"""Count and look up the text regions that contain each shingle, without a row per shingle.

Regions (``stretches``) are grouped into chunks of bounded size, identified by the ``lot`` column,
and shingles are sharded by value. Each chunk emits its distinct shingles as one packed row per
shard, so a frequent shingle costs one entry per chunk. Each shard returns counts only for shingles
that occur in at least two regions.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.functions.columns import or_zero
from loanbook.llm import arrays
from loanbook.llm.frames import DOC_KEY, store
from loanbook.operators.joins import union_by_name

# Shingles are compared across the whole corpus, so all 64 hash bits are needed to avoid collisions.
WIDE_SHINGLE_DTYPE = np.dtype(np.int64)
REGION_KEY = [*DOC_KEY, "start", "end"]
SHINGLES_PER_CHUNK = 1 << 19

_SHARD_SHINGLES = 1 << 19
# Process large numbers of shards in several passes to limit how much is shuffled at once.
_SHARDS_PER_TURN = 64
_MAX_PASSES = 4
# Task startup takes about as long as processing one shard or chunk.
_SHARDS_PER_TASK = 4


def _build_schema(numbers: list[str], packed: list[str]) -> pa.Schema:
    return pa.schema(
        dict.fromkeys(numbers, pa.int64()) | dict.fromkeys(packed, pa.binary())
    )


_COUNT_COLUMNS = ["shingles", "holders", "earliest"]
_COUNTS_SCHEMA = _build_schema(["lot", "shard"], _COUNT_COLUMNS)
_REQUEST_SCHEMA = _build_schema(["lot"], ["wanted"])
_REGION_COUNTS_SCHEMA = _build_schema(REGION_KEY, ["at", "holders", "shingles"])
_POSTINGS_SCHEMA = _build_schema(REGION_KEY, ["shingles"]).append(
    pa.field("held", pa.list_(pa.int64()))
)


class ShingleCounts:
    """Shingle counts, computed eagerly over stored regions with ``lot`` and ``shingles``."""

    def __init__(self, stretches: DataFrame) -> None:
        self._stretches = stretches
        self.total = stretches.agg(
            or_zero(F.sum(F.col("end") - F.col("start")))
        ).first()[0]
        self._shards = self.total // _SHARD_SHINGLES + 1
        n_passes = min(self._shards // _SHARDS_PER_TURN + 1, _MAX_PASSES)
        self._repeated = union_by_name(
            self._counted(i, n_passes) for i in range(n_passes)
        )

    def known(self, min_shared: int) -> DataFrame:
        """Return regions with at least ``min_shared`` shingles that an earlier document may have.

        The packed columns hold all of the region's ``shingles``, the positions of the shared ones
        (``at``) and the number of regions that contain each of those (``holders``).
        """

        def attach_counts(stretches: pa.Table, tallies: pa.Table) -> pa.Table:
            return _attach_shingle_counts(stretches, tallies, min_shared)

        by_chunk = self._by(self._stretches, "lot").cogroup(
            self._by(self._repeated, "lot")
        )
        return by_chunk.applyInArrow(
            attach_counts, from_arrow_schema(_REGION_COUNTS_SCHEMA)
        )

    def holders(self, wanted: DataFrame) -> DataFrame:
        """Return regions that share a requested ``shingle``, with the matches in ``held``."""
        wanted = wanted.distinct().withColumn(
            "shard", F.pmod("shingle", F.lit(self._shards))
        )
        by_shard = self._by(self._repeated, "shard").cogroup(self._by(wanted, "shard"))
        wanted = by_shard.applyInArrow(
            _requested_shingles_by_chunk, from_arrow_schema(_REQUEST_SCHEMA)
        )
        by_chunk = self._by(self._stretches, "lot").cogroup(self._by(wanted, "lot"))
        return by_chunk.applyInArrow(_holders, from_arrow_schema(_POSTINGS_SCHEMA))

    def _counted(self, turn: int, turns: int) -> DataFrame:
        schema = from_arrow_schema(_COUNTS_SCHEMA)
        partial_counts = self._stretches.mapInArrow(
            partial(_count_chunk_shingles, self._shards, turn, turns), schema
        )
        return store(
            self._by(partial_counts, "shard").applyInArrow(_merge_shard_counts, schema),
            "tallies",
        )

    def _by(self, rows: DataFrame, key: str) -> GroupedData:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            self._shards // _SHARDS_PER_TASK, min(self._shards, parallelism)
        )
        return rows.repartition(n_partitions, key).groupBy(key)


def unpack_arrays(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat int64 array and per-row offsets."""
    lengths = pc.binary_length(packed).to_numpy() // WIDE_SHINGLE_DTYPE.itemsize
    return np.frombuffer(
        b"".join(packed.to_pylist()), WIDE_SHINGLE_DTYPE
    ), arrays.lengths_to_offsets(lengths)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Group consecutive rows by chunk. A scan may split a chunk into parts, which is harmless."""
    parts = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(arrays.run_offsets(batch["lot"].to_numpy()).tolist())
    )
    for chunk_id, group in groupby(parts, lambda part: part["lot"][0].as_py()):
        yield chunk_id, pa.Table.from_batches(group)


def _count_chunk_shingles(
    shards: int, turn: int, turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, regions in _iter_chunks(batches):
        shingles, offsets = unpack_arrays(regions["shingles"])
        in_pass = shingles % shards % turns == turn
        region_indices = arrays.parent_indices(offsets)[in_pass]
        ids = regions["id"].to_numpy()[region_indices]
        codes, distinct, _, min_ids = _aggregate_counts(
            shingles[in_pass], np.ones_like(ids), ids
        )
        deduped_codes = pc.unique(
            region_indices * len(distinct) + codes
        ).to_numpy() % len(distinct)
        stats = distinct, np.bincount(deduped_codes), min_ids
        shard_ids = distinct % shards
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        shard_offsets = arrays.run_offsets(shard_ids[order])
        packed = [arrays.binary_array(values[order], shard_offsets) for values in stats]
        key_columns = [
            np.full(len(shard_offsets) - 1, chunk_id),
            shard_ids[order[shard_offsets[:-1]]],
        ]
        yield pa.record_batch([*key_columns, *packed], _COUNTS_SCHEMA)


def _aggregate_counts(
    shingles: np.ndarray, counts: np.ndarray, ids: np.ndarray
) -> list[np.ndarray]:
    """Return dictionary codes, then the distinct shingles with their total count and minimum id."""
    encoded = pc.dictionary_encode(shingles)
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary.to_numpy()
    totals = np.zeros_like(distinct)
    min_ids = np.full_like(distinct, np.iinfo(np.int64).max)
    np.add.at(totals, codes, counts)
    np.minimum.at(min_ids, codes, ids)
    return [codes, distinct, totals, min_ids]


def _merge_shard_counts(sent: pa.Table) -> pa.Table:
    (shingles, offsets), (counts, _), (ids, _) = (
        unpack_arrays(sent[name]) for name in _COUNT_COLUMNS
    )
    codes, *stats = _aggregate_counts(shingles, counts, ids)
    is_repeated = stats[1][codes] > 1
    codes, offsets = codes[is_repeated], arrays.lengths_to_offsets(is_repeated)[offsets]
    packed = [arrays.binary_array(values[codes], offsets) for values in stats]
    return pa.table([sent["lot"], sent["shard"], *packed], _COUNTS_SCHEMA).filter(
        np.diff(offsets) > 0
    )


def _index_in(shingles: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.index_in(shingles, pa.array(value_set)).fill_null(-1).to_numpy()


def _attach_shingle_counts(
    stretches: pa.Table, tallies: pa.Table, min_shared: int
) -> pa.Table:
    shingles, offsets = unpack_arrays(stretches["shingles"])
    repeated, counts, min_ids = (
        unpack_arrays(tallies[name])[0] for name in _COUNT_COLUMNS
    )
    codes = _index_in(shingles, repeated)
    region_indices = arrays.parent_indices(offsets)
    positions = np.flatnonzero(codes >= 0)
    ids, variants = (
        stretches[name].to_numpy()[region_indices[positions]] for name in DOC_KEY
    )
    positions = positions[(min_ids[codes[positions]] < ids) | (variants != 0)]
    match_offsets = np.searchsorted(positions, offsets)
    match_columns = (
        positions - offsets[region_indices[positions]],
        counts[codes[positions]],
    )
    packed = [arrays.binary_array(values, match_offsets) for values in match_columns]
    rows = pa.table(
        [*stretches.select(REGION_KEY).columns, *packed, stretches["shingles"]],
        _REGION_COUNTS_SCHEMA,
    )
    return rows.filter(np.diff(match_offsets) >= min_shared)


def _requested_shingles_by_chunk(tallies: pa.Table, wanted: pa.Table) -> pa.Table:
    shingles, offsets = unpack_arrays(tallies["shingles"])
    is_requested = _index_in(shingles, wanted["shingle"].to_numpy()) >= 0
    match_offsets = arrays.lengths_to_offsets(is_requested)[offsets]
    rows = pa.table(
        [tallies["lot"], arrays.binary_array(shingles[is_requested], match_offsets)],
        _REQUEST_SCHEMA,
    )
    return rows.filter(np.diff(match_offsets) > 0)


def _holders(stretches: pa.Table, wanted: pa.Table) -> pa.Table:
    shingles, offsets = unpack_arrays(stretches["shingles"])
    is_requested = _index_in(shingles, unpack_arrays(wanted["wanted"])[0]) >= 0
    match_offsets = arrays.lengths_to_offsets(is_requested)[offsets]
    matches = arrays.list_array(shingles[is_requested], match_offsets)
    rows = pa.table(
        [*stretches.select([*REGION_KEY, "shingles"]).columns, matches],
        _POSTINGS_SCHEMA,
    )
    return rows.filter(np.diff(match_offsets) > 0)
