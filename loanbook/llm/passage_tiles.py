"""Compare regions with all earlier regions, in tiles of bounded size.

A common line puts thousands of regions into one bucket. To limit this skew, each region selects a
few rare shingles as probes, such that a source must contain at least one to yield a new match. The
region is then compared only with the regions that contain one of its probes.
A frequent probe is first checked against the earliest region that contains it. That usually yields
all its matches, and the probe is dropped; otherwise it is processed like any other probe.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import or_zero
from loanbook.llm import arrays
from loanbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    step,
    store,
    store_small,
    join_group_aggregates,
)
from loanbook.llm.passage_candidates import PassageRules
from loanbook.llm.passage_similarity import (
    Span,
    merge_spans,
    refine_by_distinct_shingles,
    upper_bound_spans,
    previous_occurrences,
    find_similar_spans,
    filter_uncovered_spans,
)
from loanbook.llm.shingle_counts import (
    REGION_KEY,
    WIDE_SHINGLE_DTYPE,
    ShingleCounts,
    unpack_arrays,
)
from loanbook.operators.joins import broadcast_if_small, union_by_name

_INT64_LIST = pa.list_(pa.int64())
_PROBE_SCHEMA = pa.schema(
    dict(
        crowd=pa.int64(),
        probes=_INT64_LIST,
        common=_INT64_LIST,
        settled=pa.list_(_INT64_LIST),
    )
)
_BOUNDS_SCHEMA = pa.schema(dict.fromkeys(REGION_KEY, pa.int64()))
_REPEAT_SCHEMA = pa.schema(dict.fromkeys([*REGION_KEY, "source_id"], pa.int64()))
# Number of target and source shingles per tile, and the size of the matrices a task processes.
_TARGET_SHINGLES = 1 << 15
_SOURCE_SHINGLES = 1 << 17
_CELLS_PER_BATCH = 1 << 17
# A probe that occurs in more regions than this is considered common.
_LOW_FREQUENCY_THRESHOLD = 32
# Minimum number of shingles that justifies a separate pass over the tiles.
_SHINGLES_PER_PASS = 1 << 24


def find_remaining_repeats(
    stretches: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find repeats among the given regions that cover words outside the ``verified`` repeats.

    ``stretches`` must be materialized and have ``lot`` and ``shingles`` columns.
    """
    counts = ShingleCounts(stretches)
    region_stats = store(
        counts.known(max(-(-rules.min_percent * rules.width // 100), 1)), "known"
    )
    targets = store_small(_with_probes(region_stats, verified, rules), "probes")
    probed_regions = store(
        counts.holders(targets.select(F.explode("probes").alias("shingle"))), "holders"
    )
    first_region = F.min(F.struct(*REGION_KEY, "held")).alias("first")
    deduplicated = (
        probed_regions.groupBy(F.md5("shingles")).agg(first_region).select("first.*")
    )
    postings = store(
        deduplicated.select(*REGION_KEY, F.explode("held").alias("shingle")), "places"
    )
    compare = partial(
        _compare_regions,
        probed_regions,
        max(counts.total // 2, _SHINGLES_PER_PASS),
        rules,
    )

    earliest_postings = postings.groupBy("shingle").agg(
        F.min(F.struct(*REGION_KEY)).alias("first")
    )
    skewed_targets = targets.filter("size(common) > 0")
    common_probe_targets = skewed_targets.withColumn("probes", F.col("common"))
    repeats = compare(
        common_probe_targets, earliest_postings.select("first.*", "shingle")
    )
    previous_probes = skewed_targets.select(*REGION_KEY, F.col("probes").alias("among"))
    region_stats = _filter_regions(region_stats, previous_probes).join(
        previous_probes, REGION_KEY
    )
    remaining = store_small(
        _with_probes(region_stats, verified.union(repeats), rules), "probes"
    )
    return repeats.union(
        compare(targets.filter("size(common) = 0").union(remaining), postings)
    )


def _compare_regions(
    stretches: DataFrame,
    at_once: int,
    rules: PassageRules,
    targets: DataFrame,
    places: DataFrame,
) -> DataFrame:
    """Find repeats by comparing ``targets`` with the regions that ``places`` lists for their probes.

    A region can belong to many tiles, so tiles are loaded in passes of about ``at_once`` shingles.
    """
    spark = stretches.sparkSession
    with step(spark, "tiles") as store_result:
        tile_rows = store_result(_assign_tiles(targets, places))
    num_shingles = tile_rows.agg(or_zero(F.sum(F.col("end") - F.col("start")))).first()[
        0
    ]
    num_passes = num_shingles // at_once + 1
    # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_shingles // _TARGET_SHINGLES + 1,
    )
    num_tasks = max(
        num_tasks // num_passes,
        min(num_tasks, 3 * spark.sparkContext.defaultParallelism),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_repeats(tile, rules)

    def run_pass(pass_index: int) -> DataFrame:
        pass_rows = tile_rows.filter(
            F.pmod(F.xxhash64("party", "block"), F.lit(num_passes)) == pass_index
        )
        regions = pass_rows.join(
            _filter_regions(stretches, pass_rows).select(*REGION_KEY, "shingles"),
            REGION_KEY,
        )
        tiles = regions.repartition(num_tasks, "party", "block").groupBy(
            "party", "block"
        )
        schema = f"{DOC_KEY_SCHEMA}, start long, end long, source_id long"
        return store_small(tiles.applyInArrow(compare_tile, schema), "repeats")

    return union_by_name(map(run_pass, range(num_passes)))


def _filter_regions(stretches: DataFrame, region_keys: DataFrame) -> DataFrame:
    """Semi-join on ``region_keys`` so that later joins do not shuffle unneeded shingles."""
    return stretches.join(
        broadcast_if_small(region_keys.select(REGION_KEY)), REGION_KEY, "left_semi"
    )


def _assign_tiles(targets: DataFrame, places: DataFrame) -> DataFrame:
    """Return the rows of each tile: a target group (``party``) and a ``block`` of candidate sources."""
    targets = _in_blocks(targets, "crowd", _TARGET_SHINGLES)
    group_id = F.xxhash64("crowd", "block").alias("party")
    targets = store_small(
        targets.select(group_id, *REGION_KEY, "probes", "settled"), "targets"
    )

    group_probes = targets.select("party", "id", F.explode("probes").alias("shingle"))
    group_probes = group_probes.groupBy("party", "shingle").agg(
        F.max("id").alias("latest")
    )
    sources = join_group_aggregates(places, group_probes, "shingle").filter(
        "id <= latest"
    )
    sources = store_small(sources.select("party", *REGION_KEY).distinct(), "sources")
    sources = _in_blocks(sources, "party", _SOURCE_SHINGLES)

    targets = targets.join(sources.select("party", "block").distinct(), "party")
    return targets.unionByName(sources, allowMissingColumns=True)


def _in_blocks(stretches: DataFrame, group: str, shingles: int) -> DataFrame:
    """Hash each region to a ``block`` within its group, with ``shingles`` as the target block size."""
    num_blocks = F.ceil(F.sum(F.col("end") - F.col("start")) / shingles).alias("blocks")
    with_counts = join_group_aggregates(
        stretches, stretches.groupBy(group).agg(num_blocks), group
    )
    return with_counts.withColumn(
        "block", F.pmod(F.xxhash64(*REGION_KEY), "blocks")
    ).drop("blocks")


def _with_probes(
    region_stats: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the regions that have ``probes``, with the most frequent probe as ``crowd``.

    Regions with the same ``crowd`` have overlapping sources. The optional ``among`` column limits
    the selection to the probes of an earlier round, in which fewer repeats were verified.
    """
    covered = verified.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("settled")
    )
    probe_fields = (
        "crowd long, probes array<long>, common array<long>, settled array<array<long>>"
    )
    schema = f"{DOC_KEY_SCHEMA}, start long, end long, {probe_fields}"
    return region_stats.join(covered, DOC_KEY, "left").mapInArrow(
        partial(_compute_probes, rules), schema
    )


def _compute_probes(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            positions, frequencies, region = (
                np.frombuffer(row[name], np.int64)
                for name in ("at", "holders", "shingles")
            )
            ranges = [(span["start"], span["end"]) for span in row["settled"] or []]
            covered = merge_spans(
                *np.array(ranges, np.int64).reshape(-1, 2).T - row["start"]
            )
            shingles = region[positions]
            eligible = (
                np.isin(shingles, row["among"])
                if "among" in row
                else np.ones(len(positions), bool)
            )
            selected = _select_probe_shingles(
                region, positions, frequencies, eligible, covered, rules
            )
            if selected.any():
                probes, first_indices = np.unique(shingles[selected], return_index=True)
                probe_counts = frequencies[selected][first_indices]
                top_probe = probes[probe_counts.argmax()]
                common = probes[probe_counts > _LOW_FREQUENCY_THRESHOLD]
                output_rows.append(
                    row
                    | dict(
                        crowd=top_probe, probes=probes, common=common, settled=covered
                    )
                )
        yield pa.RecordBatch.from_pylist(
            output_rows, pa.schema([*_BOUNDS_SCHEMA, *_PROBE_SCHEMA])
        )


def _select_probe_shingles(
    region: np.ndarray,
    places: np.ndarray,
    frequencies: np.ndarray,
    eligible: np.ndarray,
    settled: list[Span],
    rules: PassageRules,
) -> np.ndarray:
    """Select shingles, rarest first, until the rest cannot match any word outside ``settled``.

    Only ``eligible`` shingles are selected, so together they must be enough to meet that condition.
    """
    # Among shingles of similar frequency, mismatches at this stride already rule out a passage.
    stride = max(99 // max(100 - rules.min_percent, 1), 1)
    ranks = np.log2(frequencies).astype(np.int64) * stride + places % stride
    shingles = region[places]
    previous = previous_occurrences(region)
    selected = np.zeros(len(places), bool)
    has_duplicates = (previous[places] >= 0).any()

    def find_uncovered_spans(shared: np.ndarray) -> list[Span]:
        spans = filter_uncovered_spans(upper_bound_spans(shared, rules), settled)
        refined = [
            part
            for span in spans
            for part in refine_by_distinct_shingles(span, shared, previous, rules)
        ]
        return filter_uncovered_spans(refined, settled)

    while spans := find_uncovered_spans(places[~selected]):
        starts, ends = np.transpose(spans)
        is_candidate = np.searchsorted(starts, places, "right") > np.searchsorted(
            ends, places, "right"
        )
        is_candidate &= eligible & ~selected
        if not is_candidate.any():
            return eligible
        selected |= is_candidate & (ranks == ranks[is_candidate].min())
        if has_duplicates:
            selected = np.isin(shingles, shingles[selected])
    return selected


def _find_tile_repeats(tile: pa.Table, rules: PassageRules) -> pa.Table:
    """Compare each target with earlier sources that contain a probe, until none covers new words."""
    tile = tile.sort_by([(name, "ascending") for name in REGION_KEY])
    is_source = pc.is_null(tile["probes"])
    ids, variants = (tile[name].filter(is_source).to_numpy() for name in DOC_KEY)
    sources = _SourceRegions(*unpack_arrays(tile["shingles"].filter(is_source)))
    repeats = []
    for row in tile.filter(pc.invert(is_source)).to_pylist():
        target = np.frombuffer(row["shingles"], WIDE_SHINGLE_DTYPE)
        covered = row["settled"]
        is_earlier = (ids < row["id"]) | (ids == row["id"]) & (
            variants < row["variant"]
        )
        candidates = np.flatnonzero(is_earlier & sources.hold_any(row["probes"]))
        for chunk in arrays.chunk_by_size(
            np.full(len(candidates), len(target)), _CELLS_PER_BATCH
        ):
            pending = sources.hopeful(candidates[chunk], target, covered, rules)
            while len(pending):
                source, pending = pending[0], pending[1:]
                if spans := filter_uncovered_spans(
                    find_similar_spans(target, sources[source], rules), covered
                ):
                    for start, end in np.add(spans, row["start"]):
                        repeats.append(
                            row | {"start": start, "end": end, "source_id": ids[source]}
                        )
                    covered = merge_spans(*np.transpose([*covered, *spans]))
                    pending = sources.hopeful(pending, target, covered, rules)
    return pa.Table.from_pylist(repeats, _REPEAT_SCHEMA)


class _SourceRegions:
    """The source regions of a tile, accessed by index."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self._shingles = shingles
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        order = np.argsort(shingles, kind="stable")
        self._sorted = shingles[order]
        self._holders = arrays.parent_indices(offsets)[order]
        self._is_first = np.empty(len(shingles), bool)
        self._is_first[order] = arrays.run_starts(self._sorted, self._holders)
        self._repeated = arrays.segment_sums(~self._is_first, offsets)

    def __getitem__(self, source: int) -> np.ndarray:
        return self._shingles[self._offsets[source] : self._offsets[source + 1]]

    def hold_any(self, probes: list[int]) -> np.ndarray:
        low, high = (
            np.searchsorted(self._sorted, probes, side) for side in ("left", "right")
        )
        has_probe = np.zeros(len(self._lengths), bool)
        has_probe[self._holders[arrays.expand_ranges(low, high - low)]] = True
        return has_probe

    def hopeful(
        self,
        candidates: np.ndarray,
        target: np.ndarray,
        settled: list[Span],
        rules: PassageRules,
    ) -> np.ndarray:
        """Return the candidate sources that an upper bound on the similarity cannot prune.

        A shingle missing from the other region penalizes every passage that contains its first
        occurrence, and every shared shingle counts as a match. Prefix sums over a matrix of sources
        by target positions then bound all passages with a word outside ``settled`` at once.
        """
        percent = rules.min_percent
        width = rules.width
        size = len(target)
        values, first_indices, columns = np.unique(
            target, return_index=True, return_inverse=True
        )
        min_unmatched, max_unmatched = (
            counts[:, columns] for counts in self._foreign_before(candidates, values)
        )
        positions = np.arange(size)
        is_shared = max_unmatched >= 0
        cum_shared, cum_missing = np.zeros((2, len(candidates), size + 1), np.int64)
        np.cumsum(is_shared, axis=1, out=cum_shared[:, 1:])
        np.cumsum(
            ~is_shared & (first_indices[columns] == positions),
            axis=1,
            out=cum_missing[:, 1:],
        )

        next_uncovered = positions.copy()
        for start, end in settled:
            next_uncovered[max(start, 0) : max(end, 0)] = end
        min_end = np.clip(next_uncovered - rules.shingle_words + 1, positions, size)

        overlap, missing = (
            sums[:, width:] - sums[:, :-width] for sums in (cum_shared, cum_missing)
        )
        union = width + np.maximum(missing - self._repeated[candidates, None], 0)
        max_shared = np.maximum.accumulate(
            cum_shared[:, width:] * (100 * overlap >= percent * union), 1
        )
        shortest_may_match = (
            max_shared[:, np.minimum(positions, size - width)] > cum_shared[:, min_end]
        )

        cum_score = (100 - percent) * cum_shared - percent * cum_missing
        end_score = np.full(cum_score.shape, np.iinfo(np.int64).min)
        np.copyto(
            end_score[:, :-1],
            cum_score[:, 1:] - percent * min_unmatched,
            where=is_shared,
        )
        best_end_score = np.maximum.accumulate(end_score[:, ::-1], axis=1)[:, ::-1]
        best_end_score = best_end_score[
            :, np.clip(positions + width - 1, min_end, size)
        ]
        longer_may_match = best_end_score >= cum_score[:, :-1] - percent * max_unmatched
        return candidates[
            np.any(is_shared & (shortest_may_match | longer_may_match), axis=1)
        ]

    def _foreign_before(self, candidates: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return running counts of each source's distinct shingles that are not in ``values``.

        Counts are taken at each value's first and last position in each source. The latter count
        is -1 if the source does not contain the value.
        """
        positions = arrays.expand_ranges(
            self._offsets[candidates], self._lengths[candidates]
        )
        column = (
            pc.index_in(self._shingles[positions], pa.array(values))
            .fill_null(-1)
            .to_numpy()
        )
        is_shared = column >= 0
        cum_unmatched = np.cumsum(~is_shared & self._is_first[positions])[is_shared]
        cells = (
            np.repeat(np.arange(len(candidates)), self._lengths[candidates])
            * len(values)
            + column
        )[is_shared]
        counts = np.repeat(
            [[len(positions)], [-1]], len(candidates) * len(values), axis=1
        )
        np.minimum.at(counts[0], cells, cum_unmatched)
        np.maximum.at(counts[1], cells, cum_unmatched)
        return counts.reshape(2, len(candidates), len(values))
