"""Bin-pack pieces into as few fixed-size sequences as possible, without splitting any piece.

Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram, which has at most ``capacity`` rows. Pieces longer than a third of the capacity fit at
most two per sequence and are paired by greedy matching; the rest are placed by best-fit decreasing.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length. The
result is the same as running a single packer over all pieces, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.llm.frames import store
from loanbook.session import default_settings

# Pieces are tokenized as they are stored, and several copies of each text batch are held off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


class Slots(NamedTuple):
    """Slots for ``pieces`` equal-length pieces across consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same free space."""

    gap: int
    first: int
    count: int


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequences are numbered from 0 and filled contiguously. ``key_cols`` break ties between equal
    lengths; rows with null or duplicate keys still get their own slot. All input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Raises
    ``InvalidSource`` if a length is null or not between 1 and ``capacity``. Empty input returns no rows.
    """
    with default_settings(pieces.sparkSession, _SMALL_BATCH_CONF):
        pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InvalidSource(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    # Passing the plan as a list would start a second pool of Python workers on an executor.
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Slots._fields, plan.T)))
    )

    # Each length splits few sequence groups, and each use of a group halves its free space or exhausts
    # that length, so the plan has O(capacity * log(capacity)) rows regardless of corpus size.
    joined = _rank_by_length(pieces, key_cols).join(
        F.broadcast(slots.coalesce(1)), "length"
    )
    joined = joined.withColumn("nth", F.col("rank") - F.col("first_rank"))
    return joined.filter("nth >= 0 AND nth < pieces").selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces with ``ids`` into one training-ready row per sequence.

    ``ids`` concatenates the pieces' token ids in order; ``offsets`` and ``doc_ids`` give each
    piece's start position and source document.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for all pieces from a histogram of their lengths."""
    plan = _PackingPlan(histogram, capacity)
    plan.match_large()
    for length in sorted(histogram, reverse=True):
        plan.fit_best(length)
    return plan.slots


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.left = dict(histogram)
        self.capacity = capacity
        self.slots: list[Slots] = []
        self.open: list[_SequenceGroup] = []
        self.sequences = 0

    def match_large(self) -> None:
        """Pair the longest remaining piece with the longest large piece that still fits."""
        large_lengths = sorted(
            length for length in self.left if 3 * length > self.capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            candidates = large_lengths[
                : bisect_right(large_lengths, self.capacity - longest)
            ]
            if candidates[-1:] == [longest] and self.left[longest] == 1:
                candidates.pop()
            matched_lengths = [longest, *candidates[-1:]]
            count = min(
                self.left[length] // matched_lengths.count(length)
                for length in matched_lengths
            )
            group = self._start(count)
            for length in matched_lengths:
                group = self._place(group, length, 1)
            insort(self.open, group)
            for length in set(matched_lengths):
                if not self.left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]

    def fit_best(self, length: int) -> None:
        """Place each remaining piece of this length in the fullest sequence that has room for it."""
        while remaining := self.left[length]:
            idx = bisect_left(self.open, (length,))
            if idx < len(self.open):
                free_space, first_id, count = self.open.pop(idx)
            else:
                free_space, first_id, count = self._start(
                    max(remaining // (self.capacity // length), 1)
                )
            per_sequence = min(free_space // length, remaining)
            used = min(remaining // per_sequence, count)
            insort(
                self.open,
                self._place(
                    _SequenceGroup(free_space, first_id, used), length, per_sequence
                ),
            )
            if used < count:
                insort(
                    self.open, _SequenceGroup(free_space, first_id + used, count - used)
                )

    def _start(self, count: int) -> _SequenceGroup:
        self.sequences += count
        return _SequenceGroup(self.capacity, self.sequences - count, count)

    def _place(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        free_space, first_id, count = group
        rank = self.histogram[length] - self.left[length]
        num_pieces = count * per_sequence
        self.slots.append(
            Slots(
                length,
                rank,
                num_pieces,
                first_id,
                per_sequence,
                self.capacity - free_space,
            )
        )
        self.left[length] -= num_pieces
        return _SequenceGroup(free_space - per_sequence * length, first_id, count)


def _rank_by_length(pieces: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each ``row`` with its ``length`` and zero-based ``rank`` among rows of that length.

    Lengths are salted, with as many salts as shuffle partitions, so a common length causes no skew.
    """
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.pmod(F.xxhash64(*key_cols), F.lit(num_salts)).alias("salt"),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        *[F.col("row")[key] for key in key_cols]
    )
    ranked = salted.withColumn("within", F.row_number().over(salt_window))
    ranked = ranked.join(salt_offsets, ["length", "salt"])
    return ranked.select(
        "row", "length", (F.col("earlier") + F.col("within") - 1).alias("rank")
    )
