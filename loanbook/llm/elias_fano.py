"""Elias-Fano encoding: store n sorted integers below u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed. The high bits identify a bucket and are unary-encoded:
each bucket is a 0 followed by a 1 for each value in it. Queries run directly on the encoded
arrays, so they can stay in a memory-mapped file.
"""

from typing import NamedTuple

import numpy as np

from loanbook.llm import arrays

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
# Lookup table: [byte, k] is the position of the byte's kth set bit.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class EliasFano(NamedTuple):
    # The low-bit width and the number of buckets.
    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    # The number of set bits before each word of ``high``.
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, max_value = values.astype("<i8"), int(values.max(initial=0))
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        n_buckets = (max_value >> width) + 1
        low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, width, "little")
        # A trailing empty bucket is the sentinel for queries beyond the maximum value.
        high = np.zeros(-(-(len(values) + n_buckets + 2) // 64) * 64, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        words = np.packbits(high, bitorder="little").view("<u8")
        return cls(
            np.array([width, n_buckets]),
            np.pad(np.packbits(low, bitorder="little"), (0, 8)),
            words,
            arrays.lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.uint32),
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        bucket = self._select(indices, ones=True) - indices - 1
        return bucket << self.shape[0] | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width, n_buckets = self.shape
        bucket = np.minimum(targets >> width, n_buckets)
        low_bits = targets & (1 << width) - 1
        start, end = (
            self._select(rank, ones=False) - rank for rank in (bucket, bucket + 1)
        )
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        left = start[active]
        right = end[active]
        low_bits = low_bits[active]
        while len(active):
            middle = (left + right) >> 1
            middle_bits = self._low_bits(middle)
            is_match[active[middle_bits == low_bits]] = True
            is_below = middle_bits < low_bits
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            start[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            low_bits = low_bits[remaining]
            left, right = left[remaining], right[remaining]
        return start, is_match

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.shape[0]
        chunks = arrays.sliding_uint64_view(self.low)[bit_offsets >> 3].view(np.int64)
        return chunks >> (bit_offsets & 7) & (1 << self.shape[0]) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Locate each kth one or zero in ``high``, using broadword select (Vigna, 2008)."""
        prefix_counts = self.ones_before.astype(np.int64)
        if not ones:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_indices = arrays.parent_indices_at(prefix_counts, ranks)
        bits = self.high[word_indices] if ones else ~self.high[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).view(np.uint64)
        byte_prefix_sums = (
            np.bitwise_count(bits.view(np.uint8)).view("<u8") * _EACH_BYTE
        )
        shift = (
            np.bitwise_count(
                (local_ranks * _EACH_BYTE | _TOP_BITS) - byte_prefix_sums & _TOP_BITS
            )
            * 8
        )
        local_ranks -= byte_prefix_sums << 8 >> shift & 0xFF
        bit_offsets = _SET_BITS.take(
            ((bits >> shift & 0xFF) * 8 + local_ranks).view(np.int64)
        )
        return 64 * word_indices + shift + bit_offsets
