"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    release_memory,
    chunk_by_size,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Bytes of text a task processes at a time, which bounds the size of its temporary arrays.
SLICE_BYTES = 1 << 20
# Per-row overhead counted toward the slice size, so slices of very short texts also stay small.
_ROW_BYTES = 128
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8(col_name: str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that the UDFs expect, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def slices_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, using :func:`slices_by_size`."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], max_bytes):
            yield batch[row_slice]
        release_memory()


def text_udf(
    func: Callable[..., pa.Array], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on each slice of the texts and any extra columns."""

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(columns[0], max_bytes):
                yield func(*(column[row_slice] for column in columns))
            release_memory()

    return F.arrow_udf(apply_in_slices, schema)


def byte_isin(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    return np.frombuffer(
        data.translate(bytes(code in values for code in range(256))), bool
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits. ``data`` needs eight bytes of padding after the last span."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    seeds = (lengths + 1).astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(seeds ^ (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    bounds = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds
    ]
    return hashes


class WordSpans:
    """Word boundaries for a batch of texts. A word is a maximal run of non-separator bytes.

    ``data`` holds the newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data = b"\n".join([*texts.to_pylist(), b"\n" * 8])
        self.data = data.lower() if lower else data
        self.separators = separators
        self.text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        boundaries = np.flatnonzero(
            np.diff(byte_isin(self.data, separators), prepend=True)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        values = pa.py_buffer(self.data.translate(None, self.separators))
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, offsets, values]
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        A text with fewer words yields one shingle of all its words, or none if it has no words.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        word_hashes = self.hashes()
        text_starts = self.offsets[:-1]
        rolling_hashes = word_hashes.copy()
        for step in range(1, width):
            short_text_starts = text_starts[(self.counts > 0) & (self.counts <= step)]
            short_text_hashes = rolling_hashes[short_text_starts]
            rolling_hashes[:-step] = (
                rolling_hashes[:-step] * GOLDEN_GAMMA + word_hashes[step:]
            )
            rolling_hashes[short_text_starts] = short_text_hashes
        return mix64(
            rolling_hashes[expand_ranges(text_starts, counts)]
        ), lengths_to_offsets(counts)
