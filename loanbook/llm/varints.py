"""Varint encoding (seven bits per byte) of non-negative integer lists, to reduce shuffle size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm import arrays


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode each list as one binary value; without ``offsets``, ``values`` is a single list.

    The high bit of each byte is the continuation bit.
    """
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = arrays.lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = values
    while len(remaining):
        continued = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | continued.view(np.uint8) << 7
        continued = np.flatnonzero(continued)
        positions = positions[continued] + 1
        remaining = remaining[continued] >> 7
    return arrays.binary_array(
        data, byte_offsets[[0, -1] if offsets is None else offsets]
    )


def unpack(packed: pa.Array) -> np.ndarray:
    """Decode all lists into a single flat array."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    positions = np.flatnonzero(data <= 0x7F)
    values = data[positions].astype(np.int64)
    active = np.arange(len(positions))
    while len(continued := np.flatnonzero(data[positions - 1] > 0x7F)):
        positions = positions[continued] - 1
        active = active[continued]
        values[active] = values[active] << 7 | data[positions] & 0x7F
    return values


def list_offsets(packed: pa.Array) -> np.ndarray:
    """Return the list offsets into the flat array produced by :func:`unpack`."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    byte_offsets = arrays.lengths_to_offsets(pc.binary_length(packed).to_numpy())
    return np.searchsorted(np.flatnonzero(data <= 0x7F), byte_offsets)
