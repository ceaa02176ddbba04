"""MinHash signatures using one-permutation hashing with optimal densification.

Each shingle is hashed once and assigned to one of the signature's bins, which keeps its minimum
hash (Li, Owen and Zhang, 2012). Each empty bin probes the others in its own random order and copies
the first non-empty one (Shrivastava, 2017). Two sets then match in any given bin with a
probability equal to their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from loanbook.llm import arrays
from loanbook.llm.texts import WordSpans


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their offsets."""
    hashes, offsets = WordSpans(texts, lower=True).shingles(shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_mask = arrays.run_starts(hashes, arrays.parent_indices(offsets))
    return hashes[unique_mask], arrays.lengths_to_offsets(unique_mask)[offsets]


def probe_orders(num_bins: int) -> np.ndarray:
    """Return the probe table: ``[attempt, bin]`` is the bin that an empty bin probes on that attempt."""
    return np.argsort(
        arrays.mix64(np.arange(1, num_bins * num_bins + 1)).reshape(num_bins, num_bins),
        axis=0,
    )


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return one signature of length ``len(probes)`` per set. An empty set's signature is meaningless."""
    num_bins, sizes = len(probes), np.diff(offsets)
    flat_idx = arrays.parent_indices(offsets) * num_bins + (
        (hashes >> 32) * num_bins >> 32
    ).astype(np.int64)
    is_min = arrays.run_starts(flat_idx)
    signatures = np.zeros(len(sizes) * num_bins, np.uint64)
    is_filled = np.zeros(len(sizes) * num_bins, bool)
    signatures[flat_idx[is_min]], is_filled[flat_idx] = hashes[is_min], True

    empty_idx = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
    bin_idx = empty_idx % num_bins
    for probe in probes:
        if not len(empty_idx):
            break
        source_idx = empty_idx - bin_idx + probe[bin_idx]
        is_hit = is_filled[source_idx]
        signatures[empty_idx[is_hit]] = signatures[source_idx[is_hit]]
        empty_idx = empty_idx[~is_hit]
        bin_idx = bin_idx[~is_hit]
    return signatures.reshape(len(sizes), num_bins)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket per set and band by hashing the band's index and signature values.

    Truncating the hash reduces shuffle size, and a collision only adds a candidate pair that
    verification then rejects.
    """
    buckets = np.arange(num_bands, dtype=np.uint64)
    for rows in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = arrays.mix64(buckets * arrays.GOLDEN_GAMMA + rows)
    return (buckets >> 8).astype(np.int64)
