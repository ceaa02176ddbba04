"""A trigram trie with Elias-Fano levels and one-byte probabilities (Pibiri and Venturini, 2017).

Each level stores ascending pointers from each context to its range of successors, along with the
successors' word ids. Each range is offset by the last value of the previous range, which makes the
whole level one monotone sequence: a word is found by a successor search relative to its context's base.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from loanbook.llm import arrays
from loanbook.llm.elias_fano import EliasFano

# Probabilities are quantised in log10 steps of 1/25, so the relative error is at most 4.7%. The
# last code represents 0.
_STEPS, _ZERO = 25, 255
PROBABILITIES = np.append(10.0 ** (-np.arange(_ZERO) / _STEPS), 0.0)


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-_STEPS * np.log10(probabilities)), _ZERO - 1).astype(
        np.uint8
    )


class Level(NamedTuple):
    pointers: EliasFano
    words: EliasFano

    @classmethod
    def build(cls, pointers: np.ndarray, words: np.ndarray) -> "Level":
        deltas = np.diff(words, prepend=0)
        range_starts = pointers[pointers < len(words)]
        deltas[range_starts] = words[range_starts]
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(arrays.lengths_to_offsets(deltas)),
        )

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (context, word) pair, or -1 if either is missing."""
        run_offsets = arrays.run_offsets(contexts, words)
        nodes = np.full(len(run_offsets) - 1, -1)
        valid_runs = np.flatnonzero(contexts[run_offsets[:-1]] >= 0)
        contexts, words = (
            contexts[run_offsets[valid_runs]],
            words[run_offsets[valid_runs]],
        )

        context_offsets = arrays.run_offsets(contexts)
        start, end = (
            self.pointers.get(contexts[context_offsets[:-1]] + step) for step in (0, 1)
        )
        context_ranges = [self.words.get(start), start, end]
        base, start, end = np.repeat(context_ranges, np.diff(context_offsets), axis=1)
        position, is_match = self.words.successor(base + words)
        nodes[valid_runs] = np.where(
            is_match & (start < position) & (position <= end), position - 1, -1
        )
        return np.repeat(nodes, np.diff(run_offsets))


class Trie(NamedTuple):
    levels: Sequence[Level]
    # Quantised codes. Per bigram (u, v): the count term of P(v | u) and the backoff weight of
    # P(. | u, v). Per trigram: the discounted count term of P(w | u, v).
    bigram: np.ndarray
    backoff: np.ndarray
    trigram: np.ndarray

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        denominators: np.ndarray,
        discount: float,
    ) -> "Trie":
        """Build a trie from sorted, distinct trigrams (3 rows of positive word ids).

        The input must include every trigram for each leading bigram it contains. ``denominators``
        holds, for each trigram, the divisor applied to its leading bigram's count.
        """
        first_offsets = arrays.run_offsets(ngrams[0])
        bigram_offsets = arrays.run_offsets(*ngrams[:2])
        bigram_counts = arrays.segment_sums(counts, bigram_offsets)
        num_successors = np.diff(bigram_offsets)
        levels = [
            Level.build(
                np.array([0, len(first_offsets) - 1]), ngrams[0, first_offsets[:-1]]
            ),
            Level.build(
                np.searchsorted(bigram_offsets, first_offsets),
                ngrams[1, bigram_offsets[:-1]],
            ),
            Level.build(bigram_offsets, ngrams[2]),
        ]
        return cls(
            levels,
            quantise_probabilities(bigram_counts / denominators[bigram_offsets[:-1]]),
            quantise_probabilities(discount * num_successors / bigram_counts),
            quantise_probabilities(
                (counts - discount) / np.repeat(bigram_counts, num_successors)
            ),
        )

    def lookup(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return each trigram's three codes. Missing count terms decode to 0, missing backoffs to 1."""
        codes = np.repeat(
            np.array([[_ZERO], [0], [_ZERO]], np.uint8), len(ngrams[0]), axis=1
        )
        unigram_nodes = self.levels[0].children(np.zeros_like(ngrams[0]), ngrams[0])
        bigram_nodes = self.levels[1].children(unigram_nodes, ngrams[1])
        trigram_nodes = self.levels[2].children(bigram_nodes, ngrams[2])
        for row, stored_codes, nodes in zip(
            codes, self[1:], (bigram_nodes, bigram_nodes, trigram_nodes)
        ):
            row[nodes >= 0] = stored_codes[nodes[nodes >= 0]]
        return codes

    def to_arrays(self) -> list[np.ndarray]:
        return [
            *(part for level in self.levels for encoded in level for part in encoded),
            *self[1:],
        ]

    @classmethod
    def from_arrays(cls, parts: Sequence[np.ndarray]) -> "Trie":
        num_fields = len(EliasFano._fields)
        encoded = [
            EliasFano(*parts[i : i + num_fields])
            for i in range(0, len(parts) - 3, num_fields)
        ]
        return cls(
            [Level(*pair) for pair in zip(encoded[::2], encoded[1::2])], *parts[-3:]
        )
