"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The character share thresholds are from Rae et al. (2021), "Scaling Language Models", table A1.
Each document is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays
from loanbook.llm.texts import WordSpans, hash_spans, byte_isin, text_udf, utf8

SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that reject a document with too few words or any share above its limit."""

    min_words: int = 10
    # Maximum percentage of words covered by repeated n-grams of ``repeat_width`` words.
    repeat_width: int = 5
    max_repeat_percent: int = 20
    # Maximum share of word characters in duplicate lines, in the repeated n-gram with the highest
    # coverage, and in any repeated n-gram. The last two are keyed by n.
    max_dup_line_share: float = 0.20
    max_top_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    max_dup_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    # Disabled by default because code and tables are also symbol-heavy. 0.1 is typical for prose.
    max_symbols_per_word: float | None = None

    def share_limits(self) -> dict[str, float]:
        """Return the share limits keyed by column name."""
        return {
            "dup_line_share": self.max_dup_line_share,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.max_top_ngram_share.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_dup_ngram_share.items()
            },
        }


DEFAULT_QUALITY_RULES = QualityRules()


def assess_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Evaluate ``rules`` on each row of ``docs`` (``doc_id``, ``text``), ignoring other columns.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` (too few words, or too many repeated words); ``kept``;
    ``exceeded`` (names of the signals above their limits); and the share columns.

    A null or empty text has zero counts and shares, and fails the minimum word count. Rows with a
    null or duplicate id are evaluated like any other. Long texts are never truncated.
    """
    with_signals = docs.select("doc_id", _quality_signals(rules).alias("signals"))
    signals = F.col("signals")
    return with_signals.select(
        "doc_id",
        *[signals[name].alias(name) for name in _COUNT_COLUMNS],
        _fails_base_rules(signals, rules).alias("base_failed"),
        _passes_quality_rules(signals, rules).alias("kept"),
        _exceeded_limits(signals, rules).alias("exceeded"),
        *[signals[name].alias(name) for name in rules.share_limits()],
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Filter to the rows that :func:`assess_quality` marks as kept, preserving all columns."""
    return docs.filter(_passes_quality_rules(_quality_signals(rules), rules))


def _fails_base_rules(signals: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * signals["n_repeat_words"] > rules.max_repeat_percent * signals["n_words"]
    )
    return (signals["n_words"] < rules.min_words) | is_repetitive


def _exceeded_limits(signals: Column, rules: QualityRules) -> Column:
    names = [
        F.when(signals[name] > limit, name)
        for name, limit in rules.share_limits().items()
    ]
    if rules.max_symbols_per_word is not None:
        max_symbols = rules.max_symbols_per_word * signals["n_words"]
        names.append(F.when(signals["n_symbols"] > max_symbols, "n_symbols"))
    return F.array_compact(F.array(*names))


def _passes_quality_rules(signals: Column, rules: QualityRules) -> Column:
    return ~_fails_base_rules(signals, rules) & (
        F.size(_exceeded_limits(signals, rules)) == 0
    )


def _quality_signals(rules: QualityRules) -> Column:
    count_fields = [f"{name} long" for name in _COUNT_COLUMNS]
    share_fields = [f"{name} double" for name in rules.share_limits()]
    return text_udf(
        partial(_compute_signals, rules), ", ".join(count_fields + share_fields)
    )(utf8())


def _compute_signals(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    words = WordSpans(texts)
    word_to_text = arrays.parent_indices(words.offsets)
    word_lengths = pc.utf8_length(words.strings().view(pa.large_string())).to_numpy()
    char_offsets = arrays.lengths_to_offsets(word_lengths)

    def sum_by_text(
        starts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_to_text[starts], weights, len(texts)).astype(np.int64)

    def count_chars(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return char_offsets[ends] - char_offsets[starts]

    starts, ends = _repeated_lines(words, word_to_text)
    symbol_positions = np.flatnonzero(byte_isin(words.data, SYMBOLS))
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": sum_by_text(starts),
    }
    coverage = {"dup_line_share": sum_by_text(starts, count_chars(starts, ends))}
    max_n = max(
        [rules.repeat_width, *rules.max_top_ngram_share, *rules.max_dup_ngram_share]
    )
    for n, starts, hashes in _repeated_ngrams(words, word_to_text, max_n):
        # Clip each occurrence at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(word_to_text)))
        coverage[f"dup_{n}gram_share"] = sum_by_text(starts, count_chars(starts, ends))
        if n == rules.repeat_width:
            counts["n_repeat_words"] = sum_by_text(starts, ends - starts)
        if n in rules.max_top_ngram_share:
            top_coverage = coverage[f"top_{n}gram_share"] = np.zeros(
                len(texts), np.int64
            )
            first_positions, char_counts = _chars_by_ngram(
                n, starts, hashes, char_offsets
            )
            np.maximum.at(top_coverage, word_to_text[first_positions], char_counts)
    total_chars = np.maximum(counts["word_chars"], 1)
    shares = {name: coverage[name] / total_chars for name in rules.share_limits()}
    return arrays.struct_array(**counts, **shares)


def _repeated_lines(
    words: WordSpans, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    bounds = np.append(0, np.flatnonzero(byte_isin(words.data, b"\n")) + 1)
    first_words = np.searchsorted(words.starts, bounds)
    lines = np.flatnonzero(np.diff(first_words))
    hashes = hash_spans(words.data, bounds[lines], bounds[lines + 1])
    _, is_first = arrays.count_occurrences(
        hashes ^ arrays.mix64(word_to_text[first_words[lines]])
    )
    return first_words[lines[~is_first]], first_words[lines[~is_first] + 1]


def _repeated_ngrams(
    words: WordSpans, word_to_text: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n, yield the positions and rolling hashes of n-grams repeated within their text.

    An n-gram can only repeat if its prefix does, so only the hashes of repeats are extended.
    """
    word_hashes = words.hashes()
    starts = np.arange(len(word_to_text))
    hashes = arrays.mix64(word_to_text)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= words.offsets[word_to_text[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * arrays.GOLDEN_GAMMA + word_hashes[starts + n - 1]
        is_repeated = arrays.count_occurrences(hashes)[0] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, hashes


def _chars_by_ngram(
    n: int, starts: np.ndarray, hashes: np.ndarray, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram's first position and the number of characters it covers."""
    order = np.argsort(hashes, kind="stable")
    starts = starts[order]
    run_offsets = arrays.run_offsets(hashes[order])
    next_starts = np.roll(starts, -1)
    next_starts[run_offsets[1:] - 1] = len(char_offsets)
    char_counts = (
        char_offsets[np.minimum(starts + n, next_starts)] - char_offsets[starts]
    )
    return starts[run_offsets[:-1]], arrays.segment_sums(char_counts, run_offsets)
