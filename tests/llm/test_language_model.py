"""Test succinct data structures against NumPy and scores against a reference trigram model."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.errors import InvalidSettings
from loanbook.llm import arrays, queries, varints
from loanbook.llm.elias_fano import EliasFano
from loanbook.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_documents,
    train_and_score,
    train_model,
)
from loanbook.llm.mapped_files import map_arrays, write_arrays
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)

END, START = 0, 1


class ReferenceTrigramModel:
    def __init__(self, texts, rounded=True):
        self.rounded, self.counts = rounded, Counter()
        for text in texts:
            tokens = [END, START, *split_words(lower(text)), END, START]
            for pos in range(len(tokens) - 2):
                self.counts.update(tuple(tokens[pos : pos + n]) for n in (1, 2, 3))
        self.successors = Counter(ngram[:2] for ngram in self.counts if len(ngram) == 3)
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def stored(self, value):
        return (
            10 ** (round(25 * math.log10(value)) / 25)
            if value and self.rounded
            else value
        )

    def alone(self, word):
        return (self.counts[word,] + 0.1) / self.total

    def probability(self, u, v, w):
        denominator = self.counts[v,] + 500
        context_count = self.counts[u, v]
        bigram_prob = self.stored(
            self.counts[v, w] / denominator
        ) + 500 / denominator * self.alone(w)
        if not context_count:
            return bigram_prob
        discounted_prob = self.stored(
            max(self.counts[u, v, w] - 0.75, 0) / context_count
        )
        return (
            discounted_prob
            + self.stored(0.75 * self.successors[u, v] / context_count) * bigram_prob
        )

    def scores(self, text):
        tokens = [*split_words(lower(text)), END]
        trigrams = zip([END, START, *tokens], [START, *tokens], tokens)
        return (
            len(tokens),
            sum(self.counts[token,] > 0 for token in tokens),
            self.tokens,
            sum(math.log10(self.alone(token)) for token in tokens),
            sum(math.log10(self.probability(*trigram)) for trigram in trigrams),
        )


def assert_scores(result, expected):
    def sort_key(row):
        return repr(row[:-2]), row[-1]

    rows = sorted(result.collect(), key=sort_key)
    for actual_row, expected_row in zip(
        rows, sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-9)


@pytest.mark.parametrize("largest", [1, 50, 10**6, 2**61])
@pytest.mark.parametrize("size", [0, 1, 64, 1000])
def test_elias_fano_and_varints_round_trip(size, largest):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(largest, size=size) >> rng.integers(20, size=size))
    encoded = EliasFano.encode(values)
    assert encoded.get(np.arange(size)).tolist() == values.tolist()
    targets = np.concatenate(
        [values, values + 1, rng.integers(2 * largest + 9, size=99)]
    )
    indices, is_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()
    bits = 8 * (encoded.low.nbytes + encoded.high.nbytes)
    assert bits <= size * (2 + math.log2(1 + largest / max(size, 1))) + 200

    offsets = [0, 0, size // 2, size]
    packed = varints.pack(values, np.array(offsets))
    assert varints.unpack(packed).tolist() == values.tolist()
    assert varints.list_offsets(packed).tolist() == offsets


def test_distinct_rows_sorts_rows_too_wide_for_a_single_key():
    rows = np.random.default_rng(0).choice([0, 7, 2**40], (200, 3))
    unique_indices, inverse = arrays.distinct_rows(*rows.T)
    assert np.array_equal(rows[unique_indices], np.unique(rows, axis=0))
    assert np.array_equal(rows[unique_indices][inverse], rows)


def test_stored_arrays_are_memory_mapped_without_copying(tmp_path):
    write_arrays(f"file:{tmp_path}/a b.arrow", [np.arange(10**6)])
    bytes_before = pa.total_allocated_bytes()
    (mapped,) = map_arrays(f"file:{tmp_path}/a b.arrow")
    assert (
        mapped[-1].as_py() == 10**6 - 1
        and pa.total_allocated_bytes() - bytes_before < 10**4
    )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceTrigramModel(["a b a b c", "b a b", ""], rounded=False)
    for context in [("a", "b"), (END, START), ("c", "a"), ("new", "new")]:
        total = sum(
            model.probability(*context, word) for word in ("a", "b", "c", END, "new")
        )
        assert total == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_scores_match_reference_across_blocks_and_shards(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (n, replace_random_words(prose(80, n % 5), n % 9, n)) for n in range(60)
    ] + make_edge_case_rows()
    held_out = {n: n is not None and n % 4 == 0 for n, _ in rows}
    model = ReferenceTrigramModel(text for n, text in rows if not held_out[n])
    settings = ModelSettings(shard_size=5000)
    result = train_and_score(documents(spark, rows), F.col("doc_id") % 4 == 0, settings)
    assert_scores(result, [(n, held_out[n], *model.scores(text)) for n, text in rows])


def test_sample_scores_match_reference_and_beat_unigrams_on_held_out_texts(
    spark, sample_dir
):
    rows = [
        (n, zlib.crc32(str(n).encode()) % 10 == 0, text)
        for n, text in read_sample_rows(sample_dir)
    ]
    model = ReferenceTrigramModel(text for _, held_out, text in rows if not held_out)
    expected = [(n, held_out, *model.scores(text)) for n, held_out, text in rows]
    assert_scores(queries.language_model_scores(spark, sample_dir), expected)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0


@pytest.mark.parametrize("texts", [[prose(500, 0), "The end", None], []])
def test_saved_model_scores_new_documents(spark, tmp_path, texts):
    model_dir = str(tmp_path / "model")
    rows = [(1, prose(50, 0)), (2, "the END of it"), (3, "")]
    train_model(documents(spark, list(enumerate(texts))), model_dir)
    result = score_documents(
        documents(spark, rows), LanguageModel.load(spark, model_dir)
    )
    assert_scores(
        result, [(n, *ReferenceTrigramModel(texts).scores(text)) for n, text in rows]
    )
    with pytest.raises(InvalidSettings, match="not empty"):
        train_model(documents(spark, rows), model_dir)


def test_empty_table(spark):
    assert train_and_score(documents(spark, []), F.lit(False)).isEmpty()
