"""Test repetition metrics against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pyarrow.parquet as pq

from loanbook.llm import queries
from loanbook.llm.repetition import (
    DEFAULT_QUALITY_RULES,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_chars = sum(map(len, words))
    repeated_lines = [line for pos, line in enumerate(lines) if line in lines[:pos]]

    def find_repeated_positions(n):
        ngram_starts = defaultdict(list)
        for pos in range(len(words) - n + 1):
            ngram_starts[tuple(words[pos : pos + n])].append(pos)
        return [
            {pos + i for pos in starts for i in range(n)}
            for starts in ngram_starts.values()
            if len(starts) > 1
        ]

    def get_char_fraction(positions):
        return sum(len(words[pos]) for pos in positions) / max(num_chars, 1)

    fractions = [
        len("".join(split_words(" ".join(repeated_lines)))) / max(num_chars, 1),
        *[
            max(map(get_char_fraction, find_repeated_positions(n)), default=0.0)
            for n in range(2, 5)
        ],
        *[
            get_char_fraction(set().union(*find_repeated_positions(n)))
            for n in range(5, 11)
        ],
    ]
    num_repeated_words = len(set().union(*find_repeated_positions(5)))
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    limits = DEFAULT_QUALITY_RULES.share_limits().items()
    exceeded = [
        name for (name, limit), value in zip(limits, fractions) if value > limit
    ]
    num_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    counts = len(words), num_chars, num_symbols, len(repeated_lines), num_repeated_words
    return *counts, base_failed, not base_failed and not exceeded, exceeded, *fractions


def test_metrics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "bb ",
        "é里 ",
        "#& ",
        "\n",
        "\r\n",
        "x" * 40 + " ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 7)], k=size))
        for size in range(150)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_rows(
        assess_quality(documents(spark, rows)),
        [(n, *reference_repetition_metrics(text)) for n, text in rows],
    )


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, sample_dir
):
    result = queries.quality_verdicts(spark, sample_dir)
    assert_rows(
        result,
        [
            (n, *reference_repetition_metrics(text))
            for n, text in read_sample_rows(sample_dir)
        ],
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    high_quality_docs = (
        result.toPandas().merge(labels).query("quality == 1 and not base_failed")
    )
    assert high_quality_docs["kept"].mean() > 0.98


def test_filter_applies_exact_thresholds_and_preserves_passing_rows(spark):
    def make_text_with_repeated_ngram(num_words):
        return (
            f"a b c d e {' '.join(f'word{n}' for n in range(num_words - 10))} a b c d e"
        )

    long_line = "incomprehensibilities notwithstanding\n"
    lines = "".join(f"{long_line}{prose(4, n)}\n" for n in range(4))
    texts = [
        prose(9, 0),
        prose(10, 0),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
        lines,
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert_rows(drop_low_quality(docs), docs.where("doc_id IN (1, 3)").collect())


def test_symbol_limit_applies_only_when_configured(spark):
    docs = documents(
        spark, [(1, f"{prose(20, 0)}#&"), (2, f"{prose(20, 0)}#&|"), (3, None)]
    )
    strict_result = assess_quality(docs, QualityRules(max_symbols_per_word=0.1))
    expected = [(1, True, []), (2, False, ["n_symbols"]), (3, False, [])]
    assert_rows(strict_result.select("doc_id", "kept", "exceeded"), expected)
    assert_rows(drop_low_quality(docs).select("doc_id"), [(1,), (2,)])


def test_empty_table(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
