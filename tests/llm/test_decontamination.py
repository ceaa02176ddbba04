"""Test suffix-array search for benchmark passages against a sliding-window reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from loanbook.llm import queries
from loanbook.llm.decontamination import benchmark_overlap, drop_contaminated
from loanbook.llm.word_suffix_array import suffix_array
from tests.llm.corpus import (
    assert_rows,
    documents,
    lower,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    sha256,
)


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for pos in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[pos : pos + 13])].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hits = set()
        item_ids = set()
        for width in widths:
            for pos in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[pos : pos + width])):
                    hits.update(range(pos, pos + width))
                    item_ids.update(matched_ids - {None})
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        yield doc_id, len(words), sorted(hits), sorted(map(str, item_ids)), contaminated


@pytest.mark.parametrize("seed", range(20))
def test_suffixes_are_sorted_up_to_sentinel(seed):
    ids = [*random.Random(seed).choices([0, 1, 2], [1, 20, seed], k=300), 0]
    suffixes = [ids[pos : ids.index(0, pos)] for pos in suffix_array(np.array(ids))]
    assert suffixes == sorted(
        ids[pos : ids.index(0, pos)] for pos in np.flatnonzero(ids)
    )


@pytest.mark.parametrize("block_bytes", [450, 10**6])
def test_finds_hits_and_longest_matches_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)

    def make_text(size):
        return " ".join(rng.choices(["a", "B,", "é"], [6, 3, 1], k=size))

    items = [(size, make_text(size)) for size in (4, 9, 12, 13, 14, 20, 40, 100)]
    items += [
        (9, make_text(15)),
        (None, "again and again"),
        (1, None),
        (2, "?!"),
        items[3],
    ]
    rows = [(size, make_text(size)) for size in range(120)] + [
        (200, items[6][1]),
        *make_edge_case_rows(),
    ]
    benchmark = documents(spark, items, "item_id")
    result = benchmark_overlap(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    )
    assert_rows(result.drop("longest"), reference_contamination(rows, items))

    benchmark_text = "|".join(
        f" {' '.join(split_normalized_words(text))} " for _, text in items
    )
    for doc_id, longest in result.filter("doc_id BETWEEN 1 AND 200")[
        "doc_id", "longest"
    ].collect():
        words, size = split_normalized_words(dict(rows)[doc_id]), longest.words
        sources = [
            split_normalized_words(text)
            for item_id, text in items
            if str(item_id) == longest.item_id
        ]
        source_passages = [source[longest.item_word :][:size] for source in sources]
        assert words[longest.word :][:size] in source_passages
        longer_ngrams = [
            " ".join(words[pos : pos + size + 1]) for pos in range(len(words) - size)
        ]
        assert not any(f" {ngram} " in benchmark_text for ngram in longer_ngrams)


def test_sample_report_matches_reference(spark, sample_dir):
    reference = reference_contamination(
        read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
    )
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_rows(
        result.select(result.columns[:6]),
        [
            (
                doc_id,
                size,
                len(hits),
                len(item_ids),
                sha256(",".join(item_ids)),
                contaminated,
            )
            for doc_id, size, hits, item_ids, contaminated in reference
        ],
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = prose(13, "item")
    texts = [f"{passage} {prose(247, 0)}", f"{passage} {prose(248, 0)}", None]
    docs = documents(spark, list(enumerate(texts)))
    clean_docs = drop_contaminated(docs, documents(spark, [(1, passage)], "item_id"))
    assert_rows(clean_docs, docs.filter("doc_id > 0").collect())


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), (make_edge_case_rows(), [])]
)
def test_empty_tables(spark, rows, items):
    result = benchmark_overlap(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert_rows(result, [(*row, None) for row in reference_contamination(rows, items)])
