"""Test suffix sorting and exact substring deduplication against brute-force references."""

import os
import random
import re
from collections import defaultdict
from itertools import compress, pairwise

import numpy as np
import pytest

from loanbook.llm import anchors, queries
from loanbook.llm.exact_repeats import remove_exact_repeats
from loanbook.llm.two_stage_sort import adjacent_common_prefixes, suffix_array
from tests.llm.corpus import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    sha256,
)


def reference_exact_repeats(rows, window=100):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                keep_mask[pos : pos + window] = bytes(window)
            seen.add(data[pos : pos + window])
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(compress(data, keep_mask)),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("depth", [1, 3, 8, 20, 500])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"\0a", b"aaaaaaab", b"abbbbbbc", b"\0\x01\x80\xff"]
)
def test_two_stage_sort_order_and_common_prefixes(alphabet, depth):
    for size in (0, 1, 2, 7, 400):
        data = bytes(random.Random(size).choices(alphabet, k=size))
        text = np.frombuffer(data, np.uint8)
        order = suffix_array(text, depth)
        prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in order]
        assert sorted(order) == list(range(size)) and prefixes == sorted(prefixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
        ]
        assert adjacent_common_prefixes(text, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize("window", [8, 33, 100])
def test_segments_cover_each_window_once_with_consistent_signatures(window):
    text = prose(6000, 0).encode()
    texts = [
        b"",
        text,
        text[:window],
        text[1:window],
        b"ab" * 3000,
        text[777:],
        b"b" + b"ab" * 99,
    ]
    covered, signatures = [], defaultdict(set)
    for text_index, start, stop, signature, _ in zip(*anchors.segments(texts, window)):
        for pos in range(start, stop):
            covered.append((text_index, pos))
            signatures[texts[text_index][pos : pos + window]].add(signature)
    assert covered == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]
    assert all(len(window_signatures) == 1 for window_signatures in signatures.values())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "hot_segments"), [(100, 3), (12, 2048)])
def test_removes_repeats_from_edge_case_periodic_and_skewed_input(
    spark, configure, window, hot_segments
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng, line = random.Random(0), prose(30, "line")
    texts = [
        f"{prose(n % 9, n)} {line[: 80 + n]} {prose(n % 7, n % 5)}" for n in range(100)
    ]
    texts += [replace_random_words(prose(200, "near"), n, n) for n in range(10)]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)]
    texts += [
        "q" * 99,
        "r" * 100,
        "s" * 101,
        "r" * 100,
        "里" * 40,
        prose(40, "self") * 2,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, line)]
    result = remove_exact_repeats(documents(spark, rows), window, hot_segments)
    assert_rows(result, reference_exact_repeats(rows, window))


def test_sample_report_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in reference_exact_repeats(
            read_sample_rows(sample_dir)
        )
    ]
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_empty_table(spark):
    assert remove_exact_repeats(documents(spark, [])).isEmpty()
