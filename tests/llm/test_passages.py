"""Test compact windows against all subsequences and passage removal against known duplicates."""

from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.llm import (
    arrays,
    passage_candidates,
    passage_similarity,
    passage_tiles,
    queries,
)
from loanbook.llm.compact_windows import compact_windows
from loanbook.llm.passage_similarity import find_similar_spans
from loanbook.llm.passages import DEFAULT_PASSAGE_RULES, remove_repeated_passages
from loanbook.storage.scratch import get_checkpoint_folder
from tests.llm import corpus
from tests.llm.corpus import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    split_words,
)


@pytest.mark.parametrize("distinct", [1, 3, 1000])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(distinct):
    offsets = np.array([0, 0, 6, 13, 100, 160])
    width = 7
    hashes = arrays.mix64(np.random.default_rng(0).integers(distinct, size=offsets[-1]))
    covered = Counter()
    for _, left, centre, right in zip(*compact_windows(hashes, offsets, width)):
        assert hashes[centre] == hashes[left:right].min()
        starts, ends = range(left, centre + 1), range(centre + 1, right + 1)
        covered.update(
            (start, end) for start in starts for end in ends if end - start >= width
        )
    assert covered == {
        (start, end): 1
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end)
        for end in range(start + width, doc_end + 1)
    }


def make_filler_text(num_words, prefix):
    return " ".join(f"{prefix}.{n}" for n in range(num_words))


@pytest.mark.usefixtures("as_if_large")
def test_removes_exact_duplicate_passages_and_preserves_other_text(spark):
    rows, expected = [], []
    for size in (20, 49, 50, 51, 300):
        for copy_index in range(12):
            doc_id = size * 20 + copy_index
            prefix = make_filler_text(copy_index * 9, f"b{doc_id}")
            suffix = make_filler_text(copy_index % 3 * 40, f"a{doc_id}")
            text = f"{prefix}\n{prose(size, size)} {suffix}"
            result = (
                [(copy_index * 9, copy_index * 9 + size)],
                f"{prefix}\n{suffix}",
                size * 20,
            )
            rows.append((doc_id, text))
            is_unchanged = copy_index == 0 or size < 50
            result = ([], text, None) if is_unchanged else result
            expected.append((doc_id, len(split_words(text)), *result))
    expected += [
        (n, len(split_words(text)), [], text or "", None)
        for n, text in make_edge_case_rows()
    ]
    duplicates = [
        (9106, dict(make_edge_case_rows())[9006]),
        (9107, dict(make_edge_case_rows())[9007]),
    ] * 2
    expected += [
        (n, len(t.split()), [(0, len(t.split()))], "", n - 100) for n, t in duplicates
    ]
    result = remove_repeated_passages(
        documents(spark, rows + make_edge_case_rows() + duplicates)
    )
    assert_rows(result.withColumn("source_ids", F.array_min("source_ids")), expected)
    assert result.filter("array_max(source_ids) >= doc_id").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_packed_window_pairs_match_row_by_row_reference(spark, monkeypatch):
    monkeypatch.setattr(passage_candidates, "_SHARD_WINDOWS", 2_000)
    rules = DEFAULT_PASSAGE_RULES
    rows = [
        dict(
            id=-n // 2,
            variant=n % 2,
            text=f"{prose(60, 0)} {prose(70, n % 40)}".encode(),
        )
        for n in range(100)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    windows = np.hstack([*passage_candidates._compute_windows(rules, batch)])
    source_by_signature = {}
    expected = []
    for signature, *key, packed_starts in sorted(windows.T.tolist()):
        first_start, extra_starts = divmod(packed_starts, rules.width)
        source = source_by_signature.setdefault(
            signature, (*key, first_start, first_start + extra_starts)
        )
        if list(source[:2]) != key:
            expected.append((*key, first_start, first_start + extra_starts, source))
    texts = spark.createDataFrame(pa.table(batch)).repartition(16)
    assert Counter(
        passage_candidates.find_paired_windows(texts, rules).collect()
    ) == Counter(expected)
    assert (
        len(passage_candidates._pack_windows(windows, 8)) <= 24 < windows.shape[1] / 50
    )


def test_hot_signature_windows_are_distributed_across_all_shards():
    windows = np.zeros((4, 8_000), np.int64)
    windows[1] = np.arange(8_000)
    packed = passage_candidates._pack_windows(windows, 8)
    assert max(len(ids) // 8 for ids in packed["id"].to_pylist()) <= 1_000


def test_detects_duplicates_despite_earlier_partial_matches(spark):
    rows, expected = [], []
    for n in range(30):
        words = make_filler_text(55, f"p{n}").split()
        passages = [words[:40], words[8:48], words[15:], words, words, words]
        for doc_id, passage in enumerate(passages, 10 * n):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            make_filler_text(60, doc_id),
                            *passage,
                            make_filler_text(60, -doc_id - 1),
                        ]
                    ),
                )
            )
            expected.append((doc_id, [(60, 115)] if doc_id % 10 > 3 else []))
    assert_rows(
        remove_repeated_passages(documents(spark, rows))["doc_id", "spans"], expected
    )


def make_shared_phrase_corpus(num_passages):
    """For each passage, yield texts repeating its six-word phrases, the original and an edited copy."""
    for n in range(num_passages):
        words = make_filler_text(149, f"p{n}").split()
        repeated_phrases = [
            " ".join(words[pos : pos + 6] * 10) for pos in range(0, len(words), 2)
        ]
        yield from enumerate(repeated_phrases, 100 * n)
        edited = [
            f"edit{n}.{pos}" if pos % 50 == 49 else word
            for pos, word in enumerate(words)
        ]
        for doc_id, passage in [(100 * n + 75, words), (100 * n + 99, edited)]:
            yield doc_id, " ".join(
                [make_filler_text(30, doc_id), *passage, make_filler_text(30, -doc_id)]
            )


@pytest.mark.usefixtures("as_if_large")
def test_removes_edited_copy_when_shared_phrases_predate_its_source(spark):
    result = remove_repeated_passages(
        documents(spark, list(make_shared_phrase_corpus(40)))
    )
    modified_rows = result.filter("size(spans) > 0").collect()
    assert {row.doc_id: row.source_ids for row in modified_rows} == {
        100 * n + 99: [100 * n + 75] for n in range(40)
    }
    spans = [span for row in modified_rows for span in row.spans]
    assert all(30 <= start and end <= 179 for start, end in spans)
    assert sum(end - start for start, end in spans) > 0.99 * 40 * 149


def test_removes_lightly_edited_passages_and_keeps_heavily_edited_ones(spark):
    rows = [(n, f"{make_filler_text(30, n)} {prose(240, n)}") for n in range(40)]
    rows += [
        (
            100 + n,
            f"{replace_random_words(prose(240, n), 3, n)} {make_filler_text(70, 100 + n)}",
        )
        for n in range(40)
    ]
    for n in range(40):
        words = prose(240, n).split()
        words[::15] = make_filler_text(16, 200 + n).split()
        rows.append((200 + n, " ".join(words)))
    removed_counts = Counter()
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        assert bool(row.spans) == (100 <= row.doc_id < 200)
        assert all(span.end <= 240 for span in row.spans)
        removed_counts[row.doc_id // 100] += sum(
            end - start for start, end in row.spans
        )
    assert removed_counts[1] > 0.85 * 40 * 240


def jaccard_similarity(left, right):
    left, right = (
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in (left, right)
    )
    return len(left & right) / len(left | right)


def test_removes_long_similar_passage_when_no_minimum_length_span_matches(spark):
    # Synthetic passages, with two words in the middle replaced by two or three others.
    rows, expected = [], []
    for n, (size, num_inserted) in enumerate(
        product((56, 58, 60, 70, 80, 90, 100), (2, 3))
    ):
        words = make_filler_text(size, f"p{n}").split()
        edited = words.copy()
        edited[size // 2 - 1 : size // 2 + 1] = make_filler_text(
            num_inserted, f"e{n}"
        ).split()
        for doc_id, passage in enumerate([words, edited], 2 * n):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            make_filler_text(30, doc_id),
                            *passage,
                            make_filler_text(30, -doc_id - 1),
                        ]
                    ),
                )
            )
        expected_removal = (
            ([(30, 30 + len(edited))], [2 * n])
            if jaccard_similarity(words, edited) >= 0.8
            else ([], [])
        )
        expected += [(2 * n, [], []), (2 * n + 1, *expected_removal)]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result["doc_id", "spans", "source_ids"], expected)


def test_aligned_passages_are_matched_without_sorting(monkeypatch):
    monkeypatch.setattr(
        passage_similarity, "_set_sizes", lambda rows: pytest.fail("sorted")
    )
    source, target = np.arange(300), np.arange(300)
    target[100:105] += 1000
    assert find_similar_spans(target, source, DEFAULT_PASSAGE_RULES) == [(0, 304)]


def test_detects_long_passage_despite_isolated_aligned_match():
    source = np.arange(150)
    target = np.arange(1000, 1150)
    for shared_slice in (slice(0, 35), slice(41, 76), slice(140, 142)):
        target[shared_slice] = source[shared_slice]
    assert find_similar_spans(target, source, DEFAULT_PASSAGE_RULES) == [(0, 80)]


@pytest.mark.usefixtures("as_if_large")
def test_revision_chains_match_pairwise_reference(spark):
    # Synthetic revisions: each changes one more word and matches only the previous revision.
    passages = []
    for n in range(30):
        passages.append(make_filler_text(60, f"p{n}").split())
        for pos in (20, 40, 30, 10):
            passages.append(
                [*passages[-1][:pos], f"edit{n}.{pos}", *passages[-1][pos + 1 :]]
            )
    rows, expected = [], []
    for doc_id, words in enumerate(passages):
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_filler_text(30, doc_id),
                        *words,
                        make_filler_text(30, -doc_id - 1),
                    ]
                ),
            )
        )
        source_ids = [
            n for n in range(doc_id) if jaccard_similarity(words, passages[n]) >= 0.8
        ]
        expected.append((doc_id, [(30, 90)] if source_ids else [], source_ids))
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result["doc_id", "spans", "source_ids"], expected)


def test_distinct_shingle_bound_covers_all_matches_for_repetitive_sources():
    rng = np.random.default_rng(0)
    rules = DEFAULT_PASSAGE_RULES
    num_narrowed = 0

    def make_repetitive_shingles(words):
        text = np.repeat(words, rng.choice([1, 1, 3, 8, 25, 60], len(words)))
        return np.convolve(np.pad(text, 25), 8 ** np.arange(5), "valid")

    for _ in range(500):
        words = rng.integers(8, size=14)
        target = make_repetitive_shingles(words)
        source = make_repetitive_shingles(np.where(rng.random(14) < 0.2, 7, words))
        shared_positions = np.flatnonzero(np.isin(target, source))
        previous = passage_similarity.previous_occurrences(target)
        candidate_spans = passage_similarity.upper_bound_spans(shared_positions, rules)
        refined_spans = [
            passage_similarity.refine_by_distinct_shingles(
                s, shared_positions, previous, rules
            )
            for s in candidate_spans
        ]
        verified_spans = find_similar_spans(target, source, rules)
        assert not passage_similarity.filter_uncovered_spans(
            verified_spans, sum(refined_spans, [])
        )
        num_narrowed += (
            bool(verified_spans) and sum(refined_spans, []) != candidate_spans
        )
    assert num_narrowed > 50


def test_repetitive_documents_need_few_sources_and_leave_no_shingles_on_disk(
    spark, monkeypatch
):
    # Synthetic spam: all texts repeat one word, in runs too short to match. Two are duplicates.
    rows = [
        (n, f"{make_filler_text(30, n)} {'buy ' * 30}now{n} {'buy ' * 30}")
        for n in range(200)
    ]
    rows += [(200, rows[7][1]), (201, rows[8][1])]
    expected = [(n, [(0, 91)] if n >= 200 else []) for n in range(202)]
    original_in_blocks = passage_tiles._in_blocks
    source_counts = []

    def spy_in_blocks(segments, group, shingles):
        if group == "party":
            source_counts.append(segments.count())
        return original_in_blocks(segments, group, shingles)

    monkeypatch.setattr(passage_tiles, "_in_blocks", spy_in_blocks)
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_rows(
        remove_repeated_passages(documents(spark, rows))["doc_id", "spans"], expected
    )
    assert source_counts and sum(source_counts) < 30
    leftover_prefixes = {
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert not leftover_prefixes & {"windows", "stretches", "places", "step"}


def test_sample_deduplication_removes_repeats_and_preserves_unique_text(
    spark, sample_dir
):
    spans = dict(
        queries.repeated_passages(spark, sample_dir).select("doc_id", "spans").collect()
    )
    seen, num_duplicated, num_missed = set(), 0, 0
    for doc_id, text in sorted(corpus.read_sample_rows(sample_dir)):
        words = split_words(corpus.lower(text))
        ngrams = {
            n: [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]
            for n in (5, 50)
        }
        duplicated = {
            pos + i
            for pos, ngram in enumerate(ngrams[50])
            if ngram in seen
            for i in range(50)
        }
        removed = {pos for start, end in spans[doc_id] for pos in range(start, end)}
        assert removed or not duplicated
        num_duplicated = num_duplicated + len(duplicated)
        num_missed = num_missed + len(duplicated - removed)
        for start, end in spans[doc_id]:
            assert (
                np.mean([ngram in seen for ngram in ngrams[5][start : end - 4]]) >= 0.8
            )
        seen.update(*ngrams.values())
    assert num_missed < 0.005 * num_duplicated


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
