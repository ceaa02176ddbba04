"""Test MinHash near-duplicate groups against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import one_permutation, queries
from loanbook.llm.components import connected_components
from loanbook.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
)


def shingles_of(text, width=2):
    words = corpus.split_words(corpus.lower(text))
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows, width=2):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles_of(text, width) for _, text in rows]

    def is_similar(left, right):
        if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right), 1):
            return False
        overlap = len(left & right)
        return 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    for node, root in find_connected_components(range(len(rows)), edges).items():
        yield rows[node][0], len(shingle_sets[node]), rows[root][0], rows[node][
            0
        ] == rows[root][0]


@pytest.mark.parametrize("words", [12, 100, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    probes = one_permutation.probe_orders(336)
    errors = []
    for seed in range(40):
        texts = [
            prose(words, seed),
            replace_random_words(prose(words, seed), words // 10, seed),
        ]
        shingle_sets = one_permutation.shingle_sets(pa.array(texts, pa.binary()), 2)
        left, right = map(shingles_of, texts)
        estimate = np.equal(
            *one_permutation.minhash_signatures(*shingle_sets, probes)
        ).mean()
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.035


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    result = connected_components(spark.createDataFrame(edges, "one long, other long"))
    expected = find_connected_components(range(400), edges).items()
    assert_rows(result, [(node, root) for node, root in expected if node != root])


@pytest.mark.usefixtures("as_if_large")
def test_chains_and_clusters_near_threshold_match_reference_with_small_tiles(spark):
    texts = [
        replace_random_words(prose(200, "crowd"), 2 + n % 16, n) for n in range(120)
    ]
    texts.append(prose(150, "chain"))
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 7, step))
    texts += [prose(60, "copies")] * 60 + [
        prose(60, "copies").replace("ka", "KA"),
        "one",
        "ONE",
    ]
    # Boundary cases: one pair with Jaccard similarity of exactly 0.8 and one just below it.
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    settings = MinHashSettings(shingle_words=2, block_shingles=8000)
    assert_rows(
        near_duplicate_groups(documents(spark, rows), settings),
        reference_near_duplicates(rows),
    )


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_near_duplicates(corpus.read_sample_rows(sample_dir))
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = prose(300, 0)
    rows = [
        (2, text),
        (1, replace_random_words(text, 2, 0)),
        (None, text),
        (3, "a b c"),
        (4, "A b  c"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows + make_edge_case_rows()))
    assert_rows(
        deduplicated,
        documents(spark, [rows[1], rows[3], *set(make_edge_case_rows())]).collect(),
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
