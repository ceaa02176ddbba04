"""Test packed shingle counts against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from loanbook.llm import arrays, shingle_counts


def test_counts_and_document_lookups_are_exact_across_batches_shards_and_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_counts, "_SHARD_SHINGLES", 200)
    monkeypatch.setattr(shingle_counts, "_SHARDS_PER_TURN", 3)
    shingles = arrays.mix64(np.random.default_rng(0).integers(900, size=(40, 20))).view(
        np.int64
    )
    rows = [
        dict(
            id=n,
            variant=0,
            start=0,
            end=20,
            lot=n // 7,
            shingles=doc_shingles.tobytes(),
        )
        for n, doc_shingles in enumerate(shingles)
    ]
    counts = shingle_counts.ShingleCounts(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )

    doc_freq = Counter(
        shingle for doc_shingles in shingles for shingle in set(doc_shingles)
    )
    expected = {}
    for n, doc_shingles in enumerate(shingles):
        seen_positions = [
            pos for pos, shingle in enumerate(doc_shingles) if shingle in shingles[:n]
        ]
        if len(seen_positions) >= 5:
            expected[n] = [
                seen_positions,
                [doc_freq[shingle] for shingle in doc_shingles[seen_positions]],
                doc_shingles.tolist(),
            ]
    actual_rows = counts.known(5).select("id", "at", "holders", "shingles").collect()
    assert expected == {
        n: [np.frombuffer(buffer, np.int64).tolist() for buffer in buffers]
        for n, *buffers in actual_rows
    }

    top_shingles = [shingle for shingle, _ in doc_freq.most_common(4)]
    matches_by_doc = {
        n: doc_shingles[np.isin(doc_shingles, top_shingles)].tolist()
        for n, doc_shingles in enumerate(shingles)
    }
    matching_docs = counts.holders(
        spark.createDataFrame(pa.table({"shingle": top_shingles}))
    )
    assert dict(matching_docs["id", "held"].collect()) == {
        n: matches for n, matches in matches_by_doc.items() if matches
    }
