"""Test tokenization against direct tokenizer calls and packing against sequential bin packing."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanbook.errors import InvalidSource
from loanbook.llm import queries, tokenizing
from loanbook.llm.packing import assemble_sequences, pack_pieces, plan_slots
from loanbook.llm.tokenizing import tokenize_chunks
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)


def tokenizer_file(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_chunk(rows, capacity, tokenizer_name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_bin_sizes(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bin_sizes = []
    while large_lengths:
        bin_sizes.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if bin_sizes[-1] + length <= capacity),
            None,
        ):
            large_lengths.remove(paired_length)
            bin_sizes[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        ):
            bin_sizes.remove(best_fit)
        bin_sizes.append(best_fit + length)
    return sorted(bin_sizes)


def get_contiguous_bin_sizes(placements):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    assert sorted(bin_sizes) == list(range(len(bin_sizes)))
    return sorted(bin_sizes.values())


def test_word_cache_eviction_bounds_memory_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 10_000)
    encoder = tokenizing._WordEncoder(Tokenizer.from_file(tokenizer_file()))
    rows = list(enumerate(["", *(prose(100, seed % 25) for seed in range(50)), ""]))
    for (_, text), (*_, expected) in zip(
        rows, tokenize_and_chunk(rows, 10**6), strict=True
    ):
        ids, _ = encoder(pa.array([text], pa.binary()))
        assert ids.tobytes() == expected[:-4]
        assert encoder.words.nbytes + encoder.ids.nbytes < 20_000


def megabytes_kept_after_tokenizing():
    def get_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    broadcast_stub = SimpleNamespace(value=Path(tokenizer_file()).read_text())
    texts = [
        " ".join(f"w{n}x{pos % 50}" for pos in range(1500)).encode() for n in range(300)
    ]
    batch = pa.record_batch({"doc_id": range(300), "text": texts})
    baseline_mb = get_anon_rss_mb()
    for _ in range(3):
        assert (
            sum(
                map(
                    len,
                    tokenizing._tokenize_and_chunk(
                        broadcast_stub, 2048, 0, True, [batch]
                    ),
                )
            )
            > 300
        )
    return get_anon_rss_mb() - baseline_mb


def test_worker_releases_memory_after_tokenization():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(megabytes_kept_after_tokenizing).result() < 25


@pytest.mark.parametrize("seed", range(60))
def test_histogram_plan_matches_sequential_bin_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 9, 30, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 40)), k=5 * seed
    )
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, num_chunks, first_sequence, per_sequence, offset in plan_slots(
            Counter(lengths), capacity
        )
        for i in range(num_chunks)
    ]
    assert get_contiguous_bin_sizes(placements) == reference_bin_sizes(
        lengths, capacity
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    fragments = [
        "It's",
        " ",
        "\n",
        "́",
        "e",
        "ΟΔΟΣ",
        "<|endoftext|>",
        " ",
        "\x1c",
        "42",
        "!?",
    ]
    fragments += [".", ",", "'", "T", "I", "\u0307", "J\u030c", "É", "&"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(100)
    ] + make_edge_case_rows()
    chunks = tokenize_chunks(
        documents(spark, rows), tokenizer_file(name), 64, by_word=by_word
    )
    assert_rows(chunks, tokenize_and_chunk(rows, 64, name))


@pytest.mark.usefixtures("as_if_large")
def test_packed_sequences_preserve_every_chunk(spark):
    rows = (
        [(n, prose(n % 40, n % 50)) for n in range(300)]
        + [(7, "same")] * 150
        + [(None, None)]
    )
    chunks = tokenize_chunks(documents(spark, rows), tokenizer_file(), 96, by_word=True)
    chunks = chunks.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS salt", "4 AS row")
    unpacked = Counter()
    for row in assemble_sequences(pack_pieces(chunks, 96)).collect():
        assert len(row.ids) == 4 * row.length <= 4 * 96
        bounds = zip(row.offsets, [*row.offsets[1:], row.length])
        unpacked.update(
            zip(row.doc_ids, [row.ids[4 * start : 4 * end] for start, end in bounds])
        )
    assert unpacked == Counter(
        (chunk[0], chunk[-1]) for chunk in tokenize_and_chunk(rows, 96)
    )


def test_sample_manifest_matches_reference(spark, sample_dir):
    manifest = queries.packed_pieces(spark, sample_dir)
    chunks = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in tokenize_and_chunk(read_sample_rows(sample_dir), 2048)
    ]
    assert_rows(manifest.drop("sequence_id", "offset"), chunks)
    bin_sizes = get_contiguous_bin_sizes(
        manifest.select("sequence_id", "offset", "length").collect()
    )
    assert bin_sizes == reference_bin_sizes([chunk[3] for chunk in chunks], 2048)


def test_rejects_chunks_with_out_of_range_lengths(spark):
    with pytest.raises(InvalidSource, match="2 pieces"):
        pack_pieces(spark.range(6).selectExpr("id", "id AS length"), 4, ["id"])


def test_empty_table(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()
