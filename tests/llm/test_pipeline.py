"""End-to-end tests for the five-stage corpus pipeline."""

import zlib

import corpus_pipeline
from tests.llm.corpus import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.llm.test_packing import get_contiguous_bin_sizes, tokenize_and_chunk

QUESTION = prose(30, "question")


def write_tables(spark, folder, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    documents(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_is_applied_and_preserves_schema(spark, tmp_path, monkeypatch):
    # The email address is synthetic.
    rows = [
        (1, prose(300, 1)),
        (2, replace_random_words(prose(300, 1), 3, 0)),
        (3, "buy now " * 100),
        (4, f"{prose(100, 4)} {QUESTION}"),
        (5, f"{prose(100, 5)} kim@a.example"),
        *make_edge_case_rows(),
    ]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs, folder: stage(
            spark, stage_inputs.setdefault(name, docs), folder
        )

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    manifest = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))

    assert all(
        docs.dtypes == stage_inputs["quality_rules"].dtypes
        for docs in stage_inputs.values()
    )
    assert stage_inputs["packing"].filter("n_chars != length(text)").isEmpty()
    rows_per_stage = [
        sorted(docs.filter("doc_id BETWEEN 1 AND 5").collect())
        for docs in stage_inputs.values()
    ]
    assert [
        "".join(str(row.doc_id) for row in stage_rows) for stage_rows in rows_per_stage
    ] == ("12345 1245 145 15 15".split())
    valid_rows = [
        (n, text)
        for n, text in set(make_edge_case_rows())
        if len(set(split_words(text))) >= 20
    ]
    chunks = tokenize_and_chunk(
        [rows[0], (5, f"{prose(100, 5)} [EMAIL]"), *valid_rows], 2048
    )
    expected = [(*metadata, zlib.crc32(ids), ids) for *metadata, ids in chunks]
    assert_rows(manifest.drop("sequence_id", "offset"), expected)
    assert (
        max(
            get_contiguous_bin_sizes(
                manifest.select("sequence_id", "offset", "length").collect()
            )
        )
        <= 2048
    )


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
