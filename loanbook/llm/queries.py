"""Predefined ``(spark, data_dir)`` queries that each run one operator over a full table."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSettings
from loanbook.llm import (
    decontamination,
    exact_repeats,
    extraction,
    language_model,
    near_duplicates,
    packing,
    passages,
    pii,
    repetition,
    secret_scan,
)
from loanbook.llm.pii_model import get_seed_model
from loanbook.llm.tokenizing import tokenize_chunks
from loanbook.sources.tables import table_path

BIGRAM_MINHASH = near_duplicates.MinHashSettings(shingle_words=2)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate passages and a hash of the remaining text."""
    return passages.remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        *_removal_counts(),
        "spans",
        "source_ids",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, ads, comments and other boilerplate."""
    pages = read(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.train_extractor(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a hash of the plaintext findings."""
    scanned = secret_scan.find_secrets(read(spark, data_dir))
    plaintext = F.filter("findings", lambda finding: F.size(finding["encodings"]) == 0)
    return _span_report(
        scanned.withColumn("base", plaintext), "findings", list(secret_scan.DETECTORS)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return repetition.assess_quality(read(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte substrings and hash the remaining text."""
    return exact_repeats.remove_exact_repeats(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.train_and_score(read(spark, data_dir), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items and its longest exact match."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlap(read(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest.words", F.lit(0)).alias("longest_match"),
        F.col("longest.word").alias("match_word"),
        F.col("longest.item_id").alias("match_item_id"),
        F.col("longest.item_word").alias("match_item_word"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-bigram MinHash and flag the ones to keep."""
    groups = near_duplicates.near_duplicate_groups(
        read(spark, data_dir), BIGRAM_MINHASH
    )
    return groups.withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), "kept")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash of those marked ``certain``."""
    scanned = pii.find_personal_data(read(spark, data_dir), get_seed_model(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    kinds = ["email", "ip", "card", "phone"]
    return _span_report(scanned.withColumn("base", certain_spans), "spans", kinds)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in a training sequence and its token id checksum."""
    return packing_manifest(read(spark, data_dir))


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack ``docs``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    if tokenizer_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidSettings(
                f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
            )
        tokenizer_dir = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    tokenizer_file = f"{tokenizer_dir}/{TOKENIZER_FILE}"
    chunks = tokenize_chunks(docs, tokenizer_file, SEQUENCE_TOKENS, by_word=True)
    manifest = chunks.withColumn("ids_crc32", F.crc32("ids"))
    packed = packing.pack_pieces(
        manifest if with_ids else manifest.drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(sorted(packed.columns, key=lambda name: name == "ids"))


def _removal_counts() -> list[Column]:
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return [n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans")]


def _span_report(df: DataFrame, spans_col: str, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a hash of the ``base`` spans, plus all spans as one string."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    def serialize_spans(name: str) -> Column:
        parts = F.transform(
            name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return df.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    )
