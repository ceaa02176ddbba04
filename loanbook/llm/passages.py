"""Remove long passages that are near-duplicates of a passage in an earlier document.

1. Tokenize into word shingles. For each of several hash functions, reduce every document to its
   compact windows, and shuffle the windows by min-hash.
2. Pair each window that shares its min-hash with the earliest such window, whose document is the
   source. This gives one pair per window, however often a passage is copied.
3. Join the window intervals per document and source. Where the intervals of enough hash functions
   overlap, some passage shares that many min-hashes with the source and becomes a candidate.
4. Shuffle only the shingles around candidates, and verify them by exact Jaccard similarity.
5. A passage whose min-hashes first occurred in fragments elsewhere is not paired with its true
   source. Pair the unverified windows again, on two min-hashes at a time, and verify them likewise.
6. Also group unverified passages by their full content to find exact duplicates.
7. Compare passages that are still unverified with all earlier passages that share enough
   min-hashes, including removed copies. Skip only pairs that share too few shingles to be similar.

Only verified repeats are removed. An edited copy can be missed if it shares too few min-hashes with
its source.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.llm import arrays
from loanbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID,
    distinct_documents,
    with_document_key,
    step,
    store,
    store_small,
    join_group_aggregates,
)
from loanbook.llm.passage_candidates import (
    PassageRules,
    find_candidate_regions,
    find_ambiguous_regions,
    build_joint_windows,
    find_paired_windows,
    filter_unverified_windows,
    find_unresolved_regions,
    with_sources,
)
from loanbook.llm.passage_similarity import find_similar_spans
from loanbook.llm.passage_tiles import find_remaining_repeats
from loanbook.llm.shingle_counts import SHINGLES_PER_CHUNK, WIDE_SHINGLE_DTYPE
from loanbook.llm.texts import WordSpans, split_batches, text_udf
from loanbook.operators.joins import broadcast_if_small

# 32-bit hashes are enough to distinguish shingles when comparing two passages.
_SHINGLE_DTYPE = np.dtype(np.uint32)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

DEFAULT_PASSAGE_RULES = PassageRules()


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_PASSAGE_RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, removed ``spans``, ``text`` and ``source_ids`` for each row.

    Words are split on whitespace and compared with A-Z lowercased. Spans are maximal, with a
    ``start`` and an exclusive ``end`` in words; their first and last words also occur in the source.
    ``text`` is the remaining text, and ``source_ids`` lists the earlier documents that were
    repeated. The first occurrence of a passage is kept, as are repeats within a single document.

    Null text is treated as empty, and text shorter than a passage is unchanged. Null and duplicate
    ids are handled as in ``frames.with_document_key``: duplicate rows get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    keyed_docs = with_document_key(docs)
    texts = distinct_documents(keyed_docs.select(*DOC_KEY, "text"))
    with step(spark, "paired") as store_result:
        paired = store_result(find_paired_windows(texts, rules))
    with step(spark, "proven") as store_result:
        candidates = find_candidate_regions(paired, rules.width, rules.min_agreeing)
        candidates = store_small(candidates, "candidates")
        shingles = _with_shingles(_explode_candidate_pairs(candidates), texts, rules)
        verified = store_result(_verify_candidates(candidates, shingles, rules))
    unverified = store_small(
        filter_unverified_windows(paired, verified, rules), "unproven"
    )
    with step(spark, "proven") as store_result:
        verified = verified.union(
            store_result(_find_missed_repeats(unverified, verified, texts, rules))
        )
    with step(spark, "unsettled") as store_result:
        unverified = filter_unverified_windows(unverified, verified, rules)
        unresolved = store_result(
            find_unresolved_regions(paired, unverified, verified, rules)
        )
    with step(spark, "proven") as store_result:
        shingles = _with_shingles(unresolved, texts, rules, WIDE_SHINGLE_DTYPE)
        repeats = verified.union(
            store_result(find_remaining_repeats(shingles, verified, rules))
        )
    repeats = repeats.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set(F.nullif("source_id", F.lit(NULL_ID)))).alias(
            "source_ids"
        ),
    )
    repeats = broadcast_if_small(store_small(repeats, "repeats"))
    remove_spans_udf = text_udf(
        _remove_spans, f"n_words long, spans {_SPANS_SCHEMA}, text binary"
    )
    return (
        keyed_docs.join(repeats, DOC_KEY, "left")
        .withColumn("cut", remove_spans_udf("text", "spans"))
        .select(
            "doc_id", "cut.*", F.coalesce("source_ids", F.array()).alias("source_ids")
        )
        .withColumn("text", F.col("text").cast("string"))
    )


def _find_missed_repeats(
    unverified: DataFrame, verified: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Like :func:`_verify_candidates`, for passages that single min-hashes paired incorrectly."""
    joint_windows = store_small(build_joint_windows(unverified), "joint")
    candidates = store_small(
        find_candidate_regions(with_sources(joint_windows), rules.width, 1),
        "candidates",
    )
    ambiguous = store_small(
        find_ambiguous_regions(unverified, verified, rules), "contested"
    )
    shingles = _with_shingles(
        _explode_candidate_pairs(candidates).union(ambiguous), texts, rules
    )
    duplicates = _find_exact_duplicates(
        shingles.join(ambiguous, ambiguous.columns, "left_semi"), rules
    )
    return _verify_candidates(candidates, shingles, rules).union(duplicates)


def _explode_candidate_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.inline(F.array("target", "source")))


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return verified repeats, which may overlap: document key, ``start``, ``end``, ``source_id``."""
    shingles = shingles.select(F.struct(*DOC_KEY, "start", "end"), "shingles")
    pairs = candidates.join(shingles.toDF("target", "own"), "target")
    pairs = pairs.join(shingles.toDF("source", "earlier"), "source")
    spans = text_udf(partial(_find_similar_spans_batch, rules), _SPANS_SCHEMA)(
        "own", "earlier"
    )
    verified = pairs.select("target", "source", F.inline(spans))
    bounds = {name: F.col("target.start") + F.col(name) for name in ("start", "end")}
    return verified.select(
        "target.id", "target.variant", *alias_columns(bounds, source_id="source.id")
    )


def _find_exact_duplicates(shingles: DataFrame, rules: PassageRules) -> DataFrame:
    """Like :func:`_verify_candidates`, for exact copies of earlier passages in the given regions."""
    offset = F.col("skip")
    item_size = _SHINGLE_DTYPE.itemsize
    max_offset = F.floor(F.octet_length("shingles") / item_size) - rules.width
    content = F.substring(
        "shingles", offset.cast("int") * item_size + 1, rules.width * item_size
    )
    passages = shingles.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        *DOC_KEY,
        *alias_columns(start=F.col("start") + offset, content=F.unhex(F.md5(content))),
    )
    aggregates = alias_columns(
        source=F.min(F.struct(*DOC_KEY)), latest=F.max(F.struct(*DOC_KEY))
    )
    originals = (
        passages.groupBy("content")
        .agg(*aggregates)
        .filter("source != latest")
        .drop("latest")
    )
    duplicates = join_group_aggregates(passages, originals, "content").filter(
        F.struct(*DOC_KEY) != F.col("source")
    )
    end = F.col("start") + rules.min_words
    return duplicates.select(
        *DOC_KEY, "start", *alias_columns(end=end, source_id="source.id")
    )


def _with_shingles(
    regions: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    kind: np.dtype = _SHINGLE_DTYPE,
) -> DataFrame:
    """Return the distinct regions with their ``shingles``, computed in one pass over the documents.

    Adjacent rows share a chunk id (``lot``), and each chunk has a bounded number of shingles.
    """
    regions_by_doc = regions.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("wanted")
    )
    matched_docs = texts.join(
        broadcast_if_small(store_small(regions_by_doc, "wanted")), DOC_KEY
    )
    schema = f"{DOC_KEY_SCHEMA}, start long, end long, lot long, shingles binary"
    return store(
        matched_docs.mapInArrow(partial(_compute_region_shingles, rules, kind), schema),
        "stretches",
    )


def _compute_region_shingles(
    rules: PassageRules, kind: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    num_emitted = 0
    for batch in split_batches(batches):
        shingles, offsets = WordSpans(batch["text"], lower=True).shingles(
            rules.shingle_words
        )
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        start, end = (field.to_numpy() for field in batch["wanted"].flatten().flatten())
        lengths = np.minimum(end, np.diff(offsets)[row_indices]) - start
        output_offsets = num_emitted + arrays.lengths_to_offsets(lengths)
        chunk_ids = first_chunk_id + output_offsets[:-1] // SHINGLES_PER_CHUNK
        num_emitted = output_offsets[-1]
        for part in arrays.chunk_by_size(lengths, len(shingles)):
            selected = shingles[
                arrays.expand_ranges(
                    offsets[row_indices[part]] + start[part], lengths[part]
                )
            ]
            packed = arrays.binary_array(
                selected.astype(kind), arrays.lengths_to_offsets(lengths[part])
            )
            keys = {name: batch[name].take(row_indices[part]) for name in DOC_KEY}
            bounds = {"start": start[part], "end": end[part]}
            yield pa.record_batch(
                {**keys, **bounds, "lot": chunk_ids[part], "shingles": packed}
            )


def _find_similar_spans_batch(
    rules: PassageRules, targets: pa.Array, sources: pa.Array
) -> pa.ListArray:
    decoded = (
        [np.frombuffer(buf, _SHINGLE_DTYPE) for buf in column.to_pylist()]
        for column in (targets, sources)
    )
    spans = [
        find_similar_spans(target, source, rules) for target, source in zip(*decoded)
    ]
    return pa.array(spans, _SPANS_ARROW_TYPE)


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    """Remove the words in each span, along with their trailing whitespace."""
    words = WordSpans(texts)
    spans = []
    cleaned_texts = []
    for row, (text, doc_repeats) in enumerate(
        zip(texts.to_pylist(), repeats.to_pylist())
    ):
        merged = []
        if doc_repeats:
            bounds = np.array([[span["start"], span["end"]] for span in doc_repeats])
            merged = np.column_stack(arrays.merge_ranges(*bounds.T))
            starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            starts = np.append(starts - words.text_offsets[row], len(text))
            byte_offsets = [0, *starts[merged.ravel()], None]
            text = b"".join(
                text[start:end]
                for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
            )
        spans.append([tuple(span) for span in merged])
        cleaned_texts.append(text)
    return arrays.struct_array(
        n_words=words.counts,
        spans=pa.array(spans, _SPANS_ARROW_TYPE),
        text=pa.array(cleaned_texts),
    )
