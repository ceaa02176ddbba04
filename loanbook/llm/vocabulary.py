"""Dictionary-encoded text blocks, and a sharded vocabulary that assigns corpus-wide word ids.

Each block has its own local ids, so only its distinct words are shuffled to and from the
vocabulary shards. No task sees more than one block or one shard, and nothing is broadcast.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays, varints
from loanbook.llm.frames import store, stored_briefly, pad_shards
from loanbook.llm.mapped_files import map_arrays, write_arrays
from loanbook.llm.texts import WordSpans, split_batches, utf8

# Boundary markers that follow each text in a block: end of that text, then start of the next.
END, START = 0, 1
# The markers are stored as whitespace, so they cannot collide with a real word.
_MARKERS = [b" ", b"\t"]
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    folder: str
    shards: int
    # Total and distinct training token counts, including END markers but not START markers.
    tokens: int = 0
    distinct: int = 0

    def file(self, shard: int) -> str:
        return f"{self.folder}/words-{shard}.arrow"


def build_word_blocks(
    docs: DataFrame, held_out: Column
) -> AbstractContextManager[DataFrame]:
    """Encode texts as one row per block: ``docs``, ``lengths``, ``tokens``, distinct ``words``."""
    doc = F.struct("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = docs.select(doc.alias("doc"), utf8().alias("text"))
    schema = f"""docs array<{texts.schema["doc"].dataType.simpleString()}>, lengths binary,
        tokens binary, words binary, counts binary, n_words long, n_tokens long"""
    blocks = texts.mapInArrow(_dictionary_encode_words, schema)
    return stored_briefly(
        blocks.withColumn("block", F.monotonically_increasing_id()), "words"
    )


def build_vocabulary(blocks: DataFrame, folder: str, shard_size: int) -> Vocabulary:
    """Count word frequencies, excluding held-out texts, and write the shards to ``folder``."""
    num_entries = blocks.agg(F.sum("n_words")).first()[0] or 0
    vocabulary = Vocabulary(folder, num_entries // shard_size + 1)

    def write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = pa.array([], pa.large_binary())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            encoded = pa.concat_arrays(
                [words, _listed(batch["words"]).strings()]
            ).dictionary_encode()
            counts = np.bincount(
                encoded.indices, np.append(counts, varints.unpack(batch["counts"]))
            )
            words = encoded.dictionary
            counts = counts.astype(np.int64)
        entries = pa.record_batch({"word": words, "count": counts}).filter(counts > 0)
        entries = entries.sort_by([("count", "descending"), ("word", "ascending")])
        write_arrays(vocabulary.file(key[0].as_py()), entries.columns)
        token_counts = (
            entries["count"]
            .filter(pc.not_equal(entries["word"], _MARKERS[START]))
            .to_numpy()
        )
        yield pa.record_batch(
            {"tokens": [token_counts.sum()], "words": [len(token_counts)]}
        )

    word_counts = _words_by_shard(blocks, vocabulary).drop("numbers")
    shards = pad_shards(word_counts, vocabulary.shards)
    shard_stats = shards.groupBy("shard").applyInArrow(
        write_shard, "tokens long, words long"
    )
    return Vocabulary(folder, vocabulary.shards, *shard_stats.groupBy().sum().first())


def with_word_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add per-word global ``ids`` and training ``counts`` to blocks; both are 0 for unknown words.

    Frequent words get small ids, which take less space in shuffles and in the trie.
    """

    def look_up_words(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        words, counts = map_arrays(vocabulary.file(shard))
        ids = np.append(1 + shard + vocabulary.shards * np.arange(len(words)), 0)
        for batch in batches:
            queries = _listed(batch["words"])
            rank = pc.index_in(queries.strings(), words).fill_null(-1).to_numpy()
            results = {"ids": ids[rank], "counts": np.append(counts, 0)[rank]}
            packed = {
                name: varints.pack(values, queries.offsets)
                for name, values in results.items()
            }
            yield pa.record_batch(
                {"block": batch["block"], "numbers": batch["numbers"], **packed}
            )

    def merge_shard_results(results: pa.Table) -> pa.Table:
        order = np.argsort(varints.unpack(results["numbers"]))
        ids, counts = (
            varints.unpack(results[name])[order] for name in ("ids", "counts")
        )
        packed = {"ids": varints.pack(ids), "counts": varints.pack(counts)}
        return pa.table({"block": results["block"][:1], **packed})

    word_ids = (
        _words_by_shard(blocks, vocabulary)
        .drop("counts")
        .groupBy("shard")
        .applyInArrow(
            look_up_words, "block long, numbers binary, ids binary, counts binary"
        )
        .groupBy("block")
        .applyInArrow(merge_shard_results, "block long, ids binary, counts binary")
    )
    return store(blocks.drop("words", "counts").join(word_ids, "block"), "blocks")


def _listed(words: pa.Array) -> WordSpans:
    return WordSpans(words, separators=b"\n")


def _join_words(words: pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(arrays.list_array(words.cast(pa.binary()), offsets), b"\n")


def _dictionary_encode_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BLOCK_BYTES):
        words = WordSpans(batch["text"], lower=True)
        encoded = words.strings().dictionary_encode()
        frequency_order = np.argsort(-np.bincount(encoded.indices))
        local_ids = (np.argsort(frequency_order) + len(_MARKERS))[encoded.indices]
        tokens = np.insert(
            local_ids, np.repeat(words.offsets[1:], 2), [END, START] * len(batch)
        )
        dictionary = [
            pa.array(_MARKERS, pa.large_binary()),
            encoded.dictionary.take(frequency_order),
        ]
        dictionary = pa.concat_arrays(dictionary)
        lengths = words.counts + len(_MARKERS)
        is_train = np.repeat(~np.array(batch["doc"].field("held_out")), lengths)
        yield pa.record_batch(
            {
                "docs": arrays.list_array(batch["doc"], [0, len(batch)]),
                "lengths": varints.pack(lengths),
                "tokens": varints.pack(tokens),
                "words": _join_words(dictionary, [0, len(dictionary)]),
                "counts": varints.pack(
                    np.bincount(tokens[is_train], minlength=len(dictionary))
                ),
                "n_words": [len(dictionary)],
                "n_tokens": [len(tokens)],
            }
        )


def _words_by_shard(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    schema = "shard long, block long, words binary, numbers binary, counts binary"
    return blocks.select("block", "words", "counts").mapInArrow(
        partial(_shard_words, vocabulary.shards), schema
    )


def _shard_words(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_rows(batches):
        words = _listed(block["words"])
        shard_ids = (words.hashes() % shards).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        shard_offsets = arrays.run_offsets(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[shard_offsets[:-1]]],
                "block": np.repeat(block["block"], len(shard_offsets) - 1),
                "words": _join_words(words.strings().take(order), shard_offsets),
                "numbers": varints.pack(order, shard_offsets),
                "counts": varints.pack(
                    varints.unpack(block["counts"])[order], shard_offsets
                ),
            }
        )
