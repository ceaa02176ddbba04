"""Score documents with an unpruned trigram model stored in sharded Elias-Fano tries.

Given training counts c, N tokens, vocabulary size V, prior strength T and discount D:

    P(w)        = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    P(w | v)    = c(vw) / (c(v) + T)   + T / (c(v) + T) * P(w)
    P(w | u, v) = (c(uvw) - D) / c(uv) + D * successors(uv) / c(uv) * P(w | v)

The model grows with the corpus, so it is never broadcast. Trigrams are sharded by their first two
words, which lets each shard compute its terms locally. Each block of documents deduplicates its
trigrams before the shuffle, so a hot phrase costs a shard one entry per block. The shard
memory-maps its trie and returns three one-byte codes per trigram, which are combined per block.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.errors import InvalidSettings
from loanbook.llm import arrays, varints
from loanbook.llm.frames import group_by_shard, store, pad_shards
from loanbook.llm.mapped_files import map_arrays, write_arrays
from loanbook.llm.ngram_trie import PROBABILITIES, Trie
from loanbook.llm.vocabulary import (
    START,
    Vocabulary,
    build_vocabulary,
    with_word_ids,
    build_word_blocks,
)
from loanbook.storage import files
from loanbook.storage.scratch import make_scratch_folder

_WORD_COLUMNS = ("first", "second", "third")
_CODE_COLUMNS = ("bigram", "backoff", "trigram")
# Trigrams per sort chunk and per lookup chunk; a lookup chunk fits in the CPU cache.
_MERGED_TRIGRAMS = 1 << 20
_SEARCHED_TRIGRAMS = 1 << 16
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    added_count: float = 0.1
    prior_strength: float = 500.0
    discount: float = 0.75
    # Tokens per trie. Controls task size and does not affect scores.
    shard_size: int = 1_000_000


DEFAULT_MODEL_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a trained model's shards. The model folder must be accessible to all executors."""

    vocabulary: Vocabulary
    shards: int
    settings: ModelSettings

    def file(self, shard: int) -> str:
        return f"{self.vocabulary.folder}/trie-{shard}.arrow"

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        metadata = json.loads(files.read_text_file(spark, f"{folder}/model.json"))
        vocabulary = Vocabulary(
            **{**metadata["vocabulary"], "folder": files.qualify_path(spark, folder)}
        )
        return cls(
            vocabulary, metadata["shards"], ModelSettings(**metadata["settings"])
        )


def train_model(
    docs: DataFrame, folder: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> LanguageModel:
    """Train a model on every row's ``text`` and save it to a new ``folder``."""
    return _train(docs, F.lit(False), folder, settings)[0]


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, token counts and log10 probabilities of ``text`` for each row of ``docs``.

    Text is split on whitespace, with A-Z lowercased and one end token appended. ``n_known`` is how
    many of the ``n_tokens`` occur among the model's ``train_tokens``. ``base_score`` uses only the
    unigram probability P(w), while ``score`` uses the full model.

    Null or empty text has only the end token. Rows with null or duplicate ids are treated like any
    other row, including in training, and other columns are ignored. A model trained on no data
    scores every document 0.
    """
    with build_word_blocks(docs, F.lit(True)) as word_blocks:
        blocks = with_word_ids(word_blocks, model.vocabulary)
    return _score(blocks, model).drop("held_out")


def train_and_score(
    docs: DataFrame, held_out: Column, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows as in :func:`score_documents`.

    The texts are read once. The result also has a ``held_out`` column, with nulls treated as false.
    """
    folder = f"{make_scratch_folder(docs.sparkSession, 'language')}/model"
    model, blocks = _train(docs, held_out, folder, settings)
    return _score(blocks, model)


def _train(
    docs: DataFrame, held_out: Column, folder: str, settings: ModelSettings
) -> tuple[LanguageModel, DataFrame]:
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise InvalidSettings(
            f"{folder} is not empty; a model needs a folder of its own"
        )
    files.write_text_file(spark, f"{folder}/_STARTED")
    folder = files.qualify_path(spark, folder)
    with build_word_blocks(docs, held_out) as word_blocks:
        vocabulary = build_vocabulary(word_blocks, folder, settings.shard_size // 2 + 1)
        blocks = with_word_ids(word_blocks, vocabulary)
    model = LanguageModel(
        vocabulary, vocabulary.tokens // settings.shard_size + 1, settings
    )

    def write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        write_arrays(
            model.file(key[0].as_py()), _build_trie(batches, settings).to_arrays()
        )
        yield pa.record_batch({"shard": [key[0].as_py()]})

    counts_df = pad_shards(
        _trigrams_by_shard(blocks, model, training=True), model.shards
    )
    store(
        group_by_shard(counts_df, model.shards).applyInArrow(write_shard, "shard long"),
        "shards",
    )
    files.write_text_file(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model, blocks


def _score(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    def query_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trie_arrays = map_arrays(model.file(key[0].as_py()))
        trie = Trie.from_arrays([array.to_numpy() for array in trie_arrays])
        for batch in batches:
            yield from _lookup_trigrams(trie, batch)

    schema = ", ".join(
        ["shard int", "block long", *(f"{name} binary" for name in _CODE_COLUMNS)]
    )
    queries = _trigrams_by_shard(blocks, model, training=False)
    codes = store(
        group_by_shard(queries, model.shards).applyInArrow(query_shard, schema), "codes"
    )
    sorted_codes = F.sort_array(F.collect_list(F.struct("shard", *_CODE_COLUMNS)))
    blocks_with_codes = blocks.join(
        codes.groupBy("block").agg(sorted_codes.alias("answers")), "block"
    )
    schema = StructType(
        [
            *blocks.schema["docs"].dataType.elementType,
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    return blocks_with_codes.mapInArrow(partial(_aggregate_scores, model), schema)


class _Block:
    """A decoded row of :func:`with_word_ids` output."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.docs = row["docs"].flatten()
        self.lengths, self.tokens, self.ids, self.counts = (
            varints.unpack(row[name]) for name in ("lengths", "tokens", "ids", "counts")
        )

    def trigrams(
        self, tokens: np.ndarray, num_shards: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct (shard, u, v, w) and the index of the trigram ending at each token."""
        first = np.roll(tokens, 2)
        second = np.roll(tokens, 1)
        hashes = arrays.mix64(self.ids)
        pair_hashes = hashes[first] * arrays.GOLDEN_GAMMA + hashes[second]
        shard_ids = ((pair_hashes >> 32) * num_shards >> 32).view(np.int64)
        unique_idx, inverse_idx = arrays.distinct_rows(shard_ids, first, second, tokens)
        return [
            column[unique_idx] for column in (shard_ids, first, second, tokens)
        ], inverse_idx


def _trigrams_by_shard(
    blocks: DataFrame, model: LanguageModel, training: bool
) -> DataFrame:
    def split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            block = _Block(row)
            tokens = block.tokens
            if training:
                tokens = tokens[
                    np.repeat(~np.array(block.docs.field("held_out")), block.lengths)
                ]
            (shard_ids, *words), inverse_idx = block.trigrams(tokens, model.shards)
            value_columns = [block.ids[column] for column in words]
            if training:
                # Emit the first word's count only once per run of that word.
                first_counts = block.counts[words[0]] * arrays.run_starts(
                    shard_ids, words[0]
                )
                value_columns += [np.bincount(inverse_idx), first_counts]
            shard_offsets = arrays.run_offsets(shard_ids)
            key_columns = [
                shard_ids[shard_offsets[:-1]],
                np.repeat(row["block"], len(shard_offsets) - 1),
            ]
            packed = [varints.pack(values, shard_offsets) for values in value_columns]
            yield pa.record_batch(
                [*key_columns, *packed], names=["shard", "block", *value_names]
            )

    value_names = (
        [*_WORD_COLUMNS, "count", "first_count"] if training else _WORD_COLUMNS
    )
    schema = ", ".join(
        ["shard long", "block long", *(f"{name} binary" for name in value_names)]
    )
    return blocks.mapInArrow(split_by_shard, schema)


def _build_trie(batches: Iterable[pa.RecordBatch], settings: ModelSettings) -> Trie:
    merged = np.zeros((5, 0), np.int64)
    for batch in batches:
        fields = [
            varints.unpack(batch[name])
            for name in (*_WORD_COLUMNS, "count", "first_count")
        ]
        fields = np.concatenate([merged, fields], axis=1)
        unique_idx, inverse_idx = arrays.distinct_rows(*fields[:3])
        merged = fields.take(unique_idx, axis=1)
        merged[3] = np.bincount(inverse_idx, fields[3])
        np.maximum.at(merged[4], inverse_idx, fields[4])
    first_offsets = arrays.run_offsets(merged[0])
    first_counts = np.repeat(
        np.maximum.reduceat(merged[4], first_offsets[:-1]), np.diff(first_offsets)
    )
    denominators = first_counts + settings.prior_strength
    return Trie.build(merged[:3], merged[3], denominators, settings.discount)


def _lookup_trigrams(trie: Trie, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Look up trigram codes, deduplicating and sorting queries so the trie is read in order."""
    sizes = np.diff(varints.list_offsets(batch["first"]))
    for chunk in arrays.chunk_by_size(sizes, _MERGED_TRIGRAMS):
        queries, offsets = batch[chunk], arrays.lengths_to_offsets(sizes[chunk])
        ngrams = [varints.unpack(queries[name]) for name in _WORD_COLUMNS]
        unique_idx, inverse_idx = arrays.distinct_rows(*ngrams)
        lookup_chunks = np.array_split(
            unique_idx, len(unique_idx) // _SEARCHED_TRIGRAMS + 1
        )
        codes = np.hstack(
            [trie.lookup([words[idx] for words in ngrams]) for idx in lookup_chunks]
        )
        packed = {
            name: arrays.binary_array(c[inverse_idx], offsets)
            for name, c in zip(_CODE_COLUMNS, codes)
        }
        yield pa.record_batch(
            {"shard": queries["shard"], "block": queries["block"], **packed}
        )


def _aggregate_scores(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pseudocount = model.settings.added_count
    prior = model.settings.prior_strength
    smoothed_total = model.vocabulary.tokens + pseudocount * (
        model.vocabulary.distinct + 1
    )
    for row in arrays.iter_rows(batches):
        block, codes = _Block(row), row["answers"].flatten()
        _, inverse_idx = block.trigrams(block.tokens, model.shards)
        bigram_term, backoff_weight, trigram_term = (
            PROBABILITIES[
                np.frombuffer(b"".join(codes.field(name).to_pylist()), np.uint8)[
                    inverse_idx
                ]
            ]
            for name in _CODE_COLUMNS
        )
        counts = block.counts[block.tokens]
        score_mask = block.tokens != START
        unigram_prob = (counts + pseudocount) / smoothed_total
        # The bigram ending at a token is the next token's context.
        bigram_prob = (
            np.roll(bigram_term, -1)
            + prior / (np.roll(counts, 1) + prior) * unigram_prob
        )
        trigram_prob = trigram_term + backoff_weight * bigram_prob
        offsets = arrays.lengths_to_offsets(block.lengths)
        yield pa.record_batch(
            {
                "doc_id": block.docs.field("doc_id"),
                "held_out": block.docs.field("held_out"),
                "n_tokens": block.lengths - 1,
                "n_known": arrays.segment_sums(score_mask & (counts > 0), offsets),
                "train_tokens": np.full(len(block.docs), model.vocabulary.tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_prob) * score_mask, offsets[:-1]
                ),
                "score": np.add.reduceat(
                    np.log10(trigram_prob) * score_mask, offsets[:-1]
                ),
            }
        )
