"""Tokenize documents and split them into chunks that each fit in one training sequence."""

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from loanbook.llm import arrays
from loanbook.llm.texts import WordSpans, byte_isin, split_batches, utf8
from loanbook.storage.files import read_text_file

TOKEN = np.dtype("<u4")
_SLICE_BYTES = 2 << 20
# Size limit of each task's word-to-token-ids cache. When exceeded, the newest half is evicted.
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_LETTERS, _PUNCTUATION = string.ascii_lowercase.encode(), b'.,;:!?)"#$%&*'


def tokenize_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. ``ids`` holds little-endian uint32
    values. A null or empty text yields only ``end_id``. Rows with a null or duplicate id are
    tokenized like any other, and other columns are ignored.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. ``by_word`` encodes each
    distinct word once, which is several times faster. It produces the same ids if the tokenizer
    splits on and discards whitespace, and separates a letter from the punctuation after it.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_text_file(spark, tokenizer_file))
    texts = docs.select("doc_id", utf8().alias("text"))
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    tokenize_partition = partial(
        _tokenize_and_chunk, definition, capacity, end_id, by_word
    )
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["doc_id"], *chunk_fields])
    )


def _tokenize_and_chunk(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    by_word: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)
    for batch in split_batches(batches, _SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = arrays.lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = arrays.parent_indices(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": chunk_lengths,
                "ids": arrays.binary_array(
                    ids, arrays.lengths_to_offsets(chunk_lengths)
                ),
            }
        )
    del tokenizer, encode
    arrays.release_memory()


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoded,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoded.ids, TOKEN)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [_encode(tokenizer, text) for text in texts.to_pylist()]
    return np.concatenate(encoded), arrays.lengths_to_offsets(
        [len(ids) for ids in encoded]
    )


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words and per-text offsets, treating trailing punctuation as a separate word."""
    words = WordSpans(texts)
    joined = words.data.translate(None, words.separators)
    word_starts = arrays.lengths_to_offsets(words.ends - words.starts)
    is_start = np.zeros(len(joined) + 1, bool)
    is_start[1:-1] = (
        byte_isin(joined, _LETTERS)[:-1] & byte_isin(joined, _PUNCTUATION)[1:]
    )
    is_start[word_starts] = True
    starts = np.flatnonzero(is_start)
    pre_tokens = arrays.binary_array(np.frombuffer(joined, np.uint8), starts)
    return pre_tokens, np.searchsorted(starts, word_starts[words.offsets])


class _WordEncoder:
    """Encodes texts using a per-word cache, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Words never contain a newline, so a newline token can delimit the words in one call.
        tokenizer.add_special_tokens(["\n"])
        # The model's own word cache is redundant here, and is not freed with the tokenizer.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self.tokenizer = tokenizer
        self.separator = tokenizer.token_to_id("\n")
        self.words = self.ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_words_and_punctuation(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        ids = self.ids.take(cache_indices).take(dict_encoded.indices)
        offsets = arrays.lengths_to_offsets(pc.binary_length(ids).to_numpy())[
            word_offsets
        ]
        offsets //= TOKEN.itemsize
        return np.frombuffer(ids.buffers()[2] or b"", TOKEN, offsets[-1]), offsets

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any missing words."""
        while self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self.words, self.ids = (
                array[: len(array) // 2] for array in (self.words, self.ids)
            )
        # Look up cached words in the batch so the hash table is built on the smaller side.
        match_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_each(new_words.to_pylist())]
        )
        return cache_indices

    def _encode_each(self, words: list[bytes]) -> pa.BinaryArray:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            _encode(self.tokenizer, b"\n".join([*batch, b""])) for batch in batches
        ]
        ids = np.concatenate([np.empty(0, TOKEN), *encoded])
        ends = np.flatnonzero(ids == self.separator)
        return arrays.binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
