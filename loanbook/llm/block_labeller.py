"""Neural classifier for main text vs. boilerplate, based on Leonhardt, Anand and Khosla (2020).

Each block is encoded as its tag path, a hashed bag of words and a few numeric features. A dense
layer embeds it, and a bidirectional LSTM runs over the whole page before any block is classified.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanbook.llm import arrays, lstm
from loanbook.llm.html_blocks import BLOCK_TAGS, PATH_FEATURES, Block
from loanbook.llm.texts import WordSpans

WORD_BUCKETS = 64
_MEASURES, _EMBEDDING, _HIDDEN = 6, 32, 16
_PAGES_PER_STEP, _LEARNING_RATE = 16, 0.02


class Example(NamedTuple):
    """A training example: a page's blocks and their labels (true for main text)."""

    blocks: Sequence[Block]
    labels: Sequence[bool]


class _BlockFeatures(NamedTuple):
    # Pages have few distinct tag paths, so each is stored once and indexed by ``path_of``.
    paths: np.ndarray
    path_of: np.ndarray
    content: np.ndarray
    offsets: np.ndarray


def main_text_probabilities(
    weights: lstm.Weights, pages: Sequence[Sequence[Block]]
) -> np.ndarray:
    """Predict the probability that each block is main text, flattened in page order."""
    features = _featurize(pages)
    return lstm.sigmoid(
        lstm.logits(weights, _embed(weights, features), features.offsets)[0]
    )


def fit_labeller(
    examples: Sequence[Example], steps: int = 400, seed: int = 0
) -> lstm.Weights:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = {
        **lstm.initial_weights(_EMBEDDING, _HIDDEN, rng),
        # Initialise to zero so that path features unseen in training have no effect.
        "paths": np.zeros((PATH_FEATURES + len(BLOCK_TAGS), _EMBEDDING), np.float32),
        "content": rng.normal(0, 0.1, (WORD_BUCKETS + _MEASURES, _EMBEDDING)).astype(
            np.float32
        ),
    }
    first_moments, second_moments = (
        {name: np.zeros_like(param) for name, param in weights.items()} for _ in "12"
    )
    for step in range(1, steps + 1):
        batch = [examples[i] for i in rng.integers(len(examples), size=_PAGES_PER_STEP)]
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in loss_gradients(weights, batch).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def loss_gradients(weights: lstm.Weights, examples: Sequence[Example]) -> lstm.Weights:
    """Compute the gradients of the mean per-block cross-entropy loss."""
    features = _featurize([example.blocks for example in examples])
    labels = np.array([label for example in examples for label in example.labels], bool)
    embeddings = _embed(weights, features)
    logits, backward = lstm.logits(weights, embeddings, features.offsets)
    lstm_grads, d_embeddings = backward(
        (lstm.sigmoid(logits) - labels) / max(len(labels), 1)
    )
    d_linear = d_embeddings * (1 - embeddings**2)
    d_paths = np.zeros((len(features.paths), _EMBEDDING), d_linear.dtype)
    np.add.at(d_paths, features.path_of, d_linear)
    return {
        **lstm_grads,
        "paths": features.paths.T @ d_paths,
        "content": features.content.T @ d_linear,
    }


def _embed(weights: lstm.Weights, features: _BlockFeatures) -> np.ndarray:
    path_embeddings = features.paths @ weights["paths"]
    return np.tanh(
        path_embeddings[features.path_of] + features.content @ weights["content"]
    )


def _featurize(pages: Sequence[Sequence[Block]]) -> _BlockFeatures:
    blocks = [block for page in pages for block in page]
    num_bits = PATH_FEATURES + len(BLOCK_TAGS)
    tag_mask = (1 << len(BLOCK_TAGS)) - 1
    mask_to_id = {}
    masks = (
        block.path | (block.parent & tag_mask) << PATH_FEATURES for block in blocks
    )
    path_ids = np.array(
        [mask_to_id.setdefault(mask, len(mask_to_id)) for mask in masks], np.int64
    )
    num_bytes = num_bits // 8 + 1
    packed = np.frombuffer(
        b"".join(mask.to_bytes(num_bytes, "little") for mask in mask_to_id), np.uint8
    )
    paths = np.unpackbits(packed.reshape(-1, num_bytes), 1, num_bits, "little").astype(
        np.float32
    )

    words = WordSpans(
        pa.array([block.text for block in blocks], pa.binary()), lower=True
    )
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
    flat_indices = arrays.parent_indices(words.offsets) * WORD_BUCKETS + buckets
    term_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    tag_counts = np.reshape([(block.closed, block.opened) for block in blocks], (-1, 2))
    flags = np.reshape(
        [(block.link_share, block.text[-1] in ".!?", 1) for block in blocks], (-1, 3)
    )
    # Saturate the counts so that outlier pages stay close to the training distribution.
    saturated = np.column_stack(
        [words.counts / (words.counts + 20), tag_counts.clip(0, 6) / 6]
    )
    content = np.hstack(
        [term_counts / (words.counts[:, None] + 5), saturated, flags], dtype=np.float32
    )
    return _BlockFeatures(
        paths,
        path_ids,
        content,
        arrays.lengths_to_offsets([len(page) for page in pages]),
    )
