"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word has two hashes, one for the full word and one for its stem. Its vector has a trainable
channel (the sum of both hash embeddings) and a static channel (each hash's log-count ratio between
positive and negative training texts). Filters of several widths are convolved over the full text
and max-pooled, and a logistic output layer produces the score.

Most words in a positive text are unrelated to its label. A positive text therefore counts only for
the hashes its label is attributed to: those with a log-count ratio near the text's maximum.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from lanewise.llm.logistic import sigmoid
from lanewise.llm.ragged import lengths_to_offsets, parent_indices
from lanewise.llm.words import (
    ASCII_EXCEPT_ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    chunk_texts,
)

Weights = dict[str, np.ndarray]

_STEM_BYTES = 5
_EVIDENCE_SMOOTHING, _LEAST_EVIDENCE = 8.0, -1.0
_ATTRIBUTION_MARGIN = 1.0
# Columns of `text_counts`: negative texts, positive texts, and positives attributed to the hash.
_HARMLESS, _SUSPECTED, _BLAMED = range(3)
_WINDOW_BATCH_SIZE = 1 << 14
_DENSE_WEIGHT_NAMES = ("filters", "filter_bias", "output", "output_bias")


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. `texts_per_label` is the per-batch sample size for labels 0 and 1."""

    embedding_buckets: int = 1 << 18
    count_buckets: int = 1 << 21
    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_label: tuple[int, int] = (18, 6)
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    weight_decay: float = 1e-3
    seed: int = 0


def train(texts: pa.Array, labels: np.ndarray, settings: NetworkSettings) -> Weights:
    """Fit the network. If either class is missing, the model always predicts the class prior."""
    rng = np.random.default_rng(settings.seed)
    weights = _initialize_weights(_iter_text_hashes(texts), labels, settings, rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, indices_by_label)):
        weights["output"][:] = 0
        return weights

    for hashes in _iter_text_hashes(texts.take(indices_by_label[1])):
        attributed_hashes = hashes[
            _attribution_mask(weights, _lookup_text_counts(weights, hashes))
        ]
        _update_text_counts(weights["text_counts"], attributed_hashes, _BLAMED)

    filter_mask = weights["filters"] != 0
    moments = {
        name: np.zeros((2, *weights[name].shape), np.float32)
        for name in _DENSE_WEIGHT_NAMES
    }
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            list(map(rng.choice, indices_by_label, settings.texts_per_label))
        )
        grads = compute_gradients(
            weights, list(_iter_text_hashes(texts.take(batch))), labels[batch]
        )
        grads["filters"] *= filter_mask
        lr_scale = 1 - (step - 1) / settings.steps
        for name in _DENSE_WEIGHT_NAMES:
            grad = grads[name] + settings.weight_decay * weights[name] * (
                "bias" not in name
            )
            weights[name] -= (
                settings.learning_rate
                * lr_scale
                * _adam_update(moments[name], grad, step)
            )
        rows, row_grads = grads["embeddings"]
        np.subtract.at(
            weights["embeddings"], rows, settings.embedding_rate * lr_scale * row_grads
        )
    return weights


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability for each text, without truncating it."""
    scores = np.empty(len(texts))
    for chunk in chunk_texts(texts):
        words = TokenizedTexts(texts[chunk], ASCII_EXCEPT_ALPHANUMERIC)
        hashes = _hash_words_and_stems(words)
        token_ids, vocabulary = pd.factorize(hashes[:, 0])
        vocab_positions = np.empty(len(vocabulary), np.int64)
        vocab_positions[token_ids] = np.arange(len(token_ids))
        vectors = _embed_words(
            weights,
            hashes[vocab_positions],
            _lookup_text_counts(weights, hashes[vocab_positions]),
        )
        sequence, offsets = _pad_sequences(weights, token_ids, np.diff(words.bounds))
        scores[chunk] = _classify(
            weights, _convolve_and_max_pool(weights, vectors, sequence, offsets)
        )[1]
    return scores


def compute_gradients(
    weights: Weights, hashes: list[np.ndarray], labels: np.ndarray
) -> dict:
    """Compute the mean log `loss` of a training batch and its gradient for each weight group."""
    lengths = np.array([len(text_hashes) for text_hashes in hashes])
    counts = [
        _leave_one_out_counts(weights, text_hashes, label)
        for text_hashes, label in zip(hashes, labels)
    ]
    hashes = np.concatenate(hashes)
    vectors = _embed_words(weights, hashes, np.concatenate(counts))
    sequence, offsets = _pad_sequences(weights, np.arange(len(hashes)), lengths)
    feature_maps = _convolve(weights, vectors, sequence)
    # Max pooling backpropagates only to each filter's argmax window in each text.
    max_indices = np.stack(
        [feature_maps[:, a:b].argmax(1) + a for a, b in zip(offsets, offsets[1:])]
    )
    hidden, scores = _classify(
        weights, feature_maps[np.arange(len(feature_maps)), max_indices]
    )

    logit_grads = (scores - labels) / len(labels)
    pooled_grads = np.outer(logit_grads, weights["output"]) * (hidden > 0)
    max_token_ids = sequence[
        max_indices[:, :, None] + np.arange(weights["filters"].shape[1])
    ]
    embedding_dim = weights["embeddings"].shape[1]
    token_grads = (
        pooled_grads[:, :, None, None] * weights["filters"][:, :, :embedding_dim]
    )
    non_padding = max_token_ids > 0
    rows = _bucket_indices(
        hashes[max_token_ids[non_padding] - 1], len(weights["embeddings"])
    )
    return {
        "loss": -np.log(np.maximum(np.where(labels, scores, 1 - scores), 1e-12)).mean(),
        "output": logit_grads @ hidden,
        "output_bias": logit_grads.sum(keepdims=True),
        "filter_bias": pooled_grads.sum(0),
        "filters": np.einsum("tf,tfwc->fwc", pooled_grads, vectors[max_token_ids]),
        "embeddings": (rows, token_grads[non_padding][:, None, :]),
    }


def _hash_words_and_stems(words: TokenizedTexts) -> np.ndarray:
    """Return the full-word hash and stem hash of each word."""
    return np.column_stack((words.hashes(), mix64(words.hashes(_STEM_BYTES))))


def _iter_text_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in chunk_texts(texts):
        words = TokenizedTexts(texts[chunk], ASCII_EXCEPT_ALPHANUMERIC)
        yield from np.split(_hash_words_and_stems(words), words.bounds[1:-1])


def _bucket_indices(hashes: np.ndarray, num_buckets: int, half: int = 0) -> np.ndarray:
    """Map each hash to a bucket using its lower (`half=0`) or upper (`half=1`) 32 bits."""
    bits = (hashes >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
    return ((bits * np.uint64(num_buckets)) >> np.uint64(32)).view(np.int64)


def _initialize_weights(
    hashes: Iterable[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> Weights:
    text_counts = np.zeros((settings.count_buckets, 3), np.min_scalar_type(len(labels)))
    for text_hashes, label in zip(hashes, labels):
        _update_text_counts(
            text_counts, text_hashes, _SUSPECTED if label else _HARMLESS
        )

    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.1, (len(widths), max(widths), settings.dimensions + 2))
    filters[:, :, settings.dimensions :] += 0.3 / widths[:, None, None]
    filters[np.arange(max(widths)) >= widths[:, None]] = 0
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    return {
        "text_counts": text_counts,
        "share": np.float32(prior),
        "embeddings": np.zeros(
            (settings.embedding_buckets, settings.dimensions), np.float32
        ),
        "filters": filters.astype(np.float32),
        "filter_bias": np.zeros(len(widths), np.float32),
        "output": rng.uniform(0, 0.1, len(widths)).astype(np.float32),
        "output_bias": np.log([prior / (1 - prior)], dtype=np.float32),
    }


def _update_text_counts(sketch: np.ndarray, hashes: np.ndarray, column: int) -> None:
    buckets = [_bucket_indices(hashes, len(sketch), half) for half in (0, 1)]
    sketch[np.concatenate(buckets, None), column] += 1


def _lookup_text_counts(weights: Weights, hashes: np.ndarray) -> np.ndarray:
    """Estimate each hash's `text_counts` as the minimum of its two buckets (count-min sketch)."""
    sketch = weights["text_counts"]
    counts = np.minimum(
        *(sketch.take(_bucket_indices(hashes, len(sketch), half), 0) for half in (0, 1))
    )
    return counts.astype(np.float32)


def _leave_one_out_counts(
    weights: Weights, hashes: np.ndarray, label: int
) -> np.ndarray:
    """Return the counts for a training text's words, excluding that text's own contribution.

    Otherwise rare words would leak the label, and the network would overfit to them.
    """
    counts = _lookup_text_counts(weights, hashes)
    if label:
        counts[..., _BLAMED] -= _attribution_mask(weights, counts)
    counts[..., _SUSPECTED if label else _HARMLESS] -= 1
    return np.maximum(counts, 0)


def _log_count_ratio(weights: Weights, counts: np.ndarray, column: int) -> np.ndarray:
    """Return the smoothed log ratio of the counts in `column` to the negative-class counts."""
    prior = weights["share"]
    log_negative = np.log1p(
        counts[..., _HARMLESS] / (_EVIDENCE_SMOOTHING * (1 - prior))
    )
    return np.log1p(counts[..., column] / (_EVIDENCE_SMOOTHING * prior)) - log_negative


def _attribution_mask(weights: Weights, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words and stems that best explain a positive text's label."""
    log_ratios = _log_count_ratio(weights, counts, _SUSPECTED)
    return log_ratios >= log_ratios.max(0, initial=0) - _ATTRIBUTION_MARGIN


def _embed_words(
    weights: Weights, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return one vector per word, preceded by a zero padding vector at index 0."""
    embeddings = weights["embeddings"]
    rows = _bucket_indices(hashes, len(embeddings))
    vectors = np.zeros((len(hashes) + 1, embeddings.shape[1] + 2), embeddings.dtype)
    vectors[1:, :-2] = embeddings.take(rows[:, 0], 0) + embeddings.take(rows[:, 1], 0)
    vectors[1:, -2:] = np.maximum(
        _log_count_ratio(weights, counts, _BLAMED), _LEAST_EVIDENCE
    )
    return vectors


def _pad_sequences(
    weights: Weights, token_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices with padding around each text, and each text's window offsets."""
    pad_width = weights["filters"].shape[1]
    offsets = lengths_to_offsets(lengths + pad_width)
    sequence = np.zeros(offsets[-1] + pad_width - 1, np.int64)
    sequence[np.arange(len(token_ids)) + pad_width * (parent_indices(lengths) + 1)] = (
        token_ids + 1
    )
    return sequence, offsets


def _convolve(
    weights: Weights, vectors: np.ndarray, sequence: np.ndarray
) -> np.ndarray:
    """Apply each filter to each window. Narrow filters are zero-padded to the maximum width."""
    filters = weights["filters"]
    windows = np.lib.stride_tricks.sliding_window_view(sequence, filters.shape[1])
    return (
        filters.reshape(len(filters), -1)
        @ vectors.take(windows, 0).reshape(len(windows), -1).T
    )


def _convolve_and_max_pool(
    weights: Weights, vectors: np.ndarray, sequence: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Max-pool each filter over each text, batching windows to bound memory use on long texts."""
    num_filters, width, _ = weights["filters"].shape
    pooled = np.full((len(offsets) - 1, num_filters), -np.inf)
    for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, offsets[-1])
        feature_maps = _convolve(weights, vectors, sequence[start : end + width - 1])
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        maxima = np.maximum.reduceat(
            feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
        )
        pooled[text_slice] = np.maximum(pooled[text_slice], maxima.T)
    return pooled


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["filter_bias"], 0).astype(float)
    return hidden, sigmoid((hidden * weights["output"]).sum(1) + weights["output_bias"])


def _adam_update(moments: np.ndarray, grad: np.ndarray, step: int) -> np.ndarray:
    moments[0] += 0.1 * (grad - moments[0])
    moments[1] += 0.01 * (grad**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )
