"""Tokenizes a batch of texts and hashes the words without creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.ragged import (
    lengths_to_offsets,
    from_binary_array,
    iter_weighted_slices,
    concat_ranges,
    segment_sums,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_EXCEPT_ALPHANUMERIC = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Small enough for one chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that decorrelates similar inputs."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(
    data: bytes | np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", b"".join((data, bytes(8))), strides=1)

    def load_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTES.take(remaining_bytes, mode="clip")
        return blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64

    state = load_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = load_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    state[long_spans] += segment_sums(
        mix64(tail_blocks), lengths_to_offsets(tail_counts)
    )
    return mix64(state)


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about `chunk_bytes`."""
    return iter_weighted_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `chunk_texts` to its `text` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk]


class TokenizedTexts:
    """A batch of texts split into words: runs of bytes between `separators`, with A-Z lowercased.

    `data` holds the texts in UTF-8, each followed by a line feed; null counts as empty. Word i is
    `data[starts[i]:ends[i]]`, and text j has the words from `bounds[j]` up to `bounds[j + 1]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_starts = from_binary_array(terminated, np.uint8)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        case_folded = b"".join((b" ", self.data, b" ")).translate(translation_table)
        in_word = np.frombuffer(case_folded, np.uint8) != ord(" ")
        self.starts, self.ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self._folded = case_folded

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        return hash_spans(self._folded, self.starts + 1, lengths)
