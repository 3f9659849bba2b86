"""Candidate pruning and exact verification of set pairs against a Jaccard threshold in percent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)

_MAX_BITMAP_WORDS = 64


def build_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a parity bitmap for each set by toggling one bit per element.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., "Bitmap Filter", 2020). Each bitmap uses about one bit per element,
    rounded up to a power-of-two number of 64-bit words.
    """
    n_words = 1 << np.ceil(np.log2(np.clip(sizes / 64, 1, _MAX_BITMAP_WORDS))).astype(
        np.int64
    )
    bit_offsets = lengths_to_offsets(64 * n_words)
    bit_indices = hashes.view(np.int64) & np.repeat(64 * n_words - 1, sizes)
    bit_indices += np.repeat(bit_offsets[:-1], sizes)
    parity = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(parity, bitorder="little"), bit_offsets // 8)


class BitmapFilter:
    """Prunes candidate pairs using bitmaps from `build_parity_bitmaps`, with no false negatives."""

    def __init__(self, bitmaps: pa.Array, sizes: np.ndarray, percent: int):
        self._words, self._bounds = from_binary_array(bitmaps, np.uint64)
        self._widths = np.diff(self._bounds)
        self._narrowest = np.bitwise_xor.reduceat(self._words, self._bounds[:-1])
        self._sizes, self._percent = sizes, percent

    def passing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that may be similar, running a cheap 64-bit check first."""
        total_sizes = self._sizes[left] + self._sizes[right]
        max_distances = total_sizes * (100 - self._percent) // (100 + self._percent)
        distances = np.bitwise_count(self._narrowest[left] ^ self._narrowest[right])
        candidates = np.flatnonzero(distances <= max_distances)

        widths = np.minimum(
            self._widths[left[candidates]], self._widths[right[candidates]]
        )
        passed = widths == 1
        for width in np.unique(widths[~passed]):
            pairs = candidates[widths == width]
            diff_bits = self._folded(left[pairs], width) ^ self._folded(
                right[pairs], width
            )
            passed[widths == width] = (
                np.bitwise_count(diff_bits).sum(1) <= max_distances[pairs]
            )
        return candidates[passed]

    def _folded(self, set_ids: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the given sets' bitmaps down to `width` 64-bit words."""
        unique_ids, inverse = np.unique(set_ids, return_inverse=True)
        words = self._words[
            concat_ranges(self._bounds[unique_ids], self._widths[unique_ids])
        ]
        starts = lengths_to_offsets(self._widths[unique_ids] // width)[:-1]
        return np.bitwise_xor.reduceat(words.reshape(-1, width), starts)[inverse]


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the (`later`, `earlier`) pairs whose exact Jaccard similarity is at least `percent`.

    `sets` holds the complete sets as (member, array) rows.
    """
    joined = pairs.join(sets.toDF("later", "own"), "later")
    joined = joined.join(sets.toDF("earlier", "other"), "earlier")
    overlap = F.size(F.array_intersect("own", "other")).cast("long")
    total_size = F.size("own").cast("long") + F.size("other")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "later", "earlier"
    )
