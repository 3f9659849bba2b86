"""Packs tokenized documents, in order, into context windows, minimising padding and split cost.

The corpus is divided into shards of consecutive ids, which Spark distributes across tasks. In each
shard, dynamic programming picks the split points that minimise the padding plus a penalty for each
split inside a document.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.literals import constant_array
from lanewise.llm.layout import deduplicate_by_key, configure_arrow_batch_size, store
from lanewise.llm.ragged import to_binary_array, concat_ranges
from lanewise.llm.tokens import encode, load_vocabulary, find_sentence_boundaries
from lanewise.operators.running_totals import with_bucket_index

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
    "offset long, padding long"
)
_SAMPLES_PER_SHARD = 16
_MAX_SAMPLES = 1 << 22
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Window size, end-of-document token id, and split penalties measured in padding tokens.

    Splitting between documents is free and splitting between sentences costs `sentence_penalty`.
    Only sentences longer than an eighth of the window may be split internally, at `forced_penalty`.
    Shards hold about `shard_bytes` of text and are optimised in batches of about `run_bytes`.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    forced_penalty: int = 128
    shard_bytes: int = 1 << 20
    run_bytes: int = 4 << 20


def pack_documents(
    documents: DataFrame,
    packing: PackingSettings = PackingSettings(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each `text` in full, pack it into sequences and return one row per document chunk.

    A chunk holds `length` of its document's `doc_tokens` tokens, beginning at `start`, as
    little-endian 32-bit integers in `token_ids`. `offset` is its position in the sequence. Ordering
    by `sequence_id` and `offset` gives the documents in integer `doc_id` order; sequence ids are
    not contiguous. `padding` is the window size minus the sequence length, or 0 if that length is
    a power of two, as such sequences can be batched unpadded. The result depends only on the data.

    A null or empty text yields only the end-of-document token. Duplicate ids are deduplicated by
    keeping the greatest text, and null ids are dropped because they cannot be ordered. Ties between
    packings are broken in favour of later splits. Other columns are ignored.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    texts = deduplicate_by_key(texts, "doc_id", "text").fillna({"text": ""})
    shard_bounds = _compute_shard_boundaries(texts, packing.shard_bytes)
    bounds_array = constant_array(shard_bounds, "long")
    sharded = with_bucket_index(
        texts, "shard", F.col("doc_id"), bounds_array, len(shard_bounds)
    )
    # Workers reuse broadcast values across tasks, which preserves the cache of encoded words.
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
            next_sequence_id = shard << _SEQUENCE_BITS
            for doc_ids, batch_texts in _batch_documents(rows, packing.run_bytes):
                token_ids, bounds = encode(vocabulary.value, batch_texts)
                token_ids = np.insert(token_ids, bounds[1:], packing.end_id)
                bounds += np.arange(len(bounds))
                candidates = find_candidate_splits(
                    bounds,
                    find_sentence_boundaries(vocabulary.value, token_ids),
                    packing,
                )
                splits = np.array(find_optimal_splits(*candidates, packing.window))
                yield _build_chunk_batch(
                    doc_ids, token_ids, bounds, splits, next_sequence_id, packing.window
                )
                next_sequence_id += len(splits) - 1

    ordered = sharded.repartition("shard").sortWithinPartitions("doc_id")
    return ordered.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def find_candidate_splits(
    document_bounds: np.ndarray, sentence_bounds: np.ndarray, packing: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return the allowed split positions, ascending from 0, and the penalty for each."""
    natural_splits = np.sort(np.concatenate((document_bounds, sentence_bounds)))
    lengths = np.diff(natural_splits)
    stride = max(1, packing.window // 128)
    counts = np.where(lengths > max(1, packing.window // 8), (lengths - 1) // stride, 0)
    forced_splits = np.repeat(natural_splits[:-1], counts) + stride * concat_ranges(
        1, counts
    )

    splits_by_type = (document_bounds, sentence_bounds, forced_splits)
    penalty_by_type = (0, packing.sentence_penalty, packing.forced_penalty)
    penalties = np.repeat(penalty_by_type, [len(splits) for splits in splits_by_type])
    positions, first_indices = np.unique(
        np.concatenate(splits_by_type), return_index=True
    )
    return positions.tolist(), penalties[first_indices].tolist()


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    The padding up to a split is the total size of the windows minus the split's position. The cost
    of a split is therefore one window plus its penalty plus the minimum cost within the preceding
    window. A monotonic queue tracks that sliding-window minimum, so the search takes linear time.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(positions)):
        while positions[queue[0]] < positions[i] - window:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[i]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> list[int]:
    """Return the last document id of every shard except the final one.

    Documents are sampled by a hash of their id, with probability proportional to their size, and
    a shard ends every `_SAMPLES_PER_SHARD` samples. For a very large corpus the sample is
    downsampled and shards grow, which caps the number of boundaries at roughly 2 ** 18.
    """
    sample_hash = F.pmod(
        F.xxhash64("doc_id"), max(1, shard_bytes // _SAMPLES_PER_SHARD)
    )
    sample = store(
        texts.filter(sample_hash <= F.octet_length("text")).select("doc_id"),
        "shard-marks",
    )
    downsample_factor = max(1, math.ceil(sample.count() / _MAX_SAMPLES))
    sampled_ids = (
        sample.filter(F.pmod(F.hash("doc_id"), downsample_factor) == 0)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    return np.sort(sampled_ids)[_SAMPLES_PER_SHARD - 1 :: _SAMPLES_PER_SHARD].tolist()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        yield from zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), texts)


def _batch_documents(
    rows: Iterable[tuple], batch_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    doc_ids, texts, size = [], [], 0
    for _, doc_id, text in rows:
        if size >= batch_bytes:
            yield np.array(doc_ids), pa.array(texts, pa.large_binary())
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text) + 1
    yield np.array(doc_ids), pa.array(texts, pa.large_binary())


def _build_chunk_batch(
    doc_ids: np.ndarray,
    token_ids: np.ndarray,
    document_bounds: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
    window: int,
) -> pa.RecordBatch:
    chunk_bounds = np.union1d(document_bounds, splits)
    starts = chunk_bounds[:-1]
    doc_indices = np.searchsorted(document_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    sequence_lengths = np.diff(splits)[sequence_indices]
    columns = {
        "doc_id": doc_ids[doc_indices],
        "start": starts - document_bounds[doc_indices],
        "length": np.diff(chunk_bounds),
        "token_ids": to_binary_array(token_ids.astype("<u4", copy=False), chunk_bounds),
        "doc_tokens": np.diff(document_bounds)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "padding": np.where(
            sequence_lengths & (sequence_lengths - 1), window - sequence_lengths, 0
        ),
    }
    return pa.record_batch(columns)
