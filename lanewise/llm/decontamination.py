"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

The automaton's alphabet is normalized words, and its patterns are all word n-grams in the
benchmark's questions and answers. Each text is scanned once, without a shuffle, and matches are
mapped back to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lanewise.llm.layout import configure_arrow_batch_size, store
from lanewise.llm.words import ASCII_EXCEPT_ALPHANUMERIC, TokenizedTexts, chunk_texts

_PASSAGE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add an `overlap` column describing the benchmark matches in each document's `text`.

    `benchmark` has an `item_id` and the text `fields`, such as a question and an answer. Text is
    tokenized on ASCII punctuation, control characters and spaces, with A-Z lowercased. A pattern is
    an n-gram of `window` words from a field, or the entire field if shorter. `overlap` contains:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the IDs of items with a matching pattern, as sorted, distinct strings;
    - `passages`: the maximal spans of matched words, as word indices and as code point offsets
      into the original text, with exclusive ends.

    Each automaton holds about `automaton_bytes` of benchmark text, which bounds the broadcast size.
    A larger benchmark is sharded and takes one scan per shard, with the same result.

    Rows are evaluated independently, including duplicates. A null text has no words, a null or
    empty field yields no patterns, and an item with a null ID matches words but is omitted from
    `item_ids`. Other columns are preserved; an existing `overlap` column is replaced.
    """
    configure_arrow_batch_size(documents.sparkSession)
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    sc = documents.sparkSession.sparkContext

    scanned_df = documents.withColumn(
        "overlap", F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    )
    for shard in range(num_shards):
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).distinct()
        matcher = sc.broadcast(_build_matcher(shard_df.toArrow(), window))
        scanned_df = store(scanned_df, "partly-scanned") if shard else scanned_df
        scanned_df = scanned_df.withColumn("overlap", _scan(matcher))
    return scanned_df


def is_contaminated(overlap: Column, percent: int = 5) -> Column:
    """Return true if benchmark matches exist and cover at least `percent` percent of the words."""
    return (overlap.n_hit > 0) & (100 * overlap.n_hit >= percent * overlap.n_words)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Filter out contaminated rows, preserving all input columns."""
    nested_df = documents.select("text", F.struct("*").alias("row"))
    scanned_df = with_benchmark_overlap(nested_df, benchmark, **options)
    return scanned_df.where(~is_contaminated(F.col("overlap"))).select("row.*")


def _build_matcher(items: pa.Table, window: int) -> tuple:
    """Build the benchmark vocabulary, the automaton, and each pattern's length and item IDs."""
    words = TokenizedTexts(items["text"].combine_chunks(), ASCII_EXCEPT_ALPHANUMERIC)
    vocabulary = pd.Index(np.unique(words.hashes()))
    token_ids = _encode_words(words, vocabulary)
    items_by_pattern = defaultdict(set)
    for item_id, start, end in zip(
        items["item_id"].to_pylist(), words.bounds, words.bounds[1:]
    ):
        if length := min(window, end - start):
            for offset in range(start, end - length + 1):
                items_by_pattern[token_ids[offset : offset + length]].add(item_id)

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for pattern_id, pattern in enumerate(items_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    patterns = [
        (len(key), tuple(ids - {None})) for key, ids in items_by_pattern.items()
    ]
    return vocabulary, automaton, patterns


def _encode_words(words: TokenizedTexts, vocabulary: pd.Index) -> tuple[int, ...]:
    """Encode words as 1-based vocabulary indices, using 0 for out-of-vocabulary words."""
    return tuple((vocabulary.get_indexer(words.hashes()) + 1).tolist())


def _scan(matcher: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def scan(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
        overlaps = []
        for chunk in chunk_texts(texts):
            overlaps += _find_overlaps(
                texts[chunk], previous_overlaps[chunk].to_pylist(), *matcher.value
            )
        return pa.array(overlaps, _OVERLAP_TYPE)

    return scan("text", "overlap")


def _find_overlaps(
    texts: pa.Array,
    previous_overlaps: list[dict | None],
    vocabulary: pd.Index,
    automaton: ahocorasick.Automaton,
    patterns: list[tuple],
) -> list[dict]:
    words = TokenizedTexts(texts, ASCII_EXCEPT_ALPHANUMERIC)
    token_ids = _encode_words(words, vocabulary)
    offsets = words.bounds.tolist()
    overlaps = []
    for row, previous in enumerate(previous_overlaps):
        row_token_ids = token_ids[offsets[row] : offsets[row + 1]]
        matches = (
            list(automaton.iter(row_token_ids)) if row_token_ids and patterns else []
        )
        intervals = [
            (last + 1 - patterns[pattern_id][0], last + 1)
            for last, pattern_id in matches
        ]
        matched_pattern_ids = {pattern_id for _, pattern_id in matches}
        item_ids = {
            item_id
            for pattern_id in matched_pattern_ids
            for item_id in patterns[pattern_id][1]
        }
        if previous:
            intervals += [
                (passage["first_word"], passage["end_word"])
                for passage in previous["passages"]
            ]
            item_ids.update(previous["item_ids"])
        word_spans = _merge_intervals(intervals)
        overlaps.append(
            {
                "n_words": len(row_token_ids),
                "n_hit": sum(end - start for start, end in word_spans),
                "item_ids": sorted(item_ids),
                "passages": (
                    _add_char_offsets(word_spans, words, row) if word_spans else []
                ),
            }
        )
    return overlaps


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    word_spans: list[list[int]], words: TokenizedTexts, row: int
) -> list[tuple]:
    """Append each word span's start and end offsets within its text, in code points."""
    start, end = np.array(word_spans).T + words.bounds[row]
    text_start = words.text_starts[row]
    offsets = np.column_stack((words.starts[start], words.ends[end - 1])) - text_start
    continuation_offsets = np.flatnonzero(
        words.data[text_start : words.text_starts[row + 1]] >> 6 == 0b10
    )
    offsets -= np.searchsorted(continuation_offsets, offsets)
    return [
        (*word_span, *char_span)
        for word_span, char_span in zip(word_spans, offsets.tolist())
    ]
