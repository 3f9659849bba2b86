"""Near-duplicate line removal using an exact set-similarity self-join over the whole corpus.

Each line is represented as a set of words, sorted by ascending frequency. Similar lines must share
a prefix word (prefix filter), have similar set sizes (length filter), and have enough words left
after their first shared word (positional filter). Candidate pairs are then verified on their full
word sets. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.array_functions import let
from lanewise.llm.layout import (
    semi_join,
    with_hash_join_hint,
    anti_join,
    deduplicate_by_key,
    configure_arrow_batch_size,
    store,
)
from lanewise.llm.posting_lists import (
    PostingLists,
    SortedPostingLists,
    limit_pairs_per_member,
    build_postings,
    rebatch_by_posting_list,
)
from lanewise.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    iter_weighted_slices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from lanewise.llm.similar_sets import (
    BitmapFilter,
    verify_candidate_pairs,
    build_parity_bitmaps,
)
from lanewise.llm.words import TokenizedTexts, mix64, split_batches, chunk_texts

_LINE = ["doc_id", "line"]
_SKETCH = "sum1 long, sum2 long, doc_id long, line int, size int, bitmap binary, prefix array<int>"
_PAIR = "later struct<doc_id long, line int>, earlier struct<doc_id long, line int>"
_FIRST_LIMIT, _LIMIT_GROWTH = 4, 32
# Packed keys let one sort cover many lines: 16 bits of line index, 8 of frequency and 40 of hash.
_LINE_SHIFT = np.uint64(48)
_RARITY_SHIFT = np.uint64(40)


def drop_duplicate_lines(
    documents: DataFrame, percent: int = 80, count_buckets: int = 1 << 21
) -> DataFrame:
    """Remove lines from each `text` that are near-duplicates of an earlier line in any document.

    Lines are split on line feeds and ordered by the integer `doc_id`, then by position. Words are
    split on ASCII whitespace, with A-Z lowercased. A line is removed if its word set has a Jaccard
    similarity of at least `percent` with that of any earlier line, even one that was removed. Adds
    `n_lines` (the line count before removal) and `removed_lines` (zero-based line numbers).

    Corpus-wide word frequencies are counted in `count_buckets` hash buckets to bound the broadcast
    size. The resulting word ordering affects only performance, not the result.

    Lines without words are always kept, and a null text stays null with zero lines. Rows with the
    same id are deduplicated, keeping the greatest text. Rows with a null id cannot be ordered and
    pass through unchanged. Other columns are preserved, except that existing `n_lines` and
    `removed_lines` columns are replaced.
    """
    configure_arrow_batch_size(documents.sparkSession)
    documents = deduplicate_by_key(documents, "doc_id", "text").drop(
        "n_lines", "removed_lines"
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    word_frequencies = documents.sparkSession.sparkContext.broadcast(
        _estimate_word_frequencies(texts, count_buckets)
    )
    sketches = texts.mapInArrow(
        partial(_sketch_lines, rarity=word_frequencies, percent=percent), _SKETCH
    )
    first_occurrence = F.min(F.struct(*_LINE, "size", "bitmap", "prefix")).alias(
        "first"
    )
    lines = store(
        sketches.groupBy("sum1", "sum2").agg(first_occurrence).select("first.*"),
        "distinct-lines",
    )

    retained_lines = anti_join(
        lines.select(*_LINE), _find_near_duplicate_lines(lines, texts, percent)
    )
    retained_by_doc = store(
        retained_lines.groupBy("doc_id").agg(F.collect_list("line").alias("new")),
        "new-lines",
    )
    doc_rows = documents.select("doc_id", F.struct("*").alias("row"))
    doc_rows = doc_rows.join(with_hash_join_hint(retained_by_doc), "doc_id", "left")
    return doc_rows.select(
        F.inline(F.array(let(F.split("row.text", "\n"), _rebuild_document)))
    )


def _rebuild_document(lines: Column) -> Column:
    """Rebuild the `row` struct, keeping only blank lines and the line numbers listed in `new`."""
    line_numbers = F.transform(lines, lambda _, i: i)
    exempt_numbers = F.filter(
        line_numbers, lambda i: F.col("doc_id").isNull() | ~lines[i].rlike(r"\S")
    )

    def build_row(retained: Column) -> Column:
        return (
            F.col("row")
            .withField(
                "text", F.array_join(F.transform(retained, lambda i: lines[i]), "\n")
            )
            .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)))
            .withField(
                "removed_lines",
                F.coalesce(F.array_except(line_numbers, retained), F.array()),
            )
        )

    return let(
        F.sort_array(F.concat(F.coalesce("new", F.array()), exempt_numbers)), build_row
    )


def _estimate_word_frequencies(texts: DataFrame, num_buckets: int) -> np.ndarray:
    """Return the log-scaled word count of each hash bucket, quantized to one byte."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                _bucket_indices(TokenizedTexts(batch["text"]).hashes(), num_buckets),
                1,
            )
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty.astype(np.int32), "words": counts[nonempty]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "bucket int, words long"
    )
    log_count = (4 * F.log2(F.sum("words"))).cast("short").alias("level")
    # Counts are already aggregated per task, so shuffle first to skip a redundant map-side combine.
    log_counts = (
        partial_counts.repartition("bucket").groupBy("bucket").agg(log_count).toArrow()
    )
    frequencies = np.zeros(num_buckets, np.uint8)
    frequencies[log_counts["bucket"].to_numpy()] = log_counts["level"].to_numpy()
    return frequencies


def _bucket_indices(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes.view(np.int64) & 0xFFFFFFFF) * num_buckets >> 32


def _sketch_lines(
    batches: Iterator[pa.RecordBatch], rarity: Broadcast, percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute each non-blank line's fingerprint (two hash sums), set size, bitmap and prefix."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        line_ends = np.flatnonzero(words.data == ord("\n"))
        lines_per_text = np.diff(np.searchsorted(line_ends, words.text_starts))
        lengths = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        has_words = lengths > 0
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lines_per_text)[has_words]
        line_numbers = concat_ranges(0, lines_per_text)[has_words]
        lengths = lengths[has_words]
        offsets = lengths_to_offsets(lengths)

        for chunk in iter_weighted_slices(lengths, 1 << 16):
            chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]]
            chunk_offsets = lengths_to_offsets(lengths[chunk])
            tokens, sizes = _sort_words_by_frequency(
                chunk_hashes, lengths[chunk], rarity.value
            )
            prefix_sizes = sizes - _min_overlap(sizes, percent) + 1
            prefixes = tokens[
                concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_sizes)
            ].astype(np.int32)
            columns = {
                "sum1": segment_sums(chunk_hashes, chunk_offsets).view(np.int64),
                "sum2": segment_sums(mix64(chunk_hashes), chunk_offsets).view(np.int64),
                "doc_id": doc_ids[chunk],
                "line": line_numbers[chunk].astype(np.int32),
                "size": sizes.astype(np.int32),
                "bitmap": build_parity_bitmaps(tokens, sizes),
                "prefix": to_list_array(
                    prefixes & 0x7FFFFFFF, lengths_to_offsets(prefix_sizes)
                ),
            }
            yield pa.record_batch(columns)


def _sort_words_by_frequency(
    hashes: np.ndarray, lengths: np.ndarray, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct words, sorted by ascending corpus frequency, and their count."""
    sort_keys = parent_indices(lengths).view(np.uint64) << _LINE_SHIFT
    sort_keys |= (
        rarity[_bucket_indices(hashes, len(rarity))].astype(np.uint64) << _RARITY_SHIFT
    )
    sort_keys |= hashes >> (np.uint64(64) - _RARITY_SHIFT)
    sort_keys.sort()
    distinct_mask = run_start_mask(sort_keys)
    return sort_keys[distinct_mask], segment_sums(
        distinct_mask, lengths_to_offsets(lengths)
    )


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _find_near_duplicate_lines(
    lines: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the keys of the distinct `lines` that are near-duplicates of an earlier line.

    One verified match marks a line as a duplicate. Only unmatched lines that may still have
    unchecked candidates are retried in another pass with a higher candidate limit.
    """
    posting_lists = PostingLists(build_postings(lines), _LINE)
    partitioned = posting_lists.within_pieces()
    limit = _FIRST_LIMIT
    matches = []
    while True:
        candidates = partitioned.mapInArrow(
            partial(_candidates, percent=percent, limit=limit), _PAIR
        )
        pairs = limit_pairs_per_member(candidates, limit)
        verified_pairs = verify_candidate_pairs(
            pairs, _build_word_sets(texts, pairs), percent
        )
        matches.append(store(verified_pairs.select("later.*"), "similar-lines"))

        unresolved = pairs.filter("may_have_more").select("later.*")
        if limit == _FIRST_LIMIT and posting_lists.any_cut:
            unresolved = unresolved.union(posting_lists.in_cut_lists().select(*_LINE))
        unresolved = store(anti_join(unresolved, matches[-1]), "undecided-lines")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches)

        probe_postings = store(
            build_postings(semi_join(lines, unresolved), with_preceding=True),
            "visitors",
        )
        index_postings = semi_join(
            build_postings(lines, with_preceding=True), probe_postings.select("key")
        )
        index_postings = store(index_postings, "visited-lists")
        partitioned = PostingLists(index_postings, _LINE).visited_by(probe_postings)
        limit = limit * _LIMIT_GROWTH


def _candidates(
    batches: Iterator[pa.RecordBatch], percent: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_posting_list(batches):
        posting_lists = SortedPostingLists(
            batch, batch["size"].to_numpy().astype(np.int64)
        )
        line_keys = posting_lists.rows.select(_LINE).to_struct_array()
        for later, earlier in _generate_candidate_pairs(posting_lists, percent, limit):
            yield pa.record_batch(
                {"later": line_keys.take(later), "earlier": line_keys.take(earlier)}
            )


def _generate_candidate_pairs(
    posting_lists: SortedPostingLists, percent: int, limit: int
) -> Iterator[tuple]:
    """Pair lines that share a prefix word and pass the length, positional and bitmap filters."""
    doc_ids, line_numbers, positions = (
        posting_lists.rows[name].to_numpy() for name in (*_LINE, "position")
    )
    sizes = posting_lists.ranks
    # Largest candidate set for which the words from this position on can meet the minimum overlap.
    max_sizes = (sizes - positions) * (100 + percent) // percent - sizes
    bitmap_filter = BitmapFilter(posting_lists.rows["bitmap"], sizes, percent)

    def filter_pairs(probe: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            (sizes[probe] <= max_sizes[candidate])
            & (doc_ids[candidate] <= doc_ids[probe])
        )
        is_earlier_line = (
            line_numbers[candidate[indices]] < line_numbers[probe[indices]]
        )
        indices = indices[
            (doc_ids[candidate[indices]] < doc_ids[probe[indices]]) | is_earlier_line
        ]
        return indices[bitmap_filter.passing(probe[indices], candidate[indices])]

    min_sizes = _min_overlap(sizes[posting_lists.seekers], percent)
    return posting_lists.pairs(
        min_sizes, max_sizes[posting_lists.seekers], filter_pairs, limit
    )


def _build_word_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct 64-bit word hashes of each line that appears in a candidate pair."""

    @F.arrow_udf("array<long>")
    def hash_words(lines: pa.Array) -> pa.Array:
        tokenized = (TokenizedTexts(lines[chunk]) for chunk in chunk_texts(lines))
        return pa.concat_arrays(
            [to_list_array(t.hashes().view(np.int64), t.bounds) for t in tokenized]
        )

    line_keys = store(
        pairs.select(F.inline(F.array("later", "earlier"))).distinct(), "paired-lines"
    )
    exploded = F.posexplode(F.split("text", "\n")).alias("line", "text")
    lines = semi_join(
        semi_join(texts, line_keys.select("doc_id")).select("doc_id", exploded),
        line_keys,
    )
    words = F.array_distinct(hash_words("text")).alias("words")
    return store(lines.select(F.struct(*_LINE).alias("member"), words), "word-sets")
