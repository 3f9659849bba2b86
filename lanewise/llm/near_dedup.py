"""Groups near-duplicate documents using an inverted index over MinHash signature coordinates.

Each document is indexed under every (coordinate, value) of its signature. Two documents collide in
a coordinate with a probability equal to their Jaccard similarity, and a pair with at least T
collisions is a candidate. Most posting lists are pruned before merging (Li, Lu and Lu, "Efficient
Merging and Filtering Algorithms for Approximate String Searches", 2008):

- singleton lists are skipped, as are documents that appear in fewer than T of the remaining lists;
- each document skips its T - 1 longest lists, since a candidate must also collide in the remaining
  prefix, and the full collision count is then computed from the two signatures;
- within a list, documents already in the same connected component are not compared.

Every edge is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.components import find_connected_components
from lanewise.llm.layout import (
    semi_join,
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
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from lanewise.llm.similar_sets import (
    BitmapFilter,
    verify_candidate_pairs,
    build_parity_bitmaps,
)
from lanewise.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64, split_batches

_SKETCH_SCHEMA = (
    "doc_id long, size long, sum1 long, sum2 long, signature array<long>, digest binary, "
    "bitmap binary"
)
_FIRST_LIMIT, _LIMIT_GROWTH = 2, 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their `shingle_words`-grams reaches `percent`.

    The collision threshold is the highest that keeps the false negative rate below `miss_rate` for
    pairs of exactly that similarity. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-7

    @property
    def least_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    forms a single shingle. `component_id` is the smallest id in the document's connected
    component, and the document with that id is kept.

    A text that is null or has no words has no shingles and matches nothing. Duplicate ids are
    deduplicated by keeping the greatest text, and null ids are dropped. Other columns are ignored.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    texts = deduplicate_by_key(texts, "doc_id", "text")
    sketches = store(
        texts.mapInArrow(
            partial(_sketch_documents, similarity=similarity), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    non_empty = sketches.where("size > 0")
    duplicates = store(_find_identical_sets(non_empty), "equal-sets")
    prefixes = _build_prefixes(
        anti_join(non_empty, duplicates.select("doc_id")), similarity.least_collisions
    )
    roots = _cluster_documents(store(prefixes, "signature-prefixes"), texts, similarity)

    members = sketches.select("doc_id", "size").join(duplicates, "doc_id", "left")
    members = members.withColumn("node", F.coalesce("original", "doc_id"))
    members = members.join(roots, "node", "left")
    component = F.coalesce("root", "node")
    return members.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document of each group, with all columns. Rows with null ids are kept."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, similarity)
        .where("not kept")
        .select("doc_id")
    )
    return anti_join(
        deduplicate_by_key(documents, "doc_id", "text"),
        store(duplicate_ids, "surplus-ids"),
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts(texts)
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a window.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    windows = padded[:-width]
    for shift in range(1, width):
        windows = (windows ^ (windows >> np.uint64(29))) * GOLDEN_RATIO_64 + padded[
            shift : shift - width
        ]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = mix64(windows[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, parent_indices(counts))
    return shingles[distinct_mask], segment_sums(distinct_mask, offsets)


def _sketch_documents(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Compute each document's set checksums, MinHash signature, low-byte digest and bitmap."""
    num_perm = similarity.coordinates
    permutations = mix64(
        np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    for batch in split_batches(batches):
        shingles, sizes = _build_shingle_sets(batch["text"], similarity.shingle_words)
        offsets, non_empty = lengths_to_offsets(sizes), np.flatnonzero(sizes)
        signatures = np.zeros((len(sizes), num_perm), np.uint64)
        min_hashes = [
            np.minimum.reduceat(shingles * factor, offsets[non_empty])
            for factor in permutations
        ]
        signatures[non_empty] = np.column_stack(min_hashes)
        signature_offsets = np.arange(len(sizes) + 1) * num_perm
        columns = {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "sum1": segment_sums(shingles, offsets).view(np.int64),
            "sum2": segment_sums(mix64(shingles), offsets).view(np.int64),
            "signature": to_list_array(
                signatures.ravel().view(np.int64), signature_offsets
            ),
            "digest": to_binary_array(
                signatures.ravel().astype(np.uint8), signature_offsets
            ),
            "bitmap": build_parity_bitmaps(shingles, sizes),
        }
        yield pa.record_batch(columns)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its `original`, the smallest id with the same shingle set."""
    checksums = sketches.select("doc_id", "sum1", "sum2")
    groups = checksums.groupBy("sum1", "sum2").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    joined = checksums.join(
        store(groups.where("n > 1"), "repeated-sets"), ["sum1", "sum2"]
    )
    return joined.where("doc_id != original").select("doc_id", "original")


def _build_prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return documents that may have a match, each with the `prefix` of posting lists to probe."""
    postings = sketches.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("doc_id", F.xxhash64("coordinate", "value").alias("key"))
    shared_keys = store(
        postings.groupBy("key").count().where("count > 1"), "shared-coordinates"
    )

    shortest_first = F.sort_array(F.collect_list(F.struct("count", "key"))).alias(
        "lists"
    )
    lists_by_doc = (
        postings.join(shared_keys, "key").groupBy("doc_id").agg(shortest_first)
    )
    prefix_length = F.size("lists") - min_collisions + 1
    prefix = F.slice("lists.key", 1, prefix_length).alias("prefix")
    prefixes = lists_by_doc.where(prefix_length > 0).select("doc_id", prefix)
    return sketches.select("doc_id", "size", "digest", "bitmap").join(
        prefixes, "doc_id"
    )


def _cluster_documents(
    prefixes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the connected component `root` of each `node` that has a match.

    The first pass links each document to a few earlier ones. Later passes compare only across
    components, with a higher limit, until no document has unchecked candidates.
    """
    singletons = prefixes.withColumn("component", F.col("doc_id"))
    lists = PostingLists(build_postings(singletons), ["doc_id"])
    partitioned = lists.within_pieces()
    covers_full_lists = not lists.any_cut
    roots = prefixes.select(
        F.col("doc_id").alias("node"), F.col("doc_id").alias("root")
    ).limit(0)
    limit = _FIRST_LIMIT
    while True:
        generate_pairs = partial(
            _generate_candidate_batches, similarity=similarity, limit=limit
        )
        pairs = limit_pairs_per_member(
            partitioned.mapInArrow(generate_pairs, "later long, earlier long"), limit
        )
        if not pairs.isEmpty():
            shingle_sets = _build_candidate_shingle_sets(
                texts, pairs, similarity.shingle_words
            )
            edges = store(
                verify_candidate_pairs(pairs, shingle_sets, similarity.percent), "links"
            )
            roots = (
                roots
                if edges.isEmpty()
                else find_connected_components(roots.union(edges))
            )
        if covers_full_lists and pairs.where("may_have_more").isEmpty():
            return roots

        postings = store(_get_cross_component_postings(prefixes, roots), "mixed-lists")
        partitioned = PostingLists(postings, ["doc_id"]).visited_by(
            postings.dropna(subset="component")
        )
        covers_full_lists = True
        limit = limit * _LIMIT_GROWTH


def _get_cross_component_postings(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of lists that span multiple components.

    `component` is null for each list's largest component, whose rows are probed but never probe.
    """
    labeled = prefixes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labeled = labeled.withColumn("component", F.coalesce("root", "doc_id")).drop("root")
    postings = build_postings(labeled, with_preceding=True)
    counts = postings.groupBy("key", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    mixed_keys = (
        counts.groupBy("key")
        .agg(largest, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    mixed_postings = postings.join(store(mixed_keys, "mixed-keys"), "key")
    return mixed_postings.withColumn(
        "component", F.nullif("component", "largest")
    ).drop("largest")


def _generate_candidate_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_posting_list(batches):
        component_codes, _ = pd.factorize(
            batch["component"].fill_null(0).to_numpy(), sort=True
        )
        in_largest_component = (
            batch["component"].is_null().to_numpy(zero_copy_only=False)
        )
        lists = SortedPostingLists(
            batch, np.where(in_largest_component, 0, component_codes + 1)
        )
        ids = lists.rows["doc_id"]
        for later, earlier in _find_colliding_pairs(lists, similarity, limit):
            yield pa.record_batch(
                {"later": ids.take(later), "earlier": ids.take(earlier)}
            )


def _find_colliding_pairs(
    lists: SortedPostingLists, similarity: SimilaritySettings, limit: int
) -> Iterator[tuple]:
    """Find cross-component pairs that share a posting list and meet the collision threshold.

    Collisions are counted on one byte of each signature value, so they can only be overcounted.
    """
    digests = from_binary_array(lists.rows["digest"], np.uint8)[0].reshape(
        -1, similarity.coordinates
    )
    bitmap_filter = BitmapFilter(
        lists.rows["bitmap"], lists.rows["size"].to_numpy(), similarity.percent
    )
    threshold = similarity.least_collisions

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hits = np.flatnonzero(
            np.count_nonzero(digests[left] == digests[right], axis=1) >= threshold
        )
        return hits[bitmap_filter.passing(left[hits], right[hits])]

    return lists.pairs(0, lists.ranks[lists.seekers] - 1, filter_pairs, limit)


def _build_candidate_shingle_sets(
    texts: DataFrame, pairs: DataFrame, width: int
) -> DataFrame:
    """Build the full shingle set of every document that appears in a candidate pair."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = _build_shingle_sets(batch["text"], width)
            shingle_sets = to_list_array(
                shingles.view(np.int64), lengths_to_offsets(sizes)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    ids = pairs.select(
        F.explode(F.array("later", "earlier")).alias("doc_id")
    ).distinct()
    candidate_texts = semi_join(texts, store(ids, "paired-ids"))
    return store(
        candidate_texts.mapInArrow(
            shingle_batches, "doc_id long, shingles array<long>"
        ),
        "shingle-sets",
    )
