"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments and indexed by each one. Two codes with a Hamming distance below
m(r + 1) differ by at most r bits in at least one segment. A query therefore probes all segment
values at radius 0, 1, 2, ..., verifies the candidates against the full code, and stops once its
k-th smallest distance is below that bound. Each radius requires one equi-join. See Norouzi, Punjani
and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.layout import deduplicate_by_key, store
from lanewise.session import shuffle_partitions

_WORD_BITS = 64
_NARROWEST_SEGMENT, _WIDEST_SEGMENT = 2, 32
# Each lookup shuffles one row, which costs about as much as verifying this many rows in the join.
_ROWS_PER_LOOKUP = 32


def binary_quantize(vector: Column, num_bits: int) -> Column:
    """Quantize a vector to one bit per dimension (1 if positive), packed into 64-bit words.

    Null, NaN and missing dimensions map to 0. Returns null for a null or empty vector.
    """

    def append_bit(word: Column, value: Column) -> Column:
        is_positive = F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))
        return F.shiftleft(word, 1).bitwiseOR(is_positive.cast("long"))

    words = [
        F.aggregate(
            F.reverse(F.slice(vector, start + 1, min(_WORD_BITS, num_bits - start))),
            F.lit(0).cast("long"),
            append_bit,
        )
        for start in range(0, num_bits, _WORD_BITS)
    ]
    return F.when(F.size(vector) > 0, F.array(*words))


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, num_bits: int, k: int = 10
) -> DataFrame:
    """Return the `k` nearest corpus rows per query by Hamming distance, breaking ties by lowest id.

    Both inputs need an integer `id` and a `code` of `num_bits` bits in the `binary_quantize`
    format; other columns are ignored. Returns `query_id`, a 1-based `rank`, `neighbor_id` and
    `distance`. Self-matches are included. Rows with a null id or code are dropped, and duplicate
    ids are deduplicated by keeping the greatest code. If the corpus has fewer than `k` rows, all
    of them are returned for each query.
    """
    queries = store(_prepare_codes(queries), "query-codes")
    # Identical codes tie on distance, so only the k lowest ids per code can appear in a result.
    id_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = (
        _prepare_codes(corpus).withColumn("place", id_rank).filter(F.col("place") <= k)
    )
    corpus = store(corpus.select("id", F.col("code").alias("other")), "corpus-codes")
    corpus_size = corpus.count()
    segments = _plan_segments(num_bits, corpus_size)
    index = corpus.select(
        "id", "other", F.inline(_split_code(F.col("other"), segments))
    ).drop("width")

    empty_matches = F.array().cast("array<struct<distance int, id long>>")
    active_queries = queries.select("code").distinct().withColumn("best", empty_matches)
    max_distance = F.coalesce(
        F.get("best", min(k, corpus_size) - 1).distance, F.lit(num_bits)
    )
    completed, radius = [active_queries.limit(0)], 0
    while corpus_size and not active_queries.isEmpty():
        new_matches = _probe_index(
            active_queries.select("code", max_distance.alias("limit")),
            index,
            segments,
            radius,
        )
        active_queries = store(_merge_top_k(active_queries, new_matches, k), "searches")
        radius += 1
        is_complete = max_distance < len(segments) * radius
        completed.append(active_queries.filter(is_complete))
        active_queries = active_queries.filter(~is_complete)

    results = queries.join(reduce(DataFrame.union, completed), "code")
    return results.select("id", F.posexplode("best")).select(
        F.col("id").alias("query_id"),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("neighbor_id"),
        "col.distance",
    )


def _prepare_codes(df: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        df.select(F.col("id").cast("long"), "code"), "id", "code"
    ).dropna()


def _plan_segments(num_bits: int, corpus_size: int) -> list[tuple[int, int]]:
    """Return each segment's start bit and width. The segment count only affects performance."""
    target_width = max(
        _NARROWEST_SEGMENT, math.log2(max(corpus_size, 1) / _ROWS_PER_LOOKUP)
    )
    num_segments = max(
        round(num_bits / target_width), math.ceil(num_bits / _WIDEST_SEGMENT)
    )
    offsets = [num_bits * i // num_segments for i in range(num_segments + 1)]
    return [(start, end - start) for start, end in zip(offsets, offsets[1:])]


def _split_code(code: Column, segments: list[tuple[int, int]]) -> Column:
    """Split a code into an array of (segment, width, value) structs."""
    structs = []
    for segment_idx, (start, width) in enumerate(segments):
        word_idx, shift = divmod(start, _WORD_BITS)
        value = F.shiftrightunsigned(code[word_idx], shift)
        if shift + width > _WORD_BITS:
            value = value.bitwiseOR(F.shiftleft(code[word_idx + 1], _WORD_BITS - shift))
        value = value.bitwiseAND((1 << width) - 1).alias("value")
        structs.append(
            F.struct(
                F.lit(segment_idx).alias("segment"), F.lit(width).alias("width"), value
            )
        )
    return F.array(*structs)


def _probe_index(
    queries: DataFrame, index: DataFrame, segments: list[tuple[int, int]], radius: int
) -> DataFrame:
    """Find rows within each query's `limit` that differ by exactly `radius` bits in a segment."""
    repartitioned = queries.repartition(
        shuffle_partitions(queries.sparkSession), "code"
    )
    probes = repartitioned.select(
        "code", "limit", F.inline(_split_code(F.col("code"), segments))
    )
    # Lower bound on the distance of any code not found by an earlier probe.
    min_distance = len(segments) * radius + F.col("segment")
    probes = probes.filter(
        (min_distance <= F.col("limit")) & (F.col("width") >= radius)
    )
    probes = probes.withColumn("bit", F.lit(-1))
    for remaining_flips in range(radius, 0, -1):
        bit_positions = F.sequence(F.col("bit") + 1, F.col("width") - remaining_flips)
        probes = probes.withColumn("bit", F.explode(bit_positions))
        probes = probes.withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))

    word_indices = range(math.ceil(sum(width for _, width in segments) / _WORD_BITS))
    xor_words = (F.col("code")[i].bitwiseXOR(F.col("other")[i]) for i in word_indices)
    distance = reduce(add, map(F.bit_count, xor_words))
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would
    # otherwise broadcast millions of probes.
    candidates = probes.join(index.hint("merge"), ["segment", "value"])
    verified = candidates.filter(distance <= F.col("limit"))
    return verified.select(
        "code", F.struct(distance.alias("distance"), "id").alias("match")
    )


def _merge_top_k(queries: DataFrame, new_matches: DataFrame, k: int) -> DataFrame:
    matches = queries.select("code", F.explode_outer("best").alias("match")).union(
        new_matches
    )
    rank = F.dense_rank().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("match"))
    )
    top_k = matches.withColumn("place", rank).filter(F.col("place") <= k)
    return top_k.groupBy("code").agg(F.sort_array(F.collect_set("match")).alias("best"))
