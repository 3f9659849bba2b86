import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.hamming_search import find_nearest_neighbours, binary_quantize
from tests.llm.corpus import table


def make_encoded_vectors(spark, rows, bits):
    vectors_df = table(spark, "id long, vector array<double>", rows)
    return vectors_df.withColumn("code", binary_quantize(F.col("vector"), bits))


@pytest.mark.parametrize(("bits", "k"), [(12, 25), (100, 4)])
def test_neighbours_match_brute_force_including_ties(spark, bits, k):
    vectors = np.random.default_rng(bits).normal(size=(600, bits))
    vectors[::3] = vectors[0]
    corpus_df = make_encoded_vectors(spark, enumerate(vectors.tolist()), bits)
    expected = []
    for query_id in range(0, 600, 20):
        distances = ((vectors > 0) != (vectors[query_id] > 0)).sum(1)
        nearest_ids = np.argsort(distances, kind="stable")[:k]
        expected += [
            (query_id, rank, row_id, distances[row_id])
            for rank, row_id in enumerate(nearest_ids, 1)
        ]
    result_df = find_nearest_neighbours(
        corpus_df.filter("id % 20 = 0"), corpus_df, bits, k
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_rows_and_corpus_smaller_than_k(spark):
    rows = [(1, [1.0] * 4)] * 2 + [
        (2, [math.nan, None]),
        (3, None),
        (4, []),
        (None, [1.0]),
    ]
    edge_case_df = make_encoded_vectors(spark, rows, 4).withColumn("other", F.lit(0))
    actual = find_nearest_neighbours(edge_case_df, edge_case_df, 4).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, 0),
        (1, 2, 2, 4),
        (2, 1, 2, 0),
        (2, 2, 1, 4),
    ]
    assert (
        find_nearest_neighbours(edge_case_df, edge_case_df.limit(0), 4).collect() == []
    )
    assert (
        find_nearest_neighbours(edge_case_df.limit(0), edge_case_df, 4).collect() == []
    )
