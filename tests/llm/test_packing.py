import random
from itertools import combinations, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.llm.packing import PackingSettings, find_optimal_splits, pack_documents
from lanewise.llm.tokens import encode, load_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, sample_words

SMALL_PACKING = PackingSettings(
    256, sentence_penalty=4, forced_penalty=64, shard_bytes=20_000, run_bytes=9_000
)
TEXT_FRAGMENTS = [*"  \n\taé。\u00a0\u2003\x1c\x85", "  ", "the", "'s", "12"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def reference_token_ids(vocabulary, text):
    return vocabulary["tokenizer"].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
            "".join
        )
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(vocabulary, texts):
    token_ids, offsets = encode(vocabulary, pa.array(texts, pa.string()))
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_match_brute_force_cost(segments):
    positions = [0, *np.cumsum([length for length, _ in segments]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(splits):
        chunks = [(end - start, penalties[end]) for start, end in pairwise(splits)]
        return sum(
            10 - length + penalty if length <= 10 else np.inf
            for length, penalty in chunks
        )

    candidate_splits = (
        splits
        for size in range(len(segments))
        for splits in combinations(positions[1:-1], size)
    )
    min_cost = min(
        compute_cost([0, *splits, positions[-1]]) for splits in candidate_splits
    )
    assert (
        compute_cost(find_optimal_splits(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_sequences_preserve_all_tokens_in_order_regardless_of_partitioning(
    spark, vocabulary
):
    rng = random.Random(0)

    def generate_text():
        sentences = (
            sample_words(rng, rng.randrange(1, 9)) for _ in range(rng.randrange(1, 60))
        )
        return " ".join(" ".join(sentence) + "." for sentence in sentences)

    texts = [generate_text() for _ in range(150)] + EDGE_CASE_TEXTS
    docs_df = make_documents(spark, texts)
    sort_key = attrgetter("sequence_id", "offset")
    chunks = sorted(pack_documents(docs_df, SMALL_PACKING).collect(), key=sort_key)
    assert chunks == sorted(
        pack_documents(docs_df.repartition(5), SMALL_PACKING).collect(), key=sort_key
    )

    chunks_by_document = [
        list(group) for _, group in groupby(chunks, attrgetter("doc_id"))
    ]
    for text, group in zip(texts, chunks_by_document, strict=True):
        token_ids = np.frombuffer(
            b"".join(chunk.token_ids for chunk in group), "<u4"
        ).tolist()
        assert token_ids == [*reference_token_ids(vocabulary, text), 1]
        *starts, total_tokens = [0, *np.cumsum([chunk.length for chunk in group])]
        assert [(chunk.start, chunk.doc_tokens) for chunk in group] == [
            (s, total_tokens) for s in starts
        ]
        if text not in EDGE_CASE_TEXTS:
            assert {token_ids[start - 1] for start in starts[1:]} <= set(
                reference_token_ids(vocabulary, ".")
            )

    sequences = [list(group) for _, group in groupby(chunks, attrgetter("sequence_id"))]
    for group in sequences:
        *offsets, num_tokens = [
            0,
            *np.cumsum([chunk.length for chunk in group]).tolist(),
        ]
        assert [chunk.offset for chunk in group] == offsets and num_tokens <= 256
        assert group[0].padding == (
            0 if num_tokens.bit_count() == 1 else 256 - num_tokens
        )
    assert sum(chunk.length for chunk in chunks) > 0.95 * 256 * len(sequences)


def test_handles_duplicate_rows_null_ids_and_column_name_conflicts(spark):
    rows = [(-5, "a"), (-5, "a"), (None, "b"), (2**62, None)]
    edge_case_df = table(spark, "doc_id long, text string", rows)
    chunks = pack_documents(edge_case_df.withColumn("shard", F.lit(9))).collect()
    assert sorted((c.doc_id, c.offset, c.length) for c in chunks) == [
        (-5, 0, 2),
        (2**62, 2, 1),
    ]
    assert pack_documents(edge_case_df.limit(0)).collect() == []
