import random

import pytest
from pyspark.sql import functions as F

from lanewise.llm import line_dedup, posting_lists
from lanewise.llm.line_dedup import drop_duplicate_lines
from tests.comparison import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    meets_jaccard_threshold,
    make_documents,
    apply_random_edits,
    split_words,
    table,
    sample_words,
)


def brute_force_dedup(texts, percent):
    seen = []
    for text in texts:
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if words := set(split_words(line)):
                if any(
                    meets_jaccard_threshold(words, seen_words, percent)
                    for seen_words in seen
                ):
                    removed_indices.append(index)
                seen.append(words)
        deduplicated_text = "\n".join(
            lines[i] for i in sorted(set(range(len(lines))).difference(removed_indices))
        )
        yield text and deduplicated_text, len(lines), removed_indices


def assert_matches_brute_force(spark, texts, percent=80, **options):
    rows_by_id = index_by_key(
        drop_duplicate_lines(make_documents(spark, texts), percent, **options), "doc_id"
    )
    assert [rows_by_id[doc_id][1:] for doc_id in range(len(texts))] == list(
        brute_force_dedup(texts, percent)
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_similarity_join_matches_brute_force_dedup(spark, percent):
    rng = random.Random(percent)
    originals = [
        sample_words(rng, rng.choice([1, 3, 5, 10, 30, 90, 400])) for _ in range(60)
    ]

    def generate_line():
        original = rng.choice(originals)
        text = " ".join(
            apply_random_edits(rng, original, rng.randrange(2 + len(original) // 6))
        )
        return rng.choice([text, text, text.upper(), ""])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 8)))
        for _ in range(200)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        percent,
        count_buckets=1 << 12,
    )


def test_splitting_large_posting_lists_preserves_matches(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(posting_lists, "_SMALLEST_PIECE", 16)
    monkeypatch.setattr(posting_lists, "PIECES_PER_PARTITION", 100)
    monkeypatch.setattr(line_dedup, "_FIRST_LIMIT", 1)
    rng = random.Random(3)
    vocabulary = [f"v{i}" for i in range(22)]
    assert_matches_brute_force(
        spark, [" ".join(rng.sample(vocabulary, 12)) for _ in range(700)]
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    assert_matches_brute_force(
        spark, ["a b c d\nd c b a e\nb c d e\nc d e", "q\n" * 70_000]
    )


def test_handles_duplicate_rows_null_ids_and_column_name_conflicts(spark):
    rows = [(2, "a b\nc", "x")] * 2 + [
        (1, "A b", None),
        (None, "a b", "y"),
        (1, "", "z"),
    ]
    edge_case_df = table(spark, "doc_id long, text string, new string", rows)
    edge_case_df = edge_case_df.withColumns(
        {name: F.lit(7) for name in ("line", "row", "size", "n_lines")}
    )
    rows_by_id = index_by_key(drop_duplicate_lines(edge_case_df), "doc_id")
    assert {
        doc_id: (row.text, row.new, row.row, row.n_lines)
        for doc_id, row in rows_by_id.items()
    } == {
        1: ("A b", None, 7, 1),
        2: ("c", "x", 7, 2),
        None: ("a b", "y", 7, 1),
    }
    assert drop_duplicate_lines(edge_case_df.limit(0)).collect() == []
