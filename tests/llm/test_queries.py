"""Tests for the predefined queries against the generated tables."""

import html
import re

import pytest

from lanewise.llm import queries, statements, tables
from tests.brute_force import roc_auc
from tests.comparison import assert_same_rows, index_by_key, run_sql, sample_data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.hamming_neighbors, statements.HAMMING_NEIGHBORS_SQL),
    ],
    ids=["near_duplicates", "benchmark_overlap", "hamming_neighbors"],
)
def test_queries_match_reference_sql(spark, query, statement):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        tables.read_labels(spark, data_dir), "doc_id"
    )
    held_out = scores_df.filter("held_out").collect()
    assert roc_auc([(row.toxic, row.score) for row in held_out]) > 0.9
    assert sum(row.predicted == row.toxic for row in held_out) > 0.95 * len(held_out)


def test_main_text_matches_article_element(spark, sample_dir):
    rows_by_id = index_by_key(queries.page_main_text(spark, sample_dir), "page_id")
    for page in tables.read_pages(spark, sample_dir).collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page.page_id].text == "\n\n".join(filter(None, blocks))
