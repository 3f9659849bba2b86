"""Tests for PII detection. All names, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.pii import candidates, estimate_labeler_accuracies, detect_pii
from tests.comparison import index_by_key, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = (
    "a@b.c|_d@e.f|@|x.y|10.0.0.255|1.2.3.256|000000000001|.|.| | |-|+|+49 (30) 1234-567|7|😀|é|\n|"
    "4111 1111 1111 1111|4111-1111-1111-1112|4111111111111111"
).split("|")
EXTENDED_PII_CASES = {
    "Dear Zorblat Quuxington, thanks.": ("name", "Zorblat Quuxington"),
    "We met Maria Garcia there.": ("name", "Maria Garcia"),
    "Call me on 030 5550123 today": ("local_phone", "030 5550123"),
    "SSN: 123-45-6789": ("national_id", "123-45-6789"),
    "Pay to DE89 3704 0044 0532 0130 00.": ("iban", "DE89 3704 0044 0532 0130 00"),
    "She was born on 1990-04-01.": ("birth_date", "1990-04-01"),
    "It is at 12 Imaginary Street now": ("address", "12 Imaginary Street"),
    "password=0123abcd4567efab": ("credential", "0123abcd4567efab"),
    "amex 3782 822463 10005": ("short_card", "3782 822463 10005"),
    "try jo [at] example [dot] org": ("spelled_email", "jo [at] example [dot] org"),
    "phone +1 (212) 555-0100": ("phone", "+1 (212) 555-0100"),
}
NON_PII_TEXTS = [
    "Under the Apache License, Version 2.0.",
    "The The The The",
    "It opened on 1990-04-01 in Grand Canyon.",
    "See commit 0123abcd4567efab and order 555 0123.",
]


def find_base_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(300)
    ]
    repetitive_texts = [
        "1" * 50_000,
        "1 " * 30_000,
        "a" * 100_000 + "@",
        "a@" + "b." * 20_000,
    ]
    repetitive_texts.append("a@b.cd " * 3000)
    texts = [
        *fuzz_texts,
        *EXTENDED_PII_CASES,
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
    ]
    rows_by_id = index_by_key(detect_pii(make_documents(spark, texts)), "doc_id")
    return (
        fuzz_texts,
        repetitive_texts,
        {text: rows_by_id[doc_id].spans for doc_id, text in enumerate(texts)},
    )


def test_base_spans_match_reference_regexes(found):
    fuzz_texts, _, spans = found
    for text in fuzz_texts:
        assert [span[:3] for span in spans[text] if span.base] == find_base_pii_spans(
            text
        ), text


def test_classifier_detects_pii_from_context_and_ignores_non_pii(found):
    spans = found[2]
    actual = {
        text: [(s.kind, text[s.start : s.end]) for s in spans[text]]
        for text in EXTENDED_PII_CASES
    }
    assert actual == {text: [span] for text, span in EXTENDED_PII_CASES.items()}
    assert [
        text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS] if spans[text] != []
    ] == []


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(found):
    _, repetitive_texts, spans = found
    assert [sum(span.base for span in spans[text]) for text in repetitive_texts] == [
        0,
        0,
        0,
        1,
        3000,
    ]
    assert spans[repetitive_texts[-1]][-1][:3] == ("email", 20_993, 20_999)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 6)) < true_accuracies, true_labels, -true_labels
    )
    vote_mask = rng.random((20_000, 6)) < 0.7
    votes, counts = np.unique(votes * vote_mask, axis=0, return_counts=True)
    estimated_accuracies, _ = estimate_labeler_accuracies(votes, counts)
    assert estimated_accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_handles_edge_case_rows_and_finds_candidates_without_python_udfs(spark):
    edge_case_df = table(
        spark, "doc_id long, text string", [(1, "a@b.c"), (1, "a@b.c"), (None, None)]
    )
    edge_case_df = edge_case_df.withColumns({"found": F.lit(5), "spans": F.lit(6)})
    rows = detect_pii(edge_case_df, keep=["doc_id", "found", "spans"]).collect()
    assert sorted((row.found, len(row.spans)) for row in rows) == [
        (5, 0),
        (5, 1),
        (5, 1),
    ]
    assert detect_pii(edge_case_df.limit(0)).collect() == []
    assert "Python" not in get_physical_plan(
        edge_case_df.select(candidates(F.col("text")))
    )
