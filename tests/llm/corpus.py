"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re
import string

from lanewise.sources.tables import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n",
    "x",
    "É é 😀 a\x00b\u00a0c",
    "long" * 50_000,
    "ab " * 60_000,
]


def table(spark, schema, rows):
    """Create a two-partition DataFrame from tuples and a DDL schema string."""
    column_names = [
        column.split()[0] for column in re.sub("<.*?>", "", schema).split(",")
    ]
    return small_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(2)


def make_documents(spark, texts):
    return table(spark, "doc_id long, text string", enumerate(texts))


def sample_words(rng: random.Random, count, vocab_size=5000):
    """Sample words from a Zipf-like distribution: a few are common and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = sample_words(rng, 1, 10**6)
    return edited


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def meets_jaccard_threshold(left, right, percent=80):
    return 100 * len(left & right) >= percent * len(left | right)
