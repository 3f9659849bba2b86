"""The texts are synthetic, with nonsense words as placeholders for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.llm import convnet
from lanewise.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    classify_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, sample_words

SMALL_NETWORK_SETTINGS = convnet.NetworkSettings(
    embedding_buckets=1 << 14, count_buckets=1 << 18, steps=150
)
INSULTS = ["blorf", "Snarglepuss", "wümmel"]


def make_labelled_texts(count, seed):
    rng = random.Random(seed)
    labels = np.array([int(rng.random() < 0.15) for _ in range(count)])
    texts = [
        sample_words(rng, rng.randrange(5, 150)) + rng.sample(INSULTS, 2 * label)
        for label in labels
    ]
    return [" ".join(rng.sample(text, len(text))) for text in texts], labels


@pytest.fixture(scope="module")
def weights():
    texts, labels = make_labelled_texts(600, 0)
    return convnet.train(pa.array(texts), labels, SMALL_NETWORK_SETTINGS)


def test_classifies_held_out_texts(weights):
    texts, labels = make_labelled_texts(500, 1)
    assert ((convnet.predict(weights, pa.array(texts)) >= 0.7) == labels).mean() > 0.99


def test_word_that_only_cooccurs_with_insult_is_not_toxic():
    rng = random.Random(5)
    endings = [""] * 260 + ["blorf"] * 32 + ["blorf bystander"] * 4 + ["wümmel"] * 4
    texts = [" ".join([*sample_words(rng, 20), ending]) for ending in endings]
    weights = convnet.train(
        pa.array(texts),
        np.array([int(bool(e)) for e in endings]),
        SMALL_NETWORK_SETTINGS,
    )
    benign_score, rare_insult_score = convnet.predict(
        weights, pa.array(["w1 bystander", "w1 wümmel"])
    )
    assert benign_score < 0.5 and rare_insult_score > 0.7


def test_wide_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(800) % 2
    bigrams = ["fish cold", "cold fish"]
    texts = [
        " ".join([*sample_words(rng, 3, 20), bigrams[y], *sample_words(rng, 3, 20)])
        for y in labels
    ]
    weights = convnet.train(
        pa.array(texts[:600]), labels[:600], convnet.NetworkSettings()
    )
    assert (
        (convnet.predict(weights, pa.array(texts[600:])) >= 0.5) == labels[600:]
    ).mean() > 0.95


def test_long_texts_are_not_truncated_and_scores_are_batch_independent(weights):
    filler = "w1 w2 w3 " * 40_000
    texts = [filler + "blorf, wümmel!", filler, *EDGE_CASE_TEXTS]
    batch_scores = convnet.predict(weights, pa.array(texts))
    single_scores = [
        convnet.predict(weights, pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_scores[0] > 0.7 > batch_scores[
        1:
    ].max() and batch_scores == pytest.approx(single_scores, abs=1e-6)


def test_gradients_match_finite_differences():
    texts, labels = make_labelled_texts(12, 3)
    rng = np.random.default_rng(0)
    hashes = list(convnet._iter_text_hashes(pa.array(texts)))
    weights = convnet._initialize_weights(hashes, labels, SMALL_NETWORK_SETTINGS, rng)
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        weights[name] = rng.normal(0, 0.3, weights[name].shape)
    gradients = convnet.compute_gradients(weights, hashes, labels)
    np.add.at(dense := np.zeros_like(weights["embeddings"]), *gradients["embeddings"])
    for name, gradient in {**gradients, "embeddings": dense}.items():
        if name != "loss":
            step = 1e-7 * rng.normal(size=gradient.shape)
            perturbed = convnet.compute_gradients(
                {**weights, name: weights[name] + step}, hashes, labels
            )
            assert perturbed["loss"] - gradients["loss"] == pytest.approx(
                (gradient * step).sum(), rel=1e-3
            )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    class_scores = {"low": (0.1, 0.35), "high": (0.85, 0.95), "plain": (0.2, 0.9)}
    cases = [
        (lang, pair[label], label)
        for lang, pair in class_scores.items()
        for label in (0, 1)
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases * 100)]
    df = table(spark, "doc_id long, lang string, score double, toxic int", rows)
    thresholds = calibrate_thresholds(
        df.drop("toxic"), df.select("doc_id", "toxic"), pooling=0
    )
    assert dict(thresholds.collect()) == {"low": 0.35, "high": 0.86, "plain": 0.7}


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    texts, labels = make_labelled_texts(400, 4)
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS])
    docs = docs.union(
        table(spark, "doc_id long, text string", [(400, None), (None, "x")])
    )
    docs = docs.selectExpr(
        "*", "if(doc_id % 3 = 0, NULL, 'en') AS lang", "'own' AS score"
    )
    doc_labels = [*enumerate(labels[:300].tolist()), (400, None), (None, 1)]
    doc_labels = table(spark, "doc_id long, toxic int", doc_labels)
    sample_limits = {"sample_documents": 280, "sample_bytes": 80_000}
    result = drop_toxic(
        docs, doc_labels, settings=SMALL_NETWORK_SETTINGS, **sample_limits
    ).collect()
    assert {row.score for row in result} == {"own"} and len(
        result
    ) == 409 - labels.sum()
    assert {row.doc_id for row in result}.isdisjoint(np.flatnonzero(labels))


def test_rows_with_null_or_duplicate_ids_are_classified_independently(spark):
    texts, labels = make_labelled_texts(400, 4)
    clean, toxic = "w1 w2 w3", "w1 blorf w2 wümmel"
    ambiguous_id_rows = [
        (doc_id, text) for doc_id in (None, 400) for text in (clean, toxic)
    ]
    docs = make_documents(spark, texts).union(
        table(spark, "doc_id long, text string", ambiguous_id_rows)
    )
    docs = docs.selectExpr("*", "'en' AS lang", "'own' AS row_hash")
    doc_labels = table(
        spark, "doc_id long, toxic int", list(enumerate(labels.tolist()))
    )
    result = drop_toxic(docs, doc_labels, settings=SMALL_NETWORK_SETTINGS).filter(
        "doc_id IS NULL OR doc_id = 400"
    )
    assert result.orderBy("doc_id").collect() == [
        (n, clean, "en", "own") for n in (None, 400)
    ]


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    docs = make_documents(spark, ["a", None]).withColumn("lang", F.lit("en"))
    empty_labels = table(spark, "doc_id long, toxic int", [])
    model = fit_toxicity_model(docs, empty_labels, SMALL_NETWORK_SETTINGS)
    assert [
        row.rejected for row in classify_toxicity(docs, empty_labels, model).collect()
    ] == [False] * 2
    assert classify_toxicity(docs.limit(0), empty_labels, model).collect() == []
