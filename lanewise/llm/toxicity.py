"""Toxicity scoring with a convolutional network and per-language threshold calibration."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.literals import constant_array
from lanewise.llm import convnet
from lanewise.llm.convnet import NetworkSettings, Weights
from lanewise.llm.layout import anti_join, configure_arrow_batch_size, store

DEFAULT_THRESHOLD = 0.7
# Thresholds are multiples of 1 / _THRESHOLD_GRID_STEPS.
_THRESHOLD_GRID_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    sample_documents: int = 10_000,
    sample_bytes: int = 32 << 20,
) -> Weights:
    """Train the classifier on the full `text` of documents joined to `toxic` labels by `doc_id`.

    The training set is sampled by id hash and capped at `sample_documents` documents and
    `sample_bytes` of text. Texts larger than 2% of `sample_bytes` are skipped, and identical texts
    are deduplicated. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    sample_key = F.xxhash64("doc_id")
    matched_labels = _deduplicate_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_key).limit(sample_documents)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(sampled_labels, "doc_id").filter(
        F.octet_length("text") <= sample_bytes // 50
    )
    sample = sample.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min(sample_key).alias("draw")
    )
    sample = store(sample, "toxicity-sample")

    sizes = (
        sample.groupBy("draw")
        .agg(F.sum(F.octet_length("text")).alias("size"))
        .toArrow()
    )
    sizes = sizes.sort_by("draw")
    over_budget_keys = sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) > sample_bytes
    )
    if len(over_budget_keys):
        sample = sample.filter(F.col("draw") < over_budget_keys[0].as_py())
    rows = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    return convnet.train(
        rows["text"].combine_chunks(), rows["toxic"].to_numpy(), settings
    )


def with_toxicity_score(documents: DataFrame, model: Weights) -> DataFrame:
    """Add or replace `score` in [0, 1], based only on the full `text`. Null is treated as empty."""
    configure_arrow_batch_size(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(convnet.predict(broadcast_model.value, texts))

    return documents.withColumn("score", score("text"))


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, pooling: float = 50
) -> DataFrame:
    """Find the `threshold` for each `lang` that minimizes errors over all its labelled documents.

    The cost includes the global error rate with a weight of `pooling` documents, which shrinks
    rare languages towards the global threshold. Deviating from `DEFAULT_THRESHOLD` is penalized at
    one error per 0.2.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_GRID_STEPS).alias("level")
    counts = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "toxic", score_bin)
        .count()
    )
    cutoff = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_GRID_STEPS - 1))).alias(
        "cut"
    )
    is_misclassified = ((F.col("level") >= F.col("cut")) != (F.col("toxic") == 1)).cast(
        "long"
    )
    candidates = store(counts, "score-levels").select("*", cutoff)
    candidates = candidates.withColumn("errors", is_misclassified * F.col("count"))

    global_rates = (
        candidates.groupBy("cut").agg(F.sum("errors") / F.sum("count")).collect()
    )
    rate_lookup = constant_array([rate for _, rate in sorted(global_rates)], "double")
    threshold = F.col("cut") / _THRESHOLD_GRID_STEPS
    cost = F.sum("errors") + pooling * F.get(rate_lookup, F.col("cut") - 1)
    cost += 5 * F.abs(threshold - DEFAULT_THRESHOLD)
    costs = candidates.groupBy("lang", "cut").agg(cost.alias("cost"))
    best_threshold = F.min_by(threshold, F.struct("cost", "cut"))
    return costs.groupBy("lang").agg(best_threshold.alias("threshold"))


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: Weights, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, `threshold` and a `rejected` flag for each row.

    Null or unlabelled languages use `DEFAULT_THRESHOLD`; scores at or above the threshold are
    rejected. Rows are scored independently, so ids may be null or duplicated. Other columns are
    dropped unless listed in `keep`.
    """
    scores = with_toxicity_score(
        documents.select("doc_id", "lang", "text", *keep), model
    )
    scores = store(scores.drop("text"), "toxicity-scores")
    thresholds = store(calibrate_thresholds(scores, labels), "toxicity-thresholds")
    joined = scores.join(thresholds, "lang", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    is_rejected = F.col("score") >= F.col("threshold")
    return joined.select(
        "doc_id", "lang", "score", "threshold", is_rejected.alias("rejected"), *keep
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Fit the model, calibrate thresholds and drop rejected rows, preserving all columns.

    Each row is filtered on its own text and language, even if its id is null or duplicated.
    """
    model = fit_toxicity_model(documents, labels, **fit_options)
    # Include the id in the join key so heavily duplicated texts do not cause partition skew.
    row_hash = F.xxhash64("doc_id", "lang", F.xxhash64("text")).alias("row_hash")
    hashed = documents.select("doc_id", "lang", "text", row_hash)
    classified = classify_toxicity(hashed, labels, model, keep=["row_hash"])
    rejected_hashes = store(
        classified.filter("rejected").select("row_hash"), "toxic-rows"
    )
    keyed_rows = documents.select(row_hash, F.struct("*").alias("row"))
    return anti_join(keyed_rows, rejected_hashes).select("row.*")


def is_held_out(doc_id: Column) -> Column:
    """Return whether `doc_id` is in the deterministic third of ids held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = (F.col("toxic").cast("int") != 0).cast("int")
    valid_labels = labels.select("doc_id", is_toxic.alias("toxic")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
