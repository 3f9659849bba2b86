"""Evaluates saved models on enriched, labelled lines: quality by market and profit impact."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.evaluation.classification import expand_thresholds
from lanewise.evaluation.runs import compute_quality_metrics
from lanewise.evaluation.tallies import floor_threshold_pct
from lanewise.functions.numbers import flag
from lanewise.model.scoring import score, score_with_models
from lanewise.model.trees import TreeModel, iter_model_chunks
from lanewise.sources.scratch import materialize


def evaluate_by_market(enriched: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute quality metrics per model and market, at each model's own threshold."""
    chunk_metrics = (
        _evaluate_by_market(enriched, models)
        for models in iter_model_chunks(saved_models)
    )
    return reduce(
        DataFrame.union, (materialize(df, "model-quality") for df in chunk_metrics)
    )


def _evaluate_by_market(enriched: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    scores = score_with_models(enriched, models, ["market", "label"])
    return compute_quality_metrics(
        scores, ["model_id", "threshold", "market"], F.col("threshold")
    ).select(
        "model_id",
        "market",
        "line_count",
        "prevalence",
        "predicted_share",
        "accuracy",
        "roc_auc",
        "brier_score",
    )


def profit_by_threshold(enriched: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the impact on total profit of declining the lines scored below each threshold.

    The lines must have an `adjusted_profit` column. Macro F1 weights all lines equally; this
    weights each by its profit or loss.
    """
    profit = F.col("adjusted_profit")
    scores = score(enriched, model, ["adjusted_profit"])
    score_buckets = scores.groupBy(
        floor_threshold_pct(F.col("probability")).alias("reached")
    ).agg(
        F.count("*").alias("lines"),
        F.sum(F.greatest(profit, F.lit(0.0))).alias("gains"),
        F.sum(F.greatest(-profit, F.lit(0.0))).alias("losses"),
    )
    declined = flag(F.col("reached") < F.col("threshold_pct"))
    return (
        expand_thresholds(score_buckets)
        .groupBy("threshold_pct")
        .agg(
            F.sum(declined * F.col("lines")).alias("declined_count"),
            F.sum(declined * F.col("losses")).alias("avoided_loss"),
            F.sum(declined * F.col("gains")).alias("forgone_profit"),
            F.sum((1 - declined) * F.expr("gains - losses")).alias("remaining_profit"),
        )
    )
