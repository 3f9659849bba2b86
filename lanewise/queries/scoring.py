"""Queries that score order lines with saved models, and evaluate and explain the predictions."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.model import explain, learning_curve, performance
from lanewise.model.trees import TreeModel, get_latest_model
from lanewise.operators.enrichment import Enrichment
from lanewise.plans.score import run_scoring, run_shapley_summary
from lanewise.sources.scratch import scratch_path
from lanewise.sources.tables import Tables


def score_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's label and its score from the latest model."""
    lines, model = _load_lines_and_model(Tables(spark, data_dir))
    return run_scoring(lines, model, scratch_path(spark, "scores"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top features by mean gain and by split count."""
    return explain.feature_importance(Tables(spark, data_dir).saved_models)


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values, in log-odds, for each line and feature."""
    lines, model = _load_lines_and_model(Tables(spark, data_dir))
    contributions = explain.with_contributions(lines, model, ["line_id"])
    return explain.by_feature(contributions, model, ["line_id"])


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with the largest Shapley contributions to order line scores."""
    lines, model = _load_lines_and_model(Tables(spark, data_dir))
    return run_shapley_summary(lines, model, scratch_path(spark, "explanation"))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model on the order lines after each boosting round."""
    return learning_curve.boosting_curve(
        *_load_lines_and_model(Tables(spark, data_dir))
    )


def model_quality_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the order lines, grouped by market."""
    tables = Tables(spark, data_dir)
    return performance.evaluate_by_market(
        Enrichment(tables).enriched(), tables.saved_models
    )


def profit_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the losses avoided and profits forgone by declining lines below each threshold."""
    tables = Tables(spark, data_dir)
    model = get_latest_model(tables.saved_models)
    lines = Enrichment(tables).enriched(keep=["adjusted_profit"])
    return performance.profit_by_threshold(lines, model)


def _load_lines_and_model(tables: Tables) -> tuple[DataFrame, TreeModel]:
    model = get_latest_model(tables.saved_models)
    return Enrichment(tables).enriched(), model
