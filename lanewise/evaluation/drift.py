"""Feature drift between a model's training data and its inference data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.medians import unpivot_valid_values
from lanewise.operators.running_totals import running_totals
from lanewise.operators.vocabulary import unpivot_levels
from lanewise.schemas import FEATURES, TEXT_FEATURES
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import small_table

_DATASETS = ("history", "asked")


def compute_feature_drift(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Compute each feature's exact `drift` between the datasets and its `outside_count`.

    Drift is the Kolmogorov-Smirnov distance for numeric features and the total variation distance
    for categorical ones. `outside_count` counts inference rows with a value outside the training
    range or an unseen category. Missing numeric values are ignored, and both metrics are null if
    either dataset has no values for the feature.
    """
    tagged_dfs = [
        df.select(*FEATURES, F.lit(dataset).alias("side"))
        for dataset, df in zip(_DATASETS, (training_df, inference_df))
    ]
    combined_df = materialize(tagged_dfs[0].unionByName(tagged_dfs[1]), "compared-rows")
    feature_rows = [
        {"feature": name, "categorical": name in TEXT_FEATURES} for name in FEATURES
    ]
    drift_df = _compute_numeric_drift(combined_df).union(
        _compute_categorical_drift(combined_df)
    )
    return small_table(training_df.sparkSession, feature_rows).join(
        drift_df, "feature", "left"
    )


def _compute_numeric_drift(combined_df: DataFrame) -> DataFrame:
    numeric_features = [name for name in FEATURES if name not in TEXT_FEATURES]
    counts_df = _count_by_dataset(
        unpivot_valid_values(combined_df, numeric_features, ["side"]), "value"
    )
    cumulative_df = running_totals(
        counts_df,
        ["feature"],
        "value",
        {dataset: F.col(dataset) for dataset in _DATASETS},
    )
    is_out_of_range = F.expr(
        "history_so_far = 0 OR history_so_far - history = history_total"
    )
    return _summarize_drift(cumulative_df, "_so_far", F.max, is_out_of_range)


def _compute_categorical_drift(combined_df: DataFrame) -> DataFrame:
    counts_df = _count_by_dataset(
        unpivot_levels(combined_df, TEXT_FEATURES, ["side"]), "level_text"
    )
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(dataset).alias(f"{dataset}_total") for dataset in _DATASETS)
    )
    joined_df = counts_df.join(F.broadcast(totals_df), "feature")
    return _summarize_drift(
        joined_df, "", lambda abs_diff: F.sum(abs_diff) / 2, F.col("history") == 0
    )


def _count_by_dataset(values_df: DataFrame, value_col: str) -> DataFrame:
    count_exprs = [
        F.count_if(F.col("side") == dataset).alias(dataset) for dataset in _DATASETS
    ]
    return values_df.groupBy("feature", value_col).agg(*count_exprs)


def _summarize_drift(
    counts_df: DataFrame,
    count_suffix: str,
    distance_fn: Callable[[Column], Column],
    is_out_of_domain: Column,
) -> DataFrame:
    training_fraction, inference_fraction = (
        F.col(f"{dataset}{count_suffix}") / F.col(f"{dataset}_total")
        for dataset in _DATASETS
    )
    return (
        counts_df.filter("history_total > 0 AND asked_total > 0")
        .groupBy("feature")
        .agg(
            distance_fn(F.abs(training_fraction - inference_fraction)).alias("drift"),
            F.sum(F.when(is_out_of_domain, F.col("asked")).otherwise(0)).alias(
                "outside_count"
            ),
        )
    )
