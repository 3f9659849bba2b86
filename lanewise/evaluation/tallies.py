"""Aggregate scores by exact value or by decision threshold bin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_score(
    scores_df: DataFrame, group_cols: Sequence[str], score_bin: Column | None = None
) -> DataFrame:
    """Sum `positives`, `negatives` and `squared_error` per group and `probability`.

    `score_bin` optionally groups scores by a coarser value. The error still uses the raw score.
    """
    probability = F.col("probability")
    label = F.col("label")
    score_bin = probability if score_bin is None else score_bin
    return scores_df.groupBy(*group_cols, score_bin.alias("probability")).agg(
        F.sum(label).alias("positives"),
        F.sum(1 - label).alias("negatives"),
        F.sum((probability - label) * (probability - label)).alias("squared_error"),
    )


def aggregate_by_score_bin(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate into at most 101 bins per group; counts are exact at whole-percent thresholds."""
    return aggregate_by_score(
        scores_df, group_cols, floor_threshold_pct(F.col("probability")) / 100
    )


def floor_threshold_pct(probability: Column) -> Column:
    """Return the highest threshold, in whole percent, that the score meets.

    Compare against the threshold directly, because multiplying by 100 can round across it.
    """
    nearest_pct = F.rint(probability * 100)
    return F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )


def aggregate_baseline_scores(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return score aggregates for a baseline that scores every row with its group's prevalence."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    prevalence = positives / (positives + negatives)
    return counts_df.groupBy(*group_cols).agg(
        prevalence.alias("probability"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        (prevalence * negatives).alias("squared_error"),
    )
