"""Classification metrics and threshold selection based on confusion matrix counts."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions.numbers import flag

LOWEST_THRESHOLD_PCT = 5
HIGHEST_THRESHOLD_PCT = 94
METRICS = (
    "accuracy",
    "balanced_accuracy",
    "mcc",
    "cohen_kappa",
    "macro_f1",
    "brier_score",
)


def confusion_aggregates(threshold: Column) -> list[Column]:
    """Aggregate score counts into `tp`, `fp`, `fn`, `tn` at `threshold`, plus `squared_error`."""
    predicted = flag(F.col("probability") >= threshold)
    return [
        F.sum(F.col("positives") * predicted).alias("tp"),
        F.sum(F.col("negatives") * predicted).alias("fp"),
        F.sum(F.col("positives") * (1 - predicted)).alias("fn"),
        F.sum(F.col("negatives") * (1 - predicted)).alias("tn"),
        F.sum("squared_error").alias("squared_error"),
    ]


def compute_confusion_matrix(
    score_counts_df: DataFrame, by: Sequence[str], threshold: Column
) -> DataFrame:
    """Compute `confusion_aggregates` per group. A score at or above the threshold predicts 1."""
    return score_counts_df.groupBy(*by).agg(*confusion_aggregates(threshold))


def metric_columns(*names: str) -> list[Column]:
    """Return expressions for the named metrics over the `confusion_aggregates` columns."""
    return [_metric_expressions()[name].alias(name) for name in names]


def confusion_matrix(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the four counts into (`actual`, `predicted`, `row_count`) rows, including zeros."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)"
    return confusion_df.selectExpr(*by, stack_expr)


def classification_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus averages and accuracy."""
    return confusion_df.select(*by, F.inline(_report_entries())).filter(
        "entry IS NOT NULL"
    )


def expand_thresholds(bin_counts_df: DataFrame) -> DataFrame:
    """Explode each row of a small counts table into one row per candidate `threshold_pct`."""
    candidates = F.sequence(F.lit(LOWEST_THRESHOLD_PCT), F.lit(HIGHEST_THRESHOLD_PCT))
    return bin_counts_df.withColumn("threshold_pct", F.explode(candidates))


def threshold_sweep(bin_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute macro precision, recall and F1 at every candidate `threshold_pct`.

    Expects the output of `aggregate_by_score_bin`.
    """
    expanded_df = expand_thresholds(bin_counts_df)
    return compute_confusion_matrix(
        expanded_df, [*by, "threshold_pct"], F.col("threshold_pct") / 100
    ).select(
        *by,
        "threshold_pct",
        *metric_columns(
            "predicted_positive", "macro_precision", "macro_recall", "macro_f1"
        ),
    )


def best_threshold(bin_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the lowest `threshold` that maximizes `macro_f1`, or the default if no F1 is > 0."""
    # Round so that floating-point error cannot break a true tie.
    sort_key = F.struct(F.rint(F.col("macro_f1") * 1e14), -F.col("threshold_pct"))
    best_candidate = F.max_by("threshold_pct", sort_key) / 100
    threshold = F.when(F.max("macro_f1") > 0, best_candidate).otherwise(
        rules.DEFAULT_THRESHOLD
    )
    sweep_df = threshold_sweep(bin_counts_df, by)
    return sweep_df.groupBy(*by).agg(
        threshold.alias("threshold"), F.max("macro_f1").alias("macro_f1")
    )


class _ClassMetrics(NamedTuple):
    """Metric expressions for one class. Ratios with a zero denominator evaluate to 0."""

    support: Column
    occurs: Column
    precision: Column
    recall: Column
    f1: Column


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


@cache
def _per_class_metrics() -> dict[str, _ClassMetrics]:
    def build_metrics(
        true_pos: Column, false_neg: Column, false_pos: Column
    ) -> _ClassMetrics:
        support = true_pos + false_neg
        predicted_count = true_pos + false_pos
        return _ClassMetrics(
            support=support,
            occurs=flag(support + predicted_count > 0),
            precision=_safe_divide(true_pos, predicted_count),
            recall=_safe_divide(true_pos, support),
            f1=_safe_divide(2 * true_pos, support + predicted_count),
        )

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "loss_making": build_metrics(tn, fp, fn),
        "profitable": build_metrics(tp, fn, fp),
    }


def _weighted_class_mean(
    metric: str, weight_fn: Callable[[_ClassMetrics], Column]
) -> Column:
    loss_making, profitable = _per_class_metrics().values()
    weighted_sum = getattr(loss_making, metric) * weight_fn(loss_making) + getattr(
        profitable, metric
    ) * weight_fn(profitable)
    return weighted_sum / (weight_fn(loss_making) + weight_fn(profitable))


@cache
def _metric_expressions() -> dict[str, Column]:
    # Cast to double: products of four counts overflow 64-bit integers on large tables.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    row_count = F.expr("tp + fp + fn + tn")
    determinant = tp * tn - fp * fn
    chance_disagreement = (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    metric_exprs = {
        "row_count": row_count,
        "predicted_positive": F.expr("tp + fp"),
        "prevalence": (tp + fn) / row_count,
        "predicted_share": (tp + fp) / row_count,
        "accuracy": (tp + tn) / row_count,
        "balanced_accuracy": _weighted_class_mean(
            "recall", lambda metrics: flag(metrics.support > 0)
        ),
        "mcc": _safe_divide(
            determinant, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
        "cohen_kappa": F.try_divide(2 * determinant, chance_disagreement),
        "brier_score": F.col("squared_error") / row_count,
    }
    for metric in ("precision", "recall", "f1"):
        metric_exprs[f"macro_{metric}"] = _weighted_class_mean(
            metric, lambda metrics: metrics.occurs
        )
        metric_exprs[f"weighted_{metric}"] = _weighted_class_mean(
            metric, lambda metrics: metrics.support
        )
    return metric_exprs


@cache
def _report_entries() -> Column:
    def build_entry(name: Column, *values: Column) -> Column:
        field_names = ("entry", "precision", "recall", "f1", "support")
        return F.struct(
            *(c.alias(n) for n, c in zip(field_names, (name, *values), strict=True))
        )

    metric_exprs = _metric_expressions()
    row_count = metric_exprs["row_count"]
    null_value = F.lit(None).cast("double")
    class_entries = [
        build_entry(
            F.when(metrics.occurs == 1, name),
            metrics.precision,
            metrics.recall,
            metrics.f1,
            metrics.support,
        )
        for name, metrics in _per_class_metrics().items()
    ]
    average_entries = [
        build_entry(
            F.lit(f"{average}_avg"),
            metric_exprs[f"{average}_precision"],
            metric_exprs[f"{average}_recall"],
            metric_exprs[f"{average}_f1"],
            row_count,
        )
        for average in ("macro", "weighted")
    ]
    accuracy_entry = build_entry(
        F.lit("accuracy"), null_value, null_value, metric_exprs["accuracy"], row_count
    )
    return F.array(*class_entries, accuracy_entry, *average_entries)
