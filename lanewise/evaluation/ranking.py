"""Ranking metrics: ROC and precision-recall curves, ROC AUC and average precision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.evaluation.tallies import aggregate_by_score
from lanewise.functions.literals import constant_array
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.operators.running_totals import running_totals, with_bucket_index
from lanewise.sources.scratch import materialize

_SKETCH_EDGES = 4095
_SKETCH_ACCURACY = 20_000


def with_cumulative_counts(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add running totals of `positives`, `negatives` and `points` in descending score order."""
    sum_columns = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "points": F.lit(1),
    }
    return running_totals(
        score_counts_df, by, "probability", sum_columns, descending=True
    )


def roc_auc() -> Column:
    """Return the ROC AUC aggregate over the output of `with_cumulative_counts`.

    This is the probability that a positive scores higher than a negative, counting ties as half.
    """
    positives_above = F.col("positives_so_far") - F.col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(positives_above * F.col("negatives")), pair_count).alias(
        "roc_auc"
    )


def average_precision() -> Column:
    """Return the average precision aggregate over the output of `with_cumulative_counts`.

    This is the precision at each positive's score, averaged over all positives.
    """
    precision_sum = F.sum(F.col("positives") * _precision())
    return F.try_divide(precision_sum, F.sum("positives")).alias("average_precision")


def compute_ranking_metrics(
    score_counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, exact ROC AUC and average precision, and any extra aggregates."""
    count_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        with_cumulative_counts(score_counts_df, by)
        .groupBy(*by)
        .agg(*count_exprs, roc_auc(), average_precision(), *extra_aggs)
    )


def approximate_ranking_metrics(
    scores: DataFrame, by: Sequence[str], row_id: str
) -> DataFrame:
    """Approximate `compute_ranking_metrics` to within 0.002.

    Shuffles only a few thousand counts per group and task. The first pass computes approximate
    quantiles of each group's positive scores as bin edges. The second computes exact row counts
    on and between these edges. Ordering is lost only between adjacent edges, which enclose at
    most about 1/3000 of the positives regardless of score distribution or class imbalance.
    `row_id` spreads a skewed group across tasks when the edges table is too large to broadcast.
    """
    quantiles = constant_array(
        [edge / _SKETCH_EDGES for edge in range(_SKETCH_EDGES)], "double"
    )
    sketch = F.percentile_approx("probability", quantiles, _SKETCH_ACCURACY)
    edges_df = (
        scores.filter("label = 1")
        .groupBy(*by)
        .agg(F.array_distinct(sketch).alias("edges"))
    )
    edges_df = materialize(edges_df, "score-edges")
    probability = F.col("probability")
    bin_index = F.col("below")
    binned_df = lookup(scores, edges_df, same_names(*by), skew=SkewSpec(row_id))
    binned_df = with_bucket_index(
        binned_df, "below", probability, F.col("edges"), _SKETCH_EDGES
    )
    binned_score = F.when(
        F.get("edges", bin_index) == probability, bin_index + 0.5
    ).otherwise(bin_index)
    return compute_ranking_metrics(aggregate_by_score(binned_df, by, binned_score), by)


def roc_curve(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the false positive and true positive rates at every distinct score.

    Point 0 is the origin. A rate is null if its class is absent.
    """

    def compute_rates(negatives: Column, positives: Column) -> dict[str, Column]:
        return {
            "false_positive_rate": F.try_divide(negatives, F.col("negatives_total")),
            "true_positive_rate": F.try_divide(positives, F.col("positives_total")),
        }

    score_metrics = compute_rates(F.col("negatives_so_far"), F.col("positives_so_far"))
    return _build_curve(
        with_cumulative_counts(score_counts_df, by),
        by,
        compute_rates(F.lit(0), F.lit(0)),
        score_metrics,
    )


def precision_recall_curve(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall per distinct score. Point 0 has precision 1 and recall 0."""
    recall = F.try_divide(F.col("positives_so_far"), F.col("positives_total"))
    score_metrics = {
        "precision": _precision(),
        "recall": F.coalesce(recall, F.lit(1.0)),
    }
    start_metrics = {"precision": F.lit(1.0), "recall": F.lit(0.0)}
    return _build_curve(
        with_cumulative_counts(score_counts_df, by), by, start_metrics, score_metrics
    )


def _precision() -> Column:
    return F.expr("positives_so_far / (positives_so_far + negatives_so_far)")


def _build_curve(
    cumulative_df: DataFrame,
    by: Sequence[str],
    start_metrics: dict[str, Column],
    score_metrics: dict[str, Column],
) -> DataFrame:
    """Emit one point per score. The top score also emits the starting point to save a pass."""

    def build_point(
        index: Column, threshold: Column, metrics: dict[str, Column]
    ) -> Column:
        fields = {
            "point": index.cast("long"),
            "threshold": threshold.cast("double"),
            **metrics,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    start_point = build_point(F.lit(0), F.lit(None), start_metrics)
    score_point = build_point(
        F.col("points_so_far"), F.col("probability"), score_metrics
    )
    points = F.when(
        F.col("points_so_far") == 1, F.array(start_point, score_point)
    ).otherwise(F.array(score_point))
    return cumulative_df.select(*by, F.inline(points))
