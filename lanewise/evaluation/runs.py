"""Evaluate training runs from their holdout scores."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.evaluation import classification, distribution, ranking, recalibration
from lanewise.evaluation.classification import (
    METRICS,
    confusion_aggregates,
    metric_columns,
)
from lanewise.evaluation.tallies import (
    aggregate_baseline_scores,
    aggregate_by_score_bin,
    aggregate_by_score,
)
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.sources.scratch import materialize

RUN_KEY = ["run_id"]
FOLD_METRICS = ("roc_auc", "accuracy", "macro_f1")


class RunEvaluation:
    """Metrics and curves per `run_id`, computed from scores matching `schemas.HOLDOUT_SCORES`.

    The threshold is tuned on the `validation` split and applied to the `test` split; the `cv` split
    measures variation across folds. `row_id` names the column that identifies a scored row.
    """

    def __init__(self, scores_df: DataFrame, row_id: str = "shipment_id"):
        self.scores = scores_df
        self.row_id = row_id

    def threshold_sweep(self) -> DataFrame:
        return classification.threshold_sweep(self._grid("validation"), RUN_KEY)

    def best_threshold(self) -> DataFrame:
        """Return each run's best threshold, or the default if it has no validation scores."""
        return self._with_threshold(self.scores.select(*RUN_KEY).distinct())

    def confusion_matrix(self) -> DataFrame:
        matrix_df = classification.confusion_matrix(
            self._test_counts, [*RUN_KEY, "threshold"]
        )
        return matrix_df.select(
            *RUN_KEY, "actual", "predicted", "row_count", "threshold"
        )

    def classification_metrics(self) -> DataFrame:
        columns = [
            *RUN_KEY,
            *metric_columns("row_count"),
            "threshold",
            *metric_columns(*METRICS),
        ]
        return self._test_counts.select(*columns)

    def classification_report(self) -> DataFrame:
        return classification.classification_report(self._test_counts, RUN_KEY)

    def naive_baseline(self) -> DataFrame:
        """Return test metrics for a baseline that scores every row with the class prevalence."""
        class_counts_df = self._test_counts.selectExpr(
            *RUN_KEY, "tp + fn AS positives", "fp + tn AS negatives"
        )
        metrics_df = ranking.compute_ranking_metrics(
            aggregate_baseline_scores(class_counts_df, RUN_KEY),
            RUN_KEY,
            *_default_confusion_aggregates(),
        )
        return metrics_df.select(
            *RUN_KEY,
            *metric_columns("prevalence", "accuracy", "balanced_accuracy"),
            "roc_auc",
            "average_precision",
            *metric_columns("mcc", "cohen_kappa", "brier_score", "macro_f1"),
        )

    def roc_curve(self) -> DataFrame:
        return ranking.roc_curve(self._tally("test"), RUN_KEY)

    def precision_recall_curve(self) -> DataFrame:
        return ranking.precision_recall_curve(self._tally("test"), RUN_KEY)

    def calibration_curve(self) -> DataFrame:
        return distribution.calibration_curve(self._tally("test"), RUN_KEY)

    def approximate_calibration_curve(self) -> DataFrame:
        curve_df = distribution.approximate_calibration_curve(
            self._split("test"), RUN_KEY, self.row_id
        )
        return curve_df.withColumnRenamed("line_count", "run_rows")

    def probability_histogram(self) -> DataFrame:
        return distribution.probability_histogram(
            self._split("test"), RUN_KEY, self.row_id
        )

    def fold_summary(self) -> DataFrame:
        folds_df = self._split("cv").filter("fold IS NOT NULL")
        return summarize_folds(
            compute_quality_metrics(folds_df, [*RUN_KEY, "fold"]), RUN_KEY
        )

    def recalibration(self) -> DataFrame:
        """Fit a calibration on validation scores and report the test Brier score before and after."""
        curves_df = recalibration.fit_calibration_curves(
            self._tally("validation"), RUN_KEY
        )
        scores_df = lookup(
            self.scores, curves_df, same_names(*RUN_KEY), skew=SkewSpec(self.row_id)
        )

        def compute_test_brier(probability: Column) -> Column:
            return F.avg(
                F.when(
                    F.col("split_name") == "test", (probability - F.col("label")) ** 2
                )
            )

        return scores_df.groupBy(*RUN_KEY, "slope", "intercept").agg(
            compute_test_brier(F.col("probability")).alias("brier_before"),
            compute_test_brier(recalibration.calibrated_probability()).alias(
                "brier_after"
            ),
        )

    def report(self) -> DataFrame:
        """Return summary metrics for each tested run as (`run_id`, `section`, `metric`, `value`)."""
        ranking_df = ranking.compute_ranking_metrics(self._tally("test"), RUN_KEY).drop(
            "positives", "negatives"
        )
        folds_df = (
            self.fold_summary()
            .join(self._test_counts, RUN_KEY, "left_semi")
            .drop("fold_count")
        )
        class_report_df = self.classification_report().filter("entry != 'accuracy'")
        section_dfs = [
            self.classification_metrics()
            .drop("row_count")
            .withColumn("section", F.lit("test")),
            ranking_df.withColumn("section", F.lit("test")),
            self.naive_baseline().withColumn("section", F.lit("baseline")),
            folds_df.withColumn("section", F.lit("cv")),
            class_report_df.withColumnRenamed("entry", "section"),
        ]
        unpivoted_dfs = [
            df.unpivot([*RUN_KEY, "section"], None, "metric", "value")
            for df in section_dfs
        ]
        return reduce(DataFrame.unionByName, unpivoted_dfs)

    @cached_property
    def _test_counts(self) -> DataFrame:
        """Materialize one row per run with its threshold and the resulting test confusion counts."""
        bins_df = self._with_threshold(self._grid("test"))
        counts_df = classification.compute_confusion_matrix(
            bins_df, [*RUN_KEY, "threshold"], F.col("threshold")
        )
        return materialize(counts_df, "test-confusion")

    def _with_threshold(self, df: DataFrame) -> DataFrame:
        thresholds_df = classification.best_threshold(self._grid("validation"), RUN_KEY)
        return df.join(thresholds_df, RUN_KEY, "left").fillna(
            rules.DEFAULT_THRESHOLD, ["threshold"]
        )

    def _split(self, split_name: str) -> DataFrame:
        return self.scores.filter(F.col("split_name") == split_name)

    def _tally(self, split_name: str) -> DataFrame:
        return aggregate_by_score(self._split(split_name), RUN_KEY)

    def _grid(self, split_name: str) -> DataFrame:
        """Return up to 101 score bins per run, partitioned by run to avoid downstream shuffles."""
        return aggregate_by_score_bin(self._split(split_name), RUN_KEY).repartition(
            *RUN_KEY
        )


def compute_quality_metrics(
    scores_df: DataFrame, group_cols: list[str], threshold: Column | None = None
) -> DataFrame:
    """Compute counts and metrics per group at `threshold` (one of `group_cols`; default 0.5)."""
    aggregates = (
        _default_confusion_aggregates()
        if threshold is None
        else confusion_aggregates(threshold)
    )
    return ranking.compute_ranking_metrics(
        aggregate_by_score(scores_df, group_cols), group_cols, *aggregates
    ).select(
        *group_cols,
        F.expr("positives + negatives").alias("line_count"),
        F.col("positives").alias("positive_count"),
        "roc_auc",
        *metric_columns(
            "prevalence", "predicted_share", "accuracy", "macro_f1", "brier_score"
        ),
    )


def summarize_folds(fold_metrics_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each metric's unweighted mean and population standard deviation across folds."""
    aggregates = [F.count("*").cast("int").alias("fold_count")]
    for name in FOLD_METRICS:
        aggregates += [
            F.avg(name).alias(f"{name}_mean"),
            F.stddev_pop(name).alias(f"{name}_std"),
        ]
    return fold_metrics_df.groupBy(*group_cols).agg(*aggregates)


def _default_confusion_aggregates() -> list[Column]:
    return confusion_aggregates(F.lit(rules.DEFAULT_THRESHOLD))
