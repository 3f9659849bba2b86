"""Thresholds, metrics and curves computed from the holdout scores of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.evaluation import ranking
from lanewise.evaluation.runs import RunEvaluation
from lanewise.evaluation.tallies import aggregate_by_score
from lanewise.sources.scratch import scratch_path
from lanewise.sources.tables import Tables
from lanewise.sources.versioned import publish

_RUN_AND_SPLIT = ("run_id", "split_name")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision, recall and F1 on the validation set at each candidate threshold."""
    return _load_run_evaluation(spark, data_dir).threshold_sweep()


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes validation macro F1 for each run."""
    return _load_run_evaluation(spark, data_dir).best_threshold()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test rows by actual and predicted class."""
    return _load_run_evaluation(spark, data_dir).confusion_matrix()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy, balanced accuracy, MCC, kappa, macro F1 and Brier score."""
    return _load_run_evaluation(spark, data_dir).classification_metrics()


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test precision, recall, F1 and support per class, with their averages."""
    return _load_run_evaluation(spark, data_dir).classification_report()


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test metrics of a constant predictor as a baseline for each run."""
    return _load_run_evaluation(spark, data_dir).naive_baseline()


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each run and split."""
    scores = Tables(spark, data_dir).holdout_scores
    return ranking.compute_ranking_metrics(
        aggregate_by_score(scores, _RUN_AND_SPLIT), _RUN_AND_SPLIT
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision to within 0.002, without sorting the scores."""
    scores = Tables(spark, data_dir).holdout_scores
    return ranking.approximate_ranking_metrics(
        scores, _RUN_AND_SPLIT, row_id="shipment_id"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's test ROC curve."""
    return _load_run_evaluation(spark, data_dir).roc_curve()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's test precision-recall curve."""
    return _load_run_evaluation(spark, data_dir).precision_recall_curve()


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and actual profitable share by test score decile for each run."""
    return _load_run_evaluation(spark, data_dir).calibration_curve()


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve using approximate deciles, without sorting the scores."""
    return _load_run_evaluation(spark, data_dir).approximate_calibration_curve()


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of test scores for each run and class."""
    return _load_run_evaluation(spark, data_dir).probability_histogram()


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration of each run's probabilities and report its effect on test error."""
    return _load_run_evaluation(spark, data_dir).recalibration()


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each run's metrics across its cross-validation folds."""
    return _load_run_evaluation(spark, data_dir).fold_summary()


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's test, baseline, cross-validation and per-class metrics as one table."""
    return publish(
        _load_run_evaluation(spark, data_dir).report(), scratch_path(spark, "report")
    )


def _load_run_evaluation(spark: SparkSession, data_dir: str) -> RunEvaluation:
    return RunEvaluation(Tables(spark, data_dir).holdout_scores)
