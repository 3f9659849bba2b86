from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.evaluation import classification, ranking
from lanewise.evaluation.runs import RunEvaluation
from lanewise.evaluation.tallies import aggregate_by_score_bin, aggregate_by_score
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.tables import small_table
from tests.builders import scores
from tests.comparison import assert_same_rows, index_by_key, settings

EXAMPLE_PREDICTIONS = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.7),
    (1, 0.7),
    (1, 0.6),
    (0, 0.4),
    (1, 0.3),
    (0, 0.2),
]


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def test_report_matches_expected_metrics(make_tables):
    rows = scores(1, "validation", EXAMPLE_PREDICTIONS) + scores(
        1, "test", EXAMPLE_PREDICTIONS
    )
    report = RunEvaluation(make_tables(holdout_scores=rows).holdout_scores).report()
    actual = {
        row.metric: row.value for row in report.where("section = 'test'").collect()
    }
    expected = {
        "threshold": 0.41,
        "accuracy": 0.75,
        "balanced_accuracy": 0.733333,
        "macro_f1": 0.733333,
        "mcc": 0.466667,
        "cohen_kappa": 0.466667,
        "brier_score": 0.185,
        "roc_auc": 0.766667,
        "average_precision": 0.852857,
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_naive_baseline_is_derived_from_class_counts(make_tables):
    rows = scores(1, "test", [(1, 0.1)] * 17_613 + [(0, 0.9)] * 9_465)
    baseline = RunEvaluation(
        make_tables(holdout_scores=rows).holdout_scores
    ).naive_baseline()
    expected = (1, 0.6505, 0.6505, 0.5, 0.5, 0.6505, 0, 0, 0.2274, 0.3941)
    assert tuple(baseline.first()) == pytest.approx(expected, abs=5e-5)


def test_scores_near_thresholds_are_binned_correctly(spark):
    thresholds = np.arange(1, 100) / 100
    values = [
        *thresholds,
        *np.nextafter(thresholds, 0),
        *np.nextafter(thresholds, 1),
        0.0,
        1.0,
    ]
    df = small_table(
        spark, [{"score": p, "probability": p, "label": 1} for p in values]
    )
    for row in aggregate_by_score_bin(df, ["score"]).collect():
        assert row.probability == max(
            k / 100 for k in range(101) if row.score >= k / 100
        )


def test_metrics_do_not_overflow_on_trillions_of_rows(spark):
    trillion = 10**12
    score_counts = small_table(
        spark,
        [
            {
                "run": 1,
                "probability": p,
                "positives": a,
                "negatives": b,
                "squared_error": 0.0,
            }
            for p, a, b in [
                (0.8, 3 * trillion, trillion),
                (0.2, trillion, 3 * trillion),
            ]
        ],
    )
    counts = ranking.compute_ranking_metrics(
        score_counts, ["run"], *classification.confusion_aggregates(F.lit(0.5))
    )
    metrics = counts.select(
        "roc_auc", *classification.metric_columns("mcc", "cohen_kappa", "macro_f1")
    )
    assert tuple(metrics.first()) == pytest.approx((0.75, 0.5, 0.5, 0.75))


@pytest.fixture
def hard_scores(make_tables):
    """Return runs with clustered scores, rare positives, heavy ties and a single class."""
    rng = np.random.default_rng(2)
    size = 40_000
    signal = rng.normal(size=size)
    labels = rng.random(size) < sigmoid(2 * signal)
    runs = [
        zip(labels, 0.5 + signal * 1e-12, strict=True),
        zip(rng.random(size) < sigmoid(4 * signal - 13), sigmoid(signal), strict=True),
        zip(labels, np.where(abs(signal) < 0.5, 0.5, sigmoid(signal)), strict=True),
        [(0, 0.3), (0, 0.4)],
        [(1, 0.3)],
    ]
    rows = [
        row
        for run_id, pairs in enumerate(runs)
        for row in scores(run_id, "test", pairs)
    ]
    return make_tables(holdout_scores=rows).holdout_scores.repartition(5)


def test_approximate_ranking_metrics_are_close_across_score_distributions(hard_scores):
    exact = ranking.compute_ranking_metrics(
        aggregate_by_score(hard_scores, ["run_id"]), ["run_id"]
    )
    estimate_metrics = partial(
        ranking.approximate_ranking_metrics, hard_scores, ["run_id"], "shipment_id"
    )
    assert_same_rows(estimate_metrics(), exact, 0.001)
    with settings(hard_scores.sparkSession, {BROADCAST_BYTES: "0"}):
        assert_same_rows(estimate_metrics(), exact, 0.001)


def test_approximate_calibration_has_close_edges_and_exact_bins(hard_scores):
    curve = index_by_key(
        RunEvaluation(hard_scores).approximate_calibration_curve(), "run_id", "bin"
    )
    assert len(curve) == 50
    for run_id, run in hard_scores.toArrow().to_pandas().groupby("run_id"):
        lower_edge, size = -1.0, len(run)
        for bin_index in range(10):
            row = curve[run_id, bin_index]
            quantile = (bin_index + 1) / 10
            assert (run.probability < row.upper_edge).sum() <= (
                quantile + 0.001
            ) * size + 1
            assert (run.probability <= row.upper_edge).sum() >= (
                quantile - 0.001
            ) * size - 1
            bin_rows = run[
                (run.probability > lower_edge) & (run.probability <= row.upper_edge)
            ]
            means = (
                bin_rows[["probability", "label"]].mean()
                if len(bin_rows)
                else (None, None)
            )
            assert row[3:] == pytest.approx((len(bin_rows), *means, size))
            lower_edge = row.upper_edge
        assert lower_edge == run.probability.max()


def log_odds(probabilities):
    clipped = np.clip(probabilities, 0.000001, 0.999999)
    return np.log(clipped / (1 - clipped))


def test_recalibration_converges_to_maximum_likelihood(make_tables):
    rng = np.random.default_rng(4)
    signal = rng.normal(size=2000)
    labels = rng.random(2000) < sigmoid(0.5 + signal)
    nearly_separated = [(p > 0.5, p) for p in np.linspace(0, 1, 200)] + [
        (0, 0.51),
        (1, 0.49),
    ]
    fittable_runs = {
        1: list(zip(labels, sigmoid(6 * signal), strict=True)),
        2: list(zip(labels, 0.7 - signal * 1e-4, strict=True)),
        3: nearly_separated,
        4: [(0, 0.01)] * 3000 + [(1, 0.01), (1, 1.0), (1, 1.0), (0, 1.0)],
    }
    degenerate_runs = {
        5: [(0, 0.4), (1, 0.4)],
        6: [(1, 0.2), (1, 0.9)],
        7: [(1, 0.2), (1, 0.5), (0, 0.5)],
    }
    rows = [
        r
        for n, pairs in (fittable_runs | degenerate_runs).items()
        for r in scores(n, "validation", pairs)
    ]
    rows += scores(1, "test", EXAMPLE_PREDICTIONS) + scores(
        5, "test", EXAMPLE_PREDICTIONS
    )
    evaluation = RunEvaluation(make_tables(holdout_scores=rows).holdout_scores)
    curves = index_by_key(evaluation.recalibration(), "run_id")

    for run_id, pairs in fittable_runs.items():
        y, probability = np.array(pairs, dtype=float).T
        design = np.column_stack([log_odds(probability), np.ones(len(y))])
        calibrated = sigmoid(np.clip(design @ curves[run_id][1:3], -500, 500))
        hessian = design.T @ (design * (calibrated * (1 - calibrated))[:, None])
        assert (
            np.abs(np.linalg.solve(hessian, design.T @ (y - calibrated))).max() < 1e-6
        )

    y, probability = np.array(EXAMPLE_PREDICTIONS).T
    calibrated = sigmoid(curves[1].intercept + curves[1].slope * log_odds(probability))
    brier_after = np.mean((calibrated - y) ** 2)
    assert curves[1][3:] == pytest.approx((0.185, brier_after))
    assert curves[5][1:] == pytest.approx((None, None, 0.185, None))
    assert curves[6][1:] == curves[7][1:] == (None,) * 4
