"""Platt scaling: fit a logistic curve per group to correct over- or underconfident scores.

All groups are fitted at once using Newton's method. Each iteration is one aggregation over the
score counts, and the curve parameters are materialized between iterations.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import clamp, sigmoid
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.sources.scratch import materialize, materialize_with_metrics

_LOWEST, _HIGHEST = 0.000001, 0.999999
# Newton's method converges quadratically: the remaining error is about the last step squared.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 200


def log_odds(probability: Column) -> Column:
    clamped = clamp(probability, _LOWEST, _HIGHEST)
    return F.log(clamped / (1 - clamped))


def calibrated_probability() -> Column:
    """Apply Platt scaling to `probability` using the row's `slope` and `intercept`."""
    return sigmoid(F.col("intercept") + F.col("slope") * log_odds(F.col("probability")))


def fit_calibration_curves(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit the maximum-likelihood `slope` and `intercept` on the log-odds for each group.

    Groups with separable classes have no finite solution and are omitted.
    """
    x = log_odds(F.col("probability")).alias("x")
    log_odds_df = materialize(
        score_counts_df.select(*by, x, "positives", "negatives"), "log-odds"
    )
    curves_df, unconverged_count = _materialize_curves(
        _initialize_curves(log_odds_df, by)
    )
    for _ in range(_MAX_ITERATIONS):
        if not unconverged_count:
            return curves_df.selectExpr(
                *by,
                "tilt / spread AS slope",
                "level - tilt * centre / spread AS intercept",
            )
        curves_df, unconverged_count = _materialize_curves(
            _run_newton_iteration(curves_df, log_odds_df, by)
        )
    raise ArithmeticError(f"{unconverged_count} calibration curves did not converge")


def _materialize_curves(curves_df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(
        curves_df, "curves", unfinished=F.count_if(~F.col("done"))
    )
    return materialized_df, metrics["unfinished"]


def _initialize_curves(log_odds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Initialize each group's curve `level + tilt * z`, where z is the standardized log-odds."""
    x = F.col("x")
    row_count = F.col("positives") + F.col("negatives")
    positive_x = F.when(F.col("positives") > 0, x)
    negative_x = F.when(F.col("negatives") > 0, x)
    classes_overlap = (F.max(positive_x) > F.min(negative_x)) & (
        F.max(negative_x) > F.min(positive_x)
    )
    group_stats_df = log_odds_df.groupBy(*by).agg(
        classes_overlap.alias("overlap"),
        F.sum(row_count).alias("line_count"),
        F.avg(x).alias("centre"),
        F.stddev_pop(x).alias("spread"),
        (F.log(F.sum("positives")) - F.log(F.sum("negatives"))).alias("level"),
    )
    initial_state = {
        "tilt": 0.0,
        "level_step": 0.0,
        "tilt_step": 0.0,
        "loss": float("inf"),
        "done": False,
    }
    eligible_df = group_stats_df.filter("overlap").drop("overlap")
    return eligible_df.withColumns(
        {name: F.lit(value) for name, value in initial_state.items()}
    )


def _run_newton_iteration(
    curves_df: DataFrame, log_odds_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    skew = SkewSpec("x", curves_df.select(*by, "line_count"))
    unconverged_df = lookup(log_odds_df, curves_df, same_names(*by), skew=skew).filter(
        "NOT done"
    )
    derivatives_df = unconverged_df.groupBy(*curves_df.columns).agg(
        *_loss_and_derivatives()
    )
    updated_df = derivatives_df.withColumns(_newton_update()).select(*curves_df.columns)
    return updated_df.unionByName(curves_df.filter("done"))


@cache
def _loss_and_derivatives() -> tuple[Column, ...]:
    positives = F.col("positives")
    negatives = F.col("negatives")
    z = (F.col("x") - F.col("centre")) / F.col("spread")
    margin = F.col("level") + F.col("tilt") * z
    positive_prob = sigmoid(margin)
    negative_prob = sigmoid(-margin)
    misclassification_term = F.when(margin > 0, negatives * margin).otherwise(
        -positives * margin
    )
    loss = misclassification_term + (positives + negatives) * F.log1p(
        F.exp(-F.abs(margin))
    )
    residual = positives * negative_prob - negatives * positive_prob
    weight = (positives + negatives) * positive_prob * negative_prob
    terms = {
        "new_loss": loss,
        "residual": residual,
        "residual_z": residual * z,
        "weight": weight,
        "weight_z": weight * z,
        "weight_zz": weight * z * z,
    }
    return tuple(F.sum(term).alias(name) for name, term in terms.items())


@cache
def _newton_update() -> dict[str, Column]:
    """Take a Newton step, or backtrack by half of the previous step if it increased the loss."""
    determinant = F.expr("weight * weight_zz - weight_z * weight_z")
    newton_steps = {
        "level": F.try_divide(
            F.expr("weight_zz * residual - weight_z * residual_z"), determinant
        ),
        "tilt": F.try_divide(
            F.expr("weight * residual_z - weight_z * residual"), determinant
        ),
    }
    improved = (F.col("new_loss") <= F.col("loss") * (1 + 1e-10)) & (determinant > 0)
    converged = improved & (
        F.greatest(*map(F.abs, newton_steps.values())) < _CONVERGENCE_TOLERANCE
    )
    updates = {
        "done": converged,
        "loss": F.when(improved, F.col("new_loss")).otherwise(F.col("loss")),
    }
    for name, step in newton_steps.items():
        backtrack_step = F.col(f"{name}_step") / 2
        updates[name] = F.col(name) + F.when(improved, step).otherwise(-backtrack_step)
        updates[f"{name}_step"] = F.when(improved, step).otherwise(backtrack_step)
    return updates
