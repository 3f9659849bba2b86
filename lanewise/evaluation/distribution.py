"""Score histograms and probability calibration curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import flag
from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.operators.running_totals import running_totals, with_bucket_index
from lanewise.sources.scratch import materialize

CALIBRATION_BINS = 10
HISTOGRAM_BINS = 30
_SKETCH_ACCURACY = 10_000


def calibration_curve(
    score_counts_df: DataFrame, by: Sequence[str], num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean probability and fraction of positives in exact quantile bins.

    Tied scores share a bin, a score on an edge goes to the lower bin, and empty bins are omitted.
    An edge is below a score if and only if its position precedes the score's first row, so bins
    are derived from cumulative counts without computing the edge values.
    """
    row_count = F.col("positives") + F.col("negatives")
    cumulative_df = running_totals(
        score_counts_df, by, "probability", {"rows": row_count}
    )
    first_position = F.col("rows_so_far") - row_count
    edge_positions = [
        F.expr(f"{edge} * (rows_total - 1) DIV {num_bins}")
        for edge in range(1, num_bins)
    ]
    bin_index = sum((flag(edge < first_position) for edge in edge_positions), F.lit(0))
    return cumulative_df.groupBy(*by, bin_index.alias("bin")).agg(
        F.sum(row_count).alias("row_count"),
        (F.sum(F.col("probability") * row_count) / F.sum(row_count)).alias(
            "mean_probability"
        ),
        (F.sum("positives") / F.sum(row_count)).alias("positive_share"),
    )


def approximate_calibration_curve(
    scores: DataFrame, by: Sequence[str], row_id: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute a calibration curve without sorting. Edges are approximate; bin metrics are exact."""
    quantiles = [edge / num_bins for edge in range(1, num_bins)]
    inner_edges = F.percentile_approx("probability", quantiles, _SKETCH_ACCURACY)
    upper_edges = F.array_append(inner_edges, F.max("probability")).alias("edges")
    group_stats_df, joined_df = _with_group_summary(scores, by, row_id, upper_edges)
    binned_df = with_bucket_index(
        joined_df, "bin", F.col("probability"), F.col("edges"), num_bins
    )
    bin_stats_df = binned_df.groupBy(*by, "bin").agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_share"),
    )
    return _fill_missing_bins(group_stats_df, bin_stats_df, by, num_bins).select(
        *by,
        "bin",
        F.get("edges", "bin").alias("upper_edge"),
        "row_count",
        "mean_probability",
        "positive_share",
        "line_count",
    )


def probability_histogram(
    scores: DataFrame, by: Sequence[str], row_id: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute score density per group and label, in equal-width bins over each class's range."""
    by = [*by, "label"]
    min_score = F.min("probability")
    max_score = F.max("probability")
    padding = F.when(min_score == max_score, 0.5).otherwise(0.0)
    bounds = (min_score - padding).alias("low"), (max_score + padding).alias("high")
    group_stats_df, joined_df = _with_group_summary(scores, by, row_id, *bounds)
    lower_bound = F.col("low")
    score_range = F.col("high") - F.col("low")
    bin_index = F.floor(
        (F.col("probability") - lower_bound) / score_range * num_bins
    ).cast("int")
    grouped = joined_df.groupBy(
        *by, F.least(bin_index, F.lit(num_bins - 1)).alias("bin")
    )
    bin_width = score_range / num_bins
    bin_start = lower_bound + F.col("bin") * bin_width
    return _fill_missing_bins(
        group_stats_df, grouped.agg(F.count("*").alias("row_count")), by, num_bins
    ).select(
        *by,
        "bin",
        bin_start.alias("bin_start"),
        (bin_start + bin_width).alias("bin_end"),
        "row_count",
        (F.col("row_count") / (F.col("line_count") * bin_width)).alias("density"),
    )


def _with_group_summary(
    scores: DataFrame, by: Sequence[str], row_id: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return per-group aggregates with `line_count`, and the scores joined to those aggregates."""
    summary_df = scores.groupBy(*by).agg(F.count("*").alias("line_count"), *aggregates)
    group_stats_df = materialize(summary_df, "score-groups")
    skew = SkewSpec(row_id, group_stats_df.select(*by, "line_count"))
    return group_stats_df, lookup(scores, group_stats_df, same_names(*by), skew=skew)


def _fill_missing_bins(
    group_stats_df: DataFrame, bin_stats_df: DataFrame, by: Sequence[str], num_bins: int
) -> DataFrame:
    all_bins_df = group_stats_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return all_bins_df.join(bin_stats_df, [*by, "bin"], "left").fillna(0, ["row_count"])
