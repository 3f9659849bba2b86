"""Column medians and median imputation.

Spark's `median` collects every distinct value in one aggregation buffer. This module computes the
same exact result from distributed running totals of the value counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.numbers import flag, nan_to_null
from lanewise.operators.running_totals import running_totals
from lanewise.sources.tables import small_table

Medians = Mapping[str, float]

# Quantile offset on either side of 0.5 for the median's lower and upper bounds.
_MEDIAN_BRACKET_MARGIN = 0.004


def unpivot_valid_values(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (`feature`, `value`) rows, dropping nulls and NaNs."""
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in columns)
    values_df = rows.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    )
    return values_df.filter("value IS NOT NULL AND NOT isnan(value)")


def count_values(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return optionally weighted value counts as (`feature`, `value`, `line_count`)."""
    values_df = unpivot_valid_values(rows, columns, [weight] if weight else [])
    occurrences = F.sum(weight) if weight else F.count("*")
    return values_df.groupBy("feature", "value").agg(occurrences.alias("line_count"))


def medians_from_counts(counts_df: DataFrame) -> dict[str, float]:
    """Compute exact medians from `count_values` output, omitting features with no values."""
    cumulative_df = running_totals(
        counts_df, ["feature"], "value", {"lines": F.col("line_count")}
    )
    # Keep the value that spans the midpoint, or both neighbours if it falls exactly between two.
    midpoint_df = cumulative_df.filter(
        "2 * lines_so_far >= lines_total AND 2 * (lines_so_far - line_count) <= lines_total"
    )
    return dict(midpoint_df.groupBy("feature").agg(F.avg("value")).collect())


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute exact medians, clamping to approximate quantile bounds to reduce cardinality."""
    if not columns:
        return {}
    values = {name: nan_to_null(name).cast("double") for name in columns}
    quantiles = [0.5 - _MEDIAN_BRACKET_MARGIN, 0.5 + _MEDIAN_BRACKET_MARGIN]
    sketches = (
        F.percentile_approx(value, quantiles, round(4 / _MEDIAN_BRACKET_MARGIN))
        for value in values.values()
    )
    clamped = {
        name: F.when(value < bounds[0], bounds[0])
        .when(value > bounds[1], bounds[1])
        .otherwise(value)
        for (name, value), bounds in zip(
            values.items(), rows.agg(*sketches).first(), strict=True
        )
        if bounds
    }
    return medians_from_counts(count_values(rows.withColumns(clamped), columns))


def medians_table(
    spark: SparkSession, columns: Sequence[str], medians: Medians
) -> DataFrame:
    """Convert the medians to a (`feature`, `median`) DataFrame for saving."""
    rows = [{"feature": name, "median": medians.get(name)} for name in columns]
    return small_table(spark, rows, "feature string, median double")


def approximate_medians(
    rows: DataFrame, columns: Sequence[str], relative_error: float = 1e-4
) -> DataFrame:
    """Compute each column's approximate median and exact valid and missing counts in one pass."""

    def summarize_column(name: str) -> Column:
        value = nan_to_null(name)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.percentile_approx(value, 0.5, round(1 / relative_error)).alias(
                "median_estimate"
            ),
        )

    summary_df = rows.agg(F.array(*map(summarize_column, columns)).alias("summaries"))
    return summary_df.select(F.inline("summaries"))


def impute_missing(
    rows: DataFrame, columns: Sequence[str], medians: Medians
) -> DataFrame:
    """Convert `columns` to doubles, replacing nulls and NaNs with the median where available."""
    return rows.withColumns(
        {
            name: F.coalesce(nan_to_null(name), F.lit(medians.get(name)))
            for name in columns
        }
    )


def find_columns_with_missing(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    missing_checks = [
        F.expr(f"bool_or({name} IS NULL OR isnan({name})) AS {name}")
        for name in columns
    ]
    has_missing = rows.agg(F.count("*"), *missing_checks).first()
    return [name for name in columns if has_missing[name]]


def count_missing_per_row(columns: Sequence[str]) -> Column:
    """Count the null or NaN values across `columns` in each row."""
    return sum((flag(nan_to_null(name).isNull()) for name in columns), F.lit(0))
