"""Running totals over groups too large for one task.

A window partitioned only by group would sort each group in a single task. Instead, rows are
range-partitioned on the sort column into roughly equal ranges. Running totals are computed within
each range, then offset by the totals of the preceding ranges.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.literals import constant_array
from lanewise.operators.joins import PIECES_PER_PARTITION
from lanewise.operators.layout import fits_one_task
from lanewise.session import range_bytes, shuffle_partitions
from lanewise.sources.files import estimate_size_bytes
from lanewise.sources.scratch import materialize_with_metrics

_SAMPLES_PER_RANGE = 40


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    measures: Mapping[str, Column],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add `<name>_so_far` (inclusive running total) and `<name>_total` per group for each measure.

    `df` must be pre-aggregated to one row per group and `order_by` value, so that a frequent value
    takes up a single row. Neither `group_cols` nor `order_by` may contain nulls.
    """
    boundaries = []
    if not fits_one_task(df):
        df, metrics = materialize_with_metrics(df, "ordered-counts", rows=F.count("*"))
        boundaries = _sample_range_boundaries(df, order_by, metrics["rows"])
    sort_order = F.desc(order_by) if descending else F.asc(order_by)
    if not boundaries:
        running_window = (
            Window.partitionBy(*group_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *(
                F.sum(value).over(running_window).alias(f"{name}_so_far")
                for name, value in measures.items()
            ),
            *(
                F.sum(value).over(full_window).alias(f"{name}_total")
                for name, value in measures.items()
            ),
        )

    boundary_array = constant_array(boundaries, dict(df.dtypes)[order_by])
    bucketed_df = with_bucket_index(
        df, "_range", F.col(order_by), boundary_array, len(boundaries)
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(sort_order)
    range_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    return bucketed_df.join(
        _range_offsets(bucketed_df, group_cols, measures, descending),
        [*group_cols, "_range"],
    ).select(
        *df.columns,
        *(
            (F.col(f"_{name}_before") + F.sum(value).over(range_window)).alias(
                f"{name}_so_far"
            )
            for name, value in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add the number of ascending `boundaries` strictly below `value`, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = F.col(output_col) + (1 << bit)
        exceeds_boundary = F.try_element_at(boundaries, next_index) < value
        df = df.withColumn(
            output_col,
            F.when(exceeds_boundary, next_index).otherwise(F.col(output_col)),
        )
    return df


def _sample_range_boundaries(df: DataFrame, order_by: str, row_count: int) -> list:
    """Sample boundaries that split the materialized `df` into ranges a single task can sort.

    The boundaries are sampled once and embedded in the plan as literals. A poor sample can only
    skew the range sizes, and a retried task assigns every row to the same range.
    """
    spark = df.sparkSession
    num_ranges = math.ceil(estimate_size_bytes(df) / range_bytes(spark))
    num_ranges = min(
        num_ranges, row_count, shuffle_partitions(spark) * PIECES_PER_PARTITION
    )
    if num_ranges <= 1:
        return []
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count)
    sample = sorted(
        row[0] for row in df.select(order_by).sample(fraction, seed=0).collect()
    )
    return sorted(set(sample[:: max(1, len(sample) // num_ranges)]))


def _range_offsets(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    descending: bool,
) -> DataFrame:
    """Compute the sum of preceding ranges and the group total for each group and range."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("_range") if descending else F.asc("_range")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(value).alias(f"_{name}") for name, value in measures.items())
    )
    return totals_df.select(
        *group_cols,
        "_range",
        *(
            (F.sum(f"_{name}").over(running_window) - F.col(f"_{name}")).alias(
                f"_{name}_before"
            )
            for name in measures
        ),
        *(
            F.sum(f"_{name}").over(full_window).alias(f"{name}_total")
            for name in measures
        ),
    )
