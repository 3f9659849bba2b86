"""Tests for the operators that prevent hot keys and large groups from overloading one task."""

import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lanewise.operators.joins import SkewSpec, lookup, same_names
from lanewise.operators.layout import fits_broadcast
from lanewise.operators.medians import approximate_medians, exact_medians
from lanewise.operators.running_totals import running_totals
from lanewise.queries.reports import worst_lanes
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.tables import small_table
from tests.comparison import assert_same_rows, index_by_key, get_physical_plan, settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, hot_key
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 > 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    assert not fits_broadcast(lookup_df)
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = lookup(skewed_df, lookup_df, same_names("key"), skew=SkewSpec("id"))
        partition_sizes_df = (
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert max(row["count"] for row in partition_sizes_df.collect()) < 10_000
        assert_same_rows(
            joined_df,
            skewed_df.selectExpr("*", "if(key < 20000, key * 2, NULL) AS value"),
        )


def test_lookup_with_small_input_does_not_shuffle_large_table(spark):
    small_df = spark.range(10).selectExpr("id", "nullif(id % 4 * 9000, 0) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {BROADCAST_BYTES: "50000", **FORCE_SHUFFLE_CONF}):
        assert not fits_broadcast(lookup_df)
        joined_df = lookup(small_df, lookup_df, same_names("key"), skew=SkewSpec("id"))
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, small_df.selectExpr("*", "if(key < 20000, key * 2, NULL) AS value")
    )


def test_derived_table_of_unknown_size_is_not_broadcast(spark):
    ids_df = spark.range(100_000)
    assert fits_broadcast(ids_df)
    assert not fits_broadcast(ids_df.join(ids_df.selectExpr("id", "id AS other"), "id"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("descending", [False, True])
def test_range_partitioned_running_totals_match_cumulative_sum(spark, descending):
    rng = random.Random(3)
    values = sorted({1 - rng.random() ** 9 for _ in range(900)}, reverse=descending)
    groups = {"large": values, "sparse": values[::50], "single": values[:1]}
    rows = [
        {"group": name, "value": value, "count": 1 + i % 4}
        for name, group_values in groups.items()
        for i, value in enumerate(group_values)
    ]
    sum_exprs = {"rows": F.col("count")}
    counts_df = small_table(spark, rows)
    totals_df = running_totals(
        counts_df, ["group"], "value", sum_exprs, descending=descending
    )
    assert "_range" in get_physical_plan(totals_df)
    actual = index_by_key(totals_df, "group", "value")
    for name, group_values in groups.items():
        expected = list(accumulate(1 + i % 4 for i in range(len(group_values))))
        assert [actual[name, value].rows_so_far for value in group_values] == expected
        assert {actual[name, value].rows_total for value in group_values} == {
            expected[-1]
        }


def test_top_ten_per_country_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "10, Partial" in get_physical_plan(worst_lanes(spark, odd_dir))


@pytest.fixture(scope="module")
def columns():
    rng = random.Random(5)
    return {
        "even": [1.0, 2.0, 3.0, 10.0] + [None, math.nan] * 2498,
        "tied": [rng.choice([0.0, -0.0, 0.0, 5.0, -1.0]) for _ in range(5000)],
        "spread": [rng.lognormvariate(0, 9) for _ in range(4999)] + [None],
        "empty": [math.nan] * 5000,
    }


def create_df_from_columns(spark, columns):
    rows = zip(*columns.values(), strict=True)
    return small_table(spark, [dict(zip(columns, row, strict=True)) for row in rows])


def drop_missing(values):
    return [value for value in values if value is not None and not math.isnan(value)]


@pytest.mark.usefixtures("as_if_large")
def test_exact_medians(spark, columns):
    expected = {
        name: statistics.median(drop_missing(v))
        for name, v in columns.items()
        if drop_missing(v)
    }
    assert (
        exact_medians(create_df_from_columns(spark, columns), list(columns)) == expected
    )


def test_approximate_medians_are_within_rank_error(spark, columns):
    df = create_df_from_columns(spark, columns).repartition(7)
    for name, row in index_by_key(
        approximate_medians(df, list(columns)), "feature"
    ).items():
        values = drop_missing(columns[name])
        assert (row.value_count, row.missing_count) == (len(values), 5000 - len(values))
        assert (row.median_estimate is None) == (not values)
        assert sum(value < row.median_estimate for value in values) <= 0.501 * len(
            values
        )
        assert sum(value > row.median_estimate for value in values) <= 0.501 * len(
            values
        )
