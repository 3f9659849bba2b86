"""Tests for joins to synthetic weather stores too large to broadcast as one row per reading."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lanewise.operators.enrichment import Enrichment
from lanewise.operators.joins import SkewSpec, lookup_daily, same_names
from lanewise.operators.layout import fits_broadcast
from lanewise.operators.weather import filter_observed_readings
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.scratch import materialize
from tests.builders import geocode, make_line, make_reading
from tests.comparison import assert_same_rows, settings
from tests.work import stages_of, sum_stage_metric

LINE_COUNT = 100_000


def override_broadcast_limits(spark, broadcast_bytes):
    conf = {
        BROADCAST_BYTES: str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return settings(spark, conf)


@pytest.fixture(scope="module")
def rows(spark):
    place_expr = "nullif(if(id % 20 > 0, id % 7 - 2, id % 311), -2) AS place"
    return materialize(
        spark.range(LINE_COUNT).selectExpr("id", place_expr, "nullif(id % 23, 4) day"),
        "rows",
    )


@pytest.fixture(scope="module")
def table(spark):
    key_exprs = ["nullif(id DIV 20, 9) AS place", "nullif(id % 20, 6) AS day"]
    value_exprs = ["if(id % 3 = 0, NULL, rand(1)) AS temp_c", "rand(2) AS rain_mm"]
    return materialize(
        spark.range(4000).selectExpr(*key_exprs, *value_exprs), "readings"
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"),
    [(20_000, 5_000), (2_000, 15_000), (1, 2 * LINE_COUNT)],
)
def test_daily_lookup_avoids_shuffling_hot_key_rows(
    spark, rows, table, broadcast_bytes, most_shuffled
):
    counts_df = rows.groupBy("place").agg(F.count("*").alias("line_count"))
    partial_counts_df = materialize(
        counts_df.filter("place IS NULL OR place % 50 != 49"), "load"
    )
    with override_broadcast_limits(spark, broadcast_bytes), stages_of(spark) as stages:
        assert not fits_broadcast(table)
        actual = lookup_daily(
            rows,
            table,
            same_names("place", "day"),
            "day",
            SkewSpec("id", partial_counts_df),
        )
        actual = actual.toArrow()
    assert sum_stage_metric(stages, "shuffled_rows") < most_shuffled
    assert_same_rows(
        actual, rows.join(table, ["place", "day"], "left").select(*actual.column_names)
    )


def test_labelling_does_not_shuffle_lines_for_weather_join(spark, make_tables):
    days = [date(2017, 6, 1) + timedelta(offset) for offset in range(300)]
    tables = make_tables(
        order_lines=[
            make_line(line_id, city=f"City {line_id % 12}") for line_id in range(8000)
        ],
        geocode_store=[geocode(f"city {n}", "france", n, 2) for n in range(11)],
        weather_store=[
            make_reading(n, 2, day, n + i / 701, n + i / 907)
            for n in range(10)
            for i, day in enumerate(days)
        ],
    )
    columns = [
        "line_id",
        "temp_c",
        "rain_mm",
        "weather_source",
        "adjusted_profit",
        "label",
    ]
    with override_broadcast_limits(spark, 15_000), stages_of(spark) as stages:
        assert not fits_broadcast(filter_observed_readings(tables.weather_store))
        labelled = Enrichment(tables).labelled.select(*columns).toArrow()
    assert sum_stage_metric(stages, "shuffled_rows") < 4000
    assert set(labelled["weather_source"].to_pylist()) == {"store", "estimate"}
    assert_same_rows(labelled, Enrichment(tables).labelled.select(*columns))


def test_only_packing_shuffles_when_packed_store_is_well_within_broadcast_limit(
    spark, rows
):
    readings_df = spark.range(3000).selectExpr(
        "id AS place", "1L AS day", "rand(1) a", "rand(2) b"
    )
    store_df = materialize(readings_df, "readings")
    counts_df = materialize(
        rows.groupBy("place").agg(F.count("*").alias("line_count")), "load"
    )
    with override_broadcast_limits(spark, 50_000), stages_of(spark) as stages:
        assert not fits_broadcast(store_df)
        actual = lookup_daily(
            rows, store_df, same_names("place", "day"), "day", SkewSpec("id", counts_df)
        )
        actual = actual.toArrow()
    assert sum_stage_metric(stages, "shuffled_rows") < 3300
    assert_same_rows(
        actual,
        rows.join(store_df, ["place", "day"], "left").select(*actual.column_names),
    )
