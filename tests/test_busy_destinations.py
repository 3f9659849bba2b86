"""Skewed join: destinations are too large to broadcast, and a few hot keys have most lines."""

from pyspark.sql import functions as F

from lanewise.operators.destinations import attach_destinations, count_destinations
from lanewise.operators.layout import fits_broadcast
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.scratch import materialize
from tests.comparison import assert_same_rows, settings
from tests.work import stages_of, sum_stage_metric


def test_lines_with_hot_destination_keys_are_not_shuffled(spark):
    city_expr = "md5(string(nullif(if(id % 10 > 0, id % 50, id), 7))) AS city"
    area_exprs = [
        "'France' AS country",
        "nullif('', '') AS region",
        "'Europe' AS market",
    ]
    lines = materialize(
        spark.range(50_000).selectExpr("id AS line_id", city_expr, *area_exprs), "lines"
    )
    lookup_columns = {
        "country": F.upper("written_country"),
        "dest_lat": F.hash("city") % 90,
    }
    destinations = count_destinations(lines).withColumns(lookup_columns).coalesce(1)
    destinations = materialize(destinations, "destinations")
    limits = {BROADCAST_BYTES: "40000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, limits), stages_of(spark) as stages:
        assert not fits_broadcast(destinations)
        actual = attach_destinations(lines, destinations).toArrow()
    assert sum_stage_metric(stages, "shuffled_rows") < 25_000
    expected = lines.withColumnRenamed("country", "written_country").withColumns(
        lookup_columns
    )
    assert_same_rows(actual, expected)
