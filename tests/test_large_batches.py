"""Tests for labelling a batch of incoming order lines when neither store can be broadcast."""

from datetime import date

from lanewise.operators.enrichment import label_independently
from lanewise.session import BROADCAST_BYTES
from tests.builders import geocode, make_line, make_reading
from tests.comparison import settings
from tests.work import stages_of

LINE_COUNT = 4000


def test_batch_with_few_places_is_not_shuffled_when_both_stores_are_large(
    spark, make_tables
):
    day, place_ids = date(2018, 1, 15), range(3000)
    tables = make_tables(
        order_lines=[
            make_line(line_id, city=f"City {line_id % 9}")
            for line_id in range(LINE_COUNT)
        ],
        geocode_store=[geocode(f"city {n}", "france", n / 100, 2) for n in place_ids],
        weather_store=[make_reading(n / 100, 2, day, n / 100, n) for n in place_ids],
    )
    conf = {BROADCAST_BYTES: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf), stages_of(spark) as stages:
        rain_rows = label_independently(tables.order_lines, tables)[
            "line_id", "rain_mm"
        ].collect()
    assert sorted(rain_rows) == [
        (line_id, line_id % 9) for line_id in range(LINE_COUNT)
    ]
    # The nine referenced places are broadcast, so even the weather join avoids shuffling the batch.
    assert sum(stage["shuffled_rows"] >= LINE_COUNT for stage in stages) == 0
