import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lanewise.operators.enrichment import Enrichment, label_independently
from lanewise.plans.stores import Stores
from lanewise.queries.enrichment import TRIAL_LINES, enrich_trial_run
from lanewise.queries.sql import load_statements
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.tables import Tables
from tests.builders import geocode, make_line
from tests.comparison import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    run_sql,
    settings,
)

BASELINE_LINE = make_line(1)
ALL_PENALTIES_LINE = make_line(
    2,
    country="Somalia",
    region="East Africa",
    origin_lat=18.25,
    origin_lon=-66.03,
    order_time="2/1/2017 0:00",
    shipping_mode="Same Day",
    category="Clothing",
    item_total=200.0,
    order_profit=50.0,
)
BREAK_EVEN_LINE = make_line(
    3,
    country="u.s.",
    origin_lat=38.0,
    origin_lon=-97.0,
    order_time="7/1/2015 0:00",
    shipping_mode="First Class",
    category="Clothing",
    item_total=None,
    order_profit=0.0,
)
ALL_FALLBACKS_LINE = {"line_id": 4, "item_total": 80.0, "order_profit": 10.0}
EXAMPLE_LINES = [BASELINE_LINE, ALL_PENALTIES_LINE, BREAK_EVEN_LINE, ALL_FALLBACKS_LINE]

# Hand-calculated values for the four order lines above.
EXPECTED_VALUES = {
    "distance_km": [5935.123901, 11381.944959, 0, 5000],
    "temp_c": [-3.4, 29.0, 22.4, 15.0],
    "rain_mm": [0.5, 8.0, 2.3, 0.0],
    "fuel_price": [69.08, 65.32, 74.35, 69.08],
    "fuel_x_distance": [6.833306, 12.391144, 0.001239, 5.756667],
    "ship_cost_per_km": [0.011639, 0.017217, 148.7, 0.013816],
    "inflation_risk": [0, 0, 0, 0],
    "is_peak_season": [1, 0, 0, 1],
    "cross_hemisphere": [0, 1, 0, 0],
    "distance_penalty": [6.833306, 37.173432, 0, 5.756667],
    "weather_penalty": [0, 2, 0, 0],
    "tariff_penalty": [0, 24.72, 0, 4.016],
    "adjusted_profit": [13.166694, -13.893432, 0, 0.227333],
    "label": [1, 0, 1, 1],
}


def test_example_lines_match_expected_values_without_stores(make_tables):
    lines = (
        Enrichment(make_tables(order_lines=EXAMPLE_LINES))
        .labelled.orderBy("line_id")
        .collect()
    )
    for name, expected in EXPECTED_VALUES.items():
        assert [row[name] for row in lines] == pytest.approx(expected, abs=1e-6), name


def test_no_tariff_within_origin_trade_zone(make_tables):
    tables = make_tables(order_lines=[make_line(1, category="Clothing")])
    assert Enrichment(tables, origin_zone="EU").labelled.first().tariff_penalty == 0


def test_city_uses_coordinates_of_most_recently_introduced_region(make_tables):
    destination = {"city": "Baraawe", "market": None}
    tables = make_tables(
        order_lines=[
            make_line(1, **destination, country="Somalia", region="East Africa"),
            make_line(2, **destination, country="Somalia", region="Nowhere"),
            make_line(3, **destination, country="SOMALIA", region="East Africa"),
        ]
    )
    shared = index_by_key(Enrichment(tables).with_weather, "line_id")
    assert {row.coord_source for row in shared.values()} == {"none"}
    assert [shared[n].weather_source for n in (1, 2, 3)] == [
        "estimate",
        "default",
        "estimate",
    ]
    independent = index_by_key(
        label_independently(tables.order_lines, tables), "line_id"
    )
    assert [independent[n].coord_source for n in (1, 2, 3)] == [
        "region",
        "none",
        "region",
    ]


def test_result_is_independent_of_row_order(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    repartitioned = tables.replace(
        order_lines=tables.order_lines.repartition(5, F.hash("line_id"))
    )
    assert_same_rows(
        Enrichment(repartitioned).enriched(), Enrichment(tables).enriched(), tolerance=0
    )


def test_trial_run_treats_first_lines_as_full_table(spark, sample_dir):
    first_lines = pq.read_table(f"{sample_dir}/order_lines.parquet").sort_by("line_id")[
        :TRIAL_LINES
    ]
    expected = run_sql(
        load_statements()["enrich_orders"], sample_dir, order_lines=first_lines
    )
    assert_same_rows(enrich_trial_run(spark, sample_dir), expected)


def test_plan_is_single_jvm_pass_with_column_pruning_and_pushdown(spark, odd_dir):
    filtered_df = Enrichment(Tables(spark, odd_dir)).enriched().filter("line_id = 5")
    plan = get_physical_plan(filtered_df, "formatted")
    assert not re.search(r"\bExchange|Python|Arrow|NestedLoop|Cartesian|remark", plan)
    assert "EqualTo(line_id,5)" in plan


@pytest.mark.parametrize("broadcast_bytes", ["0", "6000", "16000000"])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, broadcast_bytes):
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        code = get_physical_plan(
            Enrichment(Tables(spark, sample_dir)).enriched(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
