"""Tests for the reports, using seven synthetic order lines with hand-computed penalties."""

import math
from datetime import date

import pytest

from lanewise.queries import reports, scenarios, scoring
from tests.builders import (
    LOOKUP_TABLES,
    geocode,
    make_line,
    model,
    make_reading,
    make_scenario,
    write_tables,
)

LAT = 10.0
# Cost of shipping 1000 km by Standard Class in January. The cost is 1 in months with no fuel price.
JANUARY_FUEL_PRICE_RATIO = 69.08 / 60


def make_shipped_line(line_id, distance_km, order_date, order_profit, **overrides):
    """Build an order line shipped from a warehouse `distance_km` due north of its destination."""
    origin = {"origin_lat": LAT + math.degrees(distance_km / 6371), "origin_lon": 0.0}
    return make_line(
        line_id,
        order_time=f"{order_date} 9:05",
        order_profit=order_profit,
        **origin,
        **overrides,
    )


# Adjusted profits: 0.5, -1.9, -4, exactly 0, -4, null, and 1 - JANUARY_FUEL_PRICE_RATIO.
ORDER_LINES = [
    make_shipped_line(1, 1000, "3/1/2018", 1.5),
    make_shipped_line(
        2, 1000, "3/1/2018", 1.1, shipping_mode="Same Day", city=" PARIS"
    ),
    make_shipped_line(
        3, 0, "3/2/2018", 0.0, city="Lyon", category="Furniture", item_total=20.0
    ),
    make_shipped_line(4, 0, "5/1/2018", 0.0),
    make_shipped_line(
        5, 0, "6/1/2018", 1.0, city="Metz", category="Furniture", item_total=50.0
    ),
    make_shipped_line(6, 0, "soon", None, market=None, shipping_mode=None),
    make_shipped_line(7, 1000, "1/1/2016", 1.0),
]
DRY_DAYS = [date(2016, 1, 1), date(2018, 3, 1), date(2018, 5, 1), date(2018, 6, 1)]
WEATHER_READINGS = [
    *(make_reading(LAT, 0.0, day, 20.0, 0.0) for day in DRY_DAYS),
    make_reading(LAT, 0.0, date(2018, 3, 2), 23.0, 6.0),
    make_reading(LAT, 0.0, date(2018, 3, 3), 15.0, 0.0),
]
# The two slowest modes are predicted profitable unless the discount is 25% to 50% or quantity >= 5.
TREES = [
    ("ship_sla_rank", 1.5, (-1.0, 1.0), (1.0, 1.0)),
    (
        "discount_rate",
        0.22,
        (0.0, 1.0),
        ("discount_rate", 0.52, (-5.0, 1.0), (0.0, 1.0)),
    ),
    ("quantity", 5.0, (0.0, 1.0), (-9.0, 1.0)),
]
MODEL = model(1, [(tree[0], False, 1.0) for tree in TREES], TREES, base_margin=0.0)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("reports"),
        **LOOKUP_TABLES,
        order_lines=ORDER_LINES,
        geocode_store=[
            geocode(city, "france", LAT, 0.0) for city in ("paris", "lyon", "metz")
        ],
        weather_store=WEATHER_READINGS,
        delivery_scenarios=[make_scenario(1), make_scenario(2, quantity="9")],
        saved_models=[MODEL],
    )

    def run_query(query, *columns, where="true"):
        result_df = query(spark, data_dir).filter(where).select(*columns or "*")
        return [tuple(row) for row in result_df.orderBy(result_df.columns).collect()]

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_market_total_is_null_when_all_adjusted_profits_are_null(run):
    assert run(reports.market_mode_profitability) == approx_rows(
        ("Europe", "Same Day", 1, 0, 0.0, 3.0, 0.0, 0.0, -1.9),
        (
            "Europe",
            "Standard Class",
            5,
            2,
            0.4,
            (1 + JANUARY_FUEL_PRICE_RATIO) / 5,
            0.4,
            1.4,
            -6.5 - JANUARY_FUEL_PRICE_RATIO,
        ),
        ("Unknown", "Unknown", 1, 0, 0.0, 0.0, 0.0, 0.0, None),
    )


def test_loss_is_attributed_to_weather_when_tied_with_tariff(run):
    assert run(reports.hidden_losses) == approx_rows(
        ("France", "distance", 2, 2.1, -0.9 - JANUARY_FUEL_PRICE_RATIO, 2 / 7),
        ("France", "tariff", 1, 1.0, -4.0, 1 / 7),
        ("France", "weather", 1, 0.0, -4.0, 1 / 7),
    )


def test_worst_lanes_breaks_ties_by_city_and_excludes_break_even_lanes(run):
    columns = [
        "lane_rank",
        "city_key",
        "line_count",
        "total_adjusted_profit",
        "total_penalty",
    ]
    assert run(reports.worst_lanes, *columns) == approx_rows(
        (1, "lyon", 1, -4.0, 4.0),
        (2, "metz", 1, -4.0, 5.0),
        (3, "paris", 3, -0.4 - JANUARY_FUEL_PRICE_RATIO, 4 + JANUARY_FUEL_PRICE_RATIO),
    )


def test_monthly_trend_window_does_not_skip_empty_months(run):
    assert run(reports.monthly_profit_trend) == approx_rows(
        ("Europe", date(2016, 1, 1), 1, 0.0, 1 - JANUARY_FUEL_PRICE_RATIO, 0.0),
        ("Europe", date(2018, 3, 1), 3, 1 / 3, -5.4, 1 / 3),
        ("Europe", date(2018, 5, 1), 1, 1.0, 0.0, 2 / 4),
        ("Europe", date(2018, 6, 1), 1, 0.0, -4.0, 1 / 2),
    )


def test_low_fuel_price_adds_profitable_line_and_high_price_removes_one(run):
    extreme_price_filter = "fuel_price IN (30, 120) AND shipping_mode != 'Same Day'"
    assert run(
        reports.fuel_price_sensitivity, where=extreme_price_filter
    ) == approx_rows(
        ("Standard Class", 30, 5, 3, 0, 1, -6.5),
        ("Standard Class", 120, 5, 1, 1, 0, -9.5),
        ("Unknown", 30, 1, 0, 0, 0, None),
        ("Unknown", 120, 1, 0, 0, 0, None),
    )


def test_slower_mode_avoids_only_losses_caused_by_shipping_speed(run):
    assert run(reports.fastest_profitable_mode) == approx_rows(
        (1, "Second Class", 0.3, False),
        (2, "Standard Class", 0.1, True),
        (3, None, None, False),
        (4, "Same Day", 0.0, False),
        *((line_id, None, None, False) for line_id in (5, 6, 7)),
    )


def test_order_year_fuel_price_relabels_historical_loss_as_profitable(run):
    assert run(
        reports.order_year_relabel, where="label_changed OR line_id = 6"
    ) == approx_rows(
        (6, 2018, 69.08, None, 0, False),
        (7, 2016, 30.7, 1 - 30.7 / 60, 1, True),
    )


def test_coverage_deduplicates_city_spellings(run):
    assert run(reports.fallback_coverage) == approx_rows(
        ("France", "store", "default", 1, 1, 1 / 7, True),
        ("France", "store", "store", 6, 3, 6 / 7, True),
    )


def test_climate_estimate_error_excludes_placeholder_readings(run):
    """At 10 degrees north, the March estimate is 21.7 degrees Celsius and 3.3 mm of rain."""
    actual = run(reports.climate_estimate_error, where="obs_month = 3")
    assert actual == approx_rows(("low", "north", 3, 2, 0.2, 1.5, 0.3, 3.0, 1))


def test_audit_lists_every_rule_and_treats_nan_as_missing(spark, tmp_path):
    invalid_fields = {"unit_price": math.nan, "city": None, "quantity": 0}
    lines = [
        make_line(1, discount_rate=1.0, origin_lat=90.0, unit_price=0.01),
        make_line(
            2, country="Qqqq", order_time="2/30/2018 9:05", shipping_mode="same day"
        ),
        make_line(9, **invalid_fields),
        make_line(3, **invalid_fields),
    ]
    data_dir = write_tables(tmp_path, **LOOKUP_TABLES, order_lines=lines)
    audit_rows = reports.order_line_audit(spark, data_dir).collect()
    assert len(audit_rows) == 26
    assert {row.rule: row[1:] for row in audit_rows if row[1:] != (0, 0.0, None)} == {
        "unknown_country": (1, 0.25, 2),
        "bad_order_time": (1, 0.25, 2),
        "unknown_shipping_mode": (1, 0.25, 2),
        "missing_unit_price": (2, 0.5, 3),
        "missing_city": (2, 0.5, 3),
        "bad_quantity": (2, 0.5, 3),
        "repeated_line": (1, 0.25, 9),
    }


def test_only_fastest_profitable_mode_is_recommended(run):
    columns = ["scenario_id", "shipping_mode", "recommended"]
    actual = run(
        scenarios.scenario_mode_comparison, *columns, where="profitable OR recommended"
    )
    assert actual == [(1, "Second Class", True), (1, "Standard Class", False)]


def test_discount_limit_stops_before_first_unprofitable_step(run):
    actual = run(scenarios.scenario_discount_limit)
    assert actual == approx_rows((1, 20, 100 / (1 + math.exp(-1))), (2, None, None))


def test_auc_gives_ties_half_weight_and_requires_both_classes(run):
    high_prob = 1 / (1 + math.exp(-1))
    assert run(scoring.model_quality_by_market) == approx_rows(
        (
            1,
            "Europe",
            6,
            2 / 6,
            5 / 6,
            3 / 6,
            2.5 / 4,
            (high_prob**2 + (1 - high_prob) ** 2) / 2,
        ),
        (1, "Unknown", 1, 0.0, 1.0, 0.0, None, high_prob**2),
    )
