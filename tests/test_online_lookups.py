"""Tests for online enrichment using fake services and responses, with no network access."""

from dataclasses import replace
from datetime import date

import pytest
from lanewise.plans.stores import Stores
from lanewise.queries.enrichment import enrich_orders_live
from lanewise.queries.scenarios import assess_scenarios_live, scenario_lookup_backlog
from lanewise.sources.tables import read_table
from tests.builders import (
    make_weather_body,
    geocode,
    make_geocode_reply,
    make_geocode_body,
    make_line,
    model,
    make_reading,
    make_scenario,
    make_weather_reply,
)
from tests.comparison import index_by_key

TODAY = date(2026, 1, 15)


@pytest.fixture
def planned(make_tables):
    """Build input tables with scenarios covering each coordinate and weather source."""
    return make_tables(
        delivery_scenarios=[
            make_scenario(1),
            *[make_scenario(2, country="Somalia", city="Berbera")] * 2,
            make_scenario(3, country="somalia", city=" BERBERA "),
            make_scenario(4, city="Nice"),
            make_scenario(5, country="?", city="Nowhere"),
            make_scenario(6, city="Lille", quantity="many"),
        ],
        order_lines=[
            make_line(1, country="Somalia", city="Berbera", order_time="1/15/2026 9:05")
        ],
        saved_models=[
            model(1, [("rain_mm", False, 0.0)], [("rain_mm", 5.0, (1, 1), (-1, 1))])
        ],
        geocode_store=[
            geocode("paris", "france", 48, 2),
            geocode("nice", "france", 46.00004, 2),
        ],
        weather_store=[
            make_reading(48.0, 2.0, TODAY, 7.0, 1.0),
            make_reading(0.0, 0.0, TODAY, 15.0, 0.0),
        ],
        geocode_recordings=[
            make_geocode_reply(1, "Paris", "France", make_geocode_body(1, 1)),
            make_geocode_reply(
                2, "Berbera", "Somalia", make_geocode_body(9, 9), minute=1
            ),
            make_geocode_reply(
                3, "berbera ", "Somalia", make_geocode_body(10.4, -0.042)
            ),
            make_geocode_reply(4, "Nice", "France", "[]"),
        ],
        weather_recordings=[
            make_weather_reply(1, 10.4, -0.042, TODAY, make_weather_body(30, 12)),
            make_weather_reply(2, 46.0, 2.0, TODAY, "{}"),
            make_weather_reply(3, 0.0, 0.0, TODAY, "{}"),
        ],
    )


def test_backlog_counts_each_accepted_scenario_once_per_store(planned):
    rows = scenario_lookup_backlog(planned.spark, planned.folder).collect()
    assert {row.cache_key: row[-3:] for row in rows} == {
        "berbera|somalia": ("absent", 2, 2),
        "nice|france": ("coarse", 1, 0),
        "nowhere|unknown": ("absent", 1, 1),
        "0.0000_0.0000_2026-01-15": ("marker", 3, 3),
        "46.0000_2.0000_2026-01-15": ("absent", 1, 0),
    }


def test_scenarios_use_fetched_coordinates_and_weather(planned):
    assessments = index_by_key(
        assess_scenarios_live(planned.spark, planned.folder), "scenario_id"
    )
    assert {
        scenario_id: (*row[-4:], row.temp_c) for scenario_id, row in assessments.items()
    } == {
        1: (48.0, 2.0, "store", "store", 7.0),
        2: (10.4, -0.042, "service", "service", 30.0),
        3: (10.4, -0.042, "service", "service", 30.0),
        4: (46.0, 2.0, "country", "default", 15.0),
        5: (0.0, 0.0, "none", "estimate", 26.0),
    }
    assert assessments[1].verdict != assessments[2].verdict


def test_order_lines_are_enriched_from_recorded_responses(planned):
    (enriched,) = enrich_orders_live(planned.spark, planned.folder).collect()
    assert (enriched.dest_lat_abs, enriched.temp_c, enriched.rain_mm) == (
        10.4,
        30.0,
        12.0,
    )
