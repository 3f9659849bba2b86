"""Synthetic lines with so many distinct destinations that counting them would shuffle most data."""

from datetime import date
from hashlib import sha256

import pytest

from lanewise.operators import profit_reports
from lanewise.operators.destinations import build_direct_lookup
from lanewise.operators.enrichment import Enrichment
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import Tables
from tests.builders import LOOKUP_TABLES, geocode, make_line, make_reading, write_tables
from tests.comparison import assert_same_rows, settings
from tests.work import stages_of, sum_stage_metric

LINE_COUNT = 6000
# Half the total size of the lines' region names.
SMALL_BYTE_LIMIT = LINE_COUNT * 32
REPORTS = [
    profit_reports.fuel_price_sensitivity,
    profit_reports.hidden_losses,
    profit_reports.worst_lanes,
    profit_reports.fastest_profitable_mode,
    profit_reports.order_profitability,
]


def override_broadcast_limits(spark, broadcast_bytes=40_000):
    limits = {
        BROADCAST_BYTES: str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return settings(spark, limits)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [
        make_line(
            n,
            order_id=n // 20,
            city=f"City {n % 12}{' ' * (n % 5)}",
            country="Francia" if n % 12 else "Somalia",
            region=sha256(b"%d" % n).hexdigest(),
            order_profit=n % 60 - 25,
        )
        for n in range(LINE_COUNT)
    ]
    areas = [
        {"region": "East Africa", "market": "Africa"},
        {"region": None, "market": "Africa"},
        {"region": None, "market": None},
    ]
    somalia_names = ["Somalia", " somalia", "SOMALIA"]
    unknown_names = [None, "", "Atlantis"]
    lines += [
        make_line(
            LINE_COUNT + 9 * i + (n + i) % 3, city=city, country=spellings[n], **area
        )
        for i, (city, spellings) in enumerate(
            [("A", somalia_names), (None, somalia_names), ("B", unknown_names)]
        )
        for n, area in enumerate(areas)
    ]
    geocodes = [geocode(f"city {n + 1}", "france", n or None, 2) for n in range(9)]
    geocodes += [geocode("city 0", "somalia", 2, 45)]
    data_dir = tmp_path_factory.mktemp("data")
    return Tables(
        spark,
        write_tables(
            data_dir, **LOOKUP_TABLES, order_lines=lines, geocode_store=geocodes
        ),
    )


@pytest.fixture(scope="module")
def check_report(spark, tables):
    """Return a check that direct lookup preserves a report's rows and keeps total shuffle small."""
    baseline_df = Enrichment(tables).labelled
    with override_broadcast_limits(spark), stages_of(spark) as lookup_stages:
        direct_df = Enrichment(tables).labelled

    def check(report):
        with override_broadcast_limits(spark), stages_of(spark) as report_stages:
            actual = report(direct_df).toArrow()
        assert (
            sum_stage_metric(lookup_stages + report_stages, "shuffled_bytes")
            < SMALL_BYTE_LIMIT
        )
        assert actual.num_rows
        assert_same_rows(actual, report(baseline_df))

    return check


def test_coordinates_and_weather_are_unchanged_when_store_exceeds_broadcast_limit(
    spark, tables, make_tables
):
    days = [date(2018, 1, day) for day in range(1, 32)]
    readings = [
        make_reading(n / 100, 2, day, n + day.day / 97, n)
        for n in range(800)
        for day in days
    ]
    tables = tables.replace(
        weather_store=make_tables(weather_store=readings).weather_store
    )
    expected = Enrichment(tables).labelled
    with override_broadcast_limits(spark):
        actual = Enrichment(tables).labelled.select(*expected.columns).toArrow()
    assert set(actual["coord_source"].to_pylist()) == {
        *"store country region market none".split()
    }
    assert set(actual["weather_source"].to_pylist()) == {"store", "estimate", "default"}
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("limit", "is_direct"), [(150, False), (40_000, True), (300_000, False)]
)
def test_direct_lookup_is_skipped_for_few_destinations_or_too_many_geocodes(
    spark, tables, limit, is_direct
):
    with override_broadcast_limits(spark, limit):
        assert (build_direct_lookup(tables) is not None) == is_direct


@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_baseline_with_minimal_shuffle(check_report, report):
    check_report(report)


def test_relabel_by_order_year_matches_baseline_with_minimal_shuffle(
    check_report, tables
):
    check_report(
        lambda labelled: profit_reports.relabel_by_order_year(labelled, tables)
    )


def test_median_latitude_does_not_shuffle_all_destinations(spark, tables):
    with override_broadcast_limits(spark), stages_of(spark) as stages:
        medians = Enrichment(tables).medians
    assert sum_stage_metric(stages, "shuffled_bytes") < SMALL_BYTE_LIMIT
    assert "dest_lat_abs" in medians
    assert medians == Enrichment(tables).medians
