"""Tests on synthetic order lines with few places but too many destination variants to broadcast."""

from hashlib import sha256

import pytest

from lanewise.operators.enrichment import Enrichment
from lanewise.operators.joins import fits_memory
from lanewise.operators.layout import fits_broadcast
from lanewise.schemas import PLACE_KEY
from lanewise.session import BROADCAST_BYTES
from lanewise.sources.tables import Tables
from tests.builders import LOOKUP_TABLES, geocode, make_line, write_tables
from tests.comparison import assert_same_rows, settings
from tests.work import stages_of, sum_stage_metric

LINE_COUNT = 6000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [
        make_line(
            n,
            city=f"City {n % 12}{' ' * (n % 5)}",
            region=sha256(b"%d" % n).hexdigest(),
        )
        for n in range(LINE_COUNT)
    ]
    region_markets = [("East Africa", "Africa"), (None, "Africa"), (None, None)]
    lines += [
        make_line(
            LINE_COUNT + 9 * i + (j + i) % 3,
            city=city,
            country=country,
            region=region,
            market=market,
        )
        for i, (city, country) in enumerate(
            [("A", "Somalia"), (None, "Somalia"), ("B", None)]
        )
        for j, (region, market) in enumerate(region_markets)
    ]
    geocodes = [geocode(f"city {n}", "france", n or None, 2) for n in range(9)]
    data_dir = tmp_path_factory.mktemp("data")
    return Tables(
        spark,
        write_tables(
            data_dir, **LOOKUP_TABLES, order_lines=lines, geocode_store=geocodes
        ),
    )


def test_lines_are_not_shuffled_when_geocodes_fit_in_memory(spark, tables):
    baseline = Enrichment(tables)
    expected_df = baseline.labelled
    conf = {BROADCAST_BYTES: "40000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf), stages_of(spark) as stages:
        assert not fits_broadcast(baseline.destinations)
        labelled_df = Enrichment(tables, destinations=baseline.destinations).labelled
        actual = labelled_df.select(*expected_df.columns).toArrow()
    assert sum_stage_metric(stages, "shuffled_rows") < 100
    assert set(actual["coord_source"].to_pylist()) >= {
        "store",
        "region",
        "market",
        "none",
    }
    assert_same_rows(actual, expected_df)


@pytest.mark.parametrize(
    ("broadcast_bytes", "fits"), [(1000, True), (150, False), (0, False)]
)
def test_geocodes_are_broadcast_only_within_memory_limit(
    spark, tables, broadcast_bytes, fits
):
    with settings(spark, {BROADCAST_BYTES: str(broadcast_bytes)}):
        assert fits_memory(tables.geocode_store, PLACE_KEY) == fits
