"""Tests for relabelling when synthetic service responses affect only a few order lines."""

from datetime import date

from lanewise.operators import enrichment
from lanewise.plans.relabel import run_relabel
from tests.builders import (
    make_weather_body,
    geocode,
    make_geocode_reply,
    make_geocode_body,
    make_line,
    make_weather_reply,
)
from tests.comparison import index_by_key


def test_profit_is_recomputed_only_for_affected_lines(
    make_tables, tmp_path, monkeypatch
):
    tables = make_tables(
        order_lines=[
            make_line(1, city="Nice"),
            make_line(2, order_time="2/1/2018 9:05"),
            *(make_line(line_id) for line_id in range(3, 21)),
        ],
        geocode_store=[geocode("paris", "france", 48, 2)],
        geocode_replies=[
            make_geocode_reply(1, "Nice", "France", make_geocode_body(43, 7))
        ],
        weather_replies=[
            make_weather_reply(1, 48, 2, date(2018, 2, 1), make_weather_body(3, 40))
        ],
    )
    row_counts = []
    original_with_profit = enrichment.with_profit

    def with_profit_spy(lines_df, *args):
        row_counts.append(lines_df.count())
        return original_with_profit(lines_df, *args)

    monkeypatch.setattr(enrichment, "with_profit", with_profit_spy)
    changed = index_by_key(run_relabel(tables, str(tmp_path / "figures")), "line_id")
    assert sorted(changed) == [1, 2]
    assert changed[1].new_distance_km > changed[1].old_distance_km
    assert changed[2].new_rain_mm == 40
    assert row_counts == [20, 2, 2]
