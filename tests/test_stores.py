"""Tests for service responses and store maintenance, using synthetic corrupt bodies and files."""

import json
import math
from datetime import date
from pathlib import Path

import pytest

from lanewise import schemas
from lanewise.plans import stores as jobs
from lanewise.plans.relabel import run_relabel
from lanewise.queries.sql import load_statements
from lanewise.queries.stores import approx_lookup_demand
from lanewise.sources.tables import Tables, read_table
from tests.builders import (
    make_weather_body,
    make_geocode_reply,
    make_geocode_body,
    make_reading,
    make_weather_reply,
)
from tests.comparison import assert_same_rows, index_by_key, run_sql

DAY = date(2017, 3, 9)
SQL = load_statements()
MALFORMED_RESULT = ("malformed", None, None)


@pytest.fixture
def stores(spark, tmp_path):
    return jobs.Stores(spark, str(tmp_path / "stores"))


@pytest.mark.parametrize(
    "job",
    [
        jobs.refresh_geocodes,
        jobs.refresh_weather,
        jobs.write_back_geocodes,
        jobs.write_back_weather,
    ],
)
def test_store_jobs_are_idempotent(spark, odd_dir, stores, job):
    tables = Tables(spark, odd_dir)
    first_df = job(tables, stores)
    second_df = job(tables, stores)
    assert_same_rows(
        second_df.drop("action", "added"), first_df.drop("action", "added"), tolerance=0
    )
    assert {row[-1] for row in second_df.collect()} <= {"kept", False}


def test_missing_store_is_treated_as_empty_and_invalid_responses_are_logged(
    make_tables, stores, caplog
):
    responses = [
        make_geocode_reply(1, "Lyon", "France", make_geocode_body(45.7, 4.8)),
        make_geocode_reply(2, "Nice", "France", None, status=None),
        make_geocode_reply(3, "Nice", "France", "<html>"),
    ]
    merged_df = jobs.refresh_geocodes(
        make_tables(geocode_replies=responses * 2), stores
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        ("lyon", "france", 45.7, 4.8, "inserted"),
        ("nice", "france", 46.0, 2.0, "fallback"),
    ]
    assert "3 geocode replies: 1 failed, 1 malformed" in caplog.text


@pytest.mark.parametrize(
    "where", [slice(None), slice(40, 400)], ids=["whole file", "one page"]
)
def test_corrupt_weather_store_is_preserved_and_treated_as_empty(
    make_tables, stores, caplog, where
):
    tables = make_tables(
        weather_replies=[
            make_weather_reply(1, 1.0, 2.0, DAY, make_weather_body(20, 1))
        ],
        weather_store=[
            make_reading(lat / 10, 0.0, DAY, 1.0, 1.0) for lat in range(500)
        ],
    )
    corrupt_file = Path(tables.path("weather_store"))
    content = bytearray(corrupt_file.read_bytes())
    content[where] = b"\xff" * len(content[where])
    corrupt_file.write_bytes(content)
    merged_df = jobs.refresh_weather(tables, stores)
    assert merged_df.collect() == [(10_000, 20_000, DAY, 20.0, 1.0, "inserted")]
    assert corrupt_file.read_bytes() == content and str(corrupt_file) in caplog.text


def test_network_errors_and_errors_in_other_tables_are_not_store_corruption(
    make_tables,
):
    store_df = make_tables(weather_store=[]).weather_store
    (store_file,) = store_df.inputFiles()
    assert jobs.is_corruption_error(
        store_df, OSError(f"{store_file}: ParquetDecodingException")
    )
    assert not jobs.is_corruption_error(
        store_df, OSError(f"{store_file}: EOFException: SocketException")
    )
    assert not jobs.is_corruption_error(
        store_df, OSError("file:///other: ParquetDecodingException")
    )


def test_json_caches_are_imported_and_corrupt_files_skipped(spark, stores, tmp_path):
    cache_dir = tmp_path / "geocodes"
    cache_dir.mkdir()
    first_cache = {
        "a|b|côte": [1.5, -2],
        '"q"|x': [math.nan, math.nan],
        "twice|x": [1, 1],
    }
    (cache_dir / "1.json").write_text(
        json.dumps(first_cache, indent=2, ensure_ascii=False), "utf-8"
    )
    (cache_dir / "2.json").write_text(json.dumps({"twice|x": [2, 2]}))
    (cache_dir / "3.json").write_text("{}")
    corrupt_files = {
        "cut.json": '{"lost|x": [1, 2], "cut|x": [3,',
        "closed_early.json": '{"first|x": [1, 2]}, "second|x": [3, 4]}',
        "mistyped.json": '{"fine|x": [1, 2], "bad|x": "oops", "last|x": [3, 4]}',
        "list.json": "[1]",
    }
    for name, text in corrupt_files.items():
        (cache_dir / name).write_text(text)
    imported_df = jobs.import_caches(
        str(cache_dir), str(tmp_path / "absent.json"), stores
    )

    assert sorted(map(tuple, stores.geocodes.read().collect())) == [
        ('"q"', "x", None, None),
        ("a|b", "côte", 1.5, -2.0),
        ("twice", "x", 2.0, 2.0),
    ]
    assert (imported_df.count(), stores.weather.read().count()) == (3, 0)
    reported = read_table(spark, f"{stores.folder}/corrupt_geocode_files").collect()
    assert sorted(Path(row.file).name for row in reported) == sorted(corrupt_files)
    assert {
        name: (cache_dir / name).read_text() for name in corrupt_files
    } == corrupt_files


def test_weather_cache_keys_are_parsed_into_store_keys(stores, tmp_path):
    cache_file = tmp_path / "weather.json"
    invalid_entries = {
        "1_2_someday": {"temp": 1, "rain": 1},
        "1_2_2017-03-09": {"temp": 1},
    }
    valid_entries = {"-0.0420_12.5000_2017-03-09": {"temp": 15.0, "rain": 0}}
    cache_file.write_text(json.dumps(valid_entries | invalid_entries))
    jobs.import_caches(str(tmp_path / "absent.json"), str(cache_file), stores)
    assert stores.weather.read().collect() == [(-420, 125_000, DAY, 15.0, 0.0, False)]
    skipped_df = read_table(stores.spark, f"{stores.folder}/skipped_weather_entries")
    assert index_by_key(skipped_df, "cache_key").keys() == invalid_entries.keys()


def test_relabelling_matches_full_run_on_refreshed_stores(
    spark, odd_dir, stores, tmp_path
):
    refreshed_stores = {
        f"{name}_store": run_sql(SQL[f"refresh_{name}_store"], odd_dir).drop_columns(
            "action"
        )
        for name in ("geocode", "weather")
    }
    old_lines = run_sql(SQL["labelled_lines"], odd_dir).sort_by("line_id").to_pylist()
    new_lines = run_sql(SQL["labelled_lines"], odd_dir, **refreshed_stores).sort_by(
        "line_id"
    )
    expected_changes = [
        (before, after)
        for before, after in zip(old_lines, new_lines.to_pylist(), strict=True)
        if any(
            before[c] != after[c] for c in ("dest_lat", "dest_lon", "temp_c", "rain_mm")
        )
    ]
    tables = Tables(spark, odd_dir)
    output_path = str(tmp_path / "figures")

    changed = index_by_key(run_relabel(tables, output_path, stores), "line_id")
    assert len(changed) == len(expected_changes) > 0
    for before, after in expected_changes:
        columns = ("distance_km", "rain_mm", "adjusted_profit", "label")
        expected = tuple(row[name] for name in columns for row in (before, after))
        assert changed[before["line_id"]][1:] == pytest.approx(expected)

    assert run_relabel(tables, output_path, stores).count() == 0
    profit_df = read_table(spark, output_path, key=["line_id"])
    assert_same_rows(profit_df, new_lines.select(["line_id", *schemas.PROFIT_FIGURES]))


def test_approx_lookup_demand_is_close_to_exact_counts(spark, odd_dir):
    lines = run_sql(SQL["shipped_lines"], odd_dir).to_pylist()
    demand = index_by_key(approx_lookup_demand(spark, odd_dir), "scope", "market")
    lines_by_scope = {("all", ""): lines}
    for row in lines:
        market = "Unknown" if row["market"] is None else row["market"]
        lines_by_scope.setdefault(("market", market), []).append(row)
    assert demand.keys() == lines_by_scope.keys()
    for scope, scope_lines in lines_by_scope.items():
        lookups = [
            (r["city_key"], r["country"], r["ordered_at"])
            for r in scope_lines
            if r["city_key"]
        ]
        places = {(city, country) for city, country, _ in lookups}
        place_days = {
            (city, country, ordered_at.date())
            for city, country, ordered_at in lookups
            if ordered_at
        }
        assert demand[scope].line_count == len(scope_lines)
        assert demand[scope][3:] == pytest.approx(
            (len(places), len(place_days)), rel=0.05, abs=2
        )


def test_lookup_demand_is_zero_for_empty_input(make_tables):
    tables = make_tables(order_lines=[])
    assert approx_lookup_demand(tables.spark, tables.folder).collect() == [
        ("all", "", 0, 0, 0)
    ]
