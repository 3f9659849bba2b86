"""Recovery tests: interrupt each job after a commit Spark has not yet checkpointed, then restart."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.model.trees import get_latest_model
from lanewise.queries.sql import load_statements
from lanewise.sources.tables import Tables
from lanewise.streaming.orders import DailyMarketProfit, GeocodeQueue, LabelOrders
from lanewise.streaming.scenarios import AssessScenarios
from lanewise.streaming.weather import RefreshWeather
from tests.comparison import assert_same_rows, run_sql
from tests.stopping import stopped_at

SQL = load_statements()


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def run_with_a_stop(tables, tmp_path):
    def run(make_job, table_name):
        input_dir = tmp_path / "arrivals"
        output_dir = str(tmp_path / "output")
        input_dir.mkdir()
        rows = pq.read_table(tables.path(table_name))
        pq.write_table(rows[::2], input_dir / "first.parquet")
        job = make_job(tables, output_dir)
        with stopped_at(job.result_name, after_commit=True):
            job.catch_up(str(input_dir))

        pq.write_table(rows[1::2], input_dir / "second.parquet")
        job = make_job(tables, output_dir)
        job.catch_up(str(input_dir), files_per_batch=1)
        assert job.result.tags()[-2:] == ["batch-0", "batch-1"]
        return job

    return run


def test_lines_are_labelled_exactly_once(run_with_a_stop, odd_dir):
    job = run_with_a_stop(LabelOrders, "order_lines")
    assert_same_rows(job.result.read(), run_sql(SQL["independent_labels"], odd_dir))


def test_daily_profit_counts_lines_exactly_once_and_quarantines_undated_lines(
    run_with_a_stop, odd_dir
):
    job = run_with_a_stop(DailyMarketProfit, "order_lines")
    assert_same_rows(job.result.read(), run_sql(SQL["daily_market_profit"], odd_dir))
    undated = run_sql(SQL["calendar_features"] + " WHERE ordered_at IS NULL", odd_dir)
    quarantined_df = job.table("undated_lines").read()
    assert_same_rows(quarantined_df.select("line_id"), undated.select(["line_id"]))


def test_places_are_queued_exactly_once(run_with_a_stop, odd_dir):
    job = run_with_a_stop(GeocodeQueue, "order_lines")
    backlog = run_sql(SQL["geocode_backlog"], odd_dir).drop_columns("line_count")
    assert_same_rows(job.result.read(), backlog)


def test_scenarios_are_assessed_or_rejected_exactly_once(
    run_with_a_stop, tables, odd_dir
):
    make_job = partial(AssessScenarios, model=get_latest_model(tables.saved_models))
    job = run_with_a_stop(make_job, "delivery_scenarios")
    assert_same_rows(job.result.read(), run_sql(SQL["assess_scenarios"], odd_dir))
    rejected = run_sql(SQL["validate_scenarios"] + " WHERE NOT accepted", odd_dir)
    columns = ["scenario_id", "errors"]
    assert_same_rows(
        job.table("rejected").read().select(columns), rejected.select(columns)
    )


def test_earliest_valid_response_is_kept_when_it_arrives_out_of_order(
    run_with_a_stop, odd_dir
):
    job = run_with_a_stop(RefreshWeather, "weather_replies")
    refreshed = run_sql(SQL["refresh_weather_store"], odd_dir).drop_columns("action")
    assert_same_rows(job.read(), refreshed)
    assert not list(Path(job.output).glob("_checkpoint*/state"))
