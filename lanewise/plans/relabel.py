"""Update stored profit figures after fetching new geocodes and weather data."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.destinations import (
    COORDINATES,
    DESTINATION_KEY,
    attach_destinations,
    resolve_destinations,
)
from lanewise.operators.enrichment import Enrichment, build_destinations, with_calendar
from lanewise.operators.joins import lookup, same_names
from lanewise.operators.layout import split_generated_code
from lanewise.operators.weather import point_keys
from lanewise.plans.stores import Stores, refresh_geocodes, refresh_weather
from lanewise.schemas import PLACE_DAY_KEY, PROFIT_FIGURES
from lanewise.session import run_concurrently
from lanewise.sources.scratch import materialize, materialize_with_metrics, scratch_path
from lanewise.sources.tables import Tables
from lanewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_LOOKUP_COLUMNS = ("dest_lat", "dest_lon", "temp_c", "rain_mm")
_REPORT_COLUMNS = ("distance_km", "rain_mm", "adjusted_profit", "label")


def run_relabel(tables: Tables, output: str, stores: Stores | None = None) -> DataFrame:
    """Apply the logged replies, upsert the changed lines into `output`, and return those lines.

    `output` holds `line_id` and the profit figures. If it does not exist, it is initialized using
    the current stores. The refreshed stores are saved to `stores` last, so a run interrupted
    before the upsert detects the same changes on retry.
    """
    spark = tables.spark
    tables = stores.apply_to(tables) if stores else tables
    old = Enrichment(tables, destinations=build_destinations(tables))
    profit_table = VersionedTable(spark, output, key=["line_id"])
    staged_stores = Stores(spark, scratch_path(spark, "refreshed-stores"))

    def initialize_output() -> None:
        if not profit_table.exists():
            profit_table.replace(old.labelled.select("line_id", *PROFIT_FIGURES))

    refresh_jobs = [
        partial(job, old.tables, staged_stores)
        for job in (refresh_geocodes, refresh_weather)
    ]
    *_, weather = run_concurrently(spark, [initialize_output, *refresh_jobs])

    weather_updates = weather.filter("action != 'kept'")
    differences = _find_changed_lines(
        old, staged_stores.apply_to(old.tables), weather_updates
    )
    changed, counts = materialize_with_metrics(
        differences, "changed-lines", lines=F.count("*")
    )
    profit_table.upsert(
        changed.select("line_id", *(f"new.{name}" for name in PROFIT_FIGURES))
    )
    logger.info("Updated %d lines", counts["lines"])
    if stores:
        stores.geocodes.replace(staged_stores.geocodes.read())
        stores.weather.replace(staged_stores.weather.read())
    report_exprs = (
        f"{version}.{name} AS {version}_{name}"
        for name in _REPORT_COLUMNS
        for version in ("old", "new")
    )
    return changed.selectExpr("line_id", *report_exprs)


def _find_changed_lines(
    old: Enrichment, new_tables: Tables, weather_updates: DataFrame
) -> DataFrame:
    """Return lines whose coordinates or weather changed, with figures in `old` and `new` structs.

    The old figures are carried through the second enrichment to avoid a self-join on order lines.
    """
    figures = F.struct(
        *dict.fromkeys([*_LOOKUP_COLUMNS, *_REPORT_COLUMNS, *PROFIT_FIGURES])
    )
    counts = old.destinations.select(*DESTINATION_KEY, "first_line_id", "line_count")
    new = Enrichment(new_tables, destinations=resolve_destinations(counts, new_tables))
    affected = _find_affected_lines(old, new.destinations, weather_updates)
    before = old.label_located(affected).select(*affected.columns, figures.alias("old"))
    coords_changed = F.col("_moved_to").isNotNull()
    new_coords = {
        n: F.when(coords_changed, F.col("_moved_to")[n]).otherwise(F.col(n))
        for n in COORDINATES
    }
    after = new.label_located(before.withColumns(new_coords))
    is_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM {name}" for name in _LOOKUP_COLUMNS
    )
    # Use explode instead of a filter: predicate pushdown would duplicate the upstream expressions.
    figures_if_changed = F.explode(F.when(F.expr(is_changed), F.array(figures)))
    changed = after.select("line_id", "old", figures_if_changed.alias("new"))
    fields_to_drop = [name for name in _LOOKUP_COLUMNS if name not in _REPORT_COLUMNS]
    return changed.withColumns(
        {n: F.col(n).dropFields(*fields_to_drop) for n in ("old", "new")}
    )


def _find_affected_lines(
    old: Enrichment, new_destinations: DataFrame, weather_updates: DataFrame
) -> DataFrame:
    """Return the lines that can change: those with new coordinates (`_moved_to`) or weather."""
    coordinates = F.struct(*COORDINATES)
    join_keys = same_names(*DESTINATION_KEY)
    new_coords = new_destinations.select(
        *DESTINATION_KEY, coordinates.alias("_moved_to")
    )
    joined = lookup(old.destinations, new_coords, join_keys, null_is_key=True)
    coords_if_changed = F.when(
        ~coordinates.eqNullSafe(F.col("_moved_to")), F.col("_moved_to")
    )
    joined = materialize(
        joined.withColumn("_moved_to", coords_if_changed), "compared-destinations"
    )
    lines = with_calendar(attach_destinations(old.tables.order_lines, joined))

    updated_days = materialize(
        weather_updates.select(*PLACE_DAY_KEY, F.lit(True).alias("_new_day")),
        "new-days",
    )
    weather_join_keys = {**point_keys(), "obs_date": F.col("order_date")}
    flagged_lines = lookup(
        split_generated_code(lines),
        updated_days,
        weather_join_keys,
        skew=old.weather_skew,
    )
    return flagged_lines.filter("_new_day OR _moved_to IS NOT NULL").drop("_new_day")
