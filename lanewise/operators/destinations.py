"""Resolve destination coordinates and route features for order lines.

Lines are first counted per raw destination. Country matching and geocoding then run once per
destination, and a single lookup joins the results back to the lines. When there are too many
destinations to broadcast, `build_direct_lookup` gives the same result without counting them.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions.geo import haversine_km, opposite_hemispheres
from lanewise.functions.numbers import flag, nan_to_null
from lanewise.functions.text import city_key, lookup_key, strip
from lanewise.operators.countries import with_canonical_country
from lanewise.operators.joins import (
    SkewSpec,
    fits_memory,
    lookup,
    lookup_by_frequency,
    same_names,
    split_by_keys,
)
from lanewise.operators.layout import (
    fits_broadcast,
    fits_one_task,
    split_generated_code,
)
from lanewise.schemas import PLACE_KEY
from lanewise.session import broadcast_bytes
from lanewise.sources.scratch import materialize, materialize_with_metrics
from lanewise.sources.tables import Tables

DESTINATION_KEY = ("city", "written_country", "region", "market")
COORDINATES = ("dest_lat", "dest_lon", "weather_lat", "weather_lon")
AREA_LEVELS = ("country", "region", "market")
# Points from these sources depend only on city and country, so other lines cannot override them.
FINAL_COORD_SOURCES = ("store", "country")

_CITY_COUNTRY_KEY = ("city", "country")
_CANONICAL_DESTINATION_KEY = (*_CITY_COUNTRY_KEY, "region", "market")
_RESOLVED_COLUMNS = ("country", "coord_source", *COORDINATES)
_STORED_BYTES_PER_DESTINATION = 32
# Estimates are summed over all country spellings, so each can tolerate a high relative error.
_ESTIMATE_ERROR = 0.15


class DirectLookup(NamedTuple):
    """An `attach_destinations` equivalent for the order lines, with their total row count."""

    locate: Callable[[DataFrame], DataFrame]
    line_count: int


def count_destinations(
    lines: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate `first_line_id` and `line_count` per raw destination, merging in `prior_counts`."""
    counts = lines.withColumnRenamed("country", "written_country").select(
        *DESTINATION_KEY,
        F.col("line_id").alias("first_line_id"),
        F.lit(1).alias("line_count"),
    )
    if prior_counts is not None:
        counts = counts.unionByName(prior_counts.select(*counts.columns))
    return counts.groupBy(*DESTINATION_KEY).agg(*_line_aggregates())


@cache
def place_keys() -> dict[str, Column]:
    """Return the geocode store join keys, derived from `city` and the canonical `country`."""
    return {"city_key": city_key("city"), "country_key": lookup_key("country")}


def with_point(
    df: DataFrame,
    geocode_store: DataFrame,
    geo_areas: DataFrame,
    levels: Sequence[str] = AREA_LEVELS,
    skew: SkewSpec | None = None,
    responses: DataFrame | None = None,
    broadcast_store: bool = False,
) -> DataFrame:
    """Add `point` as (lat, lon, source): the stored geocode, else the first centroid, else null.

    `responses` holds the best service response per place and overrides the store for those places.
    """
    stored = _filter_valid_coordinates(geocode_store).select(
        *PLACE_KEY, _point_struct("store").alias("_store")
    )
    df = lookup(df, stored, place_keys(), skew=skew, broadcast=broadcast_store)
    if responses is not None:
        service_point = F.when(
            F.col("outcome") == "ok", _point_struct("service")
        ).alias("point")
        fetched = responses.select(*PLACE_KEY, F.struct(service_point).alias("_asked"))
        point = F.when(F.col("_asked").isNull(), F.col("_store")).otherwise(
            F.col("_asked.point")
        )
        df = lookup(df, fetched, place_keys(), skew=skew).withColumn("_store", point)
        df = df.drop("_asked")
    candidate_cols = ["_store"]
    for level in levels:
        # Stripping is expensive, so skip it for rows that already have a point (most of them).
        is_unresolved = F.coalesce(*candidate_cols).isNull()
        area_name = (
            F.col(level) if level == "country" else F.when(is_unresolved, strip(level))
        )
        candidate_cols.append(f"_{level}")
        df = with_centroid(df, geo_areas, level, area_name, candidate_cols[-1])
    return df.withColumn("point", F.coalesce(*candidate_cols)).drop(*candidate_cols)


def with_centroid(
    df: DataFrame, geo_areas: DataFrame, level: str, area_name: Column, output_col: str
) -> DataFrame:
    """Add the centroid of the named country, region or market as (lat, lon, source), or null."""
    areas = _filter_valid_coordinates(geo_areas.filter(F.col("area_level") == level))
    centroids = areas.select("area_name", _point_struct(level).alias(output_col))
    return lookup(df, centroids, {"area_name": area_name})


def locate_destinations(lines: DataFrame, tables: Tables) -> DataFrame:
    """Return one geocoded row per city, canonical country, region and market."""
    located = _locate(count_destinations(lines), tables)
    aggregated = located.groupBy(*_CANONICAL_DESTINATION_KEY, "point").agg(
        *_line_aggregates()
    )
    coordinates = _destination_columns(F.col("point"))
    return aggregated.select(
        "first_line_id", *_CANONICAL_DESTINATION_KEY, "line_count", *coordinates
    )


def resolve_destinations(counts: DataFrame, tables: Tables) -> DataFrame:
    """Materialize the lookup table mapping each destination to its country and coordinates.

    All lines with the same city and country share one point: that of the region and market
    combination with the highest `first_line_id`. Weather is looked up at that point, falling back
    to the destination's own point if it is null.
    """
    choose_point = _choose_by_window if fits_one_task(counts) else _choose_by_aggregate
    located = choose_point(_locate(counts, tables))
    chosen_point = F.col("_chosen")
    resolved = located.select(
        *counts.columns,
        "country",
        *_destination_columns(chosen_point),
        F.coalesce(chosen_point["lat"], "point.lat").alias("weather_lat"),
        F.coalesce(chosen_point["lon"], "point.lon").alias("weather_lon"),
    )
    return materialize(resolved, "destinations")


def resolve_independently(counts: DataFrame, tables: Tables) -> DataFrame:
    """Like `resolve_destinations`, but each destination keeps its own geocoded point."""
    located = _locate(
        materialize(counts, "destination-counts"), tables, SkewSpec("first_line_id")
    )
    return materialize(expand_point(located), "destinations")


def attach_destinations(
    lines: DataFrame, destinations: DataFrame, row_id: str = "line_id"
) -> DataFrame:
    """Join the canonical `country` and coordinates from `resolve_destinations` onto each line."""
    raw_lines = lines.withColumnRenamed("country", "written_country")
    return lookup_by_frequency(
        raw_lines, destinations.drop("first_line_id"), DESTINATION_KEY, row_id
    )


def build_destination_lookup(
    destinations: DataFrame, tables: Tables
) -> Callable[[DataFrame], DataFrame]:
    """Return the cheapest `attach_destinations` equivalent for lines counted in `destinations`.

    A place has many spellings, so the destinations exceed the broadcast threshold long before the
    geocodes and country spellings do. While those fit, lines are joined to them directly, and only
    destinations whose point is overridden need a lookup entry. This avoids shuffling the lines.
    """
    default_lookup = partial(attach_destinations, destinations=destinations)
    if fits_broadcast(destinations.drop("first_line_id", "line_count")):
        return default_lookup
    if not _places_fit_memory(tables):
        return default_lookup
    spellings = destinations.groupBy("written_country").agg(
        F.min("country").alias("country")
    )
    spellings = materialize(spellings, "spellings")
    if not fits_broadcast(spellings):
        return default_lookup
    overrides = _find_destination_overrides(destinations, spellings, tables)
    return (
        partial(_attach_by_place, spellings, overrides, tables)
        if fits_broadcast(overrides)
        else default_lookup
    )


def build_direct_lookup(tables: Tables) -> DirectLookup | None:
    """Build a lookup that geocodes order lines without the full destinations table.

    Only places with neither a geocode nor a country centroid depend on other lines, so only their
    destinations are counted. Return None if the full table is preferable: either it is small
    enough to broadcast, or one of the tables this lookup needs to broadcast is too large.
    """
    lines = tables.order_lines.withColumnRenamed("country", "written_country")
    if fits_broadcast(lines) or not _places_fit_memory(tables):
        return None
    approx_destinations = F.approx_count_distinct(
        F.xxhash64(*DESTINATION_KEY), _ESTIMATE_ERROR
    )
    spelling_counts = lines.groupBy("written_country").agg(
        F.count("*").alias("lines"), approx_destinations.alias("destinations")
    )
    spelling_counts, totals = materialize_with_metrics(
        spelling_counts,
        "spelling-counts",
        lines=F.sum("lines"),
        destinations=F.sum("destinations"),
    )
    estimated_bytes = (totals["destinations"] or 0) * _STORED_BYTES_PER_DESTINATION
    if estimated_bytes <= broadcast_bytes(tables.spark):
        return None
    spellings = spelling_counts.selectExpr(
        "written_country", "written_country AS country"
    )
    spellings = with_canonical_country(spellings, tables.country_names).drop(
        "matched_by"
    )
    spellings = materialize(spellings, "spellings")
    if not fits_broadcast(spellings):
        return None

    tables_without_geocodes = tables.replace(
        geocode_store=tables.geocode_store.limit(0)
    )
    ambiguous = resolve_destinations(
        _count_ambiguous_destinations(lines, spellings, tables), tables_without_geocodes
    )
    overrides = _find_destination_overrides(
        ambiguous, spellings, tables_without_geocodes
    )
    if not fits_broadcast(overrides):
        return None
    return DirectLookup(
        partial(_attach_by_place, spellings, overrides, tables), totals["lines"]
    )


def expand_point(df: DataFrame, fallback: float | None = None) -> DataFrame:
    """Flatten the `point` struct from `with_point` into the columns `attach_destinations` adds."""
    lat, lon = (F.coalesce(f"point.{axis}", F.lit(fallback)) for axis in ("lat", "lon"))
    coordinates = {
        "dest_lat": lat,
        "dest_lon": lon,
        "weather_lat": lat,
        "weather_lon": lon,
    }
    return df.withColumns(
        {**coordinates, "coord_source": _coord_source(F.col("point"))}
    ).drop("point")


def with_route(df: DataFrame) -> DataFrame:
    """Add the distance from the warehouse to the destination, and the hemisphere features."""
    return df.withColumns(_route_columns())


def _destination_columns(point: Column) -> list[Column]:
    lat = point["lat"].alias("dest_lat")
    lon = point["lon"].alias("dest_lon")
    return [lat, lon, _coord_source(point).alias("coord_source")]


def _coord_source(point: Column) -> Column:
    return F.coalesce(point["source"], F.lit("none"))


@cache
def _route_columns() -> dict[str, Column]:
    origin_lat = nan_to_null("origin_lat")
    origin_lon = nan_to_null("origin_lon")
    dest_lat = F.col("dest_lat")
    distance = haversine_km(origin_lat, origin_lon, dest_lat, F.col("dest_lon"))
    return {
        "distance_km": F.coalesce(distance, F.lit(rules.DEFAULT_DISTANCE_KM)),
        "dest_lat_abs": F.abs(dest_lat),
        "cross_hemisphere": flag(opposite_hemispheres(origin_lat, dest_lat)),
    }


def _locate(
    counts: DataFrame, tables: Tables, skew: SkewSpec | None = None
) -> DataFrame:
    raw_destinations = counts.withColumn("country", F.col("written_country"))
    normalized = with_canonical_country(raw_destinations, tables.country_names)
    return with_point(normalized, tables.geocode_store, tables.geo_areas, skew=skew)


def _places_fit_memory(tables: Tables) -> bool:
    return fits_broadcast(tables.geo_areas) and fits_memory(
        tables.geocode_store, PLACE_KEY
    )


def _locate_independently(
    df: DataFrame, spellings: DataFrame, tables: Tables
) -> DataFrame:
    """Add each row's canonical country and coordinates, independently of other rows."""
    normalized = lookup(df, spellings, same_names("written_country"), null_is_key=True)
    located = with_point(
        normalized, tables.geocode_store, tables.geo_areas, broadcast_store=True
    )
    return split_generated_code(expand_point(located))


def _count_ambiguous_destinations(
    raw_lines: DataFrame, spellings: DataFrame, tables: Tables
) -> DataFrame:
    """Apply `count_destinations` to the places whose point depends on region and market."""
    centroids = with_centroid(
        spellings, tables.geo_areas, "country", F.col("country"), "centroid"
    )
    missing_centroid = centroids.filter("centroid IS NULL").select("written_country")
    candidates, _ = split_by_keys(
        raw_lines, materialize(missing_centroid, "spellings-without-centroid")
    )
    located = _locate_independently(candidates, spellings, tables).drop("country")
    ambiguous = located.filter(~F.col("coord_source").isin(*FINAL_COORD_SOURCES))
    ambiguous = ambiguous.withColumnRenamed("written_country", "country")
    return materialize(count_destinations(ambiguous), "destination-counts")


def _find_destination_overrides(
    destinations: DataFrame, spellings: DataFrame, tables: Tables
) -> DataFrame:
    """Return destinations whose resolved values (`_resolved`) differ from an independent lookup."""
    resolved_struct = F.struct(*_RESOLVED_COLUMNS)
    entries = destinations.select(*DESTINATION_KEY, resolved_struct.alias("_resolved"))
    overrides = _locate_independently(entries, spellings, tables).filter(
        ~F.col("_resolved").eqNullSafe(resolved_struct)
    )
    return materialize(overrides.select(*entries.columns), "moved-destinations")


def _attach_by_place(
    spellings: DataFrame, moved: DataFrame, tables: Tables, lines: DataFrame
) -> DataFrame:
    located = _locate_independently(
        lines.withColumnRenamed("country", "written_country"), spellings, tables
    )
    located = lookup(located, moved, same_names(*DESTINATION_KEY), null_is_key=True)
    override = F.col("_resolved")
    output_cols = {
        name: F.when(override.isNull(), F.col(name)).otherwise(override[name])
        for name in _RESOLVED_COLUMNS
    }
    return located.withColumns(output_cols).drop("_resolved")


def _choose_by_window(located: DataFrame) -> DataFrame:
    """Add the `_chosen` point for each row's city and country, using a single shuffle."""
    destination_window = Window.partitionBy(*_CANONICAL_DESTINATION_KEY)
    place_window = Window.partitionBy(*_CITY_COUNTRY_KEY)
    return (
        located.repartition(*_CITY_COUNTRY_KEY)
        .withColumn("_first_seen", F.min("first_line_id").over(destination_window))
        .withColumn("_chosen", F.max_by("point", "_first_seen").over(place_window))
    )


def _choose_by_aggregate(located: DataFrame) -> DataFrame:
    """Add the same `_chosen` point as `_choose_by_window`, for inputs of any size.

    Invalid spellings can skew the data, giving one place too many rows for a single task.
    """
    located = materialize(located, "located")
    is_final = _coord_source(F.col("point")).isin(*FINAL_COORD_SOURCES)
    unambiguous = located.filter(is_final)
    ambiguous = located.filter(~is_final)
    candidates = ambiguous.groupBy(*_CANONICAL_DESTINATION_KEY, "point").agg(
        *_line_aggregates()
    )
    chosen_points = candidates.groupBy(*_CITY_COUNTRY_KEY).agg(
        F.max_by("point", "first_line_id").alias("_chosen")
    )
    chosen_points = materialize(chosen_points, "chosen-points")
    skew = SkewSpec("first_line_id")
    ambiguous = lookup(
        ambiguous,
        chosen_points,
        same_names(*_CITY_COUNTRY_KEY),
        null_is_key=True,
        skew=skew,
    )
    return unambiguous.withColumn("_chosen", F.col("point")).unionByName(ambiguous)


def _line_aggregates() -> list[Column]:
    return [
        F.min("first_line_id").alias("first_line_id"),
        F.sum("line_count").alias("line_count"),
    ]


def _filter_valid_coordinates(places: DataFrame) -> DataFrame:
    return places.filter(
        "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"
    )


@cache
def _point_struct(source: str) -> Column:
    return F.struct("lat", "lon", F.lit(source).alias("source"))
