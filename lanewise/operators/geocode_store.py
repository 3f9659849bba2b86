"""Geocode store maintenance: find missing geocodes and upsert new coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.geo import is_same_point
from lanewise.functions.numbers import nan_to_null
from lanewise.functions.text import strip
from lanewise.operators.countries import with_canonical_country
from lanewise.operators.destinations import place_keys, with_centroid
from lanewise.operators.joins import lookup, outer_join, same_names
from lanewise.operators.replies import best_replies
from lanewise.schemas import PLACE_KEY


def extract_order_places(lines: DataFrame, country_names: DataFrame) -> DataFrame:
    """Extract the distinct destination places from raw order lines; see `aggregate_places`."""
    raw_places = lines.groupBy("city", "country").agg(F.count("*").alias("line_count"))
    return aggregate_places(with_canonical_country(raw_places, country_names))


def aggregate_places(
    destinations: DataFrame, count_cols: Sequence[str] = ("line_count",)
) -> DataFrame:
    """Group by store key, selecting a `city` and `country` to geocode and summing `count_cols`."""
    keyed = destinations.filter(strip("city") != "").withColumns(place_keys())
    return keyed.groupBy(*PLACE_KEY).agg(
        F.min(strip("city")).alias("city"),
        F.min("country").alias("country"),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def find_backlog(
    places: DataFrame, store: DataFrame, geo_areas: DataFrame
) -> DataFrame:
    """Return places to geocode: `absent` from the store, or `coarse` (at the country centroid)."""
    stored = store.select(*PLACE_KEY, _stored_point())
    joined = _with_country_centroid(
        lookup(places, stored, same_names(*PLACE_KEY)), geo_areas
    )
    reason = F.when(F.col("stored").isNull(), "absent").when(_is_coarse(), "coarse")
    return joined.select(*places.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def build_fallback_rows(
    places: DataFrame, store: DataFrame, geo_areas: DataFrame
) -> DataFrame:
    """Build rows for places missing from the store, using the country centroid if available."""
    new_places = places.join(store, list(PLACE_KEY), "left_anti")
    return _with_country_centroid(new_places, geo_areas).select(
        *PLACE_KEY, "centroid.lat", "centroid.lon"
    )


def with_fallback_rows(
    places: DataFrame, store: DataFrame, geo_areas: DataFrame
) -> DataFrame:
    """Return the full store after offline enrichment, with fallback rows flagged as `added`."""
    existing_rows = store.select(*PLACE_KEY, _stored_point()).select(
        *PLACE_KEY, "stored.*"
    )
    fallback_rows = build_fallback_rows(places, store, geo_areas).withColumn(
        "added", F.lit(True)
    )
    return existing_rows.withColumn("added", F.lit(False)).unionByName(fallback_rows)


def merge_replies(
    store: DataFrame, parsed_replies: DataFrame, geo_areas: DataFrame
) -> DataFrame:
    """Upsert fetched geocodes into the store and record the `action` taken for each place.

    Existing precise coordinates are `kept`. A successful geocode is `inserted` for a new place or
    overwrites a stored country centroid (`replaced`). A new place without a successful geocode
    gets its country's centroid as a `fallback`.
    """
    stored = store.select(*PLACE_KEY, _stored_point())
    joined = outer_join(stored, best_replies(parsed_replies, PLACE_KEY), PLACE_KEY)
    is_success = F.col("outcome") == "ok"
    action = (
        F.when(is_success & _is_coarse(), "replaced")
        .when(F.col("stored").isNotNull(), "kept")
        .when(is_success, "inserted")
        .otherwise("fallback")
    )

    def select_coordinate(axis: str) -> Column:
        return (
            F.when(F.col("action") == "kept", F.col(f"stored.{axis}"))
            .when(F.col("action") == "fallback", F.col(f"centroid.{axis}"))
            .otherwise(F.col(axis))
            .alias(axis)
        )

    classified = _with_country_centroid(joined, geo_areas).withColumn("action", action)
    return classified.select(
        *PLACE_KEY, select_coordinate("lat"), select_coordinate("lon"), "action"
    )


def _stored_point() -> Column:
    return F.struct(*(nan_to_null(axis).alias(axis) for axis in ("lat", "lon"))).alias(
        "stored"
    )


def _with_country_centroid(df: DataFrame, geo_areas: DataFrame) -> DataFrame:
    return with_centroid(df, geo_areas, "country", F.col("country"), "centroid")


def _is_coarse() -> Column:
    return is_same_point(
        *map(F.col, ("stored.lat", "stored.lon", "centroid.lat", "centroid.lon"))
    )
