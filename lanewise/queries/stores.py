"""Queries for the geocode and weather stores: API responses, backlogs and updates."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import audit, geocode_store, replies, weather_store
from lanewise.operators.enrichment import Enrichment
from lanewise.plans import stores
from lanewise.plans.relabel import run_relabel
from lanewise.sources.scratch import scratch_path
from lanewise.sources.tables import Tables


def parse_geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated geocoding responses with their outcome and coordinates."""
    parsed_df = replies.parse_geocode_replies(Tables(spark, data_dir).geocode_replies)
    return parsed_df.drop("country").distinct()


def parse_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated weather responses with their outcome and reading."""
    return replies.parse_weather_replies(
        Tables(spark, data_dir).weather_replies
    ).distinct()


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order destinations without a resolved geocode, with their order line counts."""
    tables = Tables(spark, data_dir)
    places_df = geocode_store.extract_order_places(
        tables.order_lines, tables.country_names
    )
    backlog_df = geocode_store.find_backlog(
        places_df, tables.geocode_store, tables.geo_areas
    )
    return backlog_df.select("city_key", "country_key", "reason", "line_count")


def weather_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order (place, date) pairs without an observed reading, with their line counts."""
    tables = Tables(spark, data_dir)
    place_days_df = Enrichment(tables).place_days
    return weather_store.backlog(place_days_df, tables.weather_store)


def approx_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of geocode and weather lookups the order lines require."""
    tables = Tables(spark, data_dir)
    return audit.estimate_lookup_demand(tables.order_lines, tables.country_names)


def geocode_store_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocode store with each new place added at its country's centroid."""
    return stores.write_back_geocodes(Tables(spark, data_dir), _scratch_stores(spark))


def weather_store_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather store with climate estimates for orders that had no reading."""
    return stores.write_back_weather(Tables(spark, data_dir), _scratch_stores(spark))


def refresh_geocode_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocode store after merging in the logged responses."""
    return stores.refresh_geocodes(Tables(spark, data_dir), _scratch_stores(spark))


def refresh_weather_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather store after merging in the logged responses."""
    return stores.refresh_weather(Tables(spark, data_dir), _scratch_stores(spark))


def relabel_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new metrics for lines whose coordinates or weather change on refresh."""
    return run_relabel(Tables(spark, data_dir), scratch_path(spark, "profit-figures"))


def _scratch_stores(spark: SparkSession) -> stores.Stores:
    return stores.Stores(spark, scratch_path(spark, "stores"))
