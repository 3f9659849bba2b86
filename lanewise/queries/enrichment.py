"""Order line enrichment queries for the full pipeline and for individual feature groups."""

from pyspark.sql import DataFrame, SparkSession

from lanewise import rules, schemas
from lanewise.operators import countries, destinations, economics, medians, weather
from lanewise.operators.enrichment import Enrichment, with_calendar
from lanewise.plans.enrich import OrderSource, run_enrichment
from lanewise.plans.live import Services, fetch_missing
from lanewise.plans.stores import Stores
from lanewise.sources.enriched import read_enriched
from lanewise.sources.orders import Format
from lanewise.sources.scratch import scratch_path
from lanewise.sources.tables import Tables

TRIAL_LINES = 1000


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table and save new places and weather estimates."""
    return _enrich_and_read(
        spark, data_dir, stores=Stores(spark, scratch_path(spark, "stores"))
    )


def enrich_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table using current country statistics and fuel prices."""
    return _enrich_and_read(spark, data_dir, mode="current")


def enrich_orders_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table after fetching missing store entries from the recorded services."""
    tables = Tables(spark, data_dir)
    stores = Stores(spark, scratch_path(spark, "stores"))
    fetch_missing(tables.order_lines, tables, stores, Services.recorded(tables))
    return _enrich_and_read(spark, data_dir, stores=stores)


def enrich_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the first `TRIAL_LINES` lines as a smoke test."""
    return _enrich_and_read(spark, data_dir, limit=TRIAL_LINES)


def enriched_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as gzipped CSV and read it back as the training job would."""
    return _enrich_and_read(spark, data_dir, output_format="csv", compression="gzip")


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's canonical country and the dictionary tier that matched it."""
    return _with_countries(Tables(spark, data_dir)).select(
        "line_id", "country", "matched_by"
    )


def fuzzy_country_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelt country names with their fuzzy match, if any."""
    tables = Tables(spark, data_dir)
    return countries.fuzzy_matches(tables.order_lines, tables.country_names)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order timestamp and its month, quarter, weekday and season features."""
    return with_calendar(Tables(spark, data_dir).order_lines).select(
        "line_id",
        "ordered_at",
        "order_month",
        "order_quarter",
        "order_day_of_week",
        "is_weekend_order",
        "is_peak_season",
    )


def locate_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and coordinate source of each distinct destination."""
    tables = Tables(spark, data_dir)
    return destinations.locate_destinations(tables.order_lines, tables)


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's destination, distance from the warehouse and hemisphere features."""
    return Enrichment(Tables(spark, data_dir)).routed.select(
        "line_id",
        "dest_lat",
        "dest_lon",
        "coord_source",
        "distance_km",
        "dest_lat_abs",
        "cross_hemisphere",
    )


def climate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and rainfall by month for each place in the geocode store."""
    return weather.monthly_climate(Tables(spark, data_dir).geocode_store)


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather at each line's destination on its order date."""
    return Enrichment(Tables(spark, data_dir)).with_weather.select(
        "line_id", "temp_c", "rain_mm", "weather_source", "is_cold", "is_heavy_rain"
    )


def economic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's country indicators and the fuel price for its order month."""
    tables = Tables(spark, data_dir)
    lines = with_calendar(_with_country_stats(tables))
    return economics.with_fuel_price(lines, tables, rules.HISTORY_YEAR).select(
        "line_id",
        *rules.CountryStats._fields,
        "fuel_price",
        "gdp_x_lpi",
        "inflation_risk"
    )


def price_freight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's net value, shipping terms and per-kilometre features."""
    tables = Tables(spark, data_dir)
    lines = economics.with_fuel_price(
        Enrichment(tables).routed, tables, rules.HISTORY_YEAR
    )
    return economics.with_freight_features(lines).select(
        "line_id",
        "net_value",
        "price_per_km",
        "discount_x_qty",
        "fuel_x_distance",
        "ship_multiplier",
        "ship_sla_rank",
        "ship_cost_per_km",
    )


def line_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tariff for each line."""
    return economics.with_tariff(_with_country_stats(Tables(spark, data_dir))).select(
        "line_id", "tariff_zone", "free_trade", "tariff_rate", "tariff_penalty"
    )


def profit_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's penalties, adjusted profit and label."""
    return Enrichment(Tables(spark, data_dir)).labelled.select(
        "line_id", *schemas.PROFIT_FIGURES
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with exact medians computed over all lines."""
    enrichment = Enrichment(Tables(spark, data_dir))
    lines = enrichment.routed.withColumn(
        "filled_count", medians.count_missing_per_row([*enrichment.medians])
    )
    imputed = medians.impute_missing(
        lines, schemas.IMPUTED_FEATURES, enrichment.medians
    )
    return imputed.select("line_id", *schemas.IMPUTED_FEATURES, "filled_count")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and exact missing-value counts for the imputed features."""
    routed = Enrichment(Tables(spark, data_dir)).routed
    return medians.approximate_medians(routed, schemas.IMPUTED_FEATURES)


def _enrich_and_read(
    spark: SparkSession,
    data_dir: str,
    mode: str = "train",
    limit: int | None = None,
    output_format: Format = "parquet",
    compression: str | None = None,
    stores: Stores | None = None,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "enriched")
    source = OrderSource(tables.path("order_lines"), limit=limit)
    write_options = {"output_format": output_format, "compression": compression}
    run_enrichment(source, tables, output, mode, stores=stores, **write_options)
    return read_enriched(spark, output, output_format)


def _with_countries(tables: Tables) -> DataFrame:
    return countries.with_line_country(tables.order_lines, tables.country_names)


def _with_country_stats(tables: Tables) -> DataFrame:
    lines = _with_countries(tables)
    return economics.with_country_stats(lines, tables.country_stats, rules.HISTORY_YEAR)
