"""Reports on penalty-adjusted profitability and input data quality."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import audit, profit_reports, weather
from lanewise.operators.enrichment import Enrichment
from lanewise.sources.tables import Tables


def market_mode_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit by market and shipping mode after distance, weather and tariff penalties."""
    return profit_reports.market_mode_profitability(
        _build_labelled_lines(spark, data_dir)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable and unprofitable lines."""
    return profit_reports.class_balance(_build_labelled_lines(spark, data_dir))


def hidden_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booked profits that become losses after penalties, by country and main cause."""
    return profit_reports.hidden_losses(_build_labelled_lines(spark, data_dir))


def order_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's adjusted profit and the loss from its unprofitable lines."""
    return profit_reports.order_profitability(_build_labelled_lines(spark, data_dir))


def worst_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warehouse-to-city lanes with the largest losses in each country."""
    return profit_reports.worst_lanes(_build_labelled_lines(spark, data_dir))


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly profitability per market, with a rolling three-month profitable share."""
    return profit_reports.monthly_profit_trend(_build_labelled_lines(spark, data_dir))


def fuel_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable lines per shipping mode at alternative fuel prices."""
    return profit_reports.fuel_price_sensitivity(_build_labelled_lines(spark, data_dir))


def fastest_profitable_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest shipping mode at which each line would have been profitable."""
    return profit_reports.fastest_profitable_mode(
        _build_labelled_lines(spark, data_dir)
    )


def order_year_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel each line using the economic data for its order year."""
    tables = Tables(spark, data_dir)
    return profit_reports.relabel_by_order_year(Enrichment(tables).labelled, tables)


def order_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the order lines that enrichment would mask with defaults."""
    tables = Tables(spark, data_dir)
    return audit.audit_lines(tables.order_lines, tables.country_names)


def fallback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines per country use lookup matches and how many use fallback values."""
    tables = Tables(spark, data_dir)
    return audit.fallback_coverage(
        Enrichment(tables).with_weather, tables.country_stats
    )


def climate_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the climate estimates against stored weather readings."""
    return weather.estimate_error(Tables(spark, data_dir).weather_store)


def _build_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Enrichment(Tables(spark, data_dir)).labelled
