"""Country statistics, fuel prices, freight features, penalties and the profit label."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions import pricing
from lanewise.functions.numbers import flag, nan_to_null
from lanewise.operators.joins import lookup
from lanewise.sources.tables import Tables


def with_country_stats(
    df: DataFrame, country_stats: DataFrame, year: int | Column
) -> DataFrame:
    """Add indicators for the canonical `country` in the year's period (historical or current).

    A country with no row for that period gets the period's defaults, never the other period's row.
    """

    def select_by_period(historical: object, current: object) -> Column:
        if isinstance(year, int):
            return F.lit(historical if year <= rules.HISTORY_YEAR else current)
        return F.when(year <= rules.HISTORY_YEAR, historical).otherwise(current)

    stats_year = select_by_period(rules.HISTORY_YEAR, rules.CURRENT_YEAR)
    df = lookup(
        df, country_stats, {"country": F.col("country"), "stats_year": stats_year}
    )
    historical_defaults = rules.DEFAULT_COUNTRY_STATS[rules.HISTORY_YEAR]._asdict()
    current_defaults = rules.DEFAULT_COUNTRY_STATS[rules.CURRENT_YEAR]._asdict()
    stats = {
        name: F.coalesce(
            name, select_by_period(historical_defaults[name], current_defaults[name])
        )
        for name in rules.CountryStats._fields
    }
    return df.withColumns(
        {
            **stats,
            "gdp_x_lpi": stats["gdp_ppp"] * stats["lpi"],
            "inflation_risk": flag(stats["inflation"] > rules.HIGH_INFLATION_PCT),
        }
    )


def with_fuel_price(df: DataFrame, tables: Tables, year: int | Column) -> DataFrame:
    """Add `fuel_price`: the `order_month` price for historical years, otherwise a flat price."""
    if isinstance(year, int) and year > rules.HISTORY_YEAR:
        return df.withColumn("fuel_price", F.lit(rules.CURRENT_FUEL_PRICE))
    prices = tables.fuel_prices.withColumnRenamed("price", "fuel_price")
    df = lookup(
        df, prices, {"price_year": F.lit(year), "price_month": F.col("order_month")}
    )
    current_price = F.when(F.lit(year) > rules.HISTORY_YEAR, rules.CURRENT_FUEL_PRICE)
    return df.withColumn(
        "fuel_price",
        F.coalesce(current_price, "fuel_price", F.lit(rules.BASE_FUEL_PRICE)),
    )


def with_freight_features(df: DataFrame) -> DataFrame:
    """Add the net value, the shipping terms and the per-kilometre features.

    A missing price or discount defaults to 0. Quantity and distance are clamped to a minimum of 1.
    """
    return df.withColumns(_freight_columns())


def with_tariff(
    df: DataFrame, goods_value: str = "item_total", origin_zone: str = rules.ORIGIN_ZONE
) -> DataFrame:
    """Add `free_trade`, the category's `tariff_rate` and the `tariff_penalty` on the goods."""
    return df.withColumns(_tariff_columns(goods_value, origin_zone))


def with_penalties(
    df: DataFrame, goods_value: str = "item_total", origin_zone: str = rules.ORIGIN_ZONE
) -> DataFrame:
    """Add the distance, weather and tariff penalties and their total."""
    return with_tariff(df, goods_value, origin_zone).withColumns(_penalty_columns())


def with_label(lines: DataFrame) -> DataFrame:
    """Add `adjusted_profit` (booked profit minus penalties) and the `label` derived from it."""
    profit = _profit_after_penalties(F.col("distance_penalty"))
    return lines.withColumns(
        {"adjusted_profit": profit, "label": pricing.profit_label(profit)}
    )


def adjusted_profit_at(fuel_price: Column, ship_multiplier: Column) -> Column:
    """Recompute a labelled line's adjusted profit for a different fuel price or shipping mode."""
    distance_penalty = pricing.distance_penalty(
        F.col("distance_km"), fuel_price, ship_multiplier
    )
    return _profit_after_penalties(distance_penalty)


def _profit_after_penalties(distance_penalty: Column) -> Column:
    booked_profit = nan_to_null("order_profit")
    return (
        booked_profit
        - distance_penalty
        - F.col("weather_penalty")
        - F.col("tariff_penalty")
    )


@cache
def _freight_columns() -> dict[str, Column]:
    price = F.coalesce(nan_to_null("unit_price"), F.lit(0.0))
    discount = F.coalesce(nan_to_null("discount_rate"), F.lit(0.0))
    quantity = F.greatest("quantity", F.lit(1))
    distance = F.greatest("distance_km", F.lit(1.0))
    fuel_price = F.col("fuel_price")
    net_value = price * quantity * (1 - discount)
    multiplier = pricing.ship_multiplier(F.col("shipping_mode"))
    return {
        "net_value": net_value,
        "price_per_km": net_value / distance,
        "discount_x_qty": discount * quantity,
        "fuel_x_distance": (fuel_price / rules.BASE_FUEL_PRICE) * (distance / 1000),
        "ship_multiplier": multiplier,
        "ship_sla_rank": pricing.ship_sla_rank(F.col("shipping_mode")),
        "ship_cost_per_km": multiplier * fuel_price / distance,
    }


@cache
def _tariff_columns(goods_value: str, origin_zone: str) -> dict[str, Column]:
    free_trade = pricing.is_free_trade(F.col("tariff_zone"), origin_zone)
    rate = pricing.tariff_rate(F.col("category"))
    penalty = pricing.tariff_penalty(
        nan_to_null(goods_value), rate, F.col("lpi"), free_trade
    )
    return {"free_trade": free_trade, "tariff_rate": rate, "tariff_penalty": penalty}


@cache
def _penalty_columns() -> dict[str, Column]:
    distance_penalty = pricing.distance_penalty(
        F.col("distance_km"), F.col("fuel_price"), F.col("ship_multiplier")
    )
    weather_penalty = pricing.weather_penalty(F.col("rain_mm"))
    return {
        "distance_penalty": distance_penalty,
        "weather_penalty": weather_penalty,
        "total_penalty": distance_penalty + weather_penalty + F.col("tariff_penalty"),
    }
