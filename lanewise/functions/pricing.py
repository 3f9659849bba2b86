"""Column expressions for shipment costs and profitability."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions.numbers import flag


def ship_multiplier(mode: Column) -> Column:
    """Return the cost multiplier relative to standard freight. Unknown modes default to standard."""
    return _map_values(
        mode, rules.SHIPPING_MODES, rules.SHIPPING_MODES[rules.DEFAULT_SHIPPING_MODE]
    )


def ship_sla_rank(mode: Column) -> Column:
    """Rank the shipping mode from 0 (fastest) to 3 (standard freight and unknown modes)."""
    ranks = {name: rank for rank, name in enumerate(rules.SHIPPING_MODES)}
    return _map_values(mode, ranks, ranks[rules.DEFAULT_SHIPPING_MODE])


def tariff_rate(category: Column) -> Column:
    return _map_values(category, rules.TARIFF_RATES, rules.DEFAULT_TARIFF_RATE)


def is_free_trade(tariff_zone: Column, origin_zone: str) -> Column:
    return tariff_zone.isin(list(rules.FREE_TRADE_ZONES.get(origin_zone, ())))


def tariff_penalty(
    goods_value: Column, rate: Column, lpi: Column, free_trade: Column
) -> Column:
    """Return the tariff plus a low-LPI surcharge; 0 under free trade, even for a null value."""
    surcharge = F.greatest(
        (rules.LOGISTICS_NORM - lpi) * rules.LOGISTICS_SURCHARGE, F.lit(0.0)
    )
    return F.when(free_trade, 0.0).otherwise(goods_value * rate * (1 + surcharge))


def distance_penalty(
    distance_km: Column, fuel_price: Column, multiplier: Column
) -> Column:
    return (distance_km / 1000) * (fuel_price / rules.BASE_FUEL_PRICE) * multiplier


def is_wet(rain_mm: Column) -> Column:
    return rain_mm > rules.WET_DAY_MM


def weather_penalty(rain_mm: Column) -> Column:
    return F.when(is_wet(rain_mm), rules.WEATHER_PENALTY).otherwise(0.0)


def profit_label(adjusted_profit: Column) -> Column:
    """Return 1 if the order line at least breaks even, or 0 if its profit is negative or null."""
    return flag(adjusted_profit >= 0)


def _map_values(
    key_col: Column, mapping: Mapping[str, float], default: float
) -> Column:
    """Map keys to values by exact match, using a single CASE expression."""
    (first_key, first_value), *remaining = mapping.items()
    case_expr = F.when(key_col == first_key, first_value)
    for key, value in remaining:
        case_expr = case_expr.when(key_col == key, value)
    return case_expr.otherwise(default)
