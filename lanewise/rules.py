"""Business constants for penalty calculations and default values for missing data."""

from typing import NamedTuple

UNKNOWN = "Unknown"

# Freight cost multiplier per shipping mode, fastest first. A mode's position is its service rank.
SHIPPING_MODES = {
    "Same Day": 3.0,
    "First Class": 2.0,
    "Second Class": 1.2,
    "Standard Class": 1.0,
}
DEFAULT_SHIPPING_MODE = "Standard Class"

# Tariff rate per product category, as a fraction of the goods' value.
TARIFF_RATES = {
    "Electronics": 0.0,
    "Computers": 0.0,
    "Clothing": 0.12,
    "Furniture": 0.10,
    "Sporting": 0.08,
}
DEFAULT_TARIFF_RATE = 0.05

# Tariff-free destination zones for each origin zone.
FREE_TRADE_ZONES = {"US_TERRITORY": ("NAFTA", "USMCA", "US_TERRITORY"), "EU": ("EU",)}
ORIGIN_ZONE = "US_TERRITORY"

# The tariff increases by the surcharge rate for each point the logistics index is below the norm.
LOGISTICS_NORM = 3.0
LOGISTICS_SURCHARGE = 0.02

# Rainfall above this threshold (mm) incurs the flat weather penalty.
WET_DAY_MM = 5.0
WEATHER_PENALTY = 2.0
HEAVY_RAIN_MM = 10.0

# Defaults for missing weather. In the store, this pair is also the sentinel for "no reading".
DEFAULT_TEMP_C = 15.0
DEFAULT_RAIN_MM = 0.0

DEFAULT_DISTANCE_KM = 5000.0
MIN_UNIT_PRICE = 0.01
HIGH_INFLATION_PCT = 5.0
PEAK_MONTHS = (10, 11, 12, 1)

# Economic reference years for pricing historical orders and planned deliveries, respectively.
HISTORY_YEAR = 2018
CURRENT_YEAR = 2026

# Dollars per barrel. At the base price, 1000 km of standard freight costs one unit of profit.
BASE_FUEL_PRICE = 60.0
CURRENT_FUEL_PRICE = 82.0


class CountryStats(NamedTuple):
    gdp_ppp: float
    lpi: float
    inflation: float
    tariff_zone: str


# Fallback statistics for countries with no row for the reference year.
DEFAULT_COUNTRY_STATS = {
    HISTORY_YEAR: CountryStats(15000.0, 2.8, 3.0, "WTO"),
    CURRENT_YEAR: CountryStats(25000.0, 3.2, 3.5, "WTO"),
}

DEFAULT_THRESHOLD = 0.5
DEFAULT_SEED = 42
