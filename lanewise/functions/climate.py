"""Rough climate estimates from latitude and month, used to impute missing weather readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise import rules

TROPICS_END, SUBTROPICS_END = 15, 30


def by_latitude_band(
    lat: Column, tropical: object, subtropical: object, temperate: object
) -> Column:
    """Select one of three values based on absolute latitude."""
    abs_lat = F.abs(lat)
    return (
        F.when(abs_lat < TROPICS_END, tropical)
        .when(abs_lat < SUBTROPICS_END, subtropical)
        .otherwise(temperate)
    )


def seasonal_temp_c(lat: Column, month: Column) -> Column:
    """Estimate temperature, which is lower and more seasonal towards the poles.

    It peaks in July in the northern hemisphere and January in the southern.
    """
    abs_lat = F.abs(lat)
    yearly_mean = F.greatest(28 - 0.42 * abs_lat, F.lit(-2.0))
    amplitude = F.least(2 + 0.22 * abs_lat, F.lit(18.0))
    return yearly_mean + amplitude * _seasonal_factor(lat, month, northern_peak=7)


def seasonal_rain_mm(lat: Column, month: Column) -> Column:
    """Estimate rainfall, which is higher towards the equator.

    It peaks in August in the northern hemisphere and February in the southern.
    """
    yearly_mean = by_latitude_band(lat, 5.5, 3.0, 1.4)
    amplitude = by_latitude_band(lat, 2.5, 1.8, 1.0)
    return yearly_mean + amplitude * _seasonal_factor(lat, month, northern_peak=8)


def is_missing_weather_sentinel(temp_c: Column, rain_mm: Column) -> Column:
    """Return true for the pair of sentinel values that marks a missing reading."""
    return (temp_c == rules.DEFAULT_TEMP_C) & (rain_mm == rules.DEFAULT_RAIN_MM)


def _seasonal_factor(lat: Column, month: Column, northern_peak: int) -> Column:
    """Return a factor from 1 in the peak month to -1 six months later, or null for null input."""
    peak_month = F.when(lat >= 0, northern_peak).when(lat < 0, northern_peak - 6)
    return F.cos((month - peak_month) * 2 * math.pi / 12)
