"""Distances between coordinates, and coordinates as join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.numbers import clamp, round_scaled

EARTH_RADIUS_KM = 6371.0
E4_SCALE = 10_000
COORDINATE_TOLERANCE_DEGREES = 1e-4


def haversine_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle distance between points given in degrees; null if any input is null."""

    def haversine(start: Column, end: Column) -> Column:
        return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2.0)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_angle = haversine(from_lat, to_lat) + cos_lat_product * haversine(
        from_lon, to_lon
    )
    has_coords = (
        from_lat.isNotNull()
        & from_lon.isNotNull()
        & to_lat.isNotNull()
        & to_lon.isNotNull()
    )
    return F.when(
        has_coords, 2 * F.asin(F.sqrt(clamp(hav_angle, 0.0, 1.0))) * EARTH_RADIUS_KM
    )


def opposite_hemispheres(lat: Column, other_lat: Column) -> Column:
    """Return true if the latitudes are in opposite hemispheres. The equator is in neither."""
    return F.signum(lat) * F.signum(other_lat) < 0


def is_same_point(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return true if latitude and longitude match within 1e-4 degrees; false if any is null."""
    lat_matches = F.abs(lat - other_lat) <= COORDINATE_TOLERANCE_DEGREES
    lon_matches = F.abs(lon - other_lon) <= COORDINATE_TOLERANCE_DEGREES
    return F.coalesce(lat_matches & lon_matches, F.lit(False))


def to_e4(degrees: Column) -> Column:
    """Convert degrees to integer ten-thousandths (E4), the weather store's key format."""
    return round_scaled(degrees, E4_SCALE).try_cast("long")


def from_e4(degrees_e4: Column) -> Column:
    return degrees_e4 / E4_SCALE
