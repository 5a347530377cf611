"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_008.7714


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether latitude and longitude are in range. Returns false, never null, for null and NaN inputs."""
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    )


def haversine_meters(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in meters using the haversine formula, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(
        f"CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL"
        f" THEN {2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D))) END"
    )


def to_ecef(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Convert a position to Earth-centered, Earth-fixed (ECEF) x, y and z in meters.

    Grids built on these coordinates need no special handling at the poles or the antimeridian.
    """
    return [
        expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))"),
        expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))"),
        expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    ]
