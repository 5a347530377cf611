"""Web Mercator map tiles and quadkeys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    conv,
    expr,
    floor,
    greatest,
    least,
    lit,
    pi,
    radians,
    signum,
    tan,
    translate,
)

SPEED_TILE_ZOOM = 16
SPEED_TILES_PER_SIDE = 2**SPEED_TILE_ZOOM


def mercator_x(lon: Column) -> Column:
    """Project a longitude to normalized Web Mercator x, from 0 in the west to 1 in the east."""
    return (lon + 180) / 360


def mercator_y(lat: Column) -> Column:
    """Project a latitude to normalized Web Mercator y, increasing southward. Falls outside 0..1 near the poles."""
    # Apply asinh to the absolute value because Spark's log-based implementation fails for large negative inputs.
    tan_lat = tan(radians(lat))
    return (1 - signum(lat) * asinh(F.abs(tan_lat)) / pi()) / 2


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``low..high``."""
    return least(greatest(value, lit(low)), lit(high))


def lat_lon_to_tile(
    zoom: int = SPEED_TILE_ZOOM, lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return the ``x`` and ``y`` indices of the map tile that contains a position."""
    tiles_per_side = 2**zoom
    normalized_coords = {"x": mercator_x(col(lon)), "y": mercator_y(col(lat))}
    return {
        axis: floor(clamp(coord * tiles_per_side, 0, tiles_per_side - 1)).cast("int")
        for axis, coord in normalized_coords.items()
    }


def is_speed_tile_quadkey(quadkey_col: str = "quadkey") -> Column:
    """Check whether a quadkey identifies a tile at zoom 16, the level at which speed data is published."""
    return col(quadkey_col).rlike(rf"^[0-3]{{{SPEED_TILE_ZOOM}}}\z")


def quadkey(x: str = "x", y: str = "y") -> Column:
    """Return the quadkey of a zoom-16 map tile.

    Each digit is an x bit plus twice a y bit, so the binary representations can be added as decimal numbers.
    """
    return expr(
        f"lpad(string(bigint(bin({x})) + 2 * bigint(bin({y}))), {SPEED_TILE_ZOOM}, '0')"
    )


def quadkey_to_tile(quadkey_col: str = "quadkey") -> dict[str, Column]:
    """Decode a quadkey into its tile's ``x`` and ``y`` indices."""
    axis_bits = {"x": "0101", "y": "0011"}
    return {
        axis: conv(translate(quadkey_col, "0123", bits), 2, 10).cast("int")
        for axis, bits in axis_bits.items()
    }


def speed_tile_centroid() -> dict[str, Column]:
    """Return the centroid ``lat`` and ``lon`` of the zoom-16 map tile given by the ``x`` and ``y`` columns."""
    north, south = (
        f"degrees(atan(sinh(pi() * (1 - 2 * ({tile_y}) / {SPEED_TILES_PER_SIDE}))))"
        for tile_y in ("y", "y + 1")
    )
    return {
        "lat": expr(f"({north} + {south}) / 2"),
        "lon": expr(f"(x + 0.5D) / {SPEED_TILES_PER_SIDE} * 360 - 180"),
    }
