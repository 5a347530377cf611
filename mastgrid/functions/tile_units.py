"""Integer coordinates for vector tiles. Each tile spans 0 to 4096, with y increasing southward."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from mastgrid.functions.webmap import clamp, mercator_x, mercator_y

EXTENT = 4096
BUFFER = 256

# Tile units per screen pixel for a 256-pixel map tile.
UNITS_PER_PIXEL = 16


def mercator_bounds(polygon: str = "geom") -> dict[str, Column]:
    """Return a polygon's ``west``, ``north``, ``east`` and ``south`` bounds in normalized Web Mercator coordinates."""
    x_min, x_max = (
        mercator_x(clamp(col(f"{polygon}.x{bound}"), -360, 360))
        for bound in ("min", "max")
    )
    y_min, y_max = (
        mercator_y(clamp(col(f"{polygon}.y{bound}"), -90, 90))
        for bound in ("max", "min")
    )
    return {"west": x_min, "north": y_min, "east": x_max, "south": y_max}


def to_world_units(normalized_coord: str) -> Column:
    """Convert a normalized Web Mercator coordinate to world units from the map origin at the row's ``zoom``."""
    return expr(f"floor({normalized_coord} * shiftleft({EXTENT}L, zoom) + 0.5D)")


def explode_tile_range(low: str, high: str) -> Column:
    """Generate a row for each tile index along one axis whose buffered extent may overlap a range of world units."""
    first_tile, last_tile = (
        f"int(least(greatest(floor(({bound}) / {EXTENT}), 0), shiftleft(1, zoom) - 1))"
        for bound in (f"{low} - {BUFFER}", f"{high} + {BUFFER} - 1")
    )
    return expr(f"explode(sequence({first_tile}, {last_tile}))")


def to_tile_units(world_coord: str, tile_index: str) -> Column:
    """Convert world units to tile-local units, clamped to the tile's buffered extent."""
    return expr(
        f"int(least(greatest({world_coord} - {tile_index} * {EXTENT}L, -{BUFFER}), {EXTENT + BUFFER}))"
    )
