"""Transformations for speed tiles and other polygon tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    raise_error,
    sequence,
    when,
)

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.geometry import (
    WKT_PREFIX,
    intersects_box,
    parse_rectangle_corners,
    polygon_from_wkt,
    rectangle,
)
from mastgrid.functions.webmap import (
    SPEED_TILES_PER_SIDE,
    is_speed_tile_quadkey,
    quadkey_to_tile,
)
from mastgrid.operators.containment import PreparedShapes
from mastgrid.regions import BBox, Country
from mastgrid.schemas import POSITION_COLS

ZONE, NO_ZONE = "map_zone", -1

_ZONE_DEGREES = 30


def with_polygon_geometry(
    rows: DataFrame, wkt_col: str = "tile", strict: bool = False
) -> DataFrame:
    """Populate the polygon column ``geom`` from a WKT column wherever it is missing or null.

    Text that cannot be parsed as a polygon leaves ``geom`` null. With ``strict``, text that has the
    polygon prefix but is malformed fails the job instead.
    """
    candidates = [col("geom")] if "geom" in rows.columns else []
    candidates.append(
        rectangle(
            *(f"_corners.{field}" for field in ("x1", "y1", "x2", "y2", "x_first"))
        )
    )
    candidates.append(polygon_from_wkt(wkt_col))
    if strict:
        parse_error = raise_error(concat(lit("Malformed polygon: "), wkt_col))
        candidates.append(when(col(wkt_col).startswith(WKT_PREFIX), parse_error))
    parsed_df = rows.withColumn(
        "_corners", parse_rectangle_corners(wkt_col)
    ).withColumn("geom", coalesce(*candidates))
    return parsed_df.drop("_corners").withColumn("geom", with_pushdown_barrier("geom"))


def shaped(rows: DataFrame, wkt_col: str = "tile") -> DataFrame:
    """Return rows with a non-null polygon ``geom``, parsing it from ``wkt_col`` if the column is absent."""
    geometry_df = (
        rows if "geom" in rows.columns else with_polygon_geometry(rows, wkt_col)
    )
    return geometry_df.where(isnotnull("geom"))


def shaped_tiles(tiles: DataFrame) -> DataFrame:
    """Return tiles that have a polygon, adding its centroid as ``lat`` and ``lon``."""
    return shaped(tiles).withColumns(
        {"lat": col("geom.centroid_y"), "lon": col("geom.centroid_x")}
    )


def get_tile_centroids(tiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``tile_id``, the centroid ``lat`` and ``lon``, and ``extra_cols`` for each tile that has a polygon."""
    return shaped_tiles(tiles).select("tile_id", *POSITION_COLS, *extra_cols)


def with_zone(shapes: DataFrame) -> DataFrame:
    """Add the partition column :data:`ZONE`, which enables partition pruning for regional reads.

    Its value is the ID of the 30-degree grid cell that fully contains the polygon, or :data:`NO_ZONE` if none does.
    """
    min_zone, max_zone = (
        f"floor((geom.y{bound} + 90) / {_ZONE_DEGREES}) * 100 + floor((geom.x{bound} + 180) / {_ZONE_DEGREES})"
        for bound in ("min", "max")
    )
    in_bounds = "geom.xmin >= -180 AND geom.xmax <= 180 AND geom.ymin >= -90 AND geom.ymax <= 90"
    return shapes.withColumn(
        ZONE,
        expr(
            f"int(IF({in_bounds}, IF({min_zone} = {max_zone}, {min_zone}, {NO_ZONE}), {NO_ZONE}))"
        ),
    )


def filter_bbox(shapes: DataFrame, bbox: BBox) -> DataFrame:
    """Return the polygons that intersect ``bbox``, unclipped. Prunes partitions if the table has a zone column."""
    if ZONE in shapes.columns:
        y_indices = _zone_index_range(bbox.ymin, bbox.ymax, 90)
        x_indices = _zone_index_range(bbox.xmin, bbox.xmax, 180)
        shapes = shapes.where(
            col(ZONE).isin(
                NO_ZONE, *(y * 100 + x for y in y_indices for x in x_indices)
            )
        )
    return shapes.where(intersects_box("geom", bbox))


def filter_country(rows: DataFrame, country: Country) -> DataFrame:
    """Filter to one country by exact match on the first available country column."""
    # Map each country column used by the speed data releases to the value to match.
    values_by_column = {
        "country": country.name,
        "country_name": country.name,
        "iso_country": country.iso_code,
    }
    for column, value in values_by_column.items():
        if column in rows.columns:
            return rows.where(col(column) == value)
    raise KeyError(
        f"No country column: expected one of {', '.join(values_by_column)}, found {', '.join(rows.columns)}"
    )


def with_site_totals(shapes: DataFrame | PreparedShapes, sites: DataFrame) -> DataFrame:
    """Add the sum of each site count column over the sites in each polygon, or 0 if it contains none."""
    count_cols = [name for name in sites.columns if name not in POSITION_COLS]
    prepared = (
        shapes
        if isinstance(shapes, PreparedShapes)
        else PreparedShapes(shapes, keep_pieces=False)
    )
    return prepared.aggregate(
        sites, [F.sum(name).alias(name) for name in count_cols]
    ).fillna(0, count_cols)


def aggregate_speeds_by_quadkey(tiles: DataFrame) -> DataFrame:
    """Return ``quadkey``, ``x``, ``y`` and mean ``kbps`` for each zoom-16 tile with a download speed."""
    valid_df = tiles.where(is_speed_tile_quadkey() & isnotnull("avg_d_kbps"))
    return (
        valid_df.groupBy("quadkey")
        .agg(avg("avg_d_kbps").alias("kbps"))
        .withColumns(quadkey_to_tile())
    )


def explode_to_neighbours(
    rows: DataFrame, x_radius: Column | int, y_radius: Column | int
) -> DataFrame:
    """Replicate each row to every tile within the given radii of its ``x``, ``y``, including its own tile.

    ``dx`` and ``dy`` hold each copy's offset. ``x`` wraps at the antimeridian; rows with ``y`` out of range are dropped.
    """
    for offset_col, radius in (("dx", lit(x_radius)), ("dy", lit(y_radius))):
        rows = rows.withColumn(offset_col, explode(sequence(-radius, radius)))
    shifted_df = rows.withColumns(
        {"x": expr(f"pmod(x + dx, {SPEED_TILES_PER_SIDE})"), "y": expr("y + dy")}
    )
    return shifted_df.where(col("y").between(0, SPEED_TILES_PER_SIDE - 1))


def _zone_index_range(low: float, high: float, limit: int) -> range:
    first, last = (
        int((min(max(bound, -limit), limit) + limit) / _ZONE_DEGREES)
        for bound in (low, high)
    )
    return range(first, last + 1)
