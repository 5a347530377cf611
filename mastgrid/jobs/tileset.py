"""Publish speeds, towers and districts as a vector tileset for static hosting.

Tiles are kept small by aggregating rather than dropping rows: speed tiles are averaged into coarser grid cells at
low zooms, and towers are counted per screen pixel. A shape smaller than a pixel is rendered as the pixel containing
its centroid, merged with any other sub-pixel shapes there.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    shiftright,
    struct,
)

from mastgrid.functions.measures import positive_or_null, total
from mastgrid.functions.radio import BROADBAND
from mastgrid.functions.tile_units import (
    EXTENT,
    UNITS_PER_PIXEL,
    mercator_bounds,
    to_tile_units,
    explode_tile_range,
)
from mastgrid.functions.webmap import SPEED_TILE_ZOOM, clamp, lat_lon_to_tile
from mastgrid.operators.tile_cutting import (
    clip_outlines_to_tiles,
    simplify_outlines_by_zoom,
)
from mastgrid.operators.tiles import shaped_tiles
from mastgrid.operators.towers import label_count_conditions, located_towers
from mastgrid.plans.districts import get_district_shapes
from mastgrid.plans.maps import build_tile_pyramid
from mastgrid.scratch import materialize, new_scratch_path
from mastgrid.sources import files
from mastgrid.sources.tables import read_tables
from mastgrid.sources.vector_tiles import (
    to_tile_features,
    encode_point,
    encode_polygon,
    encode_rectangle,
    write_tiles,
)

ZOOMS = range(0, 13)

# Each layer's properties and their TileJSON types. A feature aggregated from several rows carries the row count
# and the smallest ID.
_LAYER_FIELDS = {
    "speed": dict.fromkeys(
        ["tile_id", "tiles", "tests", "download_kbps", "upload_kbps"], "Number"
    ),
    "towers": dict.fromkeys(["towers_all", "towers_lte", "towers_5g"], "Number"),
    "districts": {
        "district_id": "Number",
        "district_name": "String",
        "districts": "Number",
    },
}

# Zoom level offsets from a map tile to its overview grid cells and to its screen pixels.
_GRID_CELL_DEPTH = 6
_PIXEL_DEPTH = 8
_MAX_ZOOM = 30

# Rows assigned to map tiles, paired with the column that encodes each row's geometry commands.
_RowsWithCommands = tuple[DataFrame, Column]

_SPEED_COLUMNS = {"download": "avg_d_kbps", "upload": "avg_u_kbps"}


def publish_tileset(
    tiles: DataFrame,
    towers: DataFrame,
    districts: DataFrame,
    output_dir: str,
    zooms: Sequence[int] = ZOOMS,
) -> DataFrame:
    """Write a new version of the tileset, point ``<output_dir>/tiles.json`` at it and return its index.

    Clients see the old version until the new one is complete, and never a mix of the two.
    """
    version_dir = f"edition-{uuid.uuid4().hex[:12]}"
    layers = (
        build_speed_features(tiles, zooms),
        build_tower_features(towers, zooms),
        build_district_features(districts, zooms),
    )
    index = write_tiles(reduce(DataFrame.union, layers), f"{output_dir}/{version_dir}")
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": [version_dir + "/{z}/{x}/{y}.pbf"],
        "minzoom": min(zooms),
        "maxzoom": max(zooms),
        "vector_layers": [
            {"id": layer, "fields": fields} for layer, fields in _LAYER_FIELDS.items()
        ],
    }
    files.write_text(
        tiles.sparkSession, f"{output_dir}/tiles.json", json.dumps(tilejson, indent=2)
    )
    return index


def build_speed_features(tiles: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Build the speed layer: each distinct shape where large enough to see, otherwise means over coarser grid cells."""
    partial_aggs = {"tiles": count("*"), "tests": total(positive_or_null("tests"))}
    for name, source_col in _SPEED_COLUMNS.items():
        partial_aggs |= {
            f"{name}_sum": F.sum(source_col),
            f"{name}_count": count(source_col),
        }
    min_id = F.min("tile_id").alias("tile_id")
    sums = [F.sum(name).alias(name) for name in partial_aggs]
    distinct_tiles = tiles.groupBy("tile").agg(
        min_id, *(agg.alias(name) for name, agg in partial_aggs.items())
    )
    shapes = materialize(shaped_tiles(distinct_tiles).drop("tile"))

    # Fast path for the common case: rectangles on the map that are at least a pixel across at every detail zoom.
    detail_zooms = [
        zoom for zoom in zooms if zoom + _GRID_CELL_DEPTH >= SPEED_TILE_ZOOM
    ]
    bounds = {side: clamp(coord, 0, 1) for side, coord in mercator_bounds().items()}
    min_side_length = least(
        bounds["east"] - bounds["west"], bounds["south"] - bounds["north"]
    )
    is_visible_rectangle = col("geom.is_rectangle") & (
        min_side_length * (EXTENT << min(detail_zooms, default=0)) >= UNITS_PER_PIXEL
    )
    outlines = materialize(
        simplify_outlines_by_zoom(shapes.where(~is_visible_rectangle), detail_zooms)
    )
    grid_cells = _aggregate_by_cell(
        shapes,
        [min_id, *sums],
        sorted(set(zooms) - set(detail_zooms)),
        _GRID_CELL_DEPTH,
    )
    rendered = [
        _render_cells(grid_cells, _GRID_CELL_DEPTH),
        (
            build_tile_pyramid(shapes.where(is_visible_rectangle), detail_zooms),
            encode_rectangle("x_min", "y_min", "x_max - x_min", "y_max - y_min"),
        ),
        *_render_shapes_or_pixels(outlines, [min_id, *sums]),
    ]
    means = {
        f"{name}_kbps": expr(f"bigint(rint(try_divide({name}_sum, {name}_count)))")
        for name in _SPEED_COLUMNS
    }
    return _build_layer_features(
        "speed", [(df.withColumns(means), commands) for df, commands in rendered]
    )


def build_tower_features(towers: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Build the tower layer: one point per occupied screen pixel, with its tower counts."""
    counts = {
        name: condition.cast("bigint")
        for name, condition in label_count_conditions(*BROADBAND).items()
    }
    sums = [F.sum(name).alias(name) for name in counts]
    points = _aggregate_by_cell(
        located_towers(towers).withColumns(counts), sums, zooms, _PIXEL_DEPTH
    )
    for axis in "xy":
        points = points.withColumn(
            f"at_{axis}",
            expr(f"cell_{axis} * {UNITS_PER_PIXEL}L + {UNITS_PER_PIXEL // 2}"),
        )
        points = points.withColumn(axis, explode_tile_range(f"at_{axis}", f"at_{axis}"))
        points = points.withColumn(f"at_{axis}", to_tile_units(f"at_{axis}", axis))
    return _build_layer_features("towers", [(points, encode_point("at_x", "at_y"))])


def build_district_features(districts: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Build the district layer: named boundary polygons, including their holes."""
    shapes = shaped_tiles(get_district_shapes(districts, "district_name")).withColumn(
        "districts", lit(1)
    )
    min_district = F.min(struct("district_id", "district_name"))
    aggs = [
        *(min_district[name].alias(name) for name in ("district_id", "district_name")),
        count("*").alias("districts"),
    ]
    return _build_layer_features(
        "districts",
        _render_shapes_or_pixels(
            materialize(simplify_outlines_by_zoom(shapes, zooms)), aggs
        ),
    )


def vector_tileset_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a dataset's tileset and return its tiles with their layers, features and size."""
    tables = read_tables(spark, data_dir, "speed_tiles", "towers", "districts")
    return publish_tileset(*tables, output_dir or new_scratch_path(spark, "tileset"))


def _aggregate_by_cell(
    points: DataFrame, aggs: list[Column], zooms: Sequence[int], depth: int
) -> DataFrame:
    """Aggregate points per ``zoom`` and grid cell (``cell_x``, ``cell_y``), a map tile at ``zoom + depth``.

    ``aggs`` are applied at the finest zoom and again in the rollup, so they must be sums or minimums.
    """
    finest_zoom = max(zooms, default=0) + depth
    cells = (
        points.withColumns(lat_lon_to_tile(finest_zoom)).groupBy("x", "y").agg(*aggs)
    )
    return _roll_up_cells(
        cells.withColumn("zoom", explode(lit(list(zooms)).cast("array<int>"))),
        aggs,
        finest_zoom,
        depth,
    )


def _roll_up_cells(
    cells: DataFrame, aggs: list[Column], cell_zoom: int, depth: int
) -> DataFrame:
    parent_cell_cols = (
        expr(f"shiftright({axis}, {cell_zoom - depth} - zoom) AS cell_{axis}")
        for axis in "xy"
    )
    return cells.groupBy("zoom", *parent_cell_cols).agg(*aggs)


def _render_cells(cells: DataFrame, depth: int) -> _RowsWithCommands:
    cell_size = EXTENT >> depth
    tiled_cells = cells.withColumns(
        {axis: shiftright(f"cell_{axis}", depth) for axis in "xy"}
    )
    left, top = (f"pmod(cell_{axis}, {1 << depth}) * {cell_size}" for axis in "xy")
    return tiled_cells, encode_rectangle(left, top, str(cell_size), str(cell_size))


def _render_shapes_or_pixels(
    outlines: DataFrame, aggs: list[Column]
) -> list[_RowsWithCommands]:
    subpixel_shapes = outlines.where("rings IS NULL").withColumns(
        lat_lon_to_tile(_MAX_ZOOM)
    )
    pixels = _roll_up_cells(subpixel_shapes, aggs, _MAX_ZOOM, _PIXEL_DEPTH)
    return [
        (clip_outlines_to_tiles(outlines), encode_polygon("rings")),
        _render_cells(pixels, _PIXEL_DEPTH),
    ]


def _build_layer_features(layer: str, rendered: list[_RowsWithCommands]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            to_tile_features(df, layer, commands, _LAYER_FIELDS[layer])
            for df, commands in rendered
        ),
    )
