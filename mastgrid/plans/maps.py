"""Build web map datasets: clipped vector features, zoom rollups, colour classes and smoothed surfaces."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    sequence,
    substring,
)

from mastgrid.functions.measures import (
    all_not_null,
    mean_of_parts,
    weighted_mean_partials,
    positive_or_null,
    total,
)
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.tile_units import (
    mercator_bounds,
    to_tile_units,
    explode_tile_range,
    to_world_units,
)
from mastgrid.functions.webmap import (
    SPEED_TILE_ZOOM,
    is_speed_tile_quadkey,
    lat_lon_to_tile,
)
from mastgrid.operators.ordered import value_ranks
from mastgrid.operators.skew import join_group_summary
from mastgrid.operators.tiles import (
    shaped,
    explode_to_neighbours,
    aggregate_speeds_by_quadkey,
)
from mastgrid.regions import DEFAULT_MAP_TILE, MapTile
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table
from mastgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PYRAMID_ZOOMS = (6, 8, 10, 12, 14)

_BOUND_COLUMNS = ("west", "north", "east", "south")
_CLIPPED_COLUMNS = ["tile_id", "x_min", "y_min", "x_max", "y_max", "avg_d_kbps"]

# Binomial weights for the offsets -2 to 2; applied along x and then y, they approximate a Gaussian blur.
_BLUR_KERNEL = [1, 4, 6, 4, 1]


def clip_to_map_tile(shapes: DataFrame, tile: MapTile) -> DataFrame:
    """Clip shape bounding boxes to a map tile, dropping shapes that fall outside it.

    The clipped bounds are returned in tile units as ``x_min``, ``y_min``, ``x_max`` and ``y_max``.
    """
    tiled_shapes = shapes.withColumns(
        {
            **mercator_bounds(),
            **{name: lit(value) for name, value in tile._asdict().items()},
        }
    )
    return _clip_bounds(_to_world_units(tiled_shapes))


def build_tile_pyramid(
    shapes: DataFrame, zooms: Sequence[int] = PYRAMID_ZOOMS
) -> DataFrame:
    """Clip shapes as in :func:`clip_to_map_tile` for every map tile at the given zoom levels.

    A shape near a tile boundary appears in multiple map tiles.
    """
    shapes_by_zoom = shapes.withColumns(mercator_bounds()).withColumn(
        "zoom", explode(lit(list(zooms)).cast("array<int>"))
    )
    tiled_shapes = (
        _to_world_units(shapes_by_zoom)
        .withColumn("x", explode_tile_range("west", "east"))
        .withColumn("y", explode_tile_range("north", "south"))
    )
    return _clip_bounds(tiled_shapes)


def roll_up_zooms(tiles: DataFrame) -> DataFrame:
    """Aggregate tile counts, test counts and test-weighted means per map tile at zoom levels 1 to 15."""
    measures = {
        "download_kbps": "avg_d_kbps",
        "upload_kbps": "avg_u_kbps",
        "latency_ms": "avg_lat_ms",
    }
    partial_aggs = (
        agg
        for name, source_col in measures.items()
        for agg in weighted_mean_partials(name, source_col, positive_or_null("tests"))
    )
    max_zoom = SPEED_TILE_ZOOM - 1
    return (
        tiles.where(is_speed_tile_quadkey())
        .groupBy(substring("quadkey", 1, max_zoom).alias("quadkey"))
        .agg(
            count("*").alias("tiles"),
            total(positive_or_null("tests")).alias("tests"),
            *partial_aggs,
        )
        .withColumn("zoom", explode(sequence(lit(1), lit(max_zoom))))
        .groupBy(expr("left(quadkey, zoom) AS quadkey"), "zoom")
        .agg(
            F.sum("tiles").alias("tiles"),
            F.sum("tests").alias("tests"),
            *map(mean_of_parts, measures),
        )
    )


def classify_speeds(tiles: DataFrame, num_classes: int = 6) -> DataFrame:
    """Compute each tile's quantile class and the exact fraction of tiles in its country that are slower."""
    measured_tiles = tiles.select("tile_id", "iso_country", "avg_d_kbps").where(
        all_not_null(["iso_country", "avg_d_kbps"])
    )
    rank_speeds = partial(
        value_ranks, keys=["iso_country"], value="avg_d_kbps", slice_width=4096
    )
    return join_group_summary(
        measured_tiles, ["iso_country", "avg_d_kbps"], rank_speeds
    ).selectExpr(
        *measured_tiles.columns,
        "below / group_size AS slower_share",
        f"int(1 + {num_classes} * below DIV group_size) AS color_class",
    )


def blur_tower_density(towers: DataFrame) -> DataFrame:
    """Count towers with valid coordinates per zoom-16 map tile and smooth the density with a 5x5 kernel."""
    surface = (
        towers.where(has_valid_coordinates())
        .withColumns(lat_lon_to_tile())
        .groupBy("x", "y")
        .agg(count("*").alias("towers"), count("*").alias("density"))
    )
    radius = len(_BLUR_KERNEL) // 2
    kernel_weight = get(lit(_BLUR_KERNEL), expr(f"dx + dy + {radius}")) / sum(
        _BLUR_KERNEL
    )
    for x_radius, y_radius in ((radius, 0), (0, radius)):
        surface = (
            explode_to_neighbours(surface, x_radius, y_radius)
            .groupBy("x", "y")
            .agg(
                expr("sum(IF(dx = 0 AND dy = 0, towers, 0)) AS towers"),
                F.sum(col("density") * kernel_weight).alias("density"),
            )
        )
    return surface


def fill_speed_gaps(tiles: DataFrame, num_rounds: int = 3) -> DataFrame:
    """Impute speeds for unmeasured grid cells, expanding outwards from measured cells by one ring per round.

    A cell filled in round ``round_no`` gets the mean of its neighbours from the previous round.
    ``sources`` is the number of those neighbours.
    """
    filled_cells = aggregate_speeds_by_quadkey(tiles).selectExpr(
        "x", "y", "0 AS round_no", "0 AS sources", "kbps AS estimated_kbps"
    )
    center_filter = "FILTER (WHERE dx = 0 AND dy = 0)"
    for round_no in range(1, num_rounds + 1):
        # Only the outermost ring can border an empty cell, so earlier rings pass through with radius 0.
        radius = (col("round_no") == round_no - 1).cast("int")
        filled_cells = (
            explode_to_neighbours(filled_cells, radius, radius)
            .groupBy("x", "y")
            .agg(
                expr(
                    f"coalesce(max(round_no) {center_filter}, {round_no}) AS round_no"
                ),
                expr(
                    f"coalesce(max(sources) {center_filter}, int(count(*))) AS sources"
                ),
                expr(
                    f"coalesce(max(estimated_kbps) {center_filter}, avg(estimated_kbps)) AS estimated_kbps"
                ),
            )
        )
    return filled_cells.where("round_no > 0")


def map_tile_clip(
    spark: SparkSession, data_dir: str, tile: MapTile = DEFAULT_MAP_TILE
) -> DataFrame:
    """Clip rectangular speed tiles to one map tile, in tile units, and log the number of non-rectangular ones."""
    shapes = shaped(read_table(spark, data_dir, "speed_tiles"))
    observation = Observation()
    observed_shapes = shapes.observe(
        observation, count_if(~col("geom.is_rectangle")).alias("rejected")
    )
    clipped = materialize(
        clip_to_map_tile(observed_shapes.where("geom.is_rectangle"), tile).select(
            *_CLIPPED_COLUMNS
        )
    )
    log.info(
        "Rejected %d shaped tiles that are not rectangles", observation.get["rejected"]
    )
    return clipped


def vector_tile_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the speed layer's vector tile features, partitioned by zoom level."""
    features = build_tile_pyramid(
        shaped(read_table(spark, data_dir, "speed_tiles"))
    ).select("zoom", "x", "y", *_CLIPPED_COLUMNS)
    return Warehouse.at(spark, output_dir).replace(
        "maps.speed_pyramid", features, partition_by=["zoom"]
    )


def speed_zoom_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up speeds to every lower zoom level, for overview maps."""
    return roll_up_zooms(read_table(spark, data_dir, "speed_tiles"))


def speed_color_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket tiles into six download speed quantiles within each country."""
    return classify_speeds(read_table(spark, data_dir, "speed_tiles"))


def tower_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the smoothed tower density, since a browser cannot render it from millions of points."""
    return blur_tower_density(read_table(spark, data_dir, "towers"))


def speed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute speeds near measured grid cells to reduce gaps in the map."""
    return fill_speed_gaps(read_table(spark, data_dir, "speed_tiles"))


def _to_world_units(df: DataFrame) -> DataFrame:
    return df.withColumns({side: to_world_units(side) for side in _BOUND_COLUMNS})


def _clip_bounds(tiled_shapes: DataFrame) -> DataFrame:
    bound_sources = {
        "x_min": ("west", "x"),
        "y_min": ("north", "y"),
        "x_max": ("east", "x"),
        "y_max": ("south", "y"),
    }
    clipped = tiled_shapes.withColumns(
        {
            name: to_tile_units(*source_cols)
            for name, source_cols in bound_sources.items()
        }
    )
    return clipped.where("x_min < x_max AND y_min < y_max").drop(*_BOUND_COLUMNS)
