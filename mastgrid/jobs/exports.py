"""Export tiles, towers and coverage as GeoJSON layers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, flatten, posexplode, size

from mastgrid.functions.webmap import lat_lon_to_tile
from mastgrid.operators.raster import rasterize_discs, polygonize_bitmap
from mastgrid.operators.skew import repartition_small_scan
from mastgrid.operators.tiles import filter_bbox, shaped_tiles, with_polygon_geometry
from mastgrid.operators.towers import (
    ensure_geometry,
    filter_radio,
    get_coverage_discs,
    normalize_radio,
)
from mastgrid.regions import DEFAULT_REGION, BBox
from mastgrid.schemas import NETWORK_COLS
from mastgrid.scratch import new_scratch_path
from mastgrid.sources import files
from mastgrid.sources.geojson import (
    POINT,
    POLYGON,
    read_layer,
    write_layer,
    write_layer_file,
    write_sharded_layer,
)
from mastgrid.sources.tables import read_table
from mastgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REGION_TABLE = "tiles.region"
SHARD_ZOOM = 10


def export_region(
    tiles: DataFrame,
    warehouse: Warehouse,
    layer_dir: str,
    region: BBox = DEFAULT_REGION,
    table: str = REGION_TABLE,
    properties: Sequence[str] = ("tile_id", "avg_d_kbps", "avg_u_kbps", "tests"),
    single_file: bool = False,
) -> int:
    """Overwrite a table with the tiles that intersect a region, export them as a layer and return their count.

    With ``single_file`` the layer is also written as ``<layer_dir>.geojson``.
    """
    region_tiles = warehouse.replace(
        table, filter_bbox(with_polygon_geometry(tiles), region).hint("rebalance")
    )
    layer = region_tiles.select("geom", *properties)
    if single_file:
        write_layer_file(layer, f"{layer_dir.rstrip('/')}.geojson")
    return _log_export_count(write_layer(layer, layer_dir), layer_dir)


def export_tower_points(
    towers: DataFrame, layer_dir: str, technology: str | None = None
) -> int:
    """Export each tower record as a point with its raw radio label, optionally filtered by technology."""
    if technology is not None:
        towers = filter_radio(normalize_radio(towers), technology)
    return _log_export_count(
        write_layer(
            ensure_geometry(towers).select("geom", "radio"), layer_dir, "towers"
        ),
        layer_dir,
    )


def export_shards(
    tiles: DataFrame, layer_dir: str, zoom: int = SHARD_ZOOM
) -> DataFrame:
    """Export the speed layer as one FeatureCollection per map tile under ``shards``; write and return the ``index``.

    Each speed tile is assigned, unclipped, to the shard containing its centroid. The index is built from the written files.
    """
    spark, shard_cols = tiles.sparkSession, ["x", "y"]
    sharded_tiles = shaped_tiles(tiles).withColumns(lat_lon_to_tile(zoom))
    layer = sharded_tiles.select(
        "geom", "tile_id", "avg_d_kbps", "avg_u_kbps", *shard_cols
    )
    write_sharded_layer(layer, f"{layer_dir}/shards", shard_cols, "tile_id")

    features = read_layer(
        spark, f"{layer_dir}/shards", "tile_id bigint", POLYGON, shard_cols
    )
    vertices = features.select(
        *shard_cols,
        "location",
        posexplode(flatten("coordinates")).alias("corner_no", "at"),
    )
    index = vertices.groupBy(*shard_cols, "location").agg(
        expr("count_if(corner_no = 0) AS features"),
        *(
            expr(f"{agg}(at[{i}]) AS {axis}{agg}")
            for agg in ("min", "max")
            for i, axis in enumerate("xy")
        ),
    )
    index = index.select(
        *shard_cols, "features", "xmin", "ymin", "xmax", "ymax", "location"
    )
    files.replace(index, f"{layer_dir}/index")
    return spark.read.schema(index.schema).parquet(f"{layer_dir}/index")


def export_coverage(towers: DataFrame, layer_dir: str) -> int:
    """Export the LTE and 5G coverage areas of each network, dissolved into polygons per technology."""
    group_cols = [*NETWORK_COLS, "technology"]
    discs = get_coverage_discs(towers)
    # Write the IDs as hex strings because they exceed JavaScript's safe integer range.
    outlines = polygonize_bitmap(
        rasterize_discs(discs, group_cols), group_cols
    ).withColumns({name: F.hex(name) for name in ("outline_id", "part_id")})
    return _log_export_count(write_layer(outlines, layer_dir, "coverage"), layer_dir)


def region_tile_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the default region's speed layer and return its features."""
    warehouse = Warehouse.at(spark, output_dir)
    layer_dir = f"{warehouse.root}/layers/region_speeds"
    export_region(read_table(spark, data_dir, "speed_tiles"), warehouse, layer_dir)
    features = read_layer(
        spark,
        layer_dir,
        "tile_id bigint, avg_d_kbps bigint, avg_u_kbps bigint, tests int",
        POLYGON,
    )
    return features.select(
        "tile_id", "geometry_type", "coordinates", "avg_d_kbps", "avg_u_kbps", "tests"
    )


def tower_points_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the point layer for the density map and return its features."""
    layer_dir = f"{output_dir or new_scratch_path(spark, 'export')}/layers/tower_points"
    export_tower_points(
        repartition_small_scan(read_table(spark, data_dir, "towers")), layer_dir
    )
    features = read_layer(spark, layer_dir, "radio string", POINT)
    return features.selectExpr(
        "geometry_type", "coordinates[0] AS lon", "coordinates[1] AS lat", "radio"
    )


def layer_shard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the worldwide speed layer in shards, so that a map client loads only those in its viewport."""
    layer_dir = f"{output_dir or new_scratch_path(spark, 'export')}/layers/speed_shards"
    return export_shards(read_table(spark, data_dir, "speed_tiles"), layer_dir)


def coverage_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the coverage layer and return its polygons with their network, area and number of holes."""
    layer_dir = f"{output_dir or new_scratch_path(spark, 'export')}/layers/coverage"
    export_coverage(read_table(spark, data_dir, "towers"), layer_dir)
    properties_schema = "mcc int, mnc int, technology string, outline_id string, part_id string, area_km2 double"
    features = read_layer(spark, layer_dir, properties_schema, POLYGON).drop(
        "location", "geometry_type"
    )
    return features.withColumn("holes", size("coordinates") - 1)


def _log_export_count(count: int, layer_dir: str) -> int:
    log.info("Exported %d features to %s", count, layer_dir)
    return count
