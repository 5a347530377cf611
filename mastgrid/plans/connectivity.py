"""Core connectivity metrics: tower counts per speed tile and distance to the nearest LTE or 5G tower."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.geometry import BOUNDS, point
from mastgrid.functions.radio import BROADBAND, FIVE_G, LTE
from mastgrid.operators.containment import PreparedShapes
from mastgrid.operators.nearest import with_nearest_distance
from mastgrid.operators.tiles import (
    filter_bbox,
    shaped,
    shaped_tiles,
    get_tile_centroids,
    with_site_totals,
)
from mastgrid.operators.towers import (
    count_towers_by_site,
    filter_radio,
    label_count_conditions,
    located_towers,
)
from mastgrid.regions import BBox
from mastgrid.scratch import materialize
from mastgrid.session import run_concurrently
from mastgrid.sources.geojson import to_geojson_geometry
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.warehouse import Warehouse

ALL = "all"
SPEEDS = ["avg_download_kbps", "avg_upload_kbps"]

_SPEED_SOURCES = ["avg_d_kbps", "avg_u_kbps"]
_TILE = ["tile_id", "geom", *_SPEED_SOURCES]


def count_column(label: str) -> str:
    """Return the tower count column name for a technology, or for ``all``."""
    return f"towers_{label.lower()}"


def distance_column(label: str) -> str:
    """Return the nearest-tower distance column name for a technology."""
    return f"meters_to_nearest_{label.lower()}"


def count_towers(
    tiles: DataFrame, towers: DataFrame, *labels: str, column: str = "radio_norm"
) -> DataFrame:
    """Return ``towers_all``, a count per label, and download and upload speeds for each tile with a polygon.

    Towers are not deduplicated, a tower on a shared edge counts in each tile, and tiles without towers get 0.
    """
    conditions = label_count_conditions(*labels, column=column)
    counts_df = with_site_totals(
        shaped(tiles).select(*_TILE),
        count_towers_by_site(located_towers(towers), conditions),
    )
    return counts_df.select("tile_id", *conditions, *_decimal_speed_columns())


def count_towers_for_technology(
    tiles: DataFrame, towers: DataFrame, label: str, column: str = "radio_norm"
) -> DataFrame:
    """Return one technology's tower count and the download and upload speeds for each tile with a polygon."""
    filtered_towers = filter_radio(located_towers(towers), label, column=column)
    return count_towers(tiles, filtered_towers).withColumnRenamed(
        "towers_all", count_column(label)
    )


def centroids(tiles: DataFrame) -> DataFrame:
    """Return the centroid of each tile's polygon as the point column ``geom``."""
    return shaped_tiles(tiles).select(
        "tile_id", point(col("lon"), col("lat")).alias("geom")
    )


def with_nearest_tower_distance(
    points: DataFrame, towers: DataFrame, label: str, column: str = "radio_norm"
) -> DataFrame:
    """Add the distance in metres from ``lat``, ``lon`` to the nearest tower of a technology, with no radius limit."""
    filtered_towers = filter_radio(located_towers(towers), label, column=column)
    return with_nearest_distance(points, filtered_towers, distance_column(label))


def compute_nearest_tower_distance(
    tiles: DataFrame, towers: DataFrame, label: str, column: str = "radio_norm"
) -> DataFrame:
    """Return ``tile_id`` and its centroid's distance to the nearest tower of a technology; empty if there are none."""
    distances_df = with_nearest_tower_distance(
        get_tile_centroids(tiles), towers, label, column
    )
    return distances_df.select(
        "tile_id",
        with_pushdown_barrier(distance_column(label)).alias(distance_column(label)),
    ).dropna()


def layer_columns(label: str) -> list[str]:
    """Return the summary and map layer property columns for a technology, or for ``all``."""
    return [
        "tile_id",
        count_column(label),
        *SPEEDS,
        *([] if label == ALL else [distance_column(label)]),
    ]


def tile_extent() -> list[Column]:
    """Return aggregate expressions for the tiles' bounding box, in ``BBox`` field order; null for empty input."""
    return [
        agg_fn(f"geom.{bound}").alias(bound)
        for agg_fn, bound in zip((F.min, F.min, F.max, F.max), BOUNDS)
    ]


def has_speed_overflow() -> Column:
    """Check whether a tile has a speed that overflows the output decimal type and is therefore cast to null."""
    return (
        greatest(
            *(
                F.abs(col(source_col).try_cast("double"))
                for source_col in _SPEED_SOURCES
            )
        )
        >= 1e10
    )


def tile_connectivity(
    tiles: DataFrame,
    towers: DataFrame,
    counts: Sequence[str] = BROADBAND,
    distances: Sequence[str] = BROADBAND,
    column: str = "radio_norm",
    keep: Sequence[str] = (),
    extent: BBox | None = None,
) -> DataFrame:
    """Enrich tiles that have a polygon with centroid, speeds, tower counts per label and distances for a subset of labels.

    Towers are scanned and joined once. Distances consider all towers, including those far from any tile. ``keep``
    lists extra tile columns to pass through. If the tiles' ``extent`` is given, sites outside it are not counted.
    """
    scan_tasks = (
        lambda: materialize(
            count_towers_by_site(
                located_towers(towers), label_count_conditions(*counts, column=column)
            )
        ),
        lambda: PreparedShapes(shaped(tiles).select(*_TILE, *keep), keep_pieces=False),
    )
    sites, shapes = run_concurrently(tiles.sparkSession, scan_tasks)
    sites_in_extent = sites if extent is None else _filter_to_extent(sites, extent)
    enriched_df = shaped_tiles(with_site_totals(shapes, sites_in_extent))
    for label in distances:
        matching_sites = sites.where(col(count_column(label)) > 0)
        enriched_df = with_nearest_distance(
            enriched_df, matching_sites, distance_column(label)
        )
    return enriched_df.select("*", *_decimal_speed_columns())


def build_map_layer(tiles: DataFrame, towers: DataFrame, label: str) -> DataFrame:
    """Return each tile's polygon ``geom`` with its tower count, speeds and distance for a technology, or for ``all``."""
    labels = [] if label == ALL else [label]
    if labels:
        towers = filter_radio(located_towers(towers), label)
    return tile_connectivity(tiles, towers, counts=labels, distances=labels).select(
        "geom", *layer_columns(label)
    )


def towers_per_tile(
    spark: SparkSession, data_dir: str, region: BBox | None = None
) -> DataFrame:
    """Return the tower count and speeds per tile, optionally limited to tiles that intersect ``region``."""
    tiles, towers = read_tables(spark, data_dir, "speed_tiles", "towers")
    if region is not None:
        tiles = materialize(filter_bbox(shaped(tiles), region).select(*_TILE))
        towers = _filter_to_extent(towers, BBox(*tiles.agg(*tile_extent()).first()))
    return count_towers(tiles, towers)


def towers_per_tile_lte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTE tower count and speeds per tile."""
    return count_towers_for_technology(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), LTE
    )


def towers_per_tile_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5G tower count and speeds per tile."""
    return count_towers_for_technology(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), FIVE_G
    )


def towers_per_tile_by_radio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tile's tower counts by raw radio label, total count and download speed to the warehouse."""
    tiles, towers = read_tables(spark, data_dir, "speed_tiles", "towers")
    counts_df = count_towers(
        tiles, towers, "LTE", "UMTS", "GSM", column="radio"
    ).select(
        "tile_id",
        "towers_lte",
        "towers_umts",
        "towers_gsm",
        "towers_all",
        "avg_download_kbps",
    )
    return Warehouse.at(spark, output_dir).replace(
        "analysis.towers_per_tile_by_radio", counts_df
    )


def tile_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's centroid, the point from which its distances are measured."""
    centroids_df = centroids(read_table(spark, data_dir, "speed_tiles"))
    return centroids_df.selectExpr(
        "tile_id", "geom.x AS centroid_lon", "geom.y AS centroid_lat"
    )


def nearest_lte_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each tile to the nearest LTE tower."""
    return compute_nearest_tower_distance(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), LTE
    )


def nearest_5g_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each tile to the nearest 5G tower."""
    return compute_nearest_tower_distance(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), FIVE_G
    )


def speed_vs_distance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tile's download speed and distance to the nearest tower with raw label LTE to the warehouse."""
    tiles, towers = read_tables(spark, data_dir, "speed_tiles", "towers")
    distances_df = with_nearest_tower_distance(
        get_tile_centroids(tiles, "avg_d_kbps"), towers, LTE, column="radio"
    )
    result_df = distances_df.select("tile_id", distance_column(LTE), "avg_d_kbps")
    return Warehouse.at(spark, output_dir).replace(
        "analysis.speed_vs_distance", result_df
    )


def tile_lte_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTE tower count, speeds and distance to the nearest LTE tower per tile."""
    return _load_map_layer(spark, data_dir, LTE).drop("geom")


def tile_5g_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5G tower count, speeds and distance to the nearest 5G tower per tile."""
    return _load_map_layer(spark, data_dir, FIVE_G).drop("geom")


def layer_all_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-towers map layer as a table, with each polygon's GeoJSON ``coordinates``."""
    return _with_coordinates(_load_map_layer(spark, data_dir, ALL))


def layer_lte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTE map layer as a table, with each polygon's GeoJSON ``coordinates``."""
    return _with_coordinates(_load_map_layer(spark, data_dir, LTE))


def layer_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5G map layer as a table, with each polygon's GeoJSON ``coordinates``."""
    return _with_coordinates(_load_map_layer(spark, data_dir, FIVE_G))


def _load_map_layer(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return build_map_layer(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), label
    )


def _with_coordinates(layer: DataFrame) -> DataFrame:
    return layer.select(
        to_geojson_geometry(layer)["coordinates"].alias("coordinates"),
        *layer.columns[1:],
    )


def _decimal_speed_columns() -> list[Column]:
    return [
        col(source_col).try_cast("decimal(12,2)").alias(name)
        for source_col, name in zip(_SPEED_SOURCES, SPEEDS)
    ]


def _filter_to_extent(points: DataFrame, extent: BBox) -> DataFrame:
    return points.where(
        col("lon").between(extent.xmin, extent.xmax)
        & col("lat").between(extent.ymin, extent.ymax)
    )
