"""Approximate aggregates and samples for tables that are too large to process exactly on every run."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from mastgrid.functions.measures import all_not_null, total
from mastgrid.functions.radio import FIVE_G
from mastgrid.functions.sphere import to_ecef, has_valid_coordinates
from mastgrid.functions.webmap import lat_lon_to_tile
from mastgrid.operators.feeds import standing_rows
from mastgrid.operators.nearest import with_nearest_distance
from mastgrid.operators.ordered import get_top_n_per_key
from mastgrid.operators.raster import rasterize_discs, covered_area_km2
from mastgrid.operators.tiles import shaped, get_tile_centroids
from mastgrid.operators.towers import filter_radio, located_towers, get_coverage_discs
from mastgrid.plans.connectivity import distance_column
from mastgrid.schemas import CELL_COLS, NETWORK_COLS, POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table, read_tables

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%, and small counts are nearly exact.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def estimate_cells_and_sites(towers: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct cell and site counts per ``mcc``.

    The row with a null ``mcc`` holds the grand total.
    """
    country_sketches = (
        towers.where(isnotnull("mcc"))
        .groupBy("mcc")
        .agg(
            count("*").alias("towers"),
            _hll_sketch(when(all_not_null(CELL_COLS), xxhash64(*CELL_COLS))).alias(
                "cells"
            ),
            _hll_sketch(when(has_valid_coordinates(), xxhash64(*POSITION_COLS))).alias(
                "sites"
            ),
        )
    )
    agg_exprs = [
        total("towers").alias("towers"),
        _hll_union_estimate("cells"),
        _hll_union_estimate("sites"),
    ]
    return (
        country_sketches.groupBy("mcc")
        .agg(*agg_exprs)
        .unionByName(country_sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def estimate_speed_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 download speeds per country and quarter, with at most 0.1% rank error."""
    percentiles = {"p10_kbps": 0.1, "p50_kbps": 0.5, "p90_kbps": 0.9}
    speeds = percentile_approx(
        "avg_d_kbps", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        standing_rows(history, "iso_country", "avg_d_kbps")
        .where(all_not_null(["iso_country", "avg_d_kbps"]))
        .groupBy("iso_country", "quarter_start")
        .agg(
            count("*").alias("tiles"),
            *(speeds[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def estimate_distance(
    tiles: DataFrame, towers: DataFrame, radio: str, tolerance_m: float = 99
) -> DataFrame:
    """Estimate the distance from each tile with valid geometry to the nearest tower of the given radio type.

    The result overestimates by at most ``tolerance_m``. Towers are downsampled to one per voxel with that
    diagonal, so the search cost scales with the area they cover rather than the number of towers.
    """
    voxel_size_m = tolerance_m / math.sqrt(3)
    downsampled_towers = (
        filter_radio(located_towers(towers), radio)
        .groupBy(*(floor(axis / voxel_size_m) for axis in to_ecef()))
        .agg(F.min(struct(*POSITION_COLS)).alias("site"))
        .select("site.*")
    )
    distance_col = distance_column(radio)
    return with_nearest_distance(
        get_tile_centroids(tiles), downsampled_towers, distance_col
    ).select("tile_id", distance_col)


def estimate_coverage_area(towers: DataFrame) -> DataFrame:
    """Count towers with a coverage disc and estimate their union's area in km2, per network and technology."""
    keys = [*NETWORK_COLS, "technology"]
    discs = get_coverage_discs(towers)
    areas = (
        rasterize_discs(discs, keys)
        .groupBy(*keys)
        .agg(covered_area_km2().alias("area_km2"))
    )
    return (
        discs.groupBy(*keys)
        .agg(count("*").alias("towers"))
        .join(areas, keys, "left")
        .fillna(0, "area_km2")
    )


def estimate_devices(
    tests: DataFrame, zooms: Sequence[int] = (4, 8, 12, 16)
) -> DataFrame:
    """Return exact distinct test counts and approximate distinct device counts per map tile.

    Sketches are built at the highest zoom level and merged for the lower ones.
    """
    max_zoom = max(zooms)
    sketches = (
        tests.where(has_valid_coordinates())
        .withColumns(lat_lon_to_tile(max_zoom))
        .select("test_id", "device_id", "x", "y")
        .distinct()
        .groupBy("x", "y")
        .agg(count("*").alias("tests"), _hll_sketch(col("device_id")).alias("devices"))
    )
    parent_tiles = sketches.withColumn("zoom", explode(lit(list(zooms)))).withColumns(
        {axis: expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in "xy"}
    )
    return parent_tiles.groupBy("zoom", "x", "y").agg(
        total("tests").alias("tests"), _hll_union_estimate("devices")
    )


def sample_tiles(tiles: DataFrame, per_country: int = 500, seed: int = 0) -> DataFrame:
    """Sample tiles with valid geometry, stratified by country, with an inverse-probability ``weight``.

    The tiles with the lowest hashes are selected, so the sample is deterministic regardless of row order.
    """
    population = materialize(
        shaped(tiles.where(isnotnull("iso_country"))).select("iso_country", "tile_id")
    )
    sampled = get_top_n_per_key(
        population,
        ["iso_country"],
        [xxhash64("tile_id", lit(seed)), col("tile_id")],
        per_country,
    )
    return sampled.join(
        population.groupBy("iso_country").count(), "iso_country"
    ).select(
        "iso_country",
        row_number()
        .over(Window.partitionBy("iso_country").orderBy("tile_id"))
        .alias("sample_no"),
        "tile_id",
        expr(f"count / least(count, {per_country}) AS weight"),
    )


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells and sites per country and worldwide, as a quick size check of the tower table."""
    return estimate_cells_and_sites(read_table(spark, data_dir, "towers"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 download speeds for each country and quarter."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "speed_history"))


def approx_nearest_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tile's distance to the nearest 5G tower to within 100 metres, for overview maps."""
    return estimate_distance(
        *read_tables(spark, data_dir, "speed_tiles", "towers"), FIVE_G
    )


def approx_coverage_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's LTE and 5G coverage areas."""
    return estimate_coverage_area(read_table(spark, data_dir, "towers"))


def approx_devices_by_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per map tile at four zoom levels, since distinct counts are not additive."""
    return estimate_devices(read_table(spark, data_dir, "speed_tests"))


def tile_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 500 tiles per country, for previews and test loads."""
    return sample_tiles(read_table(spark, data_dir, "speed_tiles"))


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
