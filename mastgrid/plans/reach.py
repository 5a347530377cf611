"""Coverage reports: the sites serving each tile, their distances, and underserved tiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.measures import (
    is_slow,
    mean_weighted_by_tests,
    positive_or_null,
    total,
)
from mastgrid.functions.radio import BROADBAND, FIVE_G, LTE
from mastgrid.operators.nearest import with_nearest_distance, with_nearest_sites
from mastgrid.operators.ordered import get_top_n_per_key
from mastgrid.operators.proximity import (
    with_site_coordinates,
    join_within_distance,
    join_within_site_radius,
)
from mastgrid.operators.skew import join_group_summary
from mastgrid.operators.tiles import get_tile_centroids
from mastgrid.operators.towers import (
    MAX_RANGE_M,
    filter_radio,
    located_towers,
    filter_coverage_towers,
)
from mastgrid.schemas import NETWORK_COLS, POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_tables


def rank_nearest_sites(tiles: DataFrame, towers: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest LTE and ``k`` nearest 5G sites for each tile with a valid geometry.

    There is no distance limit. ``place`` is the distance rank within each technology.
    """
    centroids = materialize(get_tile_centroids(tiles))

    def find_nearest_sites(technology: str) -> DataFrame:
        nearest_sites = with_nearest_sites(
            centroids, filter_radio(located_towers(towers), technology), "sites", k
        )
        return nearest_sites.select(
            "tile_id", lit(technology).alias("technology"), posexplode("sites")
        )

    return reduce(DataFrame.union, map(find_nearest_sites, BROADBAND)).selectExpr(
        "tile_id",
        "technology",
        "pos + 1 AS place",
        "col.lat AS site_lat",
        "col.lon AS site_lon",
        "col.meters",
    )


def pair_with_lte_sites(
    tiles: DataFrame, towers: DataFrame, radius_m: float = 1_000
) -> DataFrame:
    """Join each tile with a valid geometry to every LTE site within ``radius_m`` of its centroid."""
    lte_towers = filter_radio(located_towers(towers), LTE)
    sites = with_site_coordinates(
        lte_towers.groupBy(*POSITION_COLS).agg(count("*").alias("towers_lte"))
    )
    pairs = join_within_distance(sites, get_tile_centroids(tiles), radius_m)
    return pairs.select("tile_id", "site_lat", "site_lon", "meters", "towers_lte")


def count_covering_towers(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Count the LTE towers, 5G towers and distinct networks whose reported range covers each tile's centroid.

    Only tiles with a valid geometry are included. Coverage circles and centroids are deduplicated before the join.
    """
    coverage_circles = (
        filter_coverage_towers(towers)
        .groupBy(*POSITION_COLS, "range_m", *NETWORK_COLS)
        .agg(
            count_if(col("radio_norm") == LTE).alias("covering_lte"),
            count_if(col("radio_norm") == FIVE_G).alias("covering_5g"),
        )
    )

    def aggregate_coverage(centroids: DataFrame) -> DataFrame:
        return (
            join_within_site_radius(
                with_site_coordinates(coverage_circles),
                centroids.select(*POSITION_COLS).distinct(),
                "range_m",
                MAX_RANGE_M,
            )
            .groupBy(*POSITION_COLS)
            .agg(
                F.sum("covering_lte").alias("covering_lte"),
                F.sum("covering_5g").alias("covering_5g"),
                count_distinct(*NETWORK_COLS).alias("networks"),
            )
        )

    tile_coverage = join_group_summary(
        get_tile_centroids(tiles), POSITION_COLS, aggregate_coverage, "left"
    )
    return tile_coverage.drop(*POSITION_COLS).fillna(0)


def rank_underserved(
    tiles: DataFrame, towers: DataFrame, radius_m: float = 1_000, top_n: int = 20
) -> DataFrame:
    """Return each country's ``top_n`` most tested slow tiles with no LTE or 5G tower within ``radius_m``."""
    slow_tiles = get_tile_centroids(
        tiles.where(is_slow() & isnotnull("iso_country")),
        "iso_country",
        "tests",
        "avg_d_kbps",
    )
    tile_distances = with_nearest_distance(
        slow_tiles,
        filter_radio(located_towers(towers), *BROADBAND),
        "meters_to_nearest",
    )
    underserved = tile_distances.where(
        isnull("meters_to_nearest") | (col("meters_to_nearest") > radius_m)
    )
    ranked = get_top_n_per_key(
        underserved, ["iso_country"], [desc_nulls_last("tests"), asc("tile_id")], top_n
    )
    return ranked.select(
        "iso_country", "place", "tile_id", "tests", "avg_d_kbps", "meters_to_nearest"
    )


def compute_lte_site_load(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Assign tiles to their nearest LTE site and aggregate tile count, tests, speed and maximum distance per site."""
    sites = filter_radio(located_towers(towers), LTE).select(*POSITION_COLS).distinct()
    assigned_tiles = with_nearest_sites(
        get_tile_centroids(tiles, "tests", "avg_d_kbps"), sites, "nearest"
    )
    site_loads = (
        assigned_tiles.select("tests", "avg_d_kbps", inline("nearest"))
        .groupBy(*POSITION_COLS)
        .agg(
            count("*").alias("tiles"),
            total(positive_or_null("tests")).alias("tests"),
            mean_weighted_by_tests("avg_d_kbps").alias("download_kbps"),
            F.max("meters").alias("farthest_meters"),
        )
    )
    return sites.join(site_loads, POSITION_COLS, "left").fillna(0, ["tiles", "tests"])


def find_sole_coverage_sites(
    tiles: DataFrame, towers: DataFrame, radius_m: float = 1_000
) -> DataFrame:
    """Return each LTE or 5G site that is the only one within ``radius_m`` of a tile, with tile and test counts.

    ``fallback_meters`` is the maximum distance from those tiles to their second-nearest site, or null if there is none.
    """
    sites = filter_radio(located_towers(towers), *BROADBAND)
    nearest_sites = with_nearest_sites(
        get_tile_centroids(tiles, "tests"), sites, "nearest", count=2
    )
    assigned_tiles = nearest_sites.select(
        "tests", with_pushdown_barrier("nearest").alias("two")
    ).selectExpr("tests", "get(two, 0) AS site", "get(two, 1).meters AS next_meters")
    return (
        assigned_tiles.where(
            f"site.meters <= {radius_m} AND coalesce(next_meters > {radius_m}, true)"
        )
        .groupBy("site.lat", "site.lon")
        .agg(
            count("*").alias("tiles"),
            total(positive_or_null("tests")).alias("tests"),
            F.max("next_meters").alias("fallback_meters"),
        )
    )


def nearest_three_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tile's serving and fallback sites: the three nearest for LTE and for 5G."""
    return rank_nearest_sites(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def lte_sites_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all LTE sites within 1 km of each tile."""
    return pair_with_lte_sites(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def tile_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many LTE towers, 5G towers and networks cover each tile, based on reported tower range."""
    return count_covering_towers(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def underserved_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's 20 most tested slow tiles with no LTE or 5G tower nearby."""
    return rank_underserved(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def site_catchment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the demand and download speed in each LTE site's catchment area."""
    return compute_lte_site_load(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def site_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the demand that would lose nearby broadband coverage if a single site failed."""
    return find_sole_coverage_sites(
        *read_tables(spark, data_dir, "speed_tiles", "towers")
    )
