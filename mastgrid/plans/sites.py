"""Tower site reports: per-site aggregates, spatial joins to tiles, and density clustering."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mastgrid.functions.radio import (
    BROADBAND,
    decode_technology_bitmask,
    technology_bitmask,
)
from mastgrid.functions.sphere import to_ecef, has_valid_coordinates, haversine_meters
from mastgrid.operators.components import connected_components
from mastgrid.operators.containment import (
    aggregate_points_in_shapes,
    deduplicate_shapes,
    join_points_in_shapes,
)
from mastgrid.operators.proximity import with_site_coordinates, join_within_distance
from mastgrid.operators.skew import sketch_hot_keys, salted_join, with_group_aggregates
from mastgrid.operators.tiles import shaped
from mastgrid.operators.towers import (
    count_towers_by_site,
    label_count_conditions,
    located_towers,
)
from mastgrid.schemas import CELL_COLS, NETWORK_COLS, POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table, read_tables


def aggregate_sites(towers: DataFrame) -> DataFrame:
    """Aggregate towers by position: record count, distinct cells and networks, technologies and maximum range."""
    return (
        located_towers(towers)
        .groupBy(*POSITION_COLS)
        .agg(
            count("*").alias("towers"),
            count_distinct(*CELL_COLS).alias("cells"),
            count_distinct(*NETWORK_COLS).alias("networks"),
            technology_bitmask().alias("technologies"),
            F.max("range_m").alias("max_range_m"),
        )
        .withColumn("technologies", decode_technology_bitmask(col("technologies")))
    )


def join_towers_to_tiles(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Spatially left join tiles to the towers they contain. Tiles with no towers get one row with ``matched`` false.

    Containment is tested once per distinct site. Tower records are joined back afterwards, with hot keys salted.
    """
    valid_towers = towers.where(has_valid_coordinates())
    sites = valid_towers.select(*POSITION_COLS).distinct()
    shapes = shaped(tiles).select("tile_id", "geom")
    tile_sites = materialize(
        aggregate_points_in_shapes(
            shapes, sites, [lit(True).alias("matched")], POSITION_COLS
        ).drop("geom")
    )
    [hot_keys] = valid_towers.agg(sketch_hot_keys(POSITION_COLS)).first()
    matches = salted_join(valid_towers, tile_sites, POSITION_COLS, hot_keys).select(
        "tile_id", "matched", *towers.columns
    )
    unmatched_tiles = tile_sites.where(isnull("matched")).select(
        "tile_id", lit(False).alias("matched")
    )
    return matches.unionByName(unmatched_tiles, allowMissingColumns=True)


def find_unmatched_sites(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Return the sites outside every valid tile geometry, with their total, LTE and 5G tower counts."""
    sites = materialize(
        count_towers_by_site(located_towers(towers), label_count_conditions(*BROADBAND))
    )
    matched_sites = join_points_in_shapes(
        deduplicate_shapes(shaped(tiles)), sites.select(*POSITION_COLS)
    )
    return sites.join(
        matched_sites.select(*POSITION_COLS), POSITION_COLS, "left_anti"
    ).withColumnRenamed("towers_all", "towers")


def cluster_sites(
    towers: DataFrame, radius_m: float = 300, min_sites: int = 5
) -> DataFrame:
    """Cluster sites with DBSCAN and label each as ``core``, ``border`` or ``noise``.

    A core site has at least ``min_sites`` sites, itself included, within ``radius_m``. Core sites within that
    radius of each other share a cluster, identified by their minimum position (``cluster_lat``, ``cluster_lon``).
    A non-core site within the radius of a core site is assigned to the cluster with the smallest such ID.

    Sites are bucketed into grid cubes with a diagonal of ``radius_m``. In a dense cube (at least ``min_sites``
    sites) all sites are core and connected by construction, which avoids enumerating all pairs in urban areas.
    """
    gridded_sites = _assign_grid_cubes(
        towers.where(has_valid_coordinates()).select(*POSITION_COLS).distinct(),
        radius_m,
        min_sites,
    )
    sites = _with_core_flag(gridded_sites, radius_m, min_sites)
    core_sites = sites.where("core")

    # For each site in a sparse cube, find the cubes that have a core site within the radius.
    sparse_sites = with_site_coordinates(
        sites.where("NOT crowded").select(
            *POSITION_COLS, "core", col("cube").alias("site_cube")
        )
    )
    pairs = join_within_distance(
        sparse_sites, core_sites.select(*POSITION_COLS, "cube"), radius_m
    )
    reachable_cubes = materialize(
        pairs.select(*sparse_sites.columns, "cube").distinct()
    )

    sparse_edges = reachable_cubes.where("core AND site_cube != cube").selectExpr(
        "site_cube AS a", "cube AS b"
    )
    cube_labels = _label_cube_clusters(
        core_sites,
        sparse_edges.union(_find_dense_cube_edges(sites.where("crowded"), radius_m)),
    )
    candidate_cubes = core_sites.select(*POSITION_COLS, "cube").union(
        reachable_cubes.where("NOT core").select("site_lat", "site_lon", "cube")
    )
    site_labels = (
        candidate_cubes.join(cube_labels, "cube")
        .groupBy(*POSITION_COLS)
        .agg(F.min("name").alias("name"))
    )
    return sites.join(site_labels, POSITION_COLS, "left").select(
        *POSITION_COLS,
        when(col("core"), "core")
        .when(isnotnull("name"), "border")
        .otherwise("noise")
        .alias("site_role"),
        col("name.lat").alias("cluster_lat"),
        col("name.lon").alias("cluster_lon"),
    )


def tower_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report radio cells aggregated into physical sites, since raw tower counts include each mast many times."""
    return aggregate_sites(read_table(spark, data_dir, "towers"))


def tile_tower_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the towers inside each speed tile, including tiles with no towers."""
    tiles, towers = read_tables(spark, data_dir, "speed_tiles", "towers")
    return join_towers_to_tiles(
        tiles, towers.select(*CELL_COLS, "radio", *POSITION_COLS)
    )


def sites_outside_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sites that fall outside every tile and are therefore missing from per-tile counts."""
    return find_unmatched_sites(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dense clusters of sites and the isolated sites outside them."""
    return cluster_sites(read_table(spark, data_dir, "towers"))


def _assign_grid_cubes(sites: DataFrame, radius_m: float, min_sites: int) -> DataFrame:
    """Add ECEF ``x``, ``y``, ``z``, the grid ``cube`` ID and a ``crowded`` flag marking dense cubes."""
    if not 20 <= radius_m <= 100_000:
        raise ValueError("The clustering distance must be between 20 m and 100 km")
    # Shrink the cube slightly, because great-circle distance exceeds chord length.
    side_m = 0.999 * radius_m / math.sqrt(3)
    cube_id_expr = f"shiftleft(floor(x / {side_m}), 42) + shiftleft(floor(y / {side_m}), 21) + floor(z / {side_m})"
    gridded_sites = sites.withColumns(dict(zip("xyz", to_ecef()))).withColumn(
        "cube", expr(cube_id_expr)
    )
    return materialize(
        with_group_aggregates(
            gridded_sites, ["cube"], (count("*") >= min_sites).alias("crowded")
        )
    )


def _with_core_flag(sites: DataFrame, radius_m: float, min_sites: int) -> DataFrame:
    """Add the ``core`` flag. Neighbour counts are only needed for sites in sparse cubes."""
    sparse_sites = with_site_coordinates(
        sites.where("NOT crowded").select(*POSITION_COLS)
    )
    neighbour_counts = (
        join_within_distance(sparse_sites, sites.select(*POSITION_COLS), radius_m)
        .groupBy("site_lat", "site_lon")
        .count()
    )
    sites_with_counts = sites.join(
        neighbour_counts.toDF(*POSITION_COLS, "neighbours"), POSITION_COLS, "left"
    )
    return materialize(
        sites_with_counts.withColumn(
            "core", col("crowded") | (col("neighbours") >= min_sites)
        )
    )


def _label_cube_clusters(core_sites: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each core-site ``cube`` with a cluster ID (``name``): the minimum position in its connected component."""
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "cube"
    )
    cubes = (
        core_sites.groupBy("cube")
        .agg(F.min(struct(*POSITION_COLS)).alias("lowest"))
        .join(components, "cube", "left")
        .withColumn("component", coalesce("component", "cube"))
    )
    return with_group_aggregates(
        cubes, ["component"], F.min("lowest").alias("name")
    ).select("cube", "name")


def _find_dense_cube_edges(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return edges (``a``, ``b``) between dense cubes that have sites within ``radius_m`` of each other.

    Candidates are pruned by distance to each cube's bounding box, and the semi join stops at the first match.
    """
    bounding_boxes = sites.groupBy(col("cube").alias("b")).agg(
        F.min(struct(*POSITION_COLS)).alias("anchor"),
        *(
            expr(f"{bound}({axis}) AS {axis}_{bound}")
            for axis in "xyz"
            for bound in ("min", "max")
        ),
    )
    squared_distance_expr = " + ".join(
        f"pow(greatest({axis}_min - {axis}, {axis} - {axis}_max, 0), 2)"
        for axis in "xyz"
    )
    nearby_boxes = join_within_distance(
        with_site_coordinates(bounding_boxes.select("*", "anchor.*").drop("anchor")),
        sites,
        2 * radius_m,
    )
    candidates = nearby_boxes.where(
        f"cube < b AND {squared_distance_expr} <= {radius_m**2}"
    ).selectExpr(*POSITION_COLS, "cube AS a", "b")
    cube_sites = with_site_coordinates(sites.select(*POSITION_COLS, "cube"))
    join_condition = (col("b") == col("cube")) & (
        haversine_meters("lat", "lon", "site_lat", "site_lon") <= radius_m
    )
    return candidates.join(cube_sites, join_condition, "left_semi").select("a", "b")
