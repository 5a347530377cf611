"""Slow zone detection and placement of new sites."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    conv,
    count,
    desc,
    expr,
    isnotnull,
    lpad,
)

from mastgrid.functions.measures import is_slow
from mastgrid.functions.webmap import (
    SPEED_TILE_ZOOM,
    is_speed_tile_quadkey,
    quadkey,
    quadkey_to_tile,
)
from mastgrid.operators.components import connected_components
from mastgrid.operators.ordered import get_top_n_per_key
from mastgrid.operators.skew import with_group_aggregates
from mastgrid.operators.tiles import explode_to_neighbours, aggregate_speeds_by_quadkey
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table

_PLACEMENT_SCHEMA = "iso_country string, pick_no int, quadkey string, tests_served bigint, tiles_served bigint"


def find_slow_zones(tiles: DataFrame) -> DataFrame:
    """Assign each slow quadkey to a zone: a connected component of slow tiles that share an edge or corner.

    The zone ID is the smallest quadkey in the zone.
    """
    # Parsing the quadkey as a base-4 integer preserves sort order and spatial locality.
    node_id = conv("quadkey", 4, 10).cast("bigint")
    slow_tiles = materialize(
        aggregate_speeds_by_quadkey(tiles)
        .where(is_slow("kbps"))
        .withColumn("node", node_id)
    )
    forward_neighbours = explode_to_neighbours(
        slow_tiles.selectExpr("node AS a", "x", "y"), 1, 1
    ).where("dy = 1 OR dy = 0 AND dx = 1")
    components = connected_components(
        forward_neighbours.join(
            slow_tiles.selectExpr("node AS b", "x", "y"), ["x", "y"]
        )
    )
    zone_id = lpad(
        conv(coalesce("component", "node").cast("string"), 10, 4), SPEED_TILE_ZOOM, "0"
    )
    zone_tiles = slow_tiles.join(components, "node", "left").select(
        "quadkey", zone_id.alias("zone_id"), "kbps"
    )
    tiles_with_stats = with_group_aggregates(
        zone_tiles,
        ["zone_id"],
        count("*").alias("zone_squares"),
        avg("kbps").alias("zone_kbps"),
    )
    return tiles_with_stats.select("quadkey", "zone_id", "zone_squares", "zone_kbps")


def select_new_sites(
    tiles: DataFrame, max_sites: int = 5, radius_tiles: int = 2
) -> DataFrame:
    """Greedily select up to ``max_sites`` locations per country, each covering the most uncovered tests in slow tiles.

    A site covers the tiles within ``radius_tiles`` in x and y. Selecting one only reduces the gain of candidates
    within twice that radius, so the best unaffected candidate is always in a shortlist of bounded size. Spark
    ranks all candidates, and the exact greedy selection then runs on that shortlist alone.
    """
    slow_tiles = tiles.where(
        is_speed_tile_quadkey()
        & isnotnull("iso_country")
        & is_slow()
        & (col("tests") > 0)
    )
    key_cols = ["iso_country", "x", "y"]
    demand = materialize(
        slow_tiles.withColumns(quadkey_to_tile())
        .groupBy(*key_cols)
        .agg(F.sum("tests").alias("tests"), count("*").alias("tiles"))
    )
    # The 2D neighbourhood sum is separable, so aggregate along x and then along y.
    gains = demand.selectExpr(*key_cols, "tests AS gain", "true AS is_candidate")
    for x_radius, y_radius in ((radius_tiles, 0), (0, radius_tiles)):
        gains = (
            explode_to_neighbours(gains, x_radius, y_radius)
            .groupBy(*key_cols)
            .agg(
                F.sum("gain").alias("gain"),
                expr("bool_or(is_candidate AND dx = 0 AND dy = 0) AS is_candidate"),
            )
        )
    candidates = gains.where("is_candidate").withColumn("quadkey", quadkey())
    shortlist_size = (max_sites - 1) * (4 * radius_tiles + 1) ** 2 + 1
    shortlist = get_top_n_per_key(
        candidates, ["iso_country"], [desc("gain"), asc("quadkey")], shortlist_size
    )
    candidate_coverage = explode_to_neighbours(
        shortlist.select(*key_cols, "quadkey"), radius_tiles, radius_tiles
    ).join(demand, key_cols)

    def select_greedily(coverage_pdf: pd.DataFrame) -> pd.DataFrame:
        coverage_pdf = coverage_pdf.set_index(["x", "y"])
        selected_sites = []
        while len(selected_sites) < max_sites and len(coverage_pdf):
            best_quadkey = coverage_pdf.groupby("quadkey")["tests"].sum().idxmax()
            covered_pdf = coverage_pdf[coverage_pdf["quadkey"] == best_quadkey]
            country = covered_pdf["iso_country"].iloc[0]
            selected_sites.append(
                (
                    country,
                    len(selected_sites) + 1,
                    best_quadkey,
                    covered_pdf["tests"].sum(),
                    covered_pdf["tiles"].sum(),
                )
            )
            coverage_pdf = coverage_pdf[~coverage_pdf.index.isin(covered_pdf.index)]
        return pd.DataFrame(selected_sites)

    return candidate_coverage.groupBy("iso_country").applyInPandas(
        select_greedily, _PLACEMENT_SCHEMA
    )


def slow_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contiguous zones of slow tiles."""
    return find_slow_zones(read_table(spark, data_dir, "speed_tiles"))


def new_site_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report up to five proposed new sites per country."""
    return select_new_sites(read_table(spark, data_dir, "speed_tiles"))
