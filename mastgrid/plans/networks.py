"""Tower and speed statistics by mobile network. Records with a null MCC or MNC are excluded from the reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from mastgrid.functions.measures import (
    all_not_null,
    mean_weighted_by_tests,
    speed_band,
    total,
)
from mastgrid.functions.radio import decode_technology_bitmask, technology_bitmask
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.styles import LAYER_STYLES, classify_by_breaks
from mastgrid.operators.containment import aggregate_points_in_shapes
from mastgrid.operators.tiles import shaped
from mastgrid.operators.towers import normalize_radio
from mastgrid.schemas import CELL_COLS, NETWORK_COLS, POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table, read_tables

_GROUP_KEYS = [*NETWORK_COLS, "technology"]


def with_carrier_name(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name``, null for unmatched networks. Duplicate networks use the lowest ``carrier_id``."""
    carrier_names = carriers.groupBy(*NETWORK_COLS).agg(
        min_by("carrier_name", "carrier_id").alias("carrier_name")
    )
    return df.join(carrier_names, NETWORK_COLS, "left")


def count_network_towers_per_tile(
    tiles: DataFrame, towers: DataFrame, *measure_cols: str
) -> DataFrame:
    """Count ``towers`` with valid coordinates per ``tile_id``, ``mcc`` and ``mnc``, keeping ``measure_cols``.

    Null network codes form their own groups.
    """
    shapes = shaped(tiles).select("tile_id", "geom", *measure_cols)
    sites = (
        towers.where(has_valid_coordinates())
        .groupBy(*POSITION_COLS, *NETWORK_COLS)
        .count()
    )
    return aggregate_points_in_shapes(
        shapes, sites, [F.sum("count").alias("towers")], NETWORK_COLS, "inner"
    )


def roll_up_tower_counts(towers: DataFrame, carriers: DataFrame) -> DataFrame:
    """Count records, distinct cells and distinct sites per technology, network and country, and in total.

    A rollup with two distinct counts would shuffle each record twelve times. Instead, cells and sites are
    each deduplicated once, keeping a bitmask of their technologies, and every level is aggregated from that.
    """
    network_towers = normalize_radio(towers.where(all_not_null(NETWORK_COLS)))
    tower_counts = network_towers.rollup(
        *NETWORK_COLS, col("radio_norm").alias("technology")
    ).agg(count("*").alias("towers"))

    bitmask = technology_bitmask().alias("bits")
    cell_counts = (
        network_towers.where(all_not_null(CELL_COLS))
        .groupBy(*CELL_COLS)
        .agg(bitmask)
        .groupBy(*NETWORK_COLS, "bits")
        .count()
    )
    sites = materialize(
        network_towers.where(has_valid_coordinates())
        .groupBy(*NETWORK_COLS, *POSITION_COLS)
        .agg(bitmask)
    )
    site_counts = sites.groupBy(*NETWORK_COLS, "bits").count()
    # A cell belongs to one network, so cell counts are additive across networks. Site counts are not.
    partial_counts = [
        tower_counts,
        _sum_by_technology(cell_counts, "cells"),
        cell_counts.rollup(*NETWORK_COLS).agg(F.sum("count").alias("cells")),
        _sum_by_technology(site_counts, "sites"),
        site_counts.groupBy(*NETWORK_COLS).agg(F.sum("count").alias("sites")),
        sites.groupBy("mcc").agg(count_distinct(*POSITION_COLS).alias("sites")),
        sites.agg(count_distinct(*POSITION_COLS).alias("sites")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    counts = unioned.groupBy(*_GROUP_KEYS).agg(
        *(total(name).alias(name) for name in ("towers", "cells", "sites"))
    )
    return with_carrier_name(counts, carriers).select(
        _rollup_level().alias("level"),
        *_GROUP_KEYS,
        "carrier_name",
        "towers",
        "cells",
        "sites"
    )


def find_leading_networks(
    tiles: DataFrame, towers: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return each tile's top network by tower count, its share and the network count. Ties go to the lowest codes."""
    tile_leaders = (
        count_network_towers_per_tile(tiles, towers.where(all_not_null(NETWORK_COLS)))
        .groupBy("tile_id")
        .agg(
            F.min(struct(-col("towers"), *NETWORK_COLS)).alias("leader"),
            F.max("towers").alias("towers"),
            (F.max("towers") / F.sum("towers")).alias("tower_share"),
            count("*").alias("networks"),
        )
    )
    enriched = with_carrier_name(
        tile_leaders.select("*", "leader.mcc", "leader.mnc"), carriers
    )
    return enriched.select(
        "tile_id", *NETWORK_COLS, "carrier_name", "towers", "tower_share", "networks"
    )


def compare_network_speeds(
    tiles: DataFrame, towers: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Compute each network's mean speeds over tiles where it has a tower and tiles where it is the only network."""
    tile_networks = count_network_towers_per_tile(
        tiles,
        towers.where(all_not_null(NETWORK_COLS)),
        "avg_d_kbps",
        "avg_u_kbps",
        "tests",
    )
    # A tile has one row per network, so the window partitions are small.
    tile_networks = tile_networks.withColumn(
        "sole", count("*").over(Window.partitionBy("tile_id")) == 1
    )
    speeds = tile_networks.groupBy(*NETWORK_COLS).agg(
        count("*").alias("tiles"),
        mean_weighted_by_tests("avg_d_kbps").alias("download_kbps"),
        mean_weighted_by_tests("avg_u_kbps").alias("upload_kbps"),
        count_if("sole").alias("sole_tiles"),
        mean_weighted_by_tests(when(col("sole"), col("avg_d_kbps"))).alias(
            "sole_download_kbps"
        ),
    )
    return with_carrier_name(speeds, carriers).select(
        *NETWORK_COLS, "carrier_name", *speeds.columns[len(NETWORK_COLS) :]
    )


def shared_sites(towers: DataFrame) -> DataFrame:
    """Count total and shared sites for each pair of networks in a country that share at least one site.

    Sites are first aggregated by their set of networks, so pairs are generated per set rather than per site.
    """
    network_sites = (
        towers.where(all_not_null(NETWORK_COLS) & has_valid_coordinates())
        .select(*NETWORK_COLS, *POSITION_COLS)
        .distinct()
    )
    networks_by_site = network_sites.groupBy("mcc", *POSITION_COLS).agg(
        sort_array(collect_list("mnc")).alias("mncs")
    )
    set_members = materialize(networks_by_site.groupBy("mcc", "mncs").count()).select(
        "*", posexplode("mncs").alias("at", "mnc")
    )
    site_counts = set_members.groupBy(*NETWORK_COLS).agg(F.sum("count").alias("sites"))
    pairs = set_members.selectExpr(
        "mcc",
        "count",
        "mnc AS mnc_a",
        "explode(slice(mncs, at + 2, size(mncs))) AS mnc_b",
    )
    return (
        pairs.groupBy("mcc", "mnc_a", "mnc_b")
        .agg(F.sum("count").alias("shared_sites"))
        .join(site_counts.toDF("mcc", "mnc_a", "sites_a"), ["mcc", "mnc_a"])
        .join(site_counts.toDF("mcc", "mnc_b", "sites_b"), ["mcc", "mnc_b"])
        .withColumn(
            "shared_ratio", expr("shared_sites / (sites_a + sites_b - shared_sites)")
        )
        .select(
            "mcc",
            "mnc_a",
            "mnc_b",
            "sites_a",
            "sites_b",
            "shared_sites",
            "shared_ratio",
        )
    )


def count_filter_facets(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Count tiles and tests per network, speed band and tower density class. Density uses all towers in the tile."""
    tile_networks = count_network_towers_per_tile(
        tiles, towers, "avg_d_kbps", "tests"
    ).withColumn("towers_all", F.sum("towers").over(Window.partitionBy("tile_id")))
    density_class = classify_by_breaks(col("towers_all"), LAYER_STYLES["all"].breaks)
    return (
        tile_networks.where(all_not_null(NETWORK_COLS))
        .withColumns({"speed_band": speed_band(), "density_class": density_class})
        .groupBy(*NETWORK_COLS, "speed_band", "density_class")
        .agg(count("*").alias("tiles"), total("tests").alias("tests"))
    )


def operator_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count towers by country, network and technology, with subtotals."""
    return roll_up_tower_counts(*read_tables(spark, data_dir, "towers", "carriers"))


def tile_leading_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's leading network, its tower share and the number of competing networks."""
    return find_leading_networks(
        *read_tables(spark, data_dir, "speed_tiles", "towers", "carriers")
    )


def operator_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured speeds where each network is present and where it is the only network."""
    return compare_network_speeds(
        *read_tables(spark, data_dir, "speed_tiles", "towers", "carriers")
    )


def operator_site_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure site sharing between the networks in each country."""
    return shared_sites(read_table(spark, data_dir, "towers"))


def layer_filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tiles matching each combination of a map's provider, speed and density filters."""
    return count_filter_facets(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def _sum_by_technology(counts: DataFrame, output_col: str) -> DataFrame:
    """Explode the technology bitmask and sum ``count`` per network and technology."""
    exploded = counts.withColumn(
        "technology", explode(decode_technology_bitmask(col("bits")))
    )
    return exploded.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias(output_col))


def _rollup_level() -> Column:
    return (
        when(isnotnull("technology"), "technology")
        .when(isnotnull("mnc"), "network")
        .when(isnotnull("mcc"), "country")
        .otherwise("total")
    )
