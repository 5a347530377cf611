"""Speed and tower metrics by administrative district. Records in overlapping districts count towards each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
)

from mastgrid.functions.geometry import BOUNDS, rectangle
from mastgrid.functions.measures import (
    mean_of_parts,
    weighted_mean_partials,
    mean_weighted_by_tests,
    positive_or_null,
    weighted_mean,
)
from mastgrid.functions.radio import BROADBAND
from mastgrid.functions.webmap import (
    is_speed_tile_quadkey,
    quadkey_to_tile,
    speed_tile_centroid,
)
from mastgrid.operators.containment import (
    aggregate_points_in_shapes,
    aggregate_overlaps,
)
from mastgrid.operators.feeds import standing_rows
from mastgrid.operators.tiles import shaped, shaped_tiles, with_polygon_geometry
from mastgrid.operators.towers import label_count_conditions, located_towers
from mastgrid.plans.trends import lag_by_months
from mastgrid.schemas import NETWORK_COLS, POSITION_COLS
from mastgrid.sources.tables import read_tables


def get_district_shapes(districts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``district_id``, ``geom`` and ``extra_cols`` for each district that has a polygon."""
    return shaped(_parse_district_geometry(districts, *extra_cols))


def summarize_speeds(districts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute each district's tile count and unweighted and test-weighted mean speeds, assigning tiles by centroid."""
    # Each mean is a (value column, weight) pair. Duplicate tiles are pre-aggregated before the spatial join.
    mean_specs = {
        "avg_download_kbps": ("avg_d_kbps", lit(1)),
        "avg_upload_kbps": ("avg_u_kbps", lit(1)),
        "weighted_download_kbps": ("avg_d_kbps", positive_or_null("tests")),
    }
    partial_aggs = (
        agg
        for name, spec in mean_specs.items()
        for agg in weighted_mean_partials(name, *spec)
    )
    centroids_df = (
        shaped_tiles(tiles)
        .groupBy(*POSITION_COLS)
        .agg(count("*").alias("tiles"), *partial_aggs)
    )
    agg_exprs = [F.sum("tiles").alias("tiles"), *map(mean_of_parts, mean_specs)]
    speeds_df = aggregate_points_in_shapes(
        _parse_district_geometry(districts, "district_name"), centroids_df, agg_exprs
    )
    return speeds_df.drop("geom").fillna(0, "tiles")


def compute_area_weighted_speeds(districts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute the share of each district polygon covered by tiles with speed data, and their area-weighted speed."""
    tile_bounds_df = (
        shaped(tiles.where(isnotnull("avg_d_kbps")))
        .groupBy(*(f"geom.{bound}" for bound in BOUNDS))
        .agg(count("*").alias("copies"), avg("avg_d_kbps").alias("kbps"))
        .select(rectangle(*BOUNDS).alias("geom"), "copies", "kbps")
    )
    overlap_area = col("overlap") * col("copies")
    agg_exprs = [
        F.sum(overlap_area).alias("measured_area"),
        weighted_mean("kbps", overlap_area).alias("download_kbps"),
    ]
    return aggregate_overlaps(
        get_district_shapes(districts), tile_bounds_df, agg_exprs
    ).selectExpr(
        "district_id",
        "coalesce(measured_area, 0) / geom.area AS measured_share",
        "download_kbps",
    )


def count_district_towers(districts: DataFrame, towers: DataFrame) -> DataFrame:
    """Count each district's towers with valid coordinates (total and by technology), distinct sites and networks."""
    conditions = label_count_conditions(*BROADBAND)
    site_network_counts_df = (
        located_towers(towers)
        .groupBy(*POSITION_COLS, *NETWORK_COLS)
        .agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in conditions),
        count_distinct(*POSITION_COLS).alias("sites"),
        count_distinct(*NETWORK_COLS).alias("networks"),
    ]
    return (
        aggregate_points_in_shapes(
            _parse_district_geometry(districts), site_network_counts_df, agg_exprs
        )
        .drop("geom")
        .fillna(0)
    )


def compute_district_speed_trends(
    districts: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute tile count, test-weighted speeds and QoQ and YoY download change per district and quarter with data."""
    latest_df = standing_rows(
        history.where(is_speed_tile_quadkey()), "avg_d_kbps", "avg_u_kbps", "tests"
    )
    centroids_df = latest_df.withColumns(quadkey_to_tile()).withColumns(
        speed_tile_centroid()
    )
    agg_exprs = [
        count("*").alias("tiles"),
        mean_weighted_by_tests("avg_d_kbps").alias("download_kbps"),
        mean_weighted_by_tests("avg_u_kbps").alias("upload_kbps"),
    ]
    quarterly_df = aggregate_points_in_shapes(
        get_district_shapes(districts),
        centroids_df,
        agg_exprs,
        ["quarter_start"],
        "inner",
    ).drop("geom")
    lag_months = {"quarter_change_kbps": 3, "year_change_kbps": 12}
    lagged_speeds = {
        name: lag_by_months(months, "download_kbps", "district_id")
        for name, months in lag_months.items()
    }
    return quarterly_df.withColumns(
        {name: col("download_kbps") - speed for name, speed in lagged_speeds.items()}
    )


def district_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speeds per district."""
    return summarize_speeds(*read_tables(spark, data_dir, "districts", "speed_tiles"))


def district_area_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured area share and speed per district, apportioning tiles across districts by overlap area."""
    return compute_area_weighted_speeds(
        *read_tables(spark, data_dir, "districts", "speed_tiles")
    )


def district_tower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tower, site and network counts per district."""
    return count_district_towers(*read_tables(spark, data_dir, "districts", "towers"))


def district_speed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly speed trends per district."""
    return compute_district_speed_trends(
        *read_tables(spark, data_dir, "districts", "speed_history")
    )


def _parse_district_geometry(districts: DataFrame, *extra_cols: str) -> DataFrame:
    return with_polygon_geometry(districts, "boundary").select(
        "district_id", "geom", *extra_cols
    )
