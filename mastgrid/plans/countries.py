"""Country-level analyses: speed inequality, network rollout history and speed hotspots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    ln,
    rank,
    to_date,
    trunc,
    try_divide,
    when,
)

from mastgrid.functions.measures import positive_or_null
from mastgrid.functions.radio import BROADBAND, technology
from mastgrid.functions.webmap import is_speed_tile_quadkey, quadkey, quadkey_to_tile
from mastgrid.operators.ordered import median_from_ranks, value_ranks
from mastgrid.operators.proximity import with_site_coordinates, join_within_distance
from mastgrid.operators.skew import with_group_aggregates
from mastgrid.operators.tiles import explode_to_neighbours, get_tile_centroids
from mastgrid.plans.connectivity import distance_column, with_nearest_tower_distance
from mastgrid.schemas import POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.tower_lines import clean_dump_lines

NEAR_TOWER_METERS = 1_000

# Two-tailed critical value at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96

_SPEEDS_PER_SLICE = 4096


def score_digital_divide(
    tiles: DataFrame, towers: DataFrame, radius_m: float = NEAR_TOWER_METERS
) -> DataFrame:
    """Compute each country's median speed, speed rank, speed Gini coefficient and share of tests near LTE and 5G.

    Tiles with a polygon are weighted by test count. The Gini coefficient uses ranks rather than pairwise differences.
    """
    valid_tiles = tiles.where(
        "iso_country IS NOT NULL AND avg_d_kbps >= 0 AND tests > 0"
    )
    enriched_df = get_tile_centroids(valid_tiles, "iso_country", "avg_d_kbps", "tests")
    for label in BROADBAND:
        enriched_df = with_nearest_tower_distance(enriched_df, towers, label)
    enriched_df = materialize(enriched_df)

    share_exprs = {
        f"share_{label.lower()}": expr(
            f"sum(IF({distance_column(label)} <= {radius_m}, tests, 0)) / sum(tests)"
        )
        for label in BROADBAND
    }
    totals_df = enriched_df.groupBy("iso_country").agg(
        count("*").alias("tiles"),
        F.sum("tests").alias("tests"),
        *(share.alias(name) for name, share in share_exprs.items()),
    )
    # Sum of pairwise differences: each speed is added once per slower test and subtracted once per faster test.
    gini_numerator = "sum(double(avg_d_kbps) * ties * (2 * below + ties - group_size))"
    gini = expr(
        f"try_divide({gini_numerator}, sum(double(avg_d_kbps) * ties * group_size)) AS gini"
    )
    value_ranks_df = value_ranks(
        enriched_df, ["iso_country"], "avg_d_kbps", _SPEEDS_PER_SLICE, weight="tests"
    )
    speed_stats_df = value_ranks_df.groupBy("iso_country").agg(
        median_from_ranks("avg_d_kbps").alias("median_kbps"), gini
    )
    ranked_df = speed_stats_df.withColumn(
        "speed_rank", rank().over(Window.orderBy(desc("median_kbps")))
    )
    return totals_df.join(ranked_df, "iso_country").select(
        "iso_country",
        "tiles",
        "tests",
        "median_kbps",
        "speed_rank",
        "gini",
        *share_exprs,
    )


def compute_rollout_history(
    dump: DataFrame, tiles: DataFrame, radius_m: float = NEAR_TOWER_METERS
) -> DataFrame:
    """Count new and cumulative tiles within ``radius_m`` of a tower, per country, technology and quarter.

    Shares are relative to the country's tiles that have a polygon, and to those tiles' total test count.
    """
    towers = clean_dump_lines(dump).withColumn("technology", technology())
    grouped_sites = towers.where(col("technology").isin("3G", *BROADBAND)).groupBy(
        *POSITION_COLS, "technology"
    )
    centroids_df = materialize(
        get_tile_centroids(
            tiles.where("iso_country IS NOT NULL"), "iso_country", "tests"
        )
        .groupBy("iso_country", *POSITION_COLS)
        .agg(
            count("*").alias("tiles"),
            coalesce(F.sum(positive_or_null("tests")), lit(0)).alias("tests"),
        )
    )
    first_quarter = trunc(to_date(F.min("created_at")), "quarter").alias(
        "quarter_start"
    )
    quarterly_df = (
        join_within_distance(
            with_site_coordinates(grouped_sites.agg(first_quarter)),
            centroids_df,
            radius_m,
        )
        .groupBy(*centroids_df.columns, "technology")
        .agg(F.min("quarter_start").alias("quarter_start"))
        .groupBy("iso_country", "technology", "quarter_start")
        .agg(F.sum("tiles").alias("new_tiles"), F.sum("tests").alias("new_tests"))
    )
    totals_df = centroids_df.groupBy("iso_country").agg(
        F.sum("tiles").alias("tiles"), F.sum("tests").alias("tests")
    )
    cumulative_window = Window.partitionBy("iso_country", "technology").orderBy(
        "quarter_start"
    )
    cumulative_tiles = F.sum("new_tiles").over(cumulative_window)
    return quarterly_df.join(totals_df, "iso_country").select(
        *quarterly_df.columns[:-1],
        cumulative_tiles.alias("reached_tiles"),
        (cumulative_tiles / col("tiles")).alias("tile_share"),
        try_divide(F.sum("new_tests").over(cumulative_window), "tests").alias(
            "test_share"
        ),
    )


def find_hotspots(tiles: DataFrame) -> DataFrame:
    """Compute each quadkey's Getis-Ord Gi* of log speed within its country and flag ``fast`` and ``slow`` hotspots.

    A tile's neighbourhood is itself plus adjacent tiles with speed data in the same country. The z-score is null if
    the neighbourhood covers the whole country or the country's speeds have zero variance.
    """
    log_speeds_df = (
        tiles.where(
            is_speed_tile_quadkey() & expr("iso_country IS NOT NULL AND avg_d_kbps > 0")
        )
        .groupBy("iso_country", "quadkey")
        .agg(ln(avg("avg_d_kbps")).alias("value"))
        .withColumns(quadkey_to_tile())
    )
    neighbourhoods_df = (
        explode_to_neighbours(log_speeds_df, 1, 1)
        .groupBy("iso_country", "x", "y")
        .agg(
            expr("int(count(*)) AS k"),
            F.sum("value").alias("total"),
            expr("max(value) FILTER (WHERE dx = 0 AND dy = 0) AS own"),
        )
        .where("own IS NOT NULL")
    )
    stddev = expr("IF(min(own) < max(own), stddev_pop(own), NULL) AS deviation")
    stats_df = with_group_aggregates(
        neighbourhoods_df,
        ["iso_country"],
        count("*").alias("n"),
        avg("own").alias("mean"),
        stddev,
    )
    z_score = expr(
        "IF(k < n, (total - k * mean) / (deviation * sqrt(k * (n - k) / (n - 1))), NULL)"
    )
    return stats_df.select(
        "iso_country",
        quadkey().alias("quadkey"),
        col("k").alias("window_size"),
        z_score.alias("z_score"),
        when(z_score > Z_SCORE_THRESHOLD, "fast")
        .when(z_score < -Z_SCORE_THRESHOLD, "slow")
        .otherwise("neutral")
        .alias("spot"),
    )


def country_divide_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's median speed, speed inequality and share of tests near LTE and 5G towers."""
    return score_digital_divide(*read_tables(spark, data_dir, "speed_tiles", "towers"))


def coverage_rollout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly growth of 3G, LTE and 5G tile coverage per country."""
    return compute_rollout_history(
        *read_tables(spark, data_dir, "tower_dump", "speed_tiles")
    )


def speed_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotspot scores that identify statistically significant clusters of fast or slow tiles."""
    return find_hotspots(read_table(spark, data_dir, "speed_tiles"))
