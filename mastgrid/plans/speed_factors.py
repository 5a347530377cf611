"""Statistical analysis of measured speed against tower counts and distance to towers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    ln,
    log1p,
    when,
)

from mastgrid.functions.measures import total, weighted_mean
from mastgrid.functions.radio import BROADBAND, FIVE_G, LTE
from mastgrid.operators.least_squares import fit_linear
from mastgrid.operators.ordered import median_from_ranks, value_ranks
from mastgrid.operators.tiles import shaped, get_tile_centroids, with_site_totals
from mastgrid.operators.towers import count_towers_by_site, filter_radio, located_towers
from mastgrid.plans.connectivity import (
    distance_column,
    tile_connectivity,
    with_nearest_tower_distance,
)
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_tables, create_local_df

DISTANCE_BANDS_M = (0, 250, 500, 1_000, 2_000, 5_000, 20_000)

_REGRESSION_FEATURES = ["towers_all", "towers_lte", "towers_5g", distance_column(LTE)]
_VALUES_PER_SLICE = 4096


def correlate_5g_with_speed(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Compute mean speeds with and without 5G, and Spearman's correlation of speed with 5G tower count, per country."""
    sites = count_towers_by_site(
        filter_radio(located_towers(towers), FIVE_G), {"towers_5g": lit(True)}
    )
    valid_tiles = shaped(tiles).select("geom", "iso_country", "avg_d_kbps").dropna()
    join_keys = ["iso_country", "avg_d_kbps"]
    # Pre-aggregate tiles with the same country, tower count and speed into one weighted row to avoid join skew.
    frequencies = materialize(
        with_site_totals(valid_tiles, sites)
        .groupBy(*join_keys, "towers_5g")
        .agg(count("*").alias("n"))
    )

    # Ranks are mean-centred, which reduces the correlation to a ratio of simple sums.
    speed_ranks = value_ranks(
        frequencies, ["iso_country"], "avg_d_kbps", _VALUES_PER_SLICE, weight="n"
    )
    sums_by_tower_count = (
        frequencies.join(
            speed_ranks.selectExpr(
                *join_keys, "below + (ties - group_size) / 2 AS rank"
            ),
            join_keys,
        )
        .groupBy("iso_country", "towers_5g")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(double(n) * avg_d_kbps) AS kbps"),
            expr("sum(n * rank) AS ranks"),
            expr("sum(n * rank * rank) AS squares"),
        )
    )
    country_window = Window.partitionBy("iso_country")
    tower_rank = (
        F.sum("n").over(country_window.orderBy("towers_5g"))
        - (col("n") + F.sum("n").over(country_window)) / 2
    )
    with_5g_filter = "FILTER (WHERE towers_5g > 0)"
    without_5g_filter = "FILTER (WHERE towers_5g = 0)"
    return (
        sums_by_tower_count.withColumn("rank", tower_rank)
        .groupBy("iso_country")
        .agg(
            expr("sum(n) AS tiles"),
            expr(f"coalesce(sum(n) {with_5g_filter}, 0) AS tiles_with_5g"),
            expr(
                f"sum(kbps) {with_5g_filter} / sum(n) {with_5g_filter} AS kbps_with_5g"
            ),
            expr(
                f"sum(kbps) {without_5g_filter} / sum(n) {without_5g_filter} AS kbps_without_5g"
            ),
            expr(
                "try_divide(sum(rank * ranks), sqrt(sum(n * rank * rank) * sum(squares))) AS correlation"
            ),
        )
    )


def aggregate_speeds_by_distance(
    tiles: DataFrame, towers: DataFrame, bands: tuple[int, ...] = DISTANCE_BANDS_M
) -> DataFrame:
    """Compute the mean and exact median download speed per band of distance to the nearest LTE and 5G tower."""
    centroids = get_tile_centroids(tiles.where(isnotnull("avg_d_kbps")), "avg_d_kbps")
    for technology in BROADBAND:
        centroids = with_nearest_tower_distance(
            centroids, towers, technology
        ).withColumnRenamed(distance_column(technology), technology)
    band = coalesce(
        *(
            when(col("meters") >= lower_bound, lower_bound)
            for lower_bound in sorted(bands, reverse=True)
        )
    )
    distances = centroids.unpivot("avg_d_kbps", list(BROADBAND), "technology", "meters")
    group_cols = ["technology", "band_from_m"]
    return (
        value_ranks(
            distances.withColumn("band_from_m", band).dropna(),
            group_cols,
            "avg_d_kbps",
            _VALUES_PER_SLICE,
        )
        .groupBy(*group_cols)
        .agg(
            total("ties").alias("tiles"),
            weighted_mean("avg_d_kbps", col("ties")).alias("mean_kbps"),
            (
                median_from_ranks("avg_d_kbps") / 2
                + median_from_ranks("avg_d_kbps", upper=True) / 2
            ).alias("median_kbps"),
        )
    )


def fit_speed_regression(tiles: DataFrame, towers: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(speed) on the log1p of the three tower counts and the distance to LTE."""
    valid_tiles = tiles.where(col("avg_d_kbps") > 0)
    training_df = tile_connectivity(valid_tiles, towers, distances=[LTE]).select(
        ln("avg_d_kbps").alias("speed"),
        *(log1p(feature).alias(feature) for feature in _REGRESSION_FEATURES),
    )
    # With no LTE towers the distance is null in every row, so filling it gives a constant with no explanatory power.
    model = fit_linear(training_df.fillna(0), "speed", _REGRESSION_FEATURES)
    if model is None:
        rows = [(term, None, None, 0) for term in ("intercept", *_REGRESSION_FEATURES)]
    else:
        coefficients = {"intercept": model.intercept, **model.slopes}
        rows = [
            (term, value, model.r_squared, model.rows)
            for term, value in coefficients.items()
        ]
    return create_local_df(
        tiles.sparkSession,
        rows,
        "term string, coefficient double, r_squared double, tiles bigint",
    )


def speed_5g_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between 5G tower count and download speed per country."""
    return correlate_5g_with_speed(
        *read_tables(spark, data_dir, "speed_tiles", "towers")
    )


def speed_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download speed by distance to the nearest LTE or 5G tower."""
    return aggregate_speeds_by_distance(
        *read_tables(spark, data_dir, "speed_tiles", "towers")
    )


def speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the variance in download speed is explained by tower counts and distance to LTE."""
    return fit_speed_regression(*read_tables(spark, data_dir, "speed_tiles", "towers"))
