"""Cluster tiles into service segments with k-means on speed, latency and usage."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from mastgrid.scratch import materialize_with_count
from mastgrid.sources.tables import read_table, create_local_df
from mastgrid.sources.warehouse import Warehouse

# Maps each feature to its source column. Features are log-transformed and then standardised.
_PROFILE_FEATURES = {
    "download": "avg_d_kbps",
    "upload": "avg_u_kbps",
    "latency": "avg_lat_ms",
    "usage": "tests",
}


class Segmentation(NamedTuple):
    """Each tile's ``segment`` and ``distance`` to the segment mean, and each segment's size and feature means."""

    tiles: DataFrame
    segments: DataFrame


def segment_tiles(tiles: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster tiles whose four measures are all positive into segments, numbered by ascending download speed."""
    profiles = _build_standardised_profiles(tiles)
    clustered = profiles.withColumn(
        "cluster", _nearest_cluster(_fit_cluster_centres(profiles, num_segments))
    )
    mean_exprs = (avg(feature).alias(feature) for feature in _PROFILE_FEATURES)
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(count("*").alias("tiles"), *mean_exprs)
        .collect()
    )
    ranked_clusters = list(
        enumerate(sorted(cluster_stats, key=lambda row: row[2:]), start=1)
    )

    segment = lit(None).cast("struct<segment: int, distance: double>")
    for segment_id, (cluster_id, _, *centre) in ranked_clusters:
        assignment = struct(
            lit(segment_id).alias("segment"),
            sqrt(_squared_distance(centre)).alias("distance"),
        )
        segment = when(col("cluster") == cluster_id, assignment).otherwise(segment)
    summary = create_local_df(
        tiles.sparkSession,
        [(segment_id, *row[1:]) for segment_id, row in ranked_clusters],
        ", ".join(
            [
                "segment int",
                "tiles bigint",
                *(f"{feature} double" for feature in _PROFILE_FEATURES),
            ]
        ),
    )
    return Segmentation(
        clustered.withColumn("found", segment).select("tile_id", "found.*"), summary
    )


def tile_service_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign tiles to five service segments and write the segment sizes and feature means to a table."""
    result = segment_tiles(read_table(spark, data_dir, "speed_tiles"))
    Warehouse.at(spark, output_dir).replace(
        "analysis.service_segments", result.segments
    )
    return result.tiles


def _build_standardised_profiles(tiles: DataFrame) -> DataFrame:
    valid_tiles = tiles.where(
        " AND ".join(f"{source_col} > 0" for source_col in _PROFILE_FEATURES.values())
    )
    log_features = valid_tiles.select(
        "tile_id",
        *(
            ln(source_col).alias(feature)
            for feature, source_col in _PROFILE_FEATURES.items()
        ),
    )
    feature_stats = log_features.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in _PROFILE_FEATURES)
    ).first()

    def standardise(feature: str, mean: float | None, stddev: float | None) -> Column:
        has_variance = stddev is not None and not math.isclose(mean + stddev, mean)
        return (col(feature) - mean) / stddev if has_variance else lit(0.0)

    return log_features.withColumns(
        {
            feature: standardise(feature, *stats)
            for feature, stats in zip(_PROFILE_FEATURES, feature_stats)
        }
    )


def _fit_cluster_centres(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    weighted_profiles = profiles.groupBy(*_PROFILE_FEATURES).agg(
        count("*").alias("weight")
    )
    points, num_points = materialize_with_count(
        weighted_profiles.select(array(*_PROFILE_FEATURES).alias("centre"), "weight")
    )
    if num_points <= num_clusters:
        return [row.centre for row in points.take(num_clusters)]
    # An outlier can consume a whole initialisation step, so run enough steps to still get distinct centres.
    kmeans = KMeans(
        k=num_clusters,
        seed=0,
        initSteps=2 * num_clusters,
        maxIter=40,
        tol=0.005,
        weightCol="weight",
    )
    model = kmeans.fit(
        points.select(array_to_vector("centre").alias("features"), "weight")
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _nearest_cluster(centres: list[list[float]]) -> Column:
    distances = array(*map(_squared_distance, centres)).cast("array<double>")
    return array_position(distances, array_min(distances))


def _squared_distance(centre: list[float]) -> Column:
    return expr(
        " + ".join(
            f"({feature} - {value!r}D) * ({feature} - {value!r}D)"
            for feature, value in zip(_PROFILE_FEATURES, centre)
        )
    )
