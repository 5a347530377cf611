"""Predict a tile's download speed from tower features and the mean speeds of the surrounding areas.

Folds are assigned by tile coordinates, so duplicates of a tile share a fold. Each fold is predicted by a
linear model of ln(speed) fitted on the other folds. The model's area means are also computed out of fold,
so a tile's measurements leak into neither its features nor its model's training data.
"""

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    ln,
    sqrt,
    stddev_pop,
    when,
)

from mastgrid.functions.measures import SLOW_THRESHOLD_KBPS, positive_or_null
from mastgrid.functions.webmap import SPEED_TILE_ZOOM, clamp, lat_lon_to_tile
from mastgrid.operators.least_squares import fit_linear_by_group
from mastgrid.operators.skew import join_group_summary
from mastgrid.plans.connectivity import tile_connectivity
from mastgrid.scratch import materialize, materialize_with_metrics
from mastgrid.sources.tables import read_tables

log = logging.getLogger(__name__)

_TOWER_FEATURES = [
    "towers_all",
    "towers_lte",
    "towers_5g",
    "meters_to_nearest_lte",
    "meters_to_nearest_5g",
]

# Area levels, coarsest first. Each mean is smoothed towards the previous level's, weighted as _PRIOR_WEIGHT tiles.
_AREA_ZOOMS = {"town": 10, "block": 13}
_AREA_LEVELS = ["country", *_AREA_ZOOMS]
_PRIOR_WEIGHT = 3
_PRIOR_LOG_SPEED = math.log(SLOW_THRESHOLD_KBPS)

_RIDGE_PENALTY = 1.0
_MAX_LOG_KBPS = 30.0


class SpeedPrediction(NamedTuple):
    """Per-tile predictions, with the RMSE in ln(speed) of the model and of a constant-mean baseline."""

    tiles: DataFrame
    error: float | None
    constant_error: float | None


def predict_speeds(
    tiles: DataFrame, towers: DataFrame, folds: int = 5
) -> SpeedPrediction:
    """Compute ``predicted_kbps`` for every tile with valid geometry, including those with no measured speed."""
    features = materialize(
        join_group_summary(
            _build_tile_features(tiles, towers, folds),
            _AREA_LEVELS,
            partial(_out_of_fold_area_sums, folds=folds),
        )
    )

    feature_cols = [*_TOWER_FEATURES, *(f"{area}_speed" for area in _AREA_LEVELS)]
    training_df = (
        features.withColumn("model", explode(lit(list(range(folds)))))
        .where("model != fold AND speed IS NOT NULL")
        .withColumns(_area_speed_features("model", leave_own_out=True))
    )
    models = fit_linear_by_group(
        training_df, col("model"), "speed", feature_cols, _RIDGE_PENALTY
    )
    fold_predictions = [
        when(col("fold") == fold, model.prediction()) for fold, model in models.items()
    ]
    predicted_log_speed = clamp(
        coalesce(*fold_predictions, lit(_PRIOR_LOG_SPEED)), 0.0, _MAX_LOG_KBPS
    )

    predictions = features.withColumns(
        _area_speed_features("fold", leave_own_out=False)
    ).select("tile_id", "avg_d_kbps", exp(predicted_log_speed).alias("predicted_kbps"))
    log_speed = ln(positive_or_null("avg_d_kbps"))
    rmse = sqrt(avg((ln("predicted_kbps") - log_speed) ** 2))
    return SpeedPrediction(
        *materialize_with_metrics(predictions, rmse, stddev_pop(log_speed))
    )


def tile_speed_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tile speeds, for imputing missing values and identifying underperforming tiles."""
    result = predict_speeds(*read_tables(spark, data_dir, "speed_tiles", "towers"))
    log.info(
        "Error in ln(speed) on unseen tiles: %s; of a constant guess: %s",
        result.error,
        result.constant_error,
    )
    return result.tiles


def _build_tile_features(tiles: DataFrame, towers: DataFrame, folds: int) -> DataFrame:
    area_key_exprs = (
        f"xxhash64(shiftright(x, {SPEED_TILE_ZOOM - zoom}), shiftright(y, {SPEED_TILE_ZOOM - zoom})) AS {area}"
        for area, zoom in _AREA_ZOOMS.items()
    )
    return (
        tile_connectivity(tiles, towers, keep=["iso_country"])
        .withColumns(lat_lon_to_tile())
        .selectExpr(
            "tile_id",
            "avg_d_kbps",
            f"int(pmod(xxhash64(x, y), {folds})) AS fold",
            "xxhash64(upper(trim(iso_country))) AS country",
            *area_key_exprs,
            *(f"log1p(coalesce({name}, 0)) AS {name}" for name in _TOWER_FEATURES),
        )
        .withColumn("speed", ln(positive_or_null("avg_d_kbps")))
    )


def _out_of_fold_area_sums(described: DataFrame, folds: int) -> DataFrame:
    """Compute ln(speed) sums and tile counts for each block and its parent areas, excluding each fold in turn."""
    totals = F.sum("speed").alias("speeds"), count("speed").alias("tiles")
    fold_totals = materialize(described.groupBy(*_AREA_LEVELS, "fold").agg(*totals))
    out_of_fold_sums = array(
        *(
            expr(
                f"""named_struct('speeds', coalesce(sum(speeds) FILTER (WHERE fold != {fold}), 0),
                                    'tiles', coalesce(sum(tiles) FILTER (WHERE fold != {fold}), 0))"""
            )
            for fold in range(folds)
        )
    )
    blocks = fold_totals.select(*_AREA_LEVELS).distinct()
    for area in _AREA_LEVELS:
        blocks = blocks.join(
            fold_totals.groupBy(area).agg(out_of_fold_sums.alias(f"{area}_sums")), area
        )
    return blocks


def _area_speed_features(
    holdout_fold_col: str, leave_own_out: bool
) -> dict[str, Column]:
    excluded_speed, excluded_count = ("speed", 1) if leave_own_out else ("0", 0)
    smoothed_means = {}
    prior_mean = lit(_PRIOR_LOG_SPEED)
    for area in _AREA_LEVELS:
        speed_sum = expr(f"{area}_sums[{holdout_fold_col}].speeds - {excluded_speed}")
        tile_count = expr(f"{area}_sums[{holdout_fold_col}].tiles - {excluded_count}")
        smoothed_means[f"{area}_speed"] = prior_mean = (
            speed_sum + prior_mean * _PRIOR_WEIGHT
        ) / (tile_count + _PRIOR_WEIGHT)
    return smoothed_means
