"""Forecast each quadkey's download speed one quarter ahead, backtested on the latest quarter.

The baseline is the quadkey's historical mean ln(speed). A linear model corrects it for growth since those
measurements, for the most recent measurement, and for the gap between the quadkey and its town. The model
is trained on all quarters before the target, with each quarter's features built from earlier quarters only.
"""

import datetime
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    ln,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
)

from mastgrid.functions.webmap import clamp
from mastgrid.operators.feeds import standing_rows
from mastgrid.operators.least_squares import fit_linear
from mastgrid.operators.skew import with_group_aggregates
from mastgrid.scratch import materialize_with_metrics
from mastgrid.sources.tables import read_table

log = logging.getLogger(__name__)

_INPUTS = [
    "years_since",
    "last_deviation",
    "town_gap",
    "town_gap_per_quarter",
    "town_deviation",
]
_TOWN_ZOOM = 10
_RIDGE = 5.0
_MAX_CORRECTION = 3.0


class Forecast(NamedTuple):
    """Per-quadkey forecasts, with the RMSE in ln(speed) of the model and of a last-value baseline."""

    squares: DataFrame
    error: float | None
    repeat_error: float | None


def forecast_speeds(history: DataFrame) -> Forecast:
    """Predict ``forecast_kbps`` in the latest quarter for each quadkey with an earlier measurement."""
    valid_history = standing_rows(history, "avg_d_kbps").where(col("avg_d_kbps") > 0)
    measurements, quarters = materialize_with_metrics(
        valid_history, collect_set("quarter_start")
    )
    is_target = col("cutoff") == lit(max(quarters, default=None))

    features = _build_forecast_features(measurements, quarters)
    model = fit_linear(features.where(~is_target), "correction", _INPUTS, _RIDGE)
    correction = (
        clamp(model.prediction(), -_MAX_CORRECTION, _MAX_CORRECTION)
        if model
        else lit(0.0)
    )

    forecast = exp(col("level") + correction).alias("forecast_kbps")
    rmse_exprs = (
        expr(f"sqrt(avg(pow(ln({prediction_col} / actual_kbps), 2)))")
        for prediction_col in ("forecast_kbps", "last_kbps")
    )
    predictions = features.where(is_target).select(
        "quadkey", "last_kbps", "actual_kbps", forecast
    )
    return Forecast(*materialize_with_metrics(predictions, *rmse_exprs))


def next_quarter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual speeds for the latest quarter."""
    result = forecast_speeds(read_table(spark, data_dir, "speed_history"))
    log.info(
        "Forecast error in ln(speed): %s; of repeating the last speed: %s",
        result.error,
        result.repeat_error,
    )
    return result.squares


def _build_forecast_features(
    measurements: DataFrame, cutoffs: Sequence[datetime.date]
) -> DataFrame:
    """Build one row per quadkey and ``cutoff``, with that quarter's label and features from earlier quarters only."""
    speeds_by_quadkey = measurements.groupBy("quadkey").agg(
        map_from_entries(collect_list(struct("quarter_start", "avg_d_kbps"))).alias(
            "speeds"
        )
    )
    cutoff = explode(lit(list(cutoffs)).cast("array<date>"))
    history_window = (
        Window.partitionBy("quadkey")
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measurement_day = when(isnotnull("actual_kbps"), unix_date("cutoff"))
    quadkey_features = (
        speeds_by_quadkey.withColumn("cutoff", cutoff)
        .select(
            "quadkey", "cutoff", try_element_at("speeds", "cutoff").alias("actual_kbps")
        )
        .select(
            "*",
            count("actual_kbps").over(history_window).alias("quarters"),
            avg(ln("actual_kbps")).over(history_window).alias("level"),
            (
                (unix_date("cutoff") - avg(measurement_day).over(history_window)) / 365
            ).alias("years_since"),
            last("actual_kbps", ignorenulls=True)
            .over(history_window)
            .alias("last_kbps"),
        )
        .where("quarters > 0")
        .selectExpr(
            "*",
            "ln(last_kbps) - level AS last_deviation",
            f"left(quadkey, {_TOWN_ZOOM}) AS town",
        )
    )
    town_means = avg("level").alias("town_level"), avg("last_deviation").alias(
        "town_deviation"
    )
    return with_group_aggregates(
        quadkey_features, ["town", "cutoff"], *town_means
    ).selectExpr(
        "*",
        "town_level - level AS town_gap",
        "(town_level - level) / quarters AS town_gap_per_quarter",
        "ln(actual_kbps) - level AS correction",
    )
