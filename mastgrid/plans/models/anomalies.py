"""Detect anomalous tiles that deviate from both their own history and their neighbours.

For each measure, a tile's log-transformed value is compared with two baselines: its grid cell's median in
earlier quarters and the median of the eight neighbouring cells. Each residual is converted to a robust
z-score over the whole release, which also removes the overall trend. A measure's score is the smaller
absolute z-score, because a change shared by the neighbours, or a long-standing difference, is not an anomaly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from mastgrid.functions.webmap import (
    is_speed_tile_quadkey,
    lat_lon_to_tile,
    quadkey_to_tile,
)
from mastgrid.operators.feeds import standing_rows
from mastgrid.operators.skew import join_group_summary
from mastgrid.operators.tiles import explode_to_neighbours, with_polygon_geometry
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_tables

_MEASURES = {
    "download": "avg_d_kbps",
    "upload": "avg_u_kbps",
    "latency": "avg_lat_ms",
    "test_count": "tests",
    "tests_per_device": "try_divide(tests, devices)",
}
_BASELINES = ("history", "neighbours")

# The interquartile range of a standard normal distribution, and a lower bound on the estimated standard deviation.
_IQR_PER_STDDEV = 1.349
_MIN_STDDEV = 0.05


def score_anomalies(
    tiles: DataFrame, history: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each tile's anomaly ``score`` in standard deviations and the ``measure`` that produced it.

    ``history_z`` and ``neighbour_z`` are that measure's signed z-scores. A tile without a valid quadkey is
    located by its centroid. The score is null if no baseline is available, and ``unscored`` gives the reason.
    A tile is flagged as ``doubtful`` if its score exceeds the threshold or it cannot be located.
    """
    latest_history = standing_rows(
        history, "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"
    )
    history_measures = _log_transform_measures(
        latest_history.where(is_speed_tile_quadkey()).withColumns(quadkey_to_tile())
    )

    def compute_baselines(current_measures: DataFrame) -> DataFrame:
        cell_means = (
            current_measures.where("x IS NOT NULL")
            .groupBy("x", "y")
            .agg(*(avg(name).alias(name) for name in _MEASURES))
        )
        neighbours = explode_to_neighbours(cell_means, 1, 1).where("dx != 0 OR dy != 0")
        # Both medians are over small groups: one row per quarter, or at most eight neighbours.
        return _compute_baseline_medians(history_measures, "history").join(
            _compute_baseline_medians(neighbours, "neighbours"), ["x", "y"], "full"
        )

    with_baselines = join_group_summary(
        _log_transform_measures(_with_tile_xy(tiles), "tile_id", "quadkey"),
        ["x", "y"],
        compute_baselines,
        "left",
    )
    residual_exprs = {
        f"{name}_vs_{baseline}": expr(f"{name} - {baseline}.{name}")
        for name in _MEASURES
        for baseline in _BASELINES
    }
    residuals = materialize(
        with_baselines.withColumns(residual_exprs).select(
            "tile_id", "quadkey", "x", *residual_exprs
        )
    )

    quartiles_row = residuals.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75], 1_000) for name in residual_exprs)
    ).first()
    z_scores = residuals.withColumns(
        {
            name: _robust_z(name, quartiles)
            for name, quartiles in zip(residual_exprs, quartiles_row)
        }
    )
    scored = z_scores.withColumn(
        "worst", greatest(*map(_measure_anomaly_score, _MEASURES))
    )
    return scored.selectExpr(
        "tile_id",
        "quadkey",
        "worst.*",
        f"coalesce(worst.score > {threshold}, x IS NULL) AS doubtful",
        "CASE WHEN x IS NULL THEN 'no place' WHEN worst IS NULL THEN 'nothing to compare with' END AS unscored",
    )


def tile_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tile in the release so that anomalies can be reviewed before publishing."""
    return score_anomalies(
        *read_tables(spark, data_dir, "speed_tiles", "speed_history")
    )


def _with_tile_xy(tiles: DataFrame) -> DataFrame:
    """Add grid coordinates ``x`` and ``y`` from the quadkey, falling back to the centroid and then to null."""
    with_fallback_geom = with_polygon_geometry(
        tiles.withColumn(
            "tile", when(is_speed_tile_quadkey(), None).otherwise(col("tile"))
        )
    )
    quadkey_xy = quadkey_to_tile()
    centroid_xy = lat_lon_to_tile(lat="geom.centroid_y", lon="geom.centroid_x")
    return with_fallback_geom.withColumns(
        {
            axis: when(is_speed_tile_quadkey(), quadkey_xy[axis]).when(
                isnotnull("geom"), centroid_xy[axis]
            )
            for axis in "xy"
        }
    )


def _log_transform_measures(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    log_exprs = (
        f"log1p({source_expr}) AS {name}" for name, source_expr in _MEASURES.items()
    )
    return df.selectExpr(*passthrough_cols, "x", "y", *log_exprs)


def _compute_baseline_medians(log_measures: DataFrame, baseline: str) -> DataFrame:
    samples = log_measures.groupBy("x", "y").agg(
        collect_list(struct(*_MEASURES)).alias("samples")
    )
    sorted_samples = samples.withColumns(
        {name: sort_array(array_compact(f"samples.{name}")) for name in _MEASURES}
    )
    medians = (
        expr(
            f"(get({name}, int((size({name}) - 1) / 2)) + get({name}, int(size({name}) / 2))) / 2 AS {name}"
        )
        for name in _MEASURES
    )
    return sorted_samples.select("x", "y", struct(*medians).alias(baseline))


def _robust_z(residual_col: str, quartiles: list[float] | None) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    return (col(residual_col) - median) / max((q3 - q1) / _IQR_PER_STDDEV, _MIN_STDDEV)


def _measure_anomaly_score(name: str) -> Column:
    score = f"least(abs({name}_vs_history), abs({name}_vs_neighbours))"
    return expr(f"""
        CASE WHEN {score} IS NOT NULL THEN named_struct(
            'score', {score}, 'measure', '{name}', 'history_z', {name}_vs_history, 'neighbour_z', {name}_vs_neighbours)
        END""")
