"""Test the models for held-out accuracy and absence of target leakage."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from mastgrid.functions.webmap import is_speed_tile_quadkey
from mastgrid.plans.models import forecast
from mastgrid.plans.models.anomalies import score_anomalies, tile_anomaly_scores
from mastgrid.plans.models.forecast import forecast_speeds, next_quarter_forecast
from mastgrid.plans.models.segments import segment_tiles, tile_service_segments
from mastgrid.plans.models.speed_prediction import predict_speeds, tile_speed_prediction
from mastgrid.plans.models.technology import (
    infer_technologies,
    missing_technology_inference,
)
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sql_terms import (
    CELL_COLS,
    IS_VALID_QUADKEY,
    TILE_GEOMETRY_CTE,
    LATEST_HISTORY_CTE,
    technology,
)
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows, table

METRIC_COLS = ["avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests"]


def root_mean_squared_log_error(pairs):
    return math.sqrt(
        np.mean(
            [math.log(predicted / actual) ** 2 for predicted, actual in pairs if actual]
        )
    )


def test_speed_prediction_beats_constant_baseline_without_target_leakage(
    spark, medium_data
):
    tiles_df, towers_df = read_tables(spark, medium_data, "speed_tiles", "towers")
    result = predict_speeds(tiles_df, towers_df)
    rows = sorted(result.tiles.collect())
    assert result.error == pytest.approx(
        root_mean_squared_log_error(
            (row.predicted_kbps, row.avg_d_kbps) for row in rows
        )
    )
    assert result.error < 0.85 * result.constant_error

    is_target = col("tile_id") == rows[100].tile_id
    perturbed_df = tiles_df.withColumns(
        {
            name: when(is_target, 900_000_000).otherwise(col(name))
            for name in METRIC_COLS[:3]
        }
    )
    rerun_row = predict_speeds(perturbed_df, towers_df).tiles.where(is_target).first()
    assert rerun_row.predicted_kbps == pytest.approx(rows[100].predicted_kbps, rel=1e-9)


def test_predicts_speed_for_every_tile_with_geometry(spark, awkward_data):
    result_df = tile_speed_prediction(spark, awkward_data)
    sql = f"WITH {TILE_GEOMETRY_CTE} SELECT tile_id, avg_d_kbps FROM shaped_tiles"
    assert_matches_sql(result_df.drop("predicted_kbps"), awkward_data, sql)
    assert all(0 < row.predicted_kbps < math.inf for row in result_df.collect())


def test_forecast_beats_last_value_baseline_without_target_leakage(spark, medium_data):
    history_df = read_table(spark, medium_data, "speed_history")
    result = forecast_speeds(history_df)
    rows = result.squares.collect()
    assert result.error == pytest.approx(
        root_mean_squared_log_error(
            (row.forecast_kbps, row.actual_kbps) for row in rows
        )
    )
    assert result.error < 0.9 * result.repeat_error

    factor = when(col("quarter_start") == date(2023, 10, 1), 50).otherwise(1)
    rerun_df = forecast_speeds(
        history_df.withColumn("avg_d_kbps", col("avg_d_kbps") * factor)
    ).squares
    assert_same_rows(
        rerun_df.drop("actual_kbps"), result.squares.drop("actual_kbps").collect()
    )


def test_forecasts_every_quadkey_with_history(spark, awkward_data):
    sql = f"""WITH {LATEST_HISTORY_CTE},
                  measured AS (SELECT *, max(quarter_start) OVER () AS target FROM standing WHERE avg_d_kbps > 0)
              SELECT quadkey, max_by(avg_d_kbps, quarter_start) FILTER (WHERE quarter_start < target) AS last_kbps,
                     max(avg_d_kbps) FILTER (WHERE quarter_start = target) AS actual_kbps
              FROM measured GROUP BY quadkey HAVING last_kbps IS NOT NULL"""
    result_df = next_quarter_forecast(spark, awkward_data)
    assert_matches_sql(result_df.drop("forecast_kbps"), awkward_data, sql)
    assert all(0 < row.forecast_kbps < math.inf for row in result_df.collect())


def test_forecast_trains_on_every_past_quarter_with_prior_history(spark, monkeypatch):
    quarters = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in (1, 4, 7, 10)
    ]
    training_rows = []
    monkeypatch.setattr(
        forecast,
        "fit_linear",
        lambda train_df, *_: training_rows.extend(train_df.collect()),
    )
    forecast_speeds(
        table(
            spark,
            "speed_history",
            ({"quadkey": "0", "quarter_start": q, "avg_d_kbps": 9} for q in quarters),
        )
    )
    assert (
        sorted((row.quarters, row.cutoff) for row in training_rows)
        == list(enumerate(quarters))[1:-1]
    )


def test_forecast_falls_back_to_past_speed_without_training_data(spark):
    rows = [
        {
            "quadkey": "0",
            "quarter_start": date(2023, month, 1),
            "avg_d_kbps": 100 * month,
        }
        for month in (1, 4)
    ]
    assert_same_rows(
        forecast_speeds(table(spark, "speed_history", rows)).squares,
        [("0", 100, 400, 100.0)],
    )


def test_technology_inference_beats_majority_class_baseline(spark, small_data):
    result = infer_technologies(read_table(spark, small_data, "towers"))
    labelled = [row for row in result.towers.collect() if row.technology]
    num_correct = sum(row.predicted == row.technology for row in labelled)
    assert num_correct > max(
        Counter(row.technology for row in labelled).values()
    ) + 0.4 * len(labelled)
    assert sum(
        row.labelled * row.accuracy for row in result.accuracy.collect()
    ) == pytest.approx(num_correct)


def test_predicts_technology_for_every_tower_record(spark, awkward_data):
    result_df = missing_technology_inference(spark, awkward_data)
    sql = f"SELECT {CELL_COLS}, CASE WHEN radio != '' THEN {technology()} END AS technology FROM towers"
    assert_matches_sql(result_df.drop("predicted", "confidence"), awkward_data, sql)
    assert all(row.predicted and 0 < row.confidence <= 1 for row in result_df.collect())


def test_duplicate_tower_records_do_not_leak_labels(spark):
    rows = [{"cellid": 2_000 + offset, "radio": "GSM"} for offset in range(40)] + [
        {"cellid": 1_999, "radio": "NR"}
    ] * 500
    duplicates_df = infer_technologies(table(spark, "towers", rows)).towers.where(
        "cellid = 1999"
    )
    assert {row.predicted for row in duplicates_df.collect()} == {"2G"}


def test_segments_are_compact_ordered_by_speed_and_saved(spark, small_data, tmp_path):
    _, segments, distances = np.array(
        sorted(tile_service_segments(spark, small_data, str(tmp_path)).collect())
    ).T
    has_valid_metrics = " AND ".join(f"{name} > 0" for name in METRIC_COLS)
    sql = f"SELECT {', '.join(METRIC_COLS)} FROM speed_tiles WHERE {has_valid_metrics} ORDER BY tile_id"
    log_metrics = np.log(fetch_sql_rows(small_data, sql))
    features = (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert np.all(np.diff(centroids[:, 0]) > 0)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(features)), segments.astype(int) - 1]
    )
    assert (
        np.mean(centroid_distances.argmin(axis=1) + 1 == segments) > 0.97
        and np.mean(distances**2) < 1.9
    )
    saved = np.array(
        sorted(spark.read.parquet(f"{tmp_path}/analysis/service_segments").collect())
    )
    assert saved[:, 1].sum() == len(features) and saved[:, 2:] == pytest.approx(
        centroids
    )


@pytest.mark.parametrize(
    "speeds",
    [[5], [5, 5, 6, 900], [1_000, 1_001, 1_002, 1_003, 1_004, 1_005, 10**9] * 3],
)
def test_few_distinct_feature_vectors_yield_as_many_segments_as_possible(spark, speeds):
    rows = (
        {"tile_id": kbps, **dict.fromkeys(METRIC_COLS, 7), "avg_d_kbps": kbps}
        for kbps in speeds
    )
    segments = [
        row.segment
        for row in sorted(
            segment_tiles(table(spark, "speed_tiles", rows)).tiles.collect()
        )
    ]
    assert segments == sorted(segments) and set(segments) == set(
        range(1, min(len(set(speeds)), 5) + 1)
    )


def test_detects_injected_anomalies_with_few_false_positives(spark, medium_data):
    tiles_df, history_df = read_tables(
        spark, medium_data, "speed_tiles", "speed_history"
    )
    injected_ids = {
        row.tile_id
        for row in tiles_df.where("avg_lat_ms > 0")
        .orderBy(xxhash64("tile_id"))
        .take(40)
    }
    factor = when(col("tile_id").isin(injected_ids), 30).otherwise(1)
    perturbed_df = tiles_df.withColumn("avg_lat_ms", col("avg_lat_ms") * factor)
    flagged = score_anomalies(perturbed_df, history_df).where("doubtful").collect()
    assert (
        sum(row.tile_id in injected_ids and row.measure == "latency" for row in flagged)
        >= 37
    )
    assert len(flagged) < 40 + 0.02 * tiles_df.count()


def test_country_wide_shift_is_not_flagged_as_anomaly(spark, medium_data):
    tiles_df, history_df = read_tables(
        spark, medium_data, "speed_tiles", "speed_history"
    )
    shifted_df = tiles_df.withColumn(
        "avg_d_kbps", expr("avg_d_kbps * IF(iso_country = 'BB', 30, 1)")
    )
    scores = (
        score_anomalies(shifted_df, history_df)
        .join(tiles_df.where("iso_country = 'BB'"), "tile_id")
        .collect()
    )
    assert np.mean([row.doubtful for row in scores]) < 0.1


def test_every_tile_has_score_or_unscored_reason(spark, awkward_data):
    scores_df = tile_anomaly_scores(spark, awkward_data)
    sql = f"""WITH {TILE_GEOMETRY_CTE}
              SELECT tile_id,
                     NOT coalesce({IS_VALID_QUADKEY}, false) AND tile_id NOT IN (SELECT tile_id FROM shaped_tiles) AS lost
              FROM speed_tiles"""
    assert_matches_sql(
        scores_df.selectExpr("tile_id", "unscored <=> 'no place' AS lost"),
        awkward_data,
        sql,
    )
    rows = scores_df.collect()
    assert {
        row.quadkey
        for row in scores_df.where(is_speed_tile_quadkey()).collect()
        if row.score is None
    } == {"0" * 16, "3" * 16}
    assert all((row.score is None) == (row.unscored is not None) for row in rows)
    assert all(0 <= row.score < math.inf for row in rows if row.score is not None)


def test_assigns_segment_to_every_tile_with_valid_metrics(spark, awkward_data):
    segments_df = tile_service_segments(spark, awkward_data)
    has_valid_metrics = " AND ".join(f"{name} > 0" for name in METRIC_COLS)
    assert_matches_sql(
        segments_df.select("tile_id"),
        awkward_data,
        f"SELECT tile_id FROM speed_tiles WHERE {has_valid_metrics}",
    )
    assert {row.segment for row in segments_df.collect()} == {1, 2, 3, 4, 5}
