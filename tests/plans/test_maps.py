import logging

from mastgrid.plans.maps import map_tile_clip, speed_zoom_rollup, vector_tile_pyramid
from mastgrid.sql_terms import TILE_GEOMETRY_CTE
from tests.support import physical_plan, fetch_sql_rows


def test_clipping_logs_rejected_tile_count(spark, awkward_data, caplog):
    [(rejected_count,)] = fetch_sql_rows(
        awkward_data,
        f"WITH {TILE_GEOMETRY_CTE} SELECT count_if(NOT is_rectangle) FROM shaped_tiles",
    )
    with caplog.at_level(logging.INFO, "mastgrid"):
        map_tile_clip(spark, awkward_data)
    assert f"Rejected {rejected_count} shaped tiles" in caplog.text


def test_pyramid_output_is_partitioned_by_zoom(spark, small_data, tmp_path):
    features_df = vector_tile_pyramid(spark, small_data, str(tmp_path)).where(
        "zoom = 12"
    )
    assert (
        features_df.count()
        == spark.read.parquet(f"{tmp_path}/maps/speed_pyramid/zoom=12").count()
        > 0
    )


def test_rollup_prunes_polygon_column_from_scan(spark, small_data):
    [scan] = [
        line
        for line in physical_plan(speed_zoom_rollup(spark, small_data)).splitlines()
        if "FileScan" in line
    ]
    assert "quadkey#" in scan and "tile#" not in scan
