import json
from pathlib import Path
from urllib.parse import urlparse

from mastgrid.jobs.exports import (
    coverage_outlines,
    export_region,
    export_tower_points,
    layer_shard_export,
)
from mastgrid.jobs.exports_sql import SHARD_BOUNDS
from mastgrid.plans.estimates import approx_coverage_area
from mastgrid.regions import BBox
from mastgrid.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_feature_collections,
    table,
)


def test_shards_are_complete_feature_collections_and_rerun_removes_stale_shards(
    spark, small_data, awkward_data, tmp_path
):
    for data_dir in (small_data, awkward_data):
        index_df = layer_shard_export(spark, data_dir, str(tmp_path))
        assert_matches_sql(index_df.drop("location"), data_dir, SHARD_BOUNDS)
        shards = index_df.collect()
        assert len(
            read_feature_collections(tmp_path / "layers/speed_shards/shards")
        ) == len(shards)
        for shard in shards:
            assert (
                len(
                    json.loads(Path(urlparse(shard.location).path).read_text())[
                        "features"
                    ]
                )
                == shard.features
            )


def test_region_without_tiles_exports_empty_layer_and_table(
    spark, warehouse, small_data, tmp_path
):
    tiles_df = read_table(spark, small_data, "speed_tiles")
    assert (
        export_region(tiles_df, warehouse, f"{tmp_path}/layer", BBox(0, 88, 1, 89)) == 0
    )
    assert read_feature_collections(tmp_path / "layer") == [
        {"type": "FeatureCollection", "features": []}
    ]
    assert warehouse.read("tiles.region").columns == [*tiles_df.columns, "geom"]


def test_export_tower_points_filters_by_technology(spark, tmp_path):
    towers_df = table(
        spark,
        "towers",
        ({"lat": 1.0, "lon": 2.0, "radio": radio} for radio in ("nr", "LTE")),
    )
    assert export_tower_points(towers_df, str(tmp_path), "5G") == 1
    features = [
        feature
        for layer in read_feature_collections(tmp_path)
        for feature in layer["features"]
    ]
    assert [feature["properties"] for feature in features] == [{"radio": "nr"}]


def test_coverage_outline_areas_sum_to_total_coverage_area(spark, data, tmp_path):
    outlines_df = coverage_outlines(spark, data, str(tmp_path))
    expected_df = approx_coverage_area(spark, data).drop("towers").where("area_km2 > 0")
    assert_same_rows(
        outlines_df.groupBy("mcc", "mnc", "technology").sum("area_km2"),
        expected_df.collect(),
    )
    features = [
        feature
        for layer in read_feature_collections(tmp_path)
        for feature in layer["features"]
    ]
    assert len(features) == outlines_df.count()
    assert all(
        ring[0] == ring[-1]
        for feature in features
        for ring in feature["geometry"]["coordinates"]
    )
