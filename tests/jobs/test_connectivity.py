import json
from functools import partial

import pytest
from pyspark.sql.functions import expr

from mastgrid.jobs import connectivity
from mastgrid.jobs.connectivity import (
    Names,
    read_layers,
    run_region,
    run_region_raw_labels,
    run_worldwide,
)
from mastgrid.jobs.connectivity_sql import (
    CONNECTIVITY_ETL,
    CONNECTIVITY_ETL_RAW_LABELS,
    CONNECTIVITY_ETL_WORLDWIDE,
)
from mastgrid.jobs.loads import import_tiles
from mastgrid.jobs.progress import RunCheckpoint
from mastgrid.operators import nearest
from mastgrid.operators.tiles import filter_bbox, with_polygon_geometry
from mastgrid.plans import connectivity as analyses
from mastgrid.plans.connectivity_sql import NEAREST_LTE_DISTANCE
from mastgrid.regions import DEFAULT_REGION, BBox
from mastgrid.sources import files
from mastgrid.sources.tables import read_table, table_path
from tests.jobs.inputs import towers_csv
from tests.support import (
    assert_matches_sql,
    box,
    read_feature_collections,
    read_features,
    meters,
    physical_plan,
    point_wkb,
    recorded_stages,
    sum_scan_metric,
    table,
    list_visible_files,
    wkt,
    write_dataset,
)

LTE_TABLES = {
    "towers_per_tile",
    "tile_centroids",
    "towers_per_tile_lte",
    "nearest_lte_distance",
    "tile_lte_summary",
}
ALL_TABLES = LTE_TABLES | {
    "towers_per_tile_5g",
    "nearest_5g_distance",
    "tile_5g_summary",
}


@pytest.fixture
def one_tile(spark, tmp_path):
    tiles = [{"tile_id": 7, "tile": wkt(box(0, 0, 1, 1)), "avg_d_kbps": 1_234}]
    towers = [
        {"lat": 1.0, "lon": 1.0, "radio": "GSM"},
        {"lat": 40.0, "lon": 40.0, "radio": "lte"},
    ]
    return write_dataset(tmp_path / "data", speed_tiles=tiles, towers=towers)


def list_tables(warehouse, namespace="analysis"):
    return set(files.list_names(warehouse.spark, f"{warehouse.root}/{namespace}"))


def test_regional_job_is_idempotent(spark, warehouse, data, tmp_path):
    input_paths = towers_csv(data, tmp_path / "towers.csv"), table_path(
        data, "speed_tiles"
    )
    for _ in range(2):
        tile_count = run_region(warehouse, *input_paths, f"{tmp_path}/layers")
        assert_matches_sql(
            read_layers(spark, f"{tmp_path}/layers"), data, CONNECTIVITY_ETL
        )
    assert list_tables(warehouse) == ALL_TABLES
    assert [
        len(read_features(tmp_path / "layers" / name))
        for name in Names().layers.values()
    ] == [tile_count] * 3


def test_region_and_names_are_configurable_and_missing_technology_yields_nulls(
    spark, warehouse, one_tile, tmp_path
):
    output_names = Names(
        "raw.masts",
        "raw.speeds",
        "raw.island",
        "results",
        {"all": "a", "LTE": "b", "5G": "c"},
    )
    warehouse.replace(output_names.tiles, read_table(spark, one_tile, "speed_tiles"))
    towers_path = towers_csv(one_tile, tmp_path / "towers.csv")
    assert (
        run_region(
            warehouse,
            towers_path,
            None,
            f"{tmp_path}/layers",
            BBox(1, 1, 2, 2),
            output_names,
        )
        == 1
    )

    common_properties = {
        "tile_id": 7,
        "avg_download_kbps": 1_234,
        "avg_upload_kbps": None,
    }
    assert [
        feature["properties"] for feature in read_features(tmp_path / "layers")
    ] == [
        {**common_properties, "towers_all": 1},
        {
            **common_properties,
            "towers_lte": 0,
            "meters_to_nearest_lte": pytest.approx(meters((0.5, 0.5), (40, 40))),
        },
        {**common_properties, "towers_5g": 0, "meters_to_nearest_5g": None},
    ]
    assert spark.table("results.nearest_5g_distance").collect() == []
    assert spark.table("results.tile_5g_summary").collect() == [
        (7, 0, 1_234, None, None)
    ]
    assert spark.table("results.tile_centroids").collect() == [(7, (0.5, 0.5, 4326))]


def test_loads_only_towers_when_tiles_are_missing(warehouse, one_tile, tmp_path):
    towers_path = towers_csv(one_tile, tmp_path / "towers.csv")
    assert (
        run_region(
            warehouse, towers_path, f"{tmp_path}/absent.parquet", f"{tmp_path}/layers"
        )
        is None
    )
    assert warehouse.read(Names.towers).count() == 2
    assert not list_tables(warehouse) and not (tmp_path / "layers").exists()


def test_raw_label_job_resolves_columns_by_name(spark, warehouse, data, tmp_path):
    towers_path = towers_csv(
        data, tmp_path / "towers.csv", ["radio", "cellid", "lon", "range_m", "lat"]
    )
    run_region_raw_labels(
        warehouse,
        towers_path,
        read_table(spark, data, "speed_tiles"),
        f"{tmp_path}/layers",
    )
    assert_matches_sql(
        read_layers(spark, f"{tmp_path}/layers", ["LTE"]),
        data,
        CONNECTIVITY_ETL_RAW_LABELS,
    )
    assert list_tables(warehouse) == LTE_TABLES
    layers = read_feature_collections(tmp_path / "layers")
    assert {"crs" in layer and layer["name"] for layer in layers} == {
        "towers_per_tile",
        "towers_per_tile_lte",
    }


def test_worldwide_job_resumes_after_interruption(
    spark, warehouse, awkward_data, tmp_path, monkeypatch
):
    input_paths = [table_path(awkward_data, name) for name in ("towers", "speed_tiles")]
    root = tmp_path / "warehouse"
    original_write_layer = connectivity.write_layer

    def fail_during_lte_write(layer_df, folder, name):
        original_write_layer(
            layer_df.limit(3) if folder.endswith("lte") else layer_df, folder, name
        )
        if folder.endswith("lte"):
            raise InterruptedError

    def get_file_mtimes():
        return {(path, path.stat().st_mtime_ns) for path in list_visible_files(root)}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(connectivity, "write_layer", fail_during_lte_write)
        run_worldwide(warehouse, *input_paths, f"{root}/layers")
    mtimes_before = get_file_mtimes()
    assert run_worldwide(warehouse, *input_paths, f"{root}/layers") == 6
    assert {path.parent for path, _ in get_file_mtimes() - mtimes_before} == {
        root / "layers" / "towers_per_tile_lte"
    }
    sql = f"SELECT * EXCLUDE (centroid_lon, centroid_lat) FROM ({CONNECTIVITY_ETL_WORLDWIDE})"
    assert_matches_sql(read_layers(spark, f"{root}/layers"), awkward_data, sql)


def test_worldwide_job_generates_missing_tile_ids(spark, warehouse, one_tile, tmp_path):
    tiles_df = read_table(spark, one_tile, "speed_tiles").drop("tile_id")
    tiles_df.union(tiles_df).write.parquet(f"{tmp_path}/release")
    run_worldwide(
        warehouse,
        table_path(one_tile, "towers"),
        f"{tmp_path}/release",
        f"{tmp_path}/layers",
    )
    assert (
        len(
            {
                row.tile_id
                for row in read_layers(spark, f"{tmp_path}/layers").collect()
                if row.towers_all
            }
        )
        == 2
    )


def test_checkpoint_skips_completed_steps_only_when_resuming_same_run(spark, tmp_path):
    executed_attempts = []
    for attempt, (settings, should_finish) in enumerate(
        [("a", False), ("a", False), ("b", True), ("b", False)]
    ):
        checkpoint = RunCheckpoint(spark, str(tmp_path), settings)
        checkpoint.step(
            "only",
            lambda attempt_number=attempt: executed_attempts.append(attempt_number),
        )
        if should_finish:
            checkpoint.finish()
    assert executed_attempts == [0, 2, 3]


def test_bbox_filter_prunes_most_tile_files(spark, warehouse, medium_data):
    import_tiles(warehouse, table_path(medium_data, "speed_tiles"))
    tiles_df = warehouse.read(Names.tiles)
    assert (
        0
        < sum_scan_metric(filter_bbox(tiles_df, DEFAULT_REGION), "numFiles")
        < len(tiles_df.inputFiles()) / 4
    )


def test_counts_exclude_distant_sites_and_layers_support_single_file_output(
    warehouse, one_tile, tmp_path, monkeypatch
):
    captured_sites = []
    original_with_site_totals = analyses.with_site_totals
    monkeypatch.setattr(
        analyses,
        "with_site_totals",
        lambda tiles, sites: captured_sites.append(sites)
        or original_with_site_totals(tiles, sites),
    )
    input_paths = towers_csv(one_tile, tmp_path / "towers.csv"), table_path(
        one_tile, "speed_tiles"
    )
    for _ in range(2):
        run_region(
            warehouse,
            *input_paths,
            f"{tmp_path}/layers",
            BBox(0, 0, 1, 1),
            Names(single_files=True),
        )
    assert [site.lat for site in captured_sites[0].collect()] == [1.0]
    for name in Names().layers.values():
        merged_layer = json.loads((tmp_path / "layers" / f"{name}.geojson").read_text())
        assert (
            merged_layer["features"] == read_features(tmp_path / "layers" / name) != []
        )


@pytest.mark.parametrize(
    "name",
    [
        "tile_lte_summary",
        "tile_5g_summary",
        "layer_all_towers",
        "layer_lte",
        "layer_5g",
    ],
)
def test_summaries_and_layers_scan_towers_once_without_joining_on_tile_id(
    spark, one_tile, name
):
    with recorded_stages() as stages:
        result_df = getattr(analyses, name)(spark, one_tile)
    dfs = [*sum(stages.values(), []), result_df]
    assert sum("towers.parquet" in path for df in dfs for path in df.inputFiles()) == 1
    assert not any("Join [tile_id" in physical_plan(df) for df in dfs)


def test_nearest_distances_match_sql_without_broadcast(spark, small_data, monkeypatch):
    search_calls = []
    original_search = nearest._search_in_blocks
    monkeypatch.setattr(
        nearest,
        "with_nearest_sites",
        partial(nearest.with_nearest_sites, broadcast_limit=40),
    )
    monkeypatch.setattr(
        nearest,
        "_search_in_blocks",
        lambda *args, **kwargs: search_calls.append(1)
        or original_search(*args, **kwargs),
    )
    assert_matches_sql(
        analyses.nearest_lte_distance(spark, small_data),
        small_data,
        NEAREST_LTE_DISTANCE,
    )
    assert search_calls


@pytest.mark.parametrize(
    "text",
    [
        "radio,lon,lat,geom\nLTE,9,9,POINT(0.5 0.5)",
        f"wkb_geometry,radio\n{point_wkb(0, 0).hex()},LTE",
        "lat,radio,lon\n0.5,LTE,0.5",
    ],
    ids=["own geom", "wkb", "coordinates"],
)
def test_raw_label_job_accepts_each_geometry_format_and_nulls_overflowing_speed(
    spark, warehouse, tmp_path, caplog, text
):
    (tmp_path / "towers.csv").write_text(text)
    tiles_df = table(
        spark,
        "speed_tiles",
        [{"tile_id": 1, "tile": wkt(box(0, 0, 1, 1)), "avg_d_kbps": 10**10}],
    )
    run_region_raw_labels(
        warehouse,
        f"{tmp_path}/towers.csv",
        tiles_df,
        f"{tmp_path}/layers",
        BBox(0, 0, 1, 1),
    )
    assert warehouse.read("analysis.towers_per_tile_lte").collect() == [
        (1, 1, None, None)
    ]
    assert "too large to store, which shows as null: 1" in caplog.text


def test_worldwide_job_backfills_null_geometry(spark, warehouse, one_tile, tmp_path):
    tiles_df = with_polygon_geometry(read_table(spark, one_tile, "speed_tiles"))
    tiles_df.withColumn("geom", expr("IF(tile_id < 0, geom, NULL)")).write.parquet(
        f"{tmp_path}/release"
    )
    assert (
        run_worldwide(
            warehouse,
            table_path(one_tile, "towers"),
            f"{tmp_path}/release",
            f"{tmp_path}/layers",
        )
        == 0
    )
