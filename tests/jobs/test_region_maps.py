import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from mastgrid.jobs import region_maps
from mastgrid.jobs.region_maps import (
    POINTS,
    SPEEDS,
    publish_region_maps,
    region_map_publish,
)
from mastgrid.jobs.region_maps_sql import MAP_FILE_TOTALS
from mastgrid.operators import skew
from mastgrid.sources import geojson
from mastgrid.sources.tables import create_local_df
from tests.support import (
    assert_matches_sql,
    box,
    recorded_stages,
    collect_shuffle_stats,
    table,
    wkt,
)


def read_published_features(output_dir):
    """Return the GeoJSON features of each file listed in the index, keyed by path."""
    index = json.loads((output_dir / "index.json").read_text())
    assert {output_dir / entry["path"] for entry in index} == set(
        output_dir.rglob("*.geojson")
    )
    return {
        entry["path"]: json.loads((output_dir / entry["path"]).read_text())["features"]
        for entry in index
    }


def make_three_regions(spark):
    """Return areas, tiles and towers. Region 1 has 30 tiles, region 2 is duplicated and has 3, region 3 is empty."""
    areas = [
        {
            "area_id": area_id,
            "lon_min": Decimal(area_id),
            "lon_max": area_id + Decimal("0.5"),
            "lat_min": 0,
            "lat_max": 1,
        }
        for area_id in (1, 2, 2, 3)
    ]
    tiles = [
        {
            "tile_id": n,
            "tile": wkt(box(1.1, n / 100, 1.11, (n + 1) / 100)),
            "avg_d_kbps": n,
        }
        for n in range(30)
    ]
    tiles += [
        {"tile_id": tile_id, "tile": wkt(box(2.1, 0.1, 2.11, 0.11))}
        for tile_id in (30, 30, None)
    ]
    towers = [
        {"lat": 0.105, "lon": lon, "radio": radio}
        for lon in (1.105, 2.105)
        for radio in ("LTE", "LTE", None)
    ]
    return (
        table(spark, "harvest_areas", areas),
        table(spark, "speed_tiles", [*tiles, {"tile_id": 31}]),
        table(spark, "towers", [*towers, {}]),
    )


def test_each_region_has_five_files_matching_reference_sql(spark, data, tmp_path):
    report_df = region_map_publish(spark, data, str(tmp_path))
    assert_matches_sql(report_df.drop("location"), data, MAP_FILE_TOTALS)
    feature_counts = {
        f"file:{tmp_path}/maps/{path}": len(features)
        for path, features in read_published_features(tmp_path / "maps").items()
    }
    assert feature_counts == dict(report_df.select("location", "features").collect())


def test_rerun_removes_stale_layers_and_failed_run_keeps_previous_output(
    spark, tmp_path, monkeypatch
):
    bbox = dict(zip(("lon_min", "lat_min", "lon_max", "lat_max"), map(Decimal, "0011")))
    polygons = [
        box(1, 1, 2, 2),
        [(0.9, 1.2), (1.2, 0.9), (1.2, 1.2)],
        box(-40, -40, 50, 50),
    ]
    publish_args = (
        table(spark, "harvest_areas", [{"area_id": 5, **bbox}]),
        table(
            spark,
            "speed_tiles",
            (
                {"tile_id": tile_id, "tile": wkt(polygon)}
                for tile_id, polygon in enumerate(polygons)
            ),
        ),
        table(spark, "towers", [{"lat": 1.5, "lon": 1.5, "radio": "LTE"}]),
        f"{tmp_path}/maps",
    )
    publish_region_maps(*publish_args)
    lte_features = read_published_features(tmp_path / "maps")[
        "5/data/towers_per_tile_lte.geojson"
    ]
    properties = [feature["properties"] for feature in lte_features]
    assert {props["tile_id"]: props["towers_lte"] for props in properties} == {
        0: 1,
        2: 1,
    }

    publish_region_maps(*publish_args, [POINTS])
    # Inject an invalid feature to make the next run fail.
    monkeypatch.setattr(region_maps, "feature_of", lambda _: lit('{"geometry":null}'))
    with pytest.raises(ValueError, match="without geometry"):
        publish_region_maps(*publish_args, [SPEEDS])
    assert read_published_features(tmp_path / "maps") == {"5/towers_points.geojson": []}


@pytest.mark.parametrize(
    "layers",
    [[SPEEDS], [SPEEDS, *region_maps.COUNT_LAYERS]],
    ids=["one layer", "four layers"],
)
def test_only_large_regions_shuffle_serialized_features(
    spark, tmp_path, monkeypatch, layers
):
    monkeypatch.setattr(skew, "_HEAVY_ROWS", 20)
    with recorded_stages() as stages:
        publish_region_maps(*make_three_regions(spark), f"{tmp_path}/maps", layers)
    (write_df,) = (
        df for dfs in stages.values() for df in dfs if df.columns == ["path"]
    )
    shuffle_stats = collect_shuffle_stats(write_df)
    # Each area row, including duplicates, adds one placeholder row.
    assert [
        row_count for columns, row_count in shuffle_stats if "feature" in columns
    ] == [(30 + 1) * len(layers)]
    assert [
        row_count for columns, row_count in shuffle_stats if "blank" in columns
    ] == [2 * 3 + 3]


def test_duplicate_and_null_rows_give_same_output_for_large_and_small_regions(
    spark, tmp_path, monkeypatch
):
    publish_region_maps(*make_three_regions(spark), f"{tmp_path}/small")
    monkeypatch.setattr(skew, "_HEAVY_ROWS", 0)
    publish_region_maps(*make_three_regions(spark), f"{tmp_path}/large")
    features_by_path = read_published_features(tmp_path / "small")
    assert features_by_path == read_published_features(tmp_path / "large")
    assert [
        len(features_by_path[f"{area}/towers_points.geojson"]) for area in (1, 2, 3)
    ] == [3, 6, 0]
    assert [
        len(features_by_path[f"{area}/speed_tiles.geojson"]) for area in (1, 2, 3)
    ] == [30, 6, 0]
    properties = [
        tuple(feature["properties"].values())
        for feature in features_by_path["2/data/towers_per_tile.geojson"]
    ]
    assert properties == [(30, 3, None, None)] * 4 + [(None, 3, None, None)] * 2


def test_large_layer_is_validated_in_chunks_and_fully_counted(
    spark, tmp_path, monkeypatch
):
    bbox = dict(zip(("lon_min", "lat_min", "lon_max", "lat_max"), map(Decimal, "0011")))
    areas_df = table(spark, "harvest_areas", [{"area_id": 5, **bbox}])
    tiles_df = table(spark, "speed_tiles", [])
    towers_df = spark.range(40_000).selectExpr(
        "id / 40000D AS lat", "0.5D AS lon", "'LTE' AS radio"
    )
    max_chunk_sizes = []

    def spy_parse_collections(chunks_df, *args):
        max_chunk_sizes.append(chunks_df.agg(F.max(octet_length("body"))).first()[0])
        return geojson.parse_collections(chunks_df, *args)

    monkeypatch.setattr(region_maps, "parse_collections", spy_parse_collections)
    assert (
        publish_region_maps(areas_df, tiles_df, towers_df, f"{tmp_path}/maps", [POINTS])
        .first()
        .features
        == 40_000
    )
    assert (
        max(max_chunk_sizes)
        < (tmp_path / "maps/5/towers_points.geojson").stat().st_size / 3
    )


@pytest.mark.parametrize("piece_bytes", [1, 150, 10_000])
def test_validation_detects_corruption_at_any_chunk_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    feature_template = '{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]},"properties":{"towers_all":%d}}'
    valid = (
        geojson.build_collection_header()
        + "\n"
        + ",\n".join(feature_template % n for n in range(5))
        + "\n]}\n"
    )
    # Intentionally corrupted variants of the valid file.
    corrupted = [
        "",
        valid[1:],
        valid[:-3],
        valid + "x",
        valid[: valid.rindex(",\n")],
        valid.replace("\n]", ",\n]"),
    ]
    corrupted += [
        valid.replace("2}},", new)
        for new in ("2}}", "2}},,", "2},", "2}},\n{},", "2}},7,", "2}},null,")
    ]
    corrupted += [valid.replace("[1,2]", "[1,,2]", 1), valid.replace("[\n", "[,\n")]
    file_contents = {
        "whole": valid,
        **{f"damaged{number}": text for number, text in enumerate(corrupted)},
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    monkeypatch.setattr(geojson, "PIECE_BYTES", piece_bytes)
    paths_df = create_local_df(
        spark, [(name,) for name in (*file_contents, "missing")], "path string"
    )
    valid_files_df = region_maps._validate_written_files(paths_df, str(tmp_path)).where(
        "sound"
    )
    assert valid_files_df.select("path", "features", "towers").collect() == [
        ("whole", 5, 10)
    ]
