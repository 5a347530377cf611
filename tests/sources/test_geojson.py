import json
import math

from mastgrid.operators.towers import with_point_geometry
from mastgrid.plans.layers import validate_layer_files, extract_heatmap_points
from mastgrid.sources.geojson import (
    INDEX_FILE,
    POINT,
    read_layer,
    read_layer_files,
    write_layer,
)
from mastgrid.sources.tables import create_local_df
from tests.support import assert_same_rows, read_feature_collections, list_visible_files


def points(spark, rows):
    return with_point_geometry(
        create_local_df(spark, rows, "lon double, lat double, note string")
    ).drop("lon", "lat")


def test_write_layer_preserves_null_properties_and_rounds_to_nine_decimals(
    spark, tmp_path
):
    layer_df = points(
        spark, [(-1.0000000016, 1 / 3, None), (math.nan, 0, 'é "x"\n')]
    ).coalesce(1)
    assert write_layer(layer_df, str(tmp_path), "masts") == 2
    assert read_feature_collections(tmp_path) == [
        {
            "type": "FeatureCollection",
            "name": "masts",
            "crs": {
                "type": "name",
                "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"},
            },
            "features": [
                {
                    "type": "Feature",
                    "geometry": {
                        "type": "Point",
                        "coordinates": [-1.000000002, 0.333333333],
                    },
                    "properties": {"note": None},
                },
                {
                    "type": "Feature",
                    "geometry": None,
                    "properties": {"note": 'é "x"\n'},
                },
            ],
        }
    ]


def test_large_layer_is_split_into_feature_collections_and_round_trips(spark, tmp_path):
    source_df = (
        spark.range(0, 180_000, 1, 3)
        .where("id < 85000")
        .selectExpr("id / 1000 AS lon", "1D AS lat", "id")
    )
    write_layer(with_point_geometry(source_df).select("geom", "id"), str(tmp_path))
    feature_counts = [
        len(collection["features"]) for collection in read_feature_collections(tmp_path)
    ]
    assert feature_counts == [25_000, 25_000, 10_000, 25_000, 0]
    index = sorted(
        tuple(json.loads(line).values())
        for line in (tmp_path / INDEX_FILE).read_text().splitlines()
    )
    assert index == [
        (path.name, path.stat().st_size) for path in list_visible_files(tmp_path)
    ]
    features_df = read_layer(spark, str(tmp_path), "id bigint", POINT)
    assert_same_rows(
        features_df.selectExpr("coordinates[0]", "coordinates[1]", "id"),
        source_df.collect(),
    )


def test_empty_layer_overwrites_existing_output_with_empty_collection(spark, tmp_path):
    write_layer(points(spark, [(1, 1, "old")] * 5), str(tmp_path))
    write_layer(points(spark, []), str(tmp_path))
    assert read_feature_collections(tmp_path) == [
        {"type": "FeatureCollection", "features": []}
    ]


def test_validation_reports_truncated_and_empty_files(spark, tmp_path):
    feature = {
        "geometry": {"type": "Point", "coordinates": [1, 2]},
        "properties": {"samples": " 2.5"},
    }
    valid = json.dumps(
        {"type": "FeatureCollection", "features": [feature, {"geometry": None}]},
        indent=2,
    )
    # The last two files are intentionally malformed.
    for name, text in {
        "a b%.geojson": valid,
        "cut.geojson": valid[:-5],
        "empty é.geojson": "",
    }.items():
        (tmp_path / name).write_text(text)
    files_df = read_layer_files(spark, str(tmp_path), "points")
    unreadable = (False, None, None, None, None)
    assert [row[2:] for row in sorted(validate_layer_files(files_df).collect())] == [
        (True, 2, 1, 1, 0),
        unreadable,
        unreadable,
    ]
    assert [row[1:] for row in extract_heatmap_points(files_df).collect()] == [
        (1, 2, 1, 2.5)
    ]
    assert extract_heatmap_points(files_df, weight_by=None).first().weight == 1


def test_parser_requires_single_valid_collection_and_keeps_last_duplicate_key(spark):
    prefix = '{"type":"FeatureCollection","features":'
    point = '{"type":"Point","coordinates":[1,2]}'
    duplicate_keys = f'{prefix}[],"features":[{{"geometry":{point},"properties":{{"samples":1,"samples":7}}}}]}}'
    # These documents are intentionally malformed.
    malformed = [
        f"{prefix}{suffix}"
        for suffix in (
            "{}}",
            '""}',
            "5}",
            '["{}"]}',
            "[null]}",
            "[]} x",
            "[]},{}",
            '[{"a":NaN}]}',
        )
    ]
    malformed += [
        "[]",
        "null",
        f"[{prefix}[]}}]",
        f"{prefix}[]}}".replace('"', "'"),
        None,
    ]
    files_df = create_local_df(
        spark,
        [(i, "points", body) for i, body in enumerate([duplicate_keys, *malformed])],
        "file_id int, layer string, body string",
    )
    assert [
        row.features for row in sorted(validate_layer_files(files_df).collect())
    ] == [1, *[None] * len(malformed)]
    assert extract_heatmap_points(files_df).first().weight == 7


def test_reads_150_mb_feature_collection(spark, tmp_path):
    feature = json.dumps(
        {
            "geometry": {"type": "Point", "coordinates": [1, 2]},
            "properties": {"note": "x" * 5_000},
        }
    )
    (tmp_path / "large.geojson").write_text(
        f'{{"type":"FeatureCollection","features":[{",".join([feature] * 30_000)}]}}'
    )
    [result] = validate_layer_files(
        read_layer_files(spark, str(tmp_path), "points")
    ).collect()
    assert result[2:] == (True, 30_000, 0, 30_000, 0)
