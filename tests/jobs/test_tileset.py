"""Tests for published vector tiles, using an independent decoder based on the Mapbox Vector Tile spec."""

import json
import math
import random
from collections import defaultdict

import pytest

from mastgrid.jobs.tileset import publish_tileset, vector_tileset_publish
from mastgrid.sources.tables import read_tables
from mastgrid.sql_terms import (
    LOCATED_TOWERS_CTE,
    DISTRICT_GEOMETRY_CTE,
    TILE_GEOMETRY_CTE,
)
from tests.support import (
    clipped_area,
    box,
    signed_area,
    fetch_sql_rows,
    tile_xy_to_bounds,
    make_star_ring,
    table,
    wkt,
)


def read_varint(stream):
    value = 0
    for i, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value
    return None


def decode_packed_varints(content):
    stream = iter(content)
    return list(iter(lambda: read_varint(stream), None))


def message(content):
    fields, stream = defaultdict(list), iter(content)
    while (key := read_varint(stream)) is not None:
        value = read_varint(stream)
        fields[key >> 3].append(
            bytes([next(stream) for _ in range(value)]) if key & 7 == 2 else value
        )
    return fields


def zigzag_decode(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def decode_paths(commands):
    paths, x, y, stream = [], 0, 0, iter(commands)
    for command in stream:
        for _ in range(command >> 3 if command & 7 != 7 else 0):
            x = x + zigzag_decode(next(stream))
            y = y + zigzag_decode(next(stream))
            if command & 7 == 1:
                paths.append([])
            paths[-1].append((x, y))
    return paths


def read_tileset(tileset_dir):
    """Return the current version's features as (x, y, paths, properties) tuples, keyed by zoom and layer."""
    version_dir = (
        tileset_dir
        / json.loads((tileset_dir / "tiles.json").read_text())["tiles"][0].split("/")[0]
    )
    features = defaultdict(list)
    for file in version_dir.glob("*/*/*.pbf"):
        zoom, x, y = map(int, file.with_suffix("").parts[-3:])
        for layer in map(message, message(file.read_bytes())[3]):
            assert (layer[15], layer[5]) == ([2], [4096])
            values = [
                value[1][0].decode() if 1 in value else zigzag_decode(value[6][0])
                for value in map(message, layer[4])
            ]
            for feature in map(message, layer[2]):
                tags = decode_packed_varints(feature[2][0])
                properties = {
                    layer[3][key].decode(): values[value]
                    for key, value in zip(tags[::2], tags[1::2])
                }
                assert feature[3] == [1 if layer[1] == [b"towers"] else 3]
                features[zoom, layer[1][0].decode()].append(
                    (
                        x,
                        y,
                        decode_paths(decode_packed_varints(feature[4][0])),
                        properties,
                    )
                )
    return features


def assert_valid_geometries(features):
    for (zoom, _), layer in features.items():
        for x, y, (exterior, *holes), _ in layer:
            assert 0 <= x < 2**zoom and 0 <= y < 2**zoom
            assert all(
                -256 <= coord <= 4352
                for ring in (exterior, *holes)
                for vertex in ring
                for coord in vertex
            )
            assert len(exterior) == 1 or signed_area(exterior) > 0
            assert all(signed_area(hole) < 0 for hole in holes)


def count_rendered_rows(layer, id_field, count_field):
    """Count the source rows represented in a layer. A feature that spans several map tiles is counted once."""
    return sum({props[id_field]: props[count_field] for *_, props in layer}.values())


def test_tower_tile_and_district_counts_are_preserved_at_every_zoom(
    spark, small_data, tmp_path
):
    index = vector_tileset_publish(spark, small_data, str(tmp_path)).collect()
    features = read_tileset(tmp_path)
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})"
        for name in ("located_towers", "shaped_tiles", "shaped_districts")
    )
    [(tower_count, tile_count, district_count)] = fetch_sql_rows(
        small_data,
        f"WITH {LOCATED_TOWERS_CTE}, {TILE_GEOMETRY_CTE}, {DISTRICT_GEOMETRY_CTE} SELECT {count_subqueries}",
    )
    assert sum(row.features for row in index) == sum(map(len, features.values()))
    for zoom in range(13):
        in_extent = [
            props
            for *_, [[point]], props in features[zoom, "towers"]
            if 0 <= min(point) and max(point) < 4096
        ]
        assert sum(props["towers_all"] for props in in_extent) == tower_count
        assert (
            count_rendered_rows(features[zoom, "speed"], "tile_id", "tiles")
            == tile_count
        )
        assert (
            count_rendered_rows(features[zoom, "districts"], "district_id", "districts")
            == district_count
        )
    assert_valid_geometries(features)


def test_subpixel_sliver_and_out_of_bounds_polygons_render_as_pixels(spark, tmp_path):
    polygons = [
        [(5, 5), (5.00001, 5), (5, 5.00001)],
        box(5, 5, 5.00001, 5.00001),
        box(6, 6, 7, 6.0000001),
        box(0, 88, 1, 89),
    ]
    tiles_df = table(
        spark,
        "speed_tiles",
        (
            {"tile_id": tile_id, "tile": wkt(polygon)}
            for tile_id, polygon in enumerate(polygons)
        ),
    )
    publish_tileset(
        tiles_df,
        table(spark, "towers", []),
        table(spark, "districts", []),
        str(tmp_path),
        [12],
    )
    pixels = read_tileset(tmp_path)[12, "speed"]
    assert {props["tile_id"]: props["tiles"] for *_, props in pixels} == {
        0: 2,
        2: 1,
        3: 1,
    }
    assert {signed_area(ring) for _, _, [ring], _ in pixels} == {16 * 16}


def test_polar_antimeridian_and_oversized_geometries_stay_in_bounds(
    spark, awkward_data, tmp_path
):
    tiles_df, towers_df, districts_df = read_tables(
        spark, awkward_data, "speed_tiles", "towers", "districts"
    )
    for zooms, selected_districts_df in (
        ([0, 4], districts_df),
        ([10], districts_df.where("district_id < 3")),
    ):
        publish_tileset(
            tiles_df, towers_df, selected_districts_df, str(tmp_path), zooms
        )
        assert_valid_geometries(read_tileset(tmp_path))


def test_polygons_are_clipped_and_simplified_with_holes_preserved(spark, tmp_path):
    rng = random.Random(1)
    circle = [
        (0.3 * math.cos(step / 100), 0.3 * math.sin(step / 100)) for step in range(628)
    ]
    hole = make_star_ring(rng, 0, 0, 0.1, 9)
    districts_df = table(
        spark,
        "districts",
        [{"district_id": -4, "district_name": "Éloi", "boundary": wkt(circle, hole)}],
    )
    tile_wkt = wkt(box(*tile_xy_to_bounds(40_008, 30_004)))
    tiles_df = table(
        spark,
        "speed_tiles",
        ({"tile": tile_wkt, "avg_d_kbps": kbps} for kbps in (10, 30, None)),
    )
    tileset_dir = tmp_path / "tile set"
    for zooms in ([3], [0, 5, 12]):
        publish_tileset(
            tiles_df, table(spark, "towers", []), districts_df, str(tileset_dir), zooms
        )
    features = read_tileset(tileset_dir)

    square = [[(2048, 1024), (2304, 1024), (2304, 1280), (2048, 1280)]]
    assert features[12, "speed"] == [
        (2500, 1875, square, {"tiles": 3, "tests": 0, "download_kbps": 20})
    ]
    assert [props["district_id"] for *_, props in features[0, "districts"]] == [-4]
    assert all(
        len(feature[2]) == 2 and len(feature[2][0]) < 40
        for feature in features[5, "districts"]
    )
    assert features[5, "districts"][0][3] == {
        "district_id": -4,
        "district_name": "Éloi",
        "districts": 1,
    }
    rendered_area = sum(
        clipped_area(feature[2], 0, 0, 4096, 4096)
        for feature in features[12, "districts"]
    )
    assert rendered_area * (360 / 2**24) ** 2 == pytest.approx(
        signed_area(circle) - signed_area(hole), rel=1e-3
    )
