import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from mastgrid.functions.geometry import polygon_from_wkt, build_rings
from mastgrid.operators.tiles import filter_bbox, with_polygon_geometry
from mastgrid.regions import BBox
from tests.support import box, table, wkt

# Intentionally malformed WKT.
MALFORMED = [
    "POLYGON(",
    "POLYGON(())",
    "POLYGON((0 0, 1 0, 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 1))",
    "POLYGON((0 0, 1 1, 2 2, 0 0))",
    "POLYGON((0.1 0.1, 0.2 0.4, 0.3 0.7, 0.1 0.1))",
    "POLYGON((0 0, 0 0, 0 1, 0 1, 0 0))",
    "POLYGON((0 0, 1 0, 1 x, 0 0))",
    "POLYGON((0 0, 1 0, 1 NaN, 0 0))",
    "POLYGON((0 0, 1 0, 1 1e999, 0 0))",
    "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON((0 0, 1 0, 1 1, 0 0)) junk",
    "POLYGON((0 0, 1 0, 1 1, 0 0), (0 0, 1 0, 1 1, 0 0))",
    "POLYGON((0 0, 9 0, 9 9, 0 0), (5 1, 6 1, 6 2, 5 2))",
]


def parse_polygons(spark, wkt_strings, **options):
    tiles_df = table(
        spark,
        "speed_tiles",
        ({"tile_id": index, "tile": text} for index, text in enumerate(wkt_strings)),
    )
    return with_polygon_geometry(tiles_df, **options).orderBy("tile_id")


def test_malformed_wkt_parses_to_null(spark):
    assert [
        row.tile for row in parse_polygons(spark, MALFORMED).collect() if row.geom
    ] == []


def test_strict_mode_raises_only_for_malformed_wkt_with_polygon_prefix(spark):
    without_prefix = [
        None,
        "POLYGON ((0 0, 1 0, 1 1, 0 0))",
        "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))",
    ]
    assert [
        row.geom for row in parse_polygons(spark, without_prefix, strict=True).collect()
    ] == [None] * 3
    with pytest.raises(PySparkException, match="Malformed polygon"):
        parse_polygons(spark, MALFORMED[3:4], strict=True).collect()


def test_centroid_is_area_weighted(spark):
    triangle = [(0, 0), (3, 0), (0, 3)]
    wkt_strings = [
        wkt(triangle),
        wkt(triangle[::-1]),
        wkt(box(0, 0, 4, 4), box(2, 1, 3, 3)),
    ]
    actual = (
        parse_polygons(spark, wkt_strings)
        .select("geom.area", "geom.centroid_x", "geom.centroid_y")
        .collect()
    )
    assert actual == [
        pytest.approx(expected)
        for expected in [(4.5, 1, 1), (4.5, 1, 1), (14, 27 / 14, 2)]
    ]


def test_fast_path_and_full_parser_preserve_rectangle_vertex_order(spark):
    vertices = box(-59.5, 13.25, -59.25, 13.5)
    rings = [
        ring[start:] + ring[:start]
        for ring in (vertices, vertices[::-1])
        for start in range(4)
    ]
    parsed_rows = (
        parse_polygons(spark, map(wkt, rings))
        .select("geom", polygon_from_wkt("tile"), build_rings("geom"))
        .collect()
    )
    for ring, (fast_path_geom, full_parse_geom, rebuilt_rings) in zip(
        rings, parsed_rows, strict=True
    ):
        assert fast_path_geom == full_parse_geom and fast_path_geom.is_rectangle
        assert rebuilt_rings == [[*ring, ring[0]]]


def test_parses_ring_with_many_vertices(spark):
    sawtooth_ring = [(x, 1 + x % 2) for x in range(30_001)] + [(30_000, 0), (0, 0)]
    assert parse_polygons(spark, [wkt(sawtooth_ring)]).first().geom.area == 45_000


def test_preserves_existing_geometry_and_fills_nulls(spark):
    parsed_df = parse_polygons(spark, [wkt(box(0, 0, 1, 1)), None]).withColumn(
        "tile", lit(wkt(box(5, 5, 6, 6)))
    )
    assert [row.geom.xmin for row in with_polygon_geometry(parsed_df).collect()] == [
        0,
        5,
    ]


def test_filter_bbox_requires_exact_intersection_not_just_overlapping_bounds(spark):
    cases = {
        wkt(box(1, 1, 2, 2)): True,
        wkt(box(1.0001, 0, 2, 1)): False,
        wkt([(2, 0), (2, 2), (0, 2)]): True,
        wkt([(2.1, 0), (2.1, 2), (0, 2.1)]): False,
        wkt([(-1, 0.4), (2, 0.5), (-1, 0.6)]): True,
        wkt([(-9, -9), (9, -9), (0, 9)]): True,
        wkt(box(-3, -3, 3, 3), box(-2, -2, 2, 2)): False,
        wkt(box(-3, -3, 3, 3), box(-2, -2, 1, 2)): True,
    }
    filtered_df = filter_bbox(parse_polygons(spark, cases), BBox(0, 0, 1, 1))
    assert {row.tile for row in filtered_df.collect()} == {
        text for text, intersects in cases.items() if intersects
    }
