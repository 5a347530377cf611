import math
import struct

import pytest

from mastgrid.jobs.loads import import_wkb_table
from mastgrid.operators.tiles import with_polygon_geometry
from mastgrid.operators.towers import ensure_geometry
from mastgrid.plans.connectivity import count_towers
from mastgrid.sources.tables import create_local_df
from mastgrid.sources.warehouse import Warehouse
from tests.support import box, physical_plan, point_wkb, recorded_stages, wkt


def polygon_wkb(*rings, order="<"):
    closed_rings = (
        [coord for vertex in [*ring, ring[0]] for coord in vertex] for ring in rings
    )
    body = b"".join(
        struct.pack(f"{order}I{len(coords)}d", len(coords) // 2, *coords)
        for coords in closed_rings
    )
    return (
        struct.pack(f"{order}BIII", order == "<", 0x20000003, 4326, len(rings)) + body
    )


def test_wkb_and_ewkb_points_decode_losslessly_in_both_byte_orders(spark):
    points = [
        (-59.553, 13.171),
        (5e-324, -1.7976931348623157e308),
        (-0.0, math.inf),
        (1 / 3, 2.2250738585072014e-308),
    ]
    valid_cases = [
        (point_wkb(*point, order, srid), (*point, 4326))
        for point in points
        for order in "<>"
        for srid in (None, 4326)
    ]
    # Intentionally malformed, or in an unsupported coordinate system.
    invalid_wkbs = [
        None,
        b"",
        b"\x07" * 21,
        point_wkb(1, 2)[:-1],
        point_wkb(1, 2) + b"\0",
        point_wkb(1, 2, srid=3857),
    ]
    df = create_local_df(
        spark,
        [(value,) for value in [*dict(valid_cases), *invalid_wkbs]],
        "wkb_geometry binary",
    )
    actual = [row.geom and tuple(row.geom) for row in ensure_geometry(df).collect()]
    assert repr(actual) == repr(
        [*dict(valid_cases).values(), *[None] * len(invalid_wkbs)]
    )


def test_imported_wkb_polygons_match_wkt_and_support_tower_counts(spark, tmp_path):
    def import_rows(name, rows, schema):
        create_local_df(spark, rows, f"{schema}, wkb_geometry binary").write.parquet(
            f"{tmp_path}/{name}"
        )
        return import_wkb_table(
            Warehouse(spark, f"{tmp_path}/tables"),
            f"{tmp_path}/{name}",
            f"imports.{name}",
        )

    polygons = [
        [box(0, 0, 1, 1)],
        [box(0, 0, 40, 40), [(0.2, 0.2), (0.9, 0.2), (0.5, 0.9)]],
    ]
    rows = [
        (n, 1, 1, wkt(*rings), polygon_wkb(*rings, order="<>"[n]))
        for n, rings in enumerate(polygons)
    ]
    # Intentionally malformed: truncated, or with an oversized ring or vertex count.
    valid_wkb = rows[0][-1]
    malformed_wkbs = [
        valid_wkb[:-8],
        valid_wkb[:9] + b"\xff" * 4 + valid_wkb[13:],
        valid_wkb[:13] + b"\xff" * 4 + valid_wkb[17:],
        None,
    ]
    rows += [(2, 1, 1, None, value) for value in malformed_wkbs]
    tiles_df = import_rows(
        "tiles", rows, "tile_id bigint, avg_d_kbps int, avg_u_kbps int, tile string"
    )
    parsed_rows = with_polygon_geometry(
        tiles_df.withColumnRenamed("geom", "imported")
    ).collect()
    assert [row.imported == row.geom for row in parsed_rows] == [True] * len(rows)

    towers_df = import_rows(
        "towers", [("LTE", point_wkb(0.5, 0.5)), ("GSM", None)], "radio string"
    )
    assert {
        row.tile_id: row.towers_all
        for row in count_towers(tiles_df, towers_df).collect()
    } == {0: 1, 1: 0}
    with pytest.raises(ValueError, match="both points and polygons"):
        import_rows("mixed", [(1, valid_wkb), (2, point_wkb(0, 0))], "id int")


@pytest.mark.parametrize(
    "value", [point_wkb(1, 2), polygon_wkb(box(0, 0, 1, 1))], ids=["point", "polygon"]
)
def test_import_decodes_wkb_without_hex_conversion(spark, tmp_path, value):
    create_local_df(spark, [(value,)], "wkb_geometry binary").write.parquet(
        f"{tmp_path}/export"
    )
    with recorded_stages() as stages:
        imported_df = import_wkb_table(
            Warehouse(spark, f"{tmp_path}/tables"),
            f"{tmp_path}/export",
            "imports.decoded",
        )
    assert imported_df.first().geom.srid == 4326
    plans = [physical_plan(df) for df in sum(stages.values(), [])]
    assert plans and not any("hex(" in plan or "conv(" in plan for plan in plans)


def test_mixed_batch_of_rectangles_slivers_and_malformed_wkb_matches_wkt(
    spark, tmp_path
):
    rectangle = list(box(0, 0, 2, 1))
    polygons = [
        [(ring * 2)[start : start + 4]]
        for ring in (rectangle, rectangle[::-1])
        for start in range(4)
    ]
    polygons += [[box(0, 0, width, 1)] for width in (0, 1e-14, 2e-13, 1e-11, 1_000)]
    polygons += [
        [box(0, 0, 9, 9), *(box(n, 1, n + 0.5, 2) for n in range(1, num_rings))]
        for num_rings in (5, 2, 3)
    ]
    well_formed_rows = [
        (wkt(*rings), polygon_wkb(*rings, order=order))
        for rings in polygons
        for order in "<>"
    ]
    # Intentionally malformed: truncated at every length, a trailing byte, an unclosed ring, too few vertices or rings.
    valid_wkb = polygon_wkb(*polygons[-1])
    malformed_wkbs = [valid_wkb[:length] for length in range(len(valid_wkb))] + [
        valid_wkb + b"\0"
    ]
    malformed_wkbs += [
        polygon_wkb(rectangle)[:-1] + b"\x40",
        polygon_wkb(rectangle, rectangle[:2]),
        polygon_wkb(),
    ]
    rows = [
        *well_formed_rows,
        *((None, value) for value in malformed_wkbs),
        *well_formed_rows,
        (None, valid_wkb[:10]),
    ]
    create_local_df(spark, rows, "tile string, wkb_geometry binary").coalesce(
        1
    ).write.parquet(f"{tmp_path}/export")
    tiles_df = import_wkb_table(
        Warehouse(spark, f"{tmp_path}/tables"), f"{tmp_path}/export", "imports.batch"
    )
    parsed_rows = with_polygon_geometry(
        tiles_df.withColumnRenamed("geom", "imported")
    ).collect()
    assert [row.imported == row.geom for row in parsed_rows] == [True] * len(rows)
