import random

import pytest
from pyspark.sql.functions import count, lit

from mastgrid.operators.containment import (
    PreparedShapes,
    aggregate_points_in_shapes,
    compute_overlap_areas,
    join_points_in_shapes,
)
from mastgrid.operators.tiles import shaped
from mastgrid.session import session_defaults
from mastgrid.sources.tables import create_local_df
from tests.support import (
    clipped_area,
    assert_same_rows,
    box,
    holds,
    physical_plan,
    make_star_ring,
    wkt,
)


def make_polygons_df(spark, polygons, id_col="shape"):
    rows = [(shape_id, wkt(*rings)) for shape_id, rings in enumerate(polygons)]
    return shaped(create_local_df(spark, rows, f"{id_col} int, tile string")).drop(
        "tile"
    )


def make_points_df(spark, points):
    return create_local_df(spark, points, "lon double, lat double")


def make_scaled_polygons(rng, unit):
    """Return star polygons with holes, plus polygons whose vertices and edges align to a grid with spacing ``unit``."""
    comb_ring = [
        (-4, -3),
        (4, -3),
        (4, 3),
        (2, 3),
        (2, -1),
        (1, -1),
        (1, 2),
        (-1, 2),
        (-1, -1),
        (-4, 4),
    ]
    grid_aligned = [
        [comb_ring],
        [comb_ring[::-1]],
        [[(0, -4), (4, 0), (0, 4), (-4, 0)], box(-1, -1, 1, 1)],
        [box(-2, -1, 3, 2)],
    ]
    stars = [
        [
            make_star_ring(rng, 0, 0, 5 * unit, n_vertices),
            make_star_ring(rng, 0, 0, unit, 6),
        ]
        for n_vertices in (7, 60)
    ]
    return [
        [[(x * unit, y * unit) for x, y in ring] for ring in rings]
        for rings in grid_aligned
    ] + stars


def test_point_on_shared_edge_or_vertex_matches_all_adjacent_tiles(spark):
    tiles_df = make_polygons_df(
        spark, [[box(x, y, x + 1, y + 1)] for x in (0, 1) for y in (0, 1)]
    )
    matches_df = join_points_in_shapes(
        tiles_df, make_points_df(spark, [(0.5, 0.5), (1, 0.5), (1, 1), (3, 3)])
    )
    assert_same_rows(
        matches_df.groupBy("lon", "lat").count(),
        [(0.5, 0.5, 1), (1.0, 0.5, 2), (1.0, 1.0, 4)],
    )
    assert "NestedLoop" not in physical_plan(matches_df)


@pytest.mark.parametrize("unit", [1 / 512, 1 / 64, 1.0, 16.0])
def test_join_points_in_shapes_matches_brute_force(spark, unit):
    rng = random.Random(1)
    polygons = make_scaled_polygons(rng, unit)
    points = [
        (x * unit / 2, y * unit / 2) for x in range(-9, 10) for y in range(-9, 10)
    ]
    points += [
        (rng.uniform(-5, 5) * unit, rng.uniform(-5, 5) * unit) for _ in range(300)
    ]
    points += [vertex for rings in polygons for ring in rings for vertex in ring]
    expected = [
        (shape_id, *point)
        for shape_id, rings in enumerate(polygons)
        for point in points
        if holds(rings, *point)
    ]
    assert_same_rows(
        join_points_in_shapes(
            make_polygons_df(spark, polygons), make_points_df(spark, points)
        ),
        expected,
    )


def test_overlap_areas_match_exact_clipping_for_mixed_sizes(spark):
    rng = random.Random(2)
    polygons = make_scaled_polygons(rng, 1 / 64) + make_scaled_polygons(rng, 1.0)
    boxes = [
        (x / 64, y / 64, (x + 1) / 64, (y + 2) / 64)
        for x in range(-5, 5)
        for y in range(-5, 5, 2)
    ]
    for extent in [0.01, 0.08, 3, 80] * 15:
        x, y = rng.uniform(-extent, extent), rng.uniform(-extent, extent)
        boxes.append((x, y, x + rng.uniform(0, extent), y + rng.uniform(0, extent)))
    expected_areas = {
        (shape_id, box_id): clipped_area(rings, *bounds)
        for shape_id, rings in enumerate(polygons)
        for box_id, bounds in enumerate(boxes)
    }
    overlaps_df = compute_overlap_areas(
        make_polygons_df(spark, polygons),
        make_polygons_df(spark, [[box(*bounds)] for bounds in boxes], "box"),
    )
    actual_areas = {
        (shape_id, box_id): area
        for shape_id, box_id, area in overlaps_df.groupBy("shape", "box")
        .sum("overlap")
        .collect()
    }
    assert actual_areas == pytest.approx(
        {pair: area for pair, area in expected_areas.items() if area}, rel=1e-9
    )


def test_duplicate_shapes_do_not_cause_join_explosion(spark):
    duplicate_shapes_df = shaped(
        spark.range(100_000).withColumn("tile", lit(wkt(box(0, 0, 0.01, 0.01))))
    ).drop("tile")
    points_df = spark.range(100_000).selectExpr("id / 1e7 AS lon", "0.005D AS lat")
    counts_df = aggregate_points_in_shapes(
        duplicate_shapes_df, points_df, [count("*").alias("points")]
    )
    assert counts_df.groupBy("points").count().collect() == [(100_000, 100_000)]


def test_aqe_splits_skewed_grid_cell(spark):
    points_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id / 2e7 AS lon", "0.005D AS lat"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_defaults(spark, skew_join_conf):
        counts_df = aggregate_points_in_shapes(
            make_polygons_df(spark, [[box(0, 0, 0.01, 0.01)]]), points_df, [count("*")]
        ).drop("geom")
        assert counts_df.collect() == [(0, 200_000)]
    assert "skew=true" in physical_plan(counts_df)


def test_prepared_shapes_are_reusable_across_batches(spark):
    prepared = PreparedShapes(
        make_polygons_df(
            spark, [[box(0, 0, 1, 1)], [box(0, 0, 1, 1)], [[(0, 0), (9, 0), (0, 9)]]]
        )
    )
    agg_exprs = [count("*").alias("points")]
    for point, expected in {
        (1, 1): [(0, 1), (1, 1), (2, 1)],
        (4, 5): [(2, 1)],
        (5, 5): [],
    }.items():
        assert_same_rows(
            prepared.aggregate(
                make_points_df(spark, [point]), agg_exprs, how="inner"
            ).drop("geom"),
            expected,
        )
