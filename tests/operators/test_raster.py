import math
import random
from collections import Counter

import pytest

from mastgrid.operators.raster import (
    rasterize_discs,
    covered_area_km2,
    polygonize_bitmap,
)
from mastgrid.sources.tables import create_local_df
from tests.support import components, holds, meters, signed_area

RADII = [1_000, 4_000, 35_000]


def painted(spark, discs):
    return rasterize_discs(
        create_local_df(spark, discs, "key int, lat double, lon double, range_m int"),
        ["key"],
    )


def compute_area_per_key(spark, discs):
    bitmap_df = painted(spark, [(key, *disc) for key, disc in enumerate(discs)])
    return [
        area
        for _, area in sorted(
            bitmap_df.groupBy("key").agg(covered_area_km2()).collect()
        )
    ]


def test_disc_area_is_accurate_at_any_latitude(spark):
    centres = [(0, 0), (13.171, -59.553), (-16.8, 180), (70, -179.999), (89.9, 10)]
    discs = [(*centre, radius) for centre in centres for radius in RADII]
    assert compute_area_per_key(spark, discs) == pytest.approx(
        [math.pi * (disc[2] / 1000) ** 2 for disc in discs], rel=0.025
    )


def test_polar_disc_radius_is_accurate_to_half_a_pixel_row(spark):
    areas = compute_area_per_key(spark, [(-90, 0, radius) for radius in RADII])
    assert [1000 * math.sqrt(area / math.pi) for area in areas] == pytest.approx(
        RADII, abs=73
    )


def test_overlapping_and_duplicate_discs_are_counted_once(spark):
    distance_km = meters((0, 0), (0.009, 0)) / 1000
    overlap_km2 = 2 * math.acos(distance_km / 2) - distance_km / 2 * math.sqrt(
        4 - distance_km**2
    )
    discs = [(0, 0, 0, 1_000)] * 50 + [(0, 0.009, 0, 1_000), (0, 0.001, 0.001, 300)]
    assert painted(spark, discs).agg(covered_area_km2()).first()[0] == pytest.approx(
        2 * math.pi - overlap_km2, rel=0.02
    )


def test_ring_of_discs_dissolves_into_one_polygon_with_hole(spark):
    discs = [
        (0, 10.5 + 0.03 * math.sin(step / 3), 20.5 + 0.03 * math.cos(step / 3), 1_000)
        for step in range(19)
    ]
    [part] = polygonize_bitmap(painted(spark, discs), ["key"]).collect()
    shell, hole = part.geom.coordinates
    assert signed_area(shell) > 0 > signed_area(hole)
    assert all(holds([shell, hole], lon, lat) for _, lat, lon, _ in discs)
    assert not holds([shell, hole], 20.5, 10.5)


def test_parts_split_across_raster_blocks_share_outline_id(spark):
    discs = [(0, 10, 20, 2_000), (0, -16.5, 180, 2_000), (1, -16.5, 180, 2_000)]
    outlines = polygonize_bitmap(painted(spark, discs), ["key"]).groupBy(
        "key", "outline_id"
    )
    assert sorted((row.key, row["count"]) for row in outlines.count().collect()) == [
        (0, 2),
        (0, 4),
        (1, 2),
    ]
    assert [row[2] for row in outlines.sum("area_km2").collect()] == pytest.approx(
        [4 * math.pi] * 3, rel=0.02
    )


def test_random_bitmap_yields_simple_rings_enclosing_exactly_the_set_pixels(spark):
    rng = random.Random(1)
    first_row = 90 * 768 + 100
    first_word = 180 * 32 + 5
    pixels = {(x, y) for x in range(52, 76) for y in range(20) if rng.random() < 0.62}
    words = Counter()
    for x, y in pixels:
        words[0, first_row + y, first_word + x // 64] += 1 << x % 64
    signed_words = [
        (*word_key, bits - (bits >> 63 << 64)) for word_key, bits in words.items()
    ]
    parts = polygonize_bitmap(
        create_local_df(
            spark, signed_words, "key int, row_no int, word int, bits bigint"
        ),
        ["key"],
    ).collect()

    def to_pixel_coords(ring):
        vertices = (
            (round((lon + 180) * 2048), round((lat + 90) * 768))
            for lon, lat in ring[1:]
        )
        return [(x - first_word * 64, y - first_row) for x, y in vertices]

    polygons = [list(map(to_pixel_coords, part.geom.coordinates)) for part in parts]
    assert all(len(set(ring)) == len(ring) for rings in polygons for ring in rings)
    assert all(
        (signed_area(ring) > 0) == (ring is rings[0])
        for rings in polygons
        for ring in rings
    )
    assert sum(signed_area(ring) for rings in polygons for ring in rings) == len(pixels)

    adjacent_pairs = [
        ((x, y), other)
        for x, y in pixels
        for other in ((x + 1, y), (x, y + 1))
        if other in pixels
    ]
    roots = components(pixels, adjacent_pairs)
    enclosed = [
        sorted(
            pixel for pixel in pixels if holds(rings, pixel[0] + 0.5, pixel[1] + 0.5)
        )
        for rings in polygons
    ]
    assert sorted(enclosed) == sorted(
        sorted(p for p in pixels if roots[p] == root) for root in set(roots.values())
    )
