import random
from datetime import datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastgrid.operators.box_tree import BoxTree
from mastgrid.operators.nearest import (
    BROADCAST_LIMIT,
    with_nearest_distance,
    with_nearest_sites,
)
from mastgrid.operators.proximity import join_within_distance, join_within_site_radius
from mastgrid.plans.reach import count_covering_towers
from mastgrid.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    box,
    meters,
    physical_plan,
    collect_shuffle_stats,
    table,
    wkt,
)

TOWNS = [(13.1, -59.6), (-16.8, 180), (89.99, 0), (0, 0), (-45, 100)]

parametrize_broadcast_limit = pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT, 200, 1], ids=["broadcast", "blocks", "tiny sample"]
)


def make_random_points(rng, centres, count, stddev=0.02):
    return [
        (
            min(round(rng.gauss(lat, stddev), 3), 90.0),
            round((rng.gauss(lon, stddev) + 180) % 360 - 180, 3),
        )
        for lat, lon in rng.choices(centres, k=count)
    ]


def places(spark, rows, extra_schema=""):
    return create_local_df(spark, rows, "lat double, lon double" + extra_schema)


def ranked(point, sites, count):
    nearest = sorted(
        set(sites), key=lambda site: (round(meters(point, site), 3), site)
    )[:count]
    return [(*site, meters(point, site)) for site in nearest]


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@parametrize_broadcast_limit
@pytest.mark.parametrize("count", [1, 3])
def test_nearest_sites_match_brute_force(spark, limit, count):
    rng = random.Random(3)
    sites = make_random_points(rng, TOWNS[:4], 700) + [(13.1, -59.6)] * 300
    points = (
        make_random_points(rng, TOWNS, 120)
        + make_random_points(rng, [(0, 0)], 40, 25)
        + [(90.0, 0.0), (-90.0, 0.0)] * 2
    )
    result_df = with_nearest_sites(
        places(spark, points),
        places(spark, sites),
        "found",
        count,
        broadcast_limit=limit,
    )
    assert_same_rows(
        result_df, [(*point, ranked(point, sites, count)) for point in points]
    )


@parametrize_broadcast_limit
def test_nearest_sites_are_restricted_to_same_group(spark, limit):
    rng = random.Random(4)
    sites = {
        0: make_random_points(rng, TOWNS, 300),
        2**49: make_random_points(rng, TOWNS, 300),
        1: [(5.0, 5.0)],
        2: [],
    }
    points = [
        (*point, group)
        for group in sites
        for point in make_random_points(rng, TOWNS, 20)
    ]
    site_rows = [(*site, group) for group, members in sites.items() for site in members]
    input_dfs = (places(spark, rows, ", owner bigint") for rows in (points, site_rows))
    result_df = with_nearest_sites(
        *input_dfs, "found", count=2, group="owner", broadcast_limit=limit
    )
    assert_same_rows(
        result_df, [(*point, ranked(point[:2], sites[point[2]], 2)) for point in points]
    )


def test_points_resolved_within_their_block_are_not_reshuffled(spark):
    rng = random.Random(7)
    sites = make_random_points(rng, [(10, 10)], 2_000, 1)
    points = [(lat + 1e-5, lon) for lat, lon in sites]
    result_df = with_nearest_sites(
        places(spark, points), places(spark, sites), "found", broadcast_limit=1_500
    )
    assert sorted(row.found[0][:2] for row in result_df.collect()) == sorted(sites)
    assert (
        count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < len(points) / 4
    )


@parametrize_broadcast_limit
def test_duplicate_points_preserve_other_columns(spark, limit):
    rng = random.Random(8)
    sites = make_random_points(rng, TOWNS, 300)
    seen_at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    rows = [
        (*point, seen_at, tags)
        for point in make_random_points(rng, TOWNS, 10) * 20
        for tags in (None, ["a", None])
    ]
    points_df = places(spark, rows, ", seen timestamp, tags array<string>")
    actual = with_nearest_sites(
        points_df, places(spark, sites), "found", 2, broadcast_limit=limit
    ).collect()
    assert sorted(repr(row[:4]) for row in actual) == sorted(
        repr(row[:4]) for row in points_df.collect()
    )
    assert all(
        [site[:2] for site in row.found]
        == [site[:2] for site in ranked(row[:2], sites, 2)]
        for row in actual
    )


def test_site_ranking_rounds_to_millimetres_but_nearest_distance_is_exact(spark):
    origin_df = places(spark, [(0, 0)])
    sites_df = places(spark, [(0.001, 0), (-0.001_000_002, 0)])
    assert with_nearest_sites(origin_df, sites_df, "found").first().found[0].lat < 0
    min_distance = with_nearest_distance(origin_df, sites_df, "meters").first().meters
    assert min_distance == pytest.approx(meters((0, 0), (0.001, 0)), abs=1e-7)


def test_nearest_distance_is_null_without_sites(spark):
    assert with_nearest_distance(
        places(spark, [(1, 2)]), places(spark, []), "meters"
    ).collect() == [(1, 2, None)]


def test_small_site_table_avoids_shuffle(spark):
    result_df = with_nearest_distance(
        places(spark, [(1, 2)]), places(spark, [(3, 4)]), "meters"
    )
    assert "Exchange" not in physical_plan(result_df)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 1_000),
    st.integers(1, 400),
    st.integers(1, 6),
    st.sampled_from([2, 5, 1_000]),
)
def test_box_tree_finds_nearest_neighbours_including_ties(seed, size, count, steps):
    rng = np.random.default_rng(seed)
    sites = rng.integers(steps, size=(3, size)) / steps
    points = rng.integers(-steps, 2 * steps, size=(3, 300)) / steps
    distances = np.linalg.norm(points[:, :, None] - sites[:, None, :], axis=0)
    missing = distances <= np.sort(distances)[:, [min(count, size) - 1]]
    for point_idx, site_idx, distance in BoxTree(sites, sites, count).nearest(
        points, count, limit=10, slack=1e-9
    ):
        assert np.allclose(distance, distances[point_idx, site_idx])
        missing[point_idx, site_idx] = False
    assert not missing.any()


@pytest.mark.parametrize("radius", [0, 1_000, 3_000_000])
def test_distance_join_matches_brute_force(spark, radius):
    rng = random.Random(5)
    sites = make_random_points(
        rng, TOWNS[:2] + TOWNS[3:] if radius == 0 else TOWNS, 150, 0.01
    )
    points = make_random_points(rng, TOWNS, 150, 0.01) + sites[:5]
    joined_df = join_within_distance(
        places(spark, sites).toDF("site_lat", "site_lon"), places(spark, points), radius
    )
    assert_same_rows(
        joined_df,
        [
            (*p, *s, meters(p, s))
            for p in points
            for s in sites
            if meters(p, s) <= radius
        ],
    )


def test_radius_join_uses_per_site_radius_even_above_expected_max(spark):
    rng = random.Random(6)
    sites = [
        (*site, rng.choice([1, 500, 501, 4_000, 35_000, 200_000]))
        for site in make_random_points(rng, TOWNS, 150, 0.05)
    ]
    points = make_random_points(rng, TOWNS, 150, 0.05) + make_random_points(
        rng, TOWNS, 100, 1
    )
    sites_df = create_local_df(
        spark, sites, "site_lat double, site_lon double, reach int"
    )
    joined_df = join_within_site_radius(
        sites_df, places(spark, points), "reach", 35_000
    ).drop("meters")
    assert_same_rows(
        joined_df, [(*p, *s) for p in points for s in sites if meters(p, s[:2]) <= s[2]]
    )


def test_radius_join_shuffle_limits_replication_and_adds_only_join_key(spark):
    rng = random.Random(7)
    coords = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(300)]
    sites_df = create_local_df(
        spark,
        [(*coord, 1_000) for coord in coords],
        "site_lat double, site_lon double, reach int",
    )
    point_stats, site_stats = collect_shuffle_stats(
        join_within_site_radius(sites_df, places(spark, coords), "reach", 35_000)
    )
    assert point_stats == ({"lat", "lon", "_cube"}, 3 * len(coords))
    assert site_stats[0] == {*sites_df.columns, "_cube"} and site_stats[1] < 2 * len(
        coords
    )


def test_radius_join_matches_boundary_points_at_any_location(spark):
    rng = random.Random(8)
    centres = [
        *TOWNS,
        (-90, 0),
        (0, 90),
        *((rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(40)),
    ]
    sites, points = [], []
    for centre in rng.choices(centres, k=600):
        pair = make_random_points(rng, [centre], 2, rng.choice([0.02, 0.2, 2]))
        site, point = ((max(lat, -90.0), lon) for lat, lon in pair)
        sites.append((*site, meters(site, point) + 0.0001))
        points.append(point)
    sites_df = create_local_df(
        spark, sites, "site_lat double, site_lon double, reach double"
    )
    joined_df = join_within_site_radius(
        sites_df, places(spark, points), "reach", 35_000
    ).drop("meters")
    assert_same_rows(
        joined_df, [(*p, *s) for p in points for s in sites if meters(p, s[:2]) <= s[2]]
    )


def test_coverage_counts_duplicates_skips_null_networks_and_wraps_out_of_range_centroids(
    spark,
):
    # The first four centroids wrap to the same location.
    centres = [(1, 10, 20), (1, 10, 20), (5, 10, 380), (2, 170, 200), (3, 11, 20)]
    tiles = [
        {"tile_id": n, "tile": wkt(box(lon - 1, lat - 1, lon + 1, lat + 1))}
        for n, lat, lon in centres
    ]
    base_tower = {
        "lat": 10.001,
        "lon": 20.0,
        "mcc": 1,
        "mnc": 1,
        "radio": "LTE",
        "range_m": 500,
    }
    overrides = [
        {},
        {},
        {"mnc": None},
        {"mnc": 2, "radio": "NR"},
        {"range_m": None},
        {"lat": None},
        {"radio": None},
    ]
    towers_df = table(
        spark, "towers", (base_tower | override for override in overrides)
    )
    coverage_df = count_covering_towers(
        table(spark, "speed_tiles", [*tiles, {"tile_id": 4}]), towers_df
    )
    assert_same_rows(
        coverage_df, [*((tile_id, 3, 1, 2) for tile_id in (1, 1, 5, 2)), (3, 0, 0, 0)]
    )
