"""Check analyses that cannot be expressed in SQL against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import mean

import numpy as np

from mastgrid.plans.connectivity import towers_per_tile
from mastgrid.plans.connectivity_sql import COUNTED_TILES, SPEED_COLUMNS
from mastgrid.plans.districts import district_area_weighted_speed
from mastgrid.plans.quality import audit_tile_geometry, reconcile_tower_sources
from mastgrid.plans.sites import cluster_sites, site_clusters
from mastgrid.plans.slow_areas import new_site_placement, select_new_sites, slow_zones
from mastgrid.plans.speed_factors import speed_regression
from mastgrid.regions import DEFAULT_REGION
from mastgrid.sql_terms import (
    IS_VALID_QUADKEY,
    QUADKEY_TO_XY,
    REGION_TILES_CTE,
    DISTRICT_GEOMETRY_CTE,
    TILE_GEOMETRY_CTE,
    SQUARES_CTE,
    has_valid_position,
)
from tests.support import (
    clipped_area,
    assert_matches_sql,
    assert_same_rows,
    components,
    meters,
    physical_plan,
    quadkey,
    fetch_sql_rows,
    table,
)


def chebyshev_distance(a, b):
    return max(min((a[0] - b[0]) % 65536, (b[0] - a[0]) % 65536), abs(a[1] - b[1]))


def brute_force_clusters(sites):
    neighbours = {
        site: [other for other in sites if meters(site, other) <= 300] for site in sites
    }
    core = {site for site in sites if len(neighbours[site]) >= 5}
    labels = components(
        core,
        [(site, other) for site in core for other in neighbours[site] if other in core],
    )
    for site in sites:
        label = min(
            (labels[other] for other in neighbours[site] if other in core), default=None
        )
        yield *site, "core" if site in core else "border" if label else "noise", *(
            label or (None, None)
        )


def brute_force_placement(demand):
    for country in {row[0] for row in demand}:
        uncovered = [row[1:] for row in demand if row[0] == country]
        candidates = {row[:2] for row in uncovered}
        for rank in range(1, 6):
            coverage = {
                site: [row for row in uncovered if chebyshev_distance(site, row) <= 2]
                for site in candidates
            }
            best = min(
                candidates,
                key=lambda site: (
                    -sum(row[2] for row in coverage[site]),
                    quadkey(*site),
                ),
            )
            if uncovered:
                yield country, rank, quadkey(*best), sum(
                    row[2] for row in coverage[best]
                ), len(coverage[best])
            uncovered = [row for row in uncovered if chebyshev_distance(best, row) > 2]


def test_regional_counts_push_down_bounding_box_filter(spark, small_data):
    counts_df = towers_per_tile(spark, small_data, DEFAULT_REGION)
    sql = f"""WITH {COUNTED_TILES}, {REGION_TILES_CTE}
              SELECT tile_id, towers_all, {SPEED_COLUMNS} FROM counted_tiles NATURAL JOIN region_tiles"""
    assert_matches_sql(counts_df, small_data, sql)
    assert "GreaterThanOrEqual(lon,-59." in physical_plan(counts_df)


def test_site_clusters(spark, data):
    sites = fetch_sql_rows(
        data, f"SELECT DISTINCT lat, lon FROM towers WHERE {has_valid_position()}"
    )
    assert_same_rows(site_clusters(spark, data), brute_force_clusters(sites))


def test_dense_site_groups_merge_only_if_a_pair_is_within_radius(spark):
    rng = random.Random(1)
    centres = [(rng.uniform(0, 0.02), 179.99 + rng.uniform(0, 0.02)) for _ in range(45)]
    sites = [
        (rng.gauss(lat, 0.0002), (rng.gauss(lon, 0.0002) + 180) % 360 - 180)
        for lat, lon in centres
        for _ in range(rng.choice([1, 25]))
    ]
    towers_df = table(spark, "towers", ({"lat": lat, "lon": lon} for lat, lon in sites))
    assert_same_rows(cluster_sites(towers_df), brute_force_clusters(sites))


def test_large_dense_cluster_avoids_pairwise_comparison(spark):
    sites_df = spark.range(200_000).selectExpr(
        "13 + id % 500 / 2e5 AS lat", "-59 + (id DIV 500) / 2e5 AS lon"
    )
    counts_df = (
        cluster_sites(sites_df)
        .groupBy("site_role", "cluster_lat", "cluster_lon")
        .count()
    )
    assert counts_df.collect() == [("core", 13, -59, 200_000)]


def test_slow_zones(spark, data):
    rows = fetch_sql_rows(
        data,
        f"WITH {SQUARES_CTE} SELECT quadkey, x, y, kbps FROM squares WHERE kbps < 25000",
    )
    slow = {key: square for key, *square in rows}
    zone_ids = components(
        slow,
        [
            (a, b)
            for a, b in combinations(slow, 2)
            if chebyshev_distance(slow[a], slow[b]) == 1
        ],
    )
    speeds = defaultdict(list)
    for key in slow:
        speeds[zone_ids[key]].append(slow[key][2])
    expected = [
        (key, zone_id, len(speeds[zone_id]), mean(speeds[zone_id]))
        for key, zone_id in zone_ids.items()
    ]
    assert_same_rows(slow_zones(spark, data), expected)


def test_new_site_placement(spark, data):
    sql = f"""SELECT iso_country, {QUADKEY_TO_XY}, tests FROM speed_tiles
              WHERE {IS_VALID_QUADKEY} AND iso_country IS NOT NULL AND avg_d_kbps < 25000 AND tests > 0"""
    assert_same_rows(
        new_site_placement(spark, data),
        brute_force_placement(fetch_sql_rows(data, sql)),
    )


def test_candidate_pruning_does_not_change_selected_sites(spark):
    demand = [
        ("XX", x, y, 50 if x % 9 == y % 9 == 4 and y < 9 else 1)
        for x in range(36)
        for y in range(16)
    ]
    rows = (
        {
            "iso_country": country,
            "quadkey": quadkey(x, y),
            "tests": tests,
            "avg_d_kbps": 1,
        }
        for country, x, y, tests in demand
    )
    assert_same_rows(
        select_new_sites(table(spark, "speed_tiles", rows)),
        brute_force_placement(demand),
    )


def test_district_area_weighted_speed(spark, data):
    measured = "SELECT avg_d_kbps, xmin, ymin, xmax, ymax FROM shaped_tiles WHERE avg_d_kbps IS NOT NULL"
    tiles = fetch_sql_rows(data, f"WITH {TILE_GEOMETRY_CTE} {measured}")
    districts_sql = f"""WITH {DISTRICT_GEOMETRY_CTE}
                    SELECT district_id, area, list(ring ORDER BY ring_no), xmin, ymin, xmax, ymax
                    FROM shaped_districts JOIN district_rings USING (district_id) GROUP BY ALL"""
    expected = []
    for district_id, area, rings, xmin, ymin, xmax, ymax in fetch_sql_rows(
        data, districts_sql
    ):
        candidates = [
            tile
            for tile in tiles
            if tile[1] < xmax and tile[2] < ymax and tile[3] > xmin and tile[4] > ymin
        ]
        overlaps = [
            (kbps, clipped_area(rings, *bounds)) for kbps, *bounds in candidates
        ]
        measured = sum(overlap for _, overlap in overlaps)
        speed = (
            sum(kbps * overlap for kbps, overlap in overlaps) / measured
            if measured
            else None
        )
        expected.append((district_id, measured / area, speed))
    assert_same_rows(district_area_weighted_speed(spark, data), expected)


def test_speed_regression(spark, data):
    sql = f"""WITH {COUNTED_TILES}
              SELECT avg_d_kbps, towers_all, towers_lte, towers_5g, meters_to_nearest_lte
              FROM counted_tiles NATURAL JOIN nearest_lte NATURAL JOIN speed_tiles WHERE avg_d_kbps > 0"""
    rows = np.array(fetch_sql_rows(data, sql))
    target = np.log(rows[:, 0])
    features = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 1:])])
    coefficients, [residual], *_ = np.linalg.lstsq(features, target)
    r_squared = float(1 - residual / len(rows) / target.var())
    terms = [
        "intercept",
        "towers_all",
        "towers_lte",
        "towers_5g",
        "meters_to_nearest_lte",
    ]
    expected = [
        (term, value, r_squared, len(rows))
        for term, value in zip(terms, coefficients.tolist())
    ]
    assert_same_rows(speed_regression(spark, data), expected)


def test_reconciliation_finds_min_distance_for_cell_with_many_positions_in_both_sources(
    spark,
):
    ids_df = spark.range(100_000)
    towers_df = ids_df.selectExpr(
        "1 AS mcc",
        "1 AS mnc",
        "1 AS lac",
        "1L AS cellid",
        "0D AS lat",
        "-id / 1e4 AS lon",
    )
    dump_df = ids_df.selectExpr(
        "format_string('LTE,1,1,1,1,,%.4f,0,1,1,1,1,1,0', 0.01 + id / 1e4) AS csv_line"
    )
    expected = [(1, 1, 1, 1, "moved", 100_000, 100_000, meters((0, 0), (0, 0.01)))]
    assert_same_rows(reconcile_tower_sources(towers_df, dump_df), expected)


def test_audit_distinguishes_malformed_wkt_from_wrong_prefix(spark):
    # Both WKT strings are intentionally invalid.
    tiles_df = table(
        spark,
        "speed_tiles",
        [{"tile_id": 1, "tile": "POLYGON((0 0"}, {"tile_id": 2, "tile": " POLYGON("}],
    )
    assert_same_rows(
        audit_tile_geometry(tiles_df),
        [(None, "malformed", 1, 0, 1), (None, "wrong_prefix", 1, 0, 2)],
    )
