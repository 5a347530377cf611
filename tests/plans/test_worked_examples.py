"""Check reports against hand-computed results on a small synthetic dataset.

Three tiles are centred on the equator at longitudes 0, 0.125 and 1, so every distance is a longitude difference.
Network 1 has LTE at 0 and 2G at 0.125. Network 2 has LTE at 0 (a duplicated record) and 5G at 0.1.
"""

import math
from datetime import date, datetime

import pytest

from mastgrid.reports import discover_reports
from tests.support import (
    EARTH_RADIUS_M,
    assert_same_rows,
    box,
    quadkey,
    lat_lon_to_tile_xy,
    wkt,
    write_dataset,
)

METERS_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
SAMPLE_QUADKEY = quadkey(*lat_lon_to_tile_xy(10.0, 10.0))
QUARTERS = [date(2022, month, 1) for month in (1, 4, 7)] + [date(2023, 1, 1)]
Q1, Q2, Q3, NEXT_Q1 = QUARTERS
SAMPLE_CELL = {"mcc": 9, "mnc": 1, "lac": 1, "cellid": 1}


def at(hour):
    return datetime(2024, 4, 1, hour)


def make_records(columns, rows, **common_fields):
    return [dict(zip(columns.split(), row), **common_fields) for row in rows]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    polygons = [
        wkt(box(lon - 1 / 32, -1 / 32, lon + 1 / 32, 1 / 32)) for lon in (0, 0.125, 1)
    ]
    tiles = zip(
        (1, 2, 3), polygons, (10_000, 40_000, 20_000), (1_000, 5_000, None), (1, 3, 4)
    )
    towers = [
        (1, 1, 0.0, "LTE", 20_000),
        (1, 2, 0.125, "GSM", 9),
        *[(2, 3, 0.0, "LTE", 500)] * 2,
        (2, 4, 0.1, "NR", 3_000),
    ]
    history = [
        (0, Q1, 99_000),
        *zip((1, 2, 3, 4), QUARTERS, (10_000, 20_000, 15_000, 12_000)),
    ]
    feed = [
        (1, at(1), "upsert", "LTE"),
        (2, at(2), "upsert", "LTE"),
        (3, at(3), "upsert", "NR"),
        (4, at(5), "delete", None),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("world"),
        speed_tiles=make_records(
            "tile_id tile avg_d_kbps avg_u_kbps tests", tiles, iso_country="XA"
        ),
        towers=make_records(
            "mnc cellid lon radio range_m", towers, mcc=9, lac=1, lat=0.0
        ),
        carriers=make_records("carrier_id mcc mnc carrier_name", [(1, 9, 1, "One")]),
        speed_history=make_records(
            "row_id quarter_start avg_d_kbps",
            history,
            quadkey=SAMPLE_QUADKEY,
            released_at=at(0),
            tests=2,
            iso_country="XA",
        ),
        # The tower was first seen on 1 May 2022.
        tower_dump=[
            {
                "line_id": 1,
                "csv_line": "NR,9,1,1,1,0,10.0,10.0,1,1,1,1651363200,1651363200,0",
            }
        ],
        districts=make_records(
            "district_id boundary",
            [(1, wkt(box(9, 9, 11, 11))), (2, wkt(box(0, 0, 1, 1)))],
        ),
        tower_feed=make_records(
            "update_id observed_at op radio",
            feed,
            lat=0.0,
            lon=0.0,
            received_at=at(9),
            **SAMPLE_CELL,
        ),
        speed_tests=make_records(
            "test_id tested_at",
            enumerate(map(at, (0, 2, 4, 5))),
            lat=0.0,
            lon=2.0,
            d_kbps=7,
            **SAMPLE_CELL,
        ),
    )


EXPECTED = {
    "operator_breakdown": [
        ("technology", 9, 1, "LTE", "One", 1, 1, 1),
        ("technology", 9, 1, "2G", "One", 1, 1, 1),
        ("technology", 9, 2, "LTE", None, 2, 1, 1),
        ("technology", 9, 2, "5G", None, 1, 1, 1),
        ("network", 9, 1, None, "One", 2, 2, 2),
        ("network", 9, 2, None, None, 3, 2, 2),
        ("country", 9, None, None, None, 5, 4, 3),
        ("total", None, None, None, None, 5, 4, 3),
    ],
    "tile_leading_operator": [
        (1, 9, 2, None, 2, 2 / 3, 2),
        (2, 9, 1, "One", 1, 0.5, 2),
    ],
    "operator_speed_comparison": [
        (9, mnc, name, 2, 32_500.0, 4_000.0, 0, None)
        for mnc, name in [(1, "One"), (2, None)]
    ],
    "operator_site_sharing": [(9, 1, 2, 2, 2, 1, 1 / 3)],
    "layer_filter_facets": [
        (9, mnc, band, 1, 1, tests)
        for mnc in (1, 2)
        for band, tests in [("slow", 1), ("medium", 3)]
    ],
    "tile_speed_trends": [
        (SAMPLE_QUADKEY, Q1, 10_000, None, None, None),
        (SAMPLE_QUADKEY, Q2, 20_000, 10_000, None, 1.0),
        (SAMPLE_QUADKEY, Q3, 15_000, -5_000, None, -0.25),
        (SAMPLE_QUADKEY, NEXT_Q1, 12_000, None, 2_000, None),
    ],
    "country_speed_trends": [
        ("XA", Q1, 1, 10_000.0, None, 0, None),
        ("XA", Q2, 1, 20_000.0, None, 1, 2.0),
        ("XA", Q3, 1, 15_000.0, None, 1, 0.75),
        ("XA", NEXT_Q1, 1, 12_000.0, None, 0, None),
    ],
    "district_speed_trends": [
        (1, Q1, 1, 10_000.0, None, None, None),
        (1, Q2, 1, 20_000.0, None, 10_000.0, None),
        (1, Q3, 1, 15_000.0, None, -5_000.0, None),
        (1, NEXT_Q1, 1, 12_000.0, None, None, 2_000.0),
    ],
    "persistent_slow_spells": [(SAMPLE_QUADKEY, Q1, Q3, 3, 15_000.0)],
    "speed_change_after_5g": [(SAMPLE_QUADKEY, Q2, 1, 2, 10_000.0, 13_500.0)],
    "nearest_three_sites": [
        (tile_id, technology, 1, 0.0, site_lon, abs(lon - site_lon) * METERS_PER_DEGREE)
        for tile_id, lon in [(1, 0), (2, 0.125), (3, 1)]
        for technology, site_lon in [("LTE", 0.0), ("5G", 0.1)]
    ],
    "lte_sites_within_reach": [(1, 0.0, 0.0, 0.0, 3)],
    "tile_range_coverage": [(1, 3, 0, 2), (2, 1, 1, 2), (3, 0, 0, 0)],
    "underserved_tiles": [("XA", 1, 3, 4, 20_000, 0.9 * METERS_PER_DEGREE)],
    "site_catchment_load": [(0.0, 0.0, 3, 8, 26_250.0, METERS_PER_DEGREE)],
    "site_outage_impact": [(0.0, 0.0, 1, 1, 0.1 * METERS_PER_DEGREE)],
    "tower_version_history": [
        (1, 9, 1, 1, 1, "LTE", 0.0, 0.0, None, at(1), at(3)),
        (3, 9, 1, 1, 1, "NR", 0.0, 0.0, None, at(3), at(5)),
    ],
    "tests_with_serving_cell": [
        (0, None, "unknown", None, None, 7),
        (1, 2, "active", "LTE", 2 * METERS_PER_DEGREE, 7),
        (2, 3, "active", "5G", 2 * METERS_PER_DEGREE, 7),
        (3, 4, "deleted", None, None, 7),
    ],
    # Spearman correlation: the ranks are 1.5, 3, 1.5 by 5G tower count and 1, 3, 2 by speed.
    "speed_5g_correlation": [("XA", 3, 1, 40_000.0, 15_000.0, math.sqrt(3) / 2)],
    # Gini coefficient, weighted by test count: pairwise differences sum to 3 * 30,000 + 4 * 10,000 + 12 * 20,000
    # and speeds sum to 210,000.
    "country_divide_scorecard": [
        ("XA", 3, 8, 20_000, 1, 370_000 / (8 * 210_000), 1 / 8, 0.0)
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, world, name):
    assert_same_rows(discover_reports()[name](spark, world), EXPECTED[name])
