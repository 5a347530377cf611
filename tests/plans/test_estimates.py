import math

import numpy as np
import pytest

from mastgrid.plans import estimates
from mastgrid.plans.connectivity_sql import NEAREST_5G_DISTANCE
from mastgrid.plans.estimates_sql import (
    EXACT_DEVICES_BY_ZOOM,
    EXACT_DISTINCT_CELLS,
    SORTED_SPEEDS,
)
from mastgrid.sql_terms import HAS_NETWORK_KEY, LOCATED_TOWERS_CTE
from tests.support import EARTH_RADIUS_M, box, fetch_sql_rows, wkt


def index_by_key(rows, num_key_cols):
    return {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}


def estimate_union_km2(discs, num_samples=400):
    """Estimate the union area of the discs by sampling each on a uniform spiral.

    Each disc contributes its area times the fraction of its sample points not covered by a larger disc.
    """
    lat, lon, radius = np.array(
        sorted(set(map(tuple, discs)), key=lambda disc: -disc[2])
    ).T
    lat = np.radians(lat)
    lon = np.radians(lon)
    angle = radius / EARTH_RADIUS_M
    centres = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east_vectors = np.column_stack([-np.sin(lon), np.cos(lon), 0 * lon])
    spiral = np.sqrt((np.arange(num_samples) + 0.5) / num_samples) * np.exp(
        2.399963j * np.arange(num_samples)
    )
    area = 0
    for i, (centre, east) in enumerate(zip(centres, east_vectors)):
        points = centre + angle[i] * (
            np.outer(spiral.real, east) + np.outer(spiral.imag, np.cross(centre, east))
        )
        covered = (
            np.linalg.norm(points[:, None] - centres[:i], axis=2) <= angle[:i]
        ).any(axis=1)
        area += math.pi * (radius[i] / 1000) ** 2 * (1 - covered.mean())
    return area


def test_distinct_cells_and_sites(spark, data):
    approx = index_by_key(estimates.approx_distinct_cells(spark, data).collect(), 2)
    exact = index_by_key(fetch_sql_rows(data, EXACT_DISTINCT_CELLS), 2)
    assert approx == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_devices_by_zoom(spark, data):
    approx = index_by_key(estimates.approx_devices_by_zoom(spark, data).collect(), 4)
    exact = index_by_key(fetch_sql_rows(data, EXACT_DEVICES_BY_ZOOM), 4)
    assert approx == {
        key: pytest.approx(devices, rel=0.05) for key, devices in exact.items()
    }


def test_speed_percentiles(spark, data):
    approx = index_by_key(estimates.approx_speed_percentiles(spark, data).collect(), 2)
    exact = index_by_key(fetch_sql_rows(data, SORTED_SPEEDS), 2)
    assert approx.keys() == exact.keys()
    for key, [speeds] in exact.items():
        count, *percentiles = approx[key]
        assert count == len(speeds)
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            low = math.floor((quantile - 0.01) * count)
            high = math.ceil((quantile + 0.01) * count)
            assert speeds[max(low - 1, 0)] <= value <= speeds[min(high, count - 1)]


def test_distance_to_5g(spark, data):
    actual = dict(estimates.approx_nearest_5g(spark, data).collect())
    assert actual == pytest.approx(
        dict(fetch_sql_rows(data, NEAREST_5G_DISTANCE)), abs=100
    )


def test_coverage_area(spark, data):
    sql = f"""WITH {LOCATED_TOWERS_CTE}
              SELECT mcc, mnc, technology, count(*), list([lat, lon, range_m]) FROM located_towers
              WHERE {HAS_NETWORK_KEY} AND technology IN ('LTE', '5G') AND range_m BETWEEN 1 AND 35000 GROUP BY ALL"""
    actual = {
        row[:4]: row[4] for row in estimates.approx_coverage_area(spark, data).collect()
    }
    expected = {
        row[:4]: estimate_union_km2(row[4]) for row in fetch_sql_rows(data, sql)
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=0.1)


def test_sample_is_uniform_weighted_and_independent_of_row_order(spark):
    tiles_df = spark.range(20_030).selectExpr(
        "id AS tile_id",
        "CASE WHEN id < 20000 THEN 'AA' WHEN id < 20020 THEN 'BB' END AS iso_country",
        f"IF(id = 20000, 'POLYGON EMPTY', '{wkt(box(0, 0, 1, 1))}') AS tile",
    )
    sample = sorted(estimates.sample_tiles(tiles_df).collect())
    assert sample == sorted(estimates.sample_tiles(tiles_df.repartition(3)).collect())
    assert sample[500:] == [
        ("BB", sample_no, 20_000 + sample_no, 1.0) for sample_no in range(1, 20)
    ]
    assert [(row.sample_no, row.weight) for row in sample[:500]] == [
        (sample_no, 40.0) for sample_no in range(1, 501)
    ]
    assert all(
        abs(row.tile_id / 20_000 - row.sample_no / 500) < 0.08 for row in sample[:500]
    )
