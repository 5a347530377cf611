"""Reference SQL queries that compute exact values for the approximate aggregates."""

from mastgrid.sql_terms import (
    CELL_COLS,
    DISTINCT_TESTS_CTE,
    HAS_CELL_KEY,
    LATEST_HISTORY_CTE,
    has_valid_position,
    map_tile_columns,
)

EXACT_DISTINCT_CELLS = f"""
SELECT mcc, count(*) AS towers, count(DISTINCT ({CELL_COLS})) FILTER (WHERE {HAS_CELL_KEY}) AS cells,
       count(DISTINCT (lat, lon)) FILTER (WHERE {has_valid_position()}) AS sites
FROM towers WHERE mcc IS NOT NULL GROUP BY ROLLUP (mcc)"""

EXACT_DEVICES_BY_ZOOM = f"""
WITH {DISTINCT_TESTS_CTE}
SELECT zoom, x >> (16 - zoom) AS x, y >> (16 - zoom) AS y, count(*) AS tests, count(DISTINCT device_id) AS devices
FROM (SELECT device_id, {map_tile_columns(16)}, unnest([4, 8, 12, 16]) AS zoom FROM distinct_tests WHERE {has_valid_position()})
GROUP BY 1, 2, 3"""

SORTED_SPEEDS = f"""
WITH {LATEST_HISTORY_CTE}
SELECT iso_country, quarter_start, list(avg_d_kbps ORDER BY avg_d_kbps) AS speeds
FROM standing WHERE iso_country IS NOT NULL AND avg_d_kbps IS NOT NULL GROUP BY ALL"""
