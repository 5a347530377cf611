"""Reference SQL for the expected output of the speed test streams once all tests have arrived."""

from mastgrid.sql_terms import (
    CELL_COLS,
    DISTINCT_TESTS_CTE,
    HAS_NETWORK_KEY,
    QUADKEY_EXPR,
    DISTRICT_GEOMETRY_CTE,
    VALID_UPDATES_CTE,
    holds,
    has_valid_position,
    map_tile_columns,
    technology,
)

DAILY_SPEED_TILES = f"""
WITH {DISTINCT_TESTS_CTE}
SELECT tested_at::DATE AS test_date, {QUADKEY_EXPR} AS quadkey, count(*) AS tests, count(DISTINCT device_id) AS devices,
       avg(d_kbps) AS avg_d_kbps, avg(u_kbps) AS avg_u_kbps, avg(latency_ms) AS avg_lat_ms
FROM (SELECT *, {map_tile_columns(16)} FROM distinct_tests WHERE {has_valid_position()}) GROUP BY ALL"""

HOURLY_DISTRICT_SPEEDS = f"""
WITH {DISTINCT_TESTS_CTE}, {DISTRICT_GEOMETRY_CTE}
SELECT district_id, date_trunc('hour', tested_at) AS hour_start, count(*) AS tests,
       count(*) FILTER (WHERE d_kbps < 25000) AS slow_tests, avg(d_kbps) AS mean_kbps
FROM {holds("district", "district_id", "distinct_tests")} GROUP BY ALL"""

NETWORK_SLUMPS = f"""
WITH {DISTINCT_TESTS_CTE},
    periods AS (
        SELECT mcc, mnc, date_trunc('hour', tested_at) - to_hours(back) AS period_start,
               count(*) AS tests, avg(d_kbps) AS mean_kbps
        FROM distinct_tests, range(6) AS offsets(back)
        WHERE {HAS_NETWORK_KEY} AND d_kbps IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
SELECT later.*, earlier.tests AS previous_tests, earlier.mean_kbps AS previous_kbps
FROM periods later JOIN periods earlier USING (mcc, mnc)
WHERE later.period_start = earlier.period_start + INTERVAL 6 HOUR AND later.mean_kbps < earlier.mean_kbps / 2"""

CHANGED_CELL_TESTS = f"""
WITH {VALID_UPDATES_CTE}, {DISTINCT_TESTS_CTE}
SELECT update_id, test_id, (epoch_us(tested_at) - epoch_us(observed_at)) // 1000000 AS seconds_after,
       {technology()} AS technology, d_kbps
FROM valid_updates JOIN distinct_tests USING ({CELL_COLS})
WHERE op = 'upsert' AND tested_at >= observed_at AND tested_at < observed_at + INTERVAL 1 HOUR"""
