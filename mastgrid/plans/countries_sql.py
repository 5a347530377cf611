"""Reference DuckDB SQL for :mod:`mastgrid.plans.countries`."""

from mastgrid.sql_terms import (
    CLEAN_LINES_CTE,
    IS_VALID_QUADKEY,
    LOCATED_TOWERS_CTE,
    QUADKEY_TO_XY,
    TILE_GEOMETRY_CTE,
    meters,
    nearest,
    technology,
)

COUNTRY_DIVIDE_SCORECARD = f"""
WITH {TILE_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE},
used AS MATERIALIZED (
    SELECT iso_country, avg_d_kbps AS kbps, tests AS weight, lte_meters, nr_meters,
           2 * sum(tests) OVER (PARTITION BY iso_country ORDER BY avg_d_kbps)
               >= sum(tests) OVER (PARTITION BY iso_country) AS past_half
    FROM shaped_tiles
    LEFT JOIN {nearest("technology = 'LTE'", "lte_meters")} USING (tile_id)
    LEFT JOIN {nearest("technology = '5G'", "nr_meters")} USING (tile_id)
    WHERE iso_country IS NOT NULL AND avg_d_kbps >= 0 AND tests > 0),
paired AS (
    SELECT iso_country, sum(a.weight::DOUBLE * b.weight * abs(a.kbps - b.kbps)) AS differences
    FROM used a JOIN used b USING (iso_country) GROUP BY iso_country)
SELECT iso_country, count(*) AS tiles, sum(weight)::BIGINT AS tests, min(kbps) FILTER (WHERE past_half) AS median_kbps,
       rank() OVER (ORDER BY min(kbps) FILTER (WHERE past_half) DESC)::INT AS speed_rank,
       differences / nullif(2 * sum(weight) * sum(weight::DOUBLE * kbps), 0) AS gini,
       sum(if(lte_meters <= 1000, weight, 0)) / sum(weight) AS share_lte,
       sum(if(nr_meters <= 1000, weight, 0)) / sum(weight) AS share_5g
FROM used JOIN paired USING (iso_country) GROUP BY iso_country, differences
"""

COVERAGE_ROLLOUT_HISTORY = f"""
WITH {TILE_GEOMETRY_CTE}, {CLEAN_LINES_CTE},
weighed AS (
    SELECT tile_id, iso_country, lat, lon, if(tests > 0, tests, 0) AS weight,
           count(*) OVER (PARTITION BY iso_country) AS all_tiles,
           sum(if(tests > 0, tests, 0)) OVER (PARTITION BY iso_country) AS all_weight
    FROM shaped_tiles WHERE iso_country IS NOT NULL),
reached AS (
    SELECT tile_id, iso_country, weight, all_tiles, all_weight, technology,
           date_trunc('quarter', min(created_at))::DATE AS quarter_start
    FROM weighed t, (SELECT lat, lon, created_at, {technology()} AS technology FROM clean_lines) s
    WHERE technology IN ('3G', 'LTE', '5G') AND s.lat BETWEEN t.lat - 0.01 AND t.lat + 0.01
      AND {meters("t.", "s.")} <= 1000
    GROUP BY ALL)
SELECT iso_country, technology, quarter_start, count(*) AS new_tiles,
       (sum(count(*)) OVER so_far)::BIGINT AS reached_tiles, sum(count(*)) OVER so_far / all_tiles AS tile_share,
       sum(sum(weight)) OVER so_far / nullif(all_weight, 0) AS test_share
FROM reached GROUP BY iso_country, technology, quarter_start, all_tiles, all_weight
WINDOW so_far AS (PARTITION BY iso_country, technology ORDER BY quarter_start)
"""

SPEED_HOTSPOTS = f"""
WITH valued AS (
    SELECT iso_country, quadkey, {QUADKEY_TO_XY}, ln(avg(avg_d_kbps)) AS value
    FROM speed_tiles WHERE {IS_VALID_QUADKEY} AND iso_country IS NOT NULL AND avg_d_kbps > 0 GROUP BY iso_country, quadkey),
countries AS (
    SELECT iso_country, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s, count(DISTINCT value) > 1 AS varies
    FROM valued GROUP BY iso_country),
windows AS (
    SELECT iso_country, a.quadkey, count(*) AS k, sum(b.value) AS total
    FROM valued a JOIN valued b USING (iso_country)
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 65535) GROUP BY ALL)
SELECT iso_country, quadkey, k::INT AS window_size,
       CASE WHEN k < n AND varies THEN (total - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'fast' WHEN z_score < -1.96 THEN 'slow' ELSE 'neutral' END AS spot
FROM windows JOIN countries USING (iso_country)
"""
