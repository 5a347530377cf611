"""Plain SQL equivalents of the quarterly speed trend reports."""

from mastgrid.sql_terms import (
    CLEAN_LINES_CTE,
    QUADKEY_EXPR,
    LATEST_HISTORY_CTE,
    map_tile_columns,
    technology,
    weighted_mean,
)

_PRIOR_PERIODS_CTE = f"""{LATEST_HISTORY_CTE},
    compared AS (
        SELECT s.*, q.avg_d_kbps AS quarter_ago, y.avg_d_kbps AS year_ago
        FROM standing s
        LEFT JOIN standing q ON q.quadkey = s.quadkey AND q.quarter_start = s.quarter_start - INTERVAL 3 MONTH
        LEFT JOIN standing y ON y.quadkey = s.quadkey AND y.quarter_start = s.quarter_start - INTERVAL 12 MONTH)"""

TILE_SPEED_TRENDS = f"""
WITH {_PRIOR_PERIODS_CTE}
SELECT quadkey, quarter_start, avg_d_kbps, avg_d_kbps - quarter_ago AS quarter_change_kbps,
       avg_d_kbps - year_ago AS year_change_kbps,
       CASE WHEN quarter_ago > 0 THEN (avg_d_kbps - quarter_ago) / quarter_ago END AS quarter_change_ratio
FROM compared"""

COUNTRY_SPEED_TRENDS = f"""
WITH {_PRIOR_PERIODS_CTE}
SELECT iso_country, quarter_start, count(*) AS tiles, {weighted_mean("avg_d_kbps")} AS download_kbps,
       {weighted_mean("avg_u_kbps")} AS upload_kbps, count(growth) AS matched_tiles, geomean(growth) AS growth_factor
FROM (SELECT *, CASE WHEN avg_d_kbps > 0 AND quarter_ago > 0 THEN avg_d_kbps / quarter_ago END AS growth
      FROM compared)
WHERE iso_country IS NOT NULL GROUP BY ALL"""

PERSISTENT_SLOW_SPELLS = f"""
WITH {_PRIOR_PERIODS_CTE},
    slow AS (
        SELECT *, count_if(coalesce(quarter_ago >= 25000, true))
                      OVER (PARTITION BY quadkey ORDER BY quarter_start) AS spell
        FROM compared WHERE avg_d_kbps < 25000)
SELECT quadkey, min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter,
       count(*)::INT AS quarters, avg(avg_d_kbps) AS mean_kbps
FROM slow GROUP BY quadkey, spell HAVING count(*) >= 3"""

SPEED_CHANGE_AFTER_5G = f"""
WITH {LATEST_HISTORY_CTE}, {CLEAN_LINES_CTE},
    launches AS (
        SELECT {QUADKEY_EXPR} AS quadkey, date_trunc('quarter', min(created_at))::DATE AS launch_quarter
        FROM (SELECT created_at, {map_tile_columns(16)} FROM clean_lines WHERE {technology()} = '5G') GROUP BY ALL)
SELECT quadkey, launch_quarter,
       count(*) FILTER (WHERE quarter_start < launch_quarter)::INT AS quarters_before,
       count(*) FILTER (WHERE quarter_start > launch_quarter)::INT AS quarters_after,
       avg(avg_d_kbps) FILTER (WHERE quarter_start < launch_quarter) AS kbps_before,
       avg(avg_d_kbps) FILTER (WHERE quarter_start > launch_quarter) AS kbps_after
FROM launches JOIN standing USING (quadkey) WHERE avg_d_kbps IS NOT NULL
GROUP BY ALL HAVING quarters_before > 0 AND quarters_after > 0"""
