"""Reference SQL for speed and tower metrics by district."""

from mastgrid.sql_terms import (
    HAS_NETWORK_KEY,
    IS_VALID_QUADKEY,
    LOCATED_TOWERS_CTE,
    QUADKEY_TO_XY,
    DISTRICT_GEOMETRY_CTE,
    TILE_GEOMETRY_CTE,
    LATEST_HISTORY_CTE,
    holds,
    weighted_mean,
)

DISTRICT_SPEED_SUMMARY = f"""
WITH {DISTRICT_GEOMETRY_CTE}, {TILE_GEOMETRY_CTE}
SELECT district_id, district_name, count(tile_id) AS tiles, avg(avg_d_kbps) AS avg_download_kbps,
       avg(avg_u_kbps) AS avg_upload_kbps, {weighted_mean("avg_d_kbps")} AS weighted_download_kbps
FROM districts LEFT JOIN {holds("district", "district_id", "shaped_tiles")} USING (district_id) GROUP BY ALL"""

DISTRICT_TOWER_COUNTS = f"""
WITH {DISTRICT_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE}
SELECT district_id, count(lat) AS towers_all, count(*) FILTER (WHERE technology = 'LTE') AS towers_lte,
       count(*) FILTER (WHERE technology = '5G') AS towers_5g,
       count(DISTINCT (lat, lon)) FILTER (WHERE lat IS NOT NULL) AS sites,
       count(DISTINCT (mcc, mnc)) FILTER (WHERE {HAS_NETWORK_KEY}) AS networks
FROM districts LEFT JOIN {holds("district", "district_id", "located_towers")} USING (district_id) GROUP BY ALL"""

DISTRICT_SPEED_TRENDS = f"""
WITH {DISTRICT_GEOMETRY_CTE}, {LATEST_HISTORY_CTE},
    centres AS (
        SELECT *, (x + 0.5) / 65536 * 360 - 180 AS lon,
               list_avg([degrees(2 * atan(exp(pi() * (1 - edge / 32768)))) - 90 FOR edge IN [y, y + 1]]) AS lat
        FROM (SELECT *, {QUADKEY_TO_XY} FROM standing WHERE {IS_VALID_QUADKEY})),
    quarters AS (
        SELECT district_id, quarter_start, count(*) AS tiles, {weighted_mean("avg_d_kbps")} AS download_kbps,
               {weighted_mean("avg_u_kbps")} AS upload_kbps
        FROM {holds("district", "district_id", "centres")} GROUP BY ALL)
SELECT s.*, s.download_kbps - q.download_kbps AS quarter_change_kbps,
       s.download_kbps - y.download_kbps AS year_change_kbps
FROM quarters s
LEFT JOIN quarters q ON q.district_id = s.district_id AND q.quarter_start = s.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters y ON y.district_id = s.district_id AND y.quarter_start = s.quarter_start - INTERVAL 12 MONTH"""
