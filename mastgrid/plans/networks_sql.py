"""SQL implementations of the tower and speed statistics by mobile network."""

from mastgrid.sql_terms import (
    CELL_COLS,
    HAS_CELL_KEY,
    HAS_NETWORK_KEY,
    TILE_TOWERS_CTE,
    has_valid_position,
    technology,
    weighted_mean,
)

CARRIER_NAMES = "(SELECT mcc, mnc, min_by(carrier_name, carrier_id) AS carrier_name FROM carriers GROUP BY ALL)"

_PRESENCE = f"""{TILE_TOWERS_CTE},
    presence AS (
        SELECT tile_id, mcc, mnc, count(*) AS towers, count(*) OVER (PARTITION BY tile_id) AS networks,
               count(*) / sum(count(*)) OVER (PARTITION BY tile_id) AS tower_share
        FROM tile_towers WHERE {HAS_NETWORK_KEY} GROUP BY tile_id, mcc, mnc)"""

OPERATOR_BREAKDOWN = f"""
SELECT level, mcc, mnc, technology, carrier_name, towers, cells, sites
FROM (SELECT CASE grouping(mcc, mnc, technology)
                 WHEN 0 THEN 'technology' WHEN 1 THEN 'network' WHEN 3 THEN 'country' ELSE 'total' END AS level,
             mcc, mnc, technology, count(*) AS towers,
             count(DISTINCT ({CELL_COLS})) FILTER (WHERE {HAS_CELL_KEY}) AS cells,
             count(DISTINCT (lat, lon)) FILTER (WHERE {has_valid_position()}) AS sites
      FROM (SELECT *, {technology()} AS technology FROM towers WHERE {HAS_NETWORK_KEY})
      GROUP BY ROLLUP (mcc, mnc, technology))
LEFT JOIN {CARRIER_NAMES} USING (mcc, mnc)"""

TILE_LEADING_OPERATOR = f"""
WITH {_PRESENCE}
SELECT tile_id, mcc, mnc, carrier_name, towers, tower_share, networks
FROM presence LEFT JOIN {CARRIER_NAMES} USING (mcc, mnc)
QUALIFY row_number() OVER (PARTITION BY tile_id ORDER BY towers DESC, mcc, mnc) = 1"""

OPERATOR_SPEED_COMPARISON = f"""
WITH {_PRESENCE}
SELECT mcc, mnc, carrier_name, count(*) AS tiles, {weighted_mean("avg_d_kbps")} AS download_kbps,
       {weighted_mean("avg_u_kbps")} AS upload_kbps, count(*) FILTER (WHERE networks = 1) AS sole_tiles,
       {weighted_mean("avg_d_kbps", "networks = 1")} AS sole_download_kbps
FROM presence JOIN speed_tiles USING (tile_id) LEFT JOIN {CARRIER_NAMES} USING (mcc, mnc) GROUP BY ALL"""

OPERATOR_SITE_SHARING = f"""
WITH tenancies AS (
    SELECT *, count(*) OVER (PARTITION BY mcc, mnc) AS sites
    FROM (SELECT DISTINCT mcc, mnc, lat, lon FROM towers WHERE {HAS_NETWORK_KEY} AND {has_valid_position()}))
SELECT mcc, a.mnc AS mnc_a, b.mnc AS mnc_b, a.sites AS sites_a, b.sites AS sites_b, count(*) AS shared_sites,
       count(*) / (a.sites + b.sites - count(*)) AS shared_ratio
FROM tenancies a JOIN tenancies b USING (mcc, lat, lon)
WHERE a.mnc < b.mnc GROUP BY mcc, a.mnc, b.mnc, a.sites, b.sites"""

LAYER_FILTER_FACETS = f"""
WITH {_PRESENCE},
    density AS (SELECT tile_id, count(*) AS held FROM tile_towers GROUP BY tile_id)
SELECT mcc, mnc,
       CASE WHEN avg_d_kbps IS NULL THEN 'unknown' WHEN avg_d_kbps < 25000 THEN 'slow'
            WHEN avg_d_kbps < 100000 THEN 'medium' ELSE 'fast' END AS speed_band,
       1 + len([step FOR step IN [5, 10, 20, 30, 40] IF held > step])::INT AS density_class,
       count(*) AS tiles, coalesce(sum(tests), 0)::BIGINT AS tests
FROM presence JOIN density USING (tile_id) JOIN speed_tiles USING (tile_id) GROUP BY ALL"""
