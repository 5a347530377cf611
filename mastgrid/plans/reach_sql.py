"""Plain SQL equivalents of the tile coverage reports."""

from mastgrid.sql_terms import (
    HAS_NETWORK_KEY,
    LOCATED_TOWERS_CTE,
    TILE_GEOMETRY_CTE,
    meters,
    nearest,
    weighted_mean,
)

_DISTANCES_CTE = f"""{TILE_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE},
    sites AS (
        SELECT technology, lat AS site_lat, lon AS site_lon, count(*) AS towers
        FROM located_towers WHERE technology IN ('LTE', '5G') GROUP BY ALL),
    distances AS NOT MATERIALIZED (
        SELECT tile_id, sites.*, {meters("", "site_")} AS meters FROM shaped_tiles, sites),
    ranked AS (
        SELECT tile_id, technology, generate_subscripts(best, 1)::INT AS place, unnest(best, recursive := true)
        FROM (SELECT tile_id, technology,
                     min({{'mm': round(meters, 3), 'site_lat': site_lat, 'site_lon': site_lon, 'meters': meters}}, 3)
                         AS best
              FROM distances GROUP BY ALL))"""

NEAREST_THREE_SITES = f"WITH {_DISTANCES_CTE} SELECT * EXCLUDE (mm) FROM ranked"

LTE_SITES_WITHIN_REACH = f"""
WITH {_DISTANCES_CTE}
SELECT tile_id, site_lat, site_lon, meters, towers AS towers_lte
FROM distances WHERE technology = 'LTE' AND meters <= 1000"""

TILE_RANGE_COVERAGE = f"""
WITH {TILE_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE},
    covering AS (
        SELECT tile_id, technology, mcc, mnc FROM shaped_tiles t, located_towers w
        WHERE technology IN ('LTE', '5G') AND range_m BETWEEN 1 AND 35000 AND {meters("t.", "w.")} <= range_m)
SELECT tile_id, count(*) FILTER (WHERE technology = 'LTE') AS covering_lte,
       count(*) FILTER (WHERE technology = '5G') AS covering_5g,
       count(DISTINCT (mcc, mnc)) FILTER (WHERE {HAS_NETWORK_KEY}) AS networks
FROM shaped_tiles LEFT JOIN covering USING (tile_id) GROUP BY tile_id"""

UNDERSERVED_TILES = f"""
WITH {TILE_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE}
SELECT iso_country,
       row_number() OVER (PARTITION BY iso_country ORDER BY tests DESC NULLS LAST, tile_id)::INT AS place,
       tile_id, tests, avg_d_kbps, meters_to_nearest
FROM shaped_tiles LEFT JOIN {nearest("technology IN ('LTE', '5G')", "meters_to_nearest")} USING (tile_id)
WHERE iso_country IS NOT NULL AND avg_d_kbps < 25000 AND coalesce(meters_to_nearest > 1000, true)
QUALIFY place <= 20"""

SITE_CATCHMENT_LOAD = f"""
WITH {_DISTANCES_CTE}
SELECT site_lat AS lat, site_lon AS lon, count(tile_id) AS tiles,
       coalesce(sum(tests) FILTER (WHERE tests > 0), 0)::BIGINT AS tests,
       {weighted_mean("avg_d_kbps")} AS download_kbps, max(meters) AS farthest_meters
FROM sites LEFT JOIN (SELECT * FROM ranked JOIN speed_tiles USING (tile_id) WHERE place = 1)
     USING (technology, site_lat, site_lon)
WHERE technology = 'LTE' GROUP BY site_lat, site_lon"""

SITE_OUTAGE_IMPACT = f"""
WITH {_DISTANCES_CTE},
    sole_sites AS (
        SELECT * FROM (SELECT DISTINCT tile_id, site_lat, site_lon FROM distances WHERE meters <= 1000)
        QUALIFY count(*) OVER (PARTITION BY tile_id) = 1),
    fallbacks AS (SELECT tile_id, min(meters) AS meters FROM distances WHERE meters > 1000 GROUP BY tile_id)
SELECT site_lat AS lat, site_lon AS lon, count(*) AS tiles,
       coalesce(sum(tests) FILTER (WHERE tests > 0), 0)::BIGINT AS tests, max(meters) AS fallback_meters
FROM sole_sites JOIN speed_tiles USING (tile_id) LEFT JOIN fallbacks USING (tile_id) GROUP BY site_lat, site_lon"""
