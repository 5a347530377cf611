"""Plain SQL equivalents of the site aggregation and tile matching reports."""

from mastgrid.sql_terms import (
    CELL_COLS,
    HAS_CELL_KEY,
    HAS_NETWORK_KEY,
    LOCATED_TOWERS_CTE,
    TILE_TOWERS_CTE,
)

TOWER_SITES = f"""
WITH {LOCATED_TOWERS_CTE}
SELECT lat, lon, count(*) AS towers,
       count(DISTINCT ({CELL_COLS})) FILTER (WHERE {HAS_CELL_KEY}) AS cells,
       count(DISTINCT (mcc, mnc)) FILTER (WHERE {HAS_NETWORK_KEY}) AS networks,
       list_sort(list(DISTINCT technology)) AS technologies, max(range_m) AS max_range_m
FROM located_towers GROUP BY lat, lon"""

TILE_TOWER_MATCHES = f"""
WITH {TILE_TOWERS_CTE}
SELECT tile_id, w.lat IS NOT NULL AS matched, {CELL_COLS}, radio, w.lat, w.lon
FROM shaped_tiles LEFT JOIN tile_towers w USING (tile_id)"""

SITES_OUTSIDE_TILES = f"""
WITH {TILE_TOWERS_CTE}
SELECT lat, lon, count(*) AS towers, count(*) FILTER (WHERE technology = 'LTE') AS towers_lte,
       count(*) FILTER (WHERE technology = '5G') AS towers_5g
FROM located_towers ANTI JOIN tile_towers USING (lat, lon) GROUP BY lat, lon"""
