"""SQL implementations of the data quality checks for the tower and tile tables."""

from mastgrid.plans.layers_sql import FEATURES
from mastgrid.plans.networks_sql import CARRIER_NAMES
from mastgrid.sql_terms import (
    CELL_COLS,
    CLEAN_LINES_CTE,
    HAS_CELL_KEY,
    HAS_NETWORK_KEY,
    REGION_TILES_CTE,
    TILE_GEOMETRY_CTE,
    has_valid_position,
    meters,
    technology,
)

TOWER_QUALITY_AUDIT = f"""
SELECT mcc, count(*) AS towers,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_position,
       count(lat + lon) FILTER (WHERE NOT {has_valid_position()}) AS bad_position,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS at_zero,
       count(*) FILTER (WHERE NOT ({HAS_CELL_KEY})) AS no_cell,
       count(*) FILTER (WHERE {technology()} = 'OTHER') AS unknown_radio,
       count(*) FILTER (WHERE {HAS_NETWORK_KEY} AND carrier_name IS NULL) AS unlisted_network,
       count(*) - count(DISTINCT listing) AS surplus_copies
FROM towers listing LEFT JOIN {CARRIER_NAMES} USING (mcc, mnc) GROUP BY mcc"""

TILE_GEOMETRY_AUDIT = f"""
WITH {TILE_GEOMETRY_CTE}
SELECT iso_country,
       CASE WHEN coalesce(tile, '') = '' THEN 'missing' WHEN NOT starts_with(tile, 'POLYGON(') THEN 'wrong_prefix'
            WHEN is_rectangle THEN 'rectangle' WHEN NOT is_rectangle THEN 'other_polygon'
            ELSE 'malformed' END AS status,
       count(*) AS tiles, coalesce(sum(tests), 0)::BIGINT AS tests, min(tile_id) AS first_tile_id
FROM speed_tiles LEFT JOIN (SELECT tile_id, is_rectangle FROM shaped_tiles) USING (tile_id) GROUP BY ALL"""

STAGE_ROW_COUNTS = f"""
WITH {TILE_GEOMETRY_CTE}, {REGION_TILES_CTE}, {FEATURES}
SELECT 'towers' AS stage, count(*) AS row_count FROM towers
UNION ALL SELECT 'towers_located', count(*) FROM towers WHERE {has_valid_position()}
UNION ALL SELECT 'towers_in_country', count(*) FROM towers WHERE mcc = 342
UNION ALL SELECT 'tiles', count(*) FROM speed_tiles
UNION ALL SELECT 'tiles_in_country', count(*) FROM speed_tiles WHERE iso_country = 'BB'
UNION ALL SELECT 'tiles_shaped', count(*) FROM shaped_tiles
UNION ALL SELECT 'tiles_in_region', count(*) FROM region_tiles
UNION ALL SELECT 'layer_features', count(*) FROM features"""

MISPLACED_TOWERS = f"""
WITH positions AS (
        SELECT mcc, mnc, lac, lat, lon, count(*) AS towers
        FROM towers WHERE {HAS_NETWORK_KEY} AND lac IS NOT NULL AND {has_valid_position()} GROUP BY ALL),
    centres AS (
        SELECT mcc, mnc, lac, list(lat ORDER BY lat)[(count(*) + 1) // 2] AS centre_lat,
               list(lon ORDER BY lon)[(count(*) + 1) // 2] AS centre_lon
        FROM positions GROUP BY ALL HAVING count(*) >= 5)
SELECT mcc, mnc, lac, lat, lon, centre_lat, centre_lon, {meters("", "centre_")} AS meters, towers
FROM positions JOIN centres USING (mcc, mnc, lac) WHERE meters > 50000"""

TOWER_SOURCE_DIFF = f"""
WITH {CLEAN_LINES_CTE},
    listed AS (SELECT * FROM towers WHERE {HAS_CELL_KEY} AND {has_valid_position()}),
    gaps AS (
        SELECT {CELL_COLS}, min({meters("a.", "b.")}) AS meters
        FROM listed a JOIN clean_lines b USING ({CELL_COLS}) GROUP BY ALL)
SELECT {CELL_COLS},
       CASE WHEN in_dump IS NULL THEN 'only_table' WHEN in_table IS NULL THEN 'only_dump'
            WHEN meters > 100 THEN 'moved' ELSE 'same' END AS status,
       coalesce(in_table, 0) AS table_rows, coalesce(in_dump, 0) AS dump_lines, meters
FROM (SELECT {CELL_COLS}, count(*) AS in_table FROM listed GROUP BY ALL)
FULL JOIN (SELECT {CELL_COLS}, count(*) AS in_dump FROM clean_lines GROUP BY ALL) USING ({CELL_COLS})
LEFT JOIN gaps USING ({CELL_COLS})"""

RADIO_NORMALIZATION = f"""
SELECT radio, count(*) AS towers, {technology()} AS technology,
       CASE WHEN contains(upper(radio), '5G') THEN '5G' WHEN contains(upper(radio), 'LTE') THEN 'LTE'
            WHEN contains(upper(radio), 'UMTS') THEN '3G' WHEN contains(upper(radio), 'GSM') THEN '2G'
            ELSE 'OTHER' END AS technology_loose
FROM towers GROUP BY radio"""
