"""Reference DuckDB SQL for the per-file statistics of :mod:`mastgrid.jobs.region_maps`."""

from mastgrid.sql_terms import TILE_TOWERS_CTE, holds, nearest

# A tile intersects a region if one of its edges does, or if it contains a corner of the region.
MAP_FILE_TOTALS = f"""
WITH {TILE_TOWERS_CTE},
regions AS (
    SELECT area_id, lon_min::DOUBLE AS west, lat_min::DOUBLE AS south, lon_max::DOUBLE AS east, lat_max::DOUBLE AS north
    FROM harvest_areas WHERE lon_min < lon_max AND lat_min < lat_max),
corners AS (
    SELECT area_id, unnest([south, south, north, north]) AS lat, unnest([west, east, west, east]) AS lon FROM regions),
members AS (
    SELECT area_id, tile_id
    FROM tile_edges JOIN regions ON least(x1, x2) <= east AND greatest(x1, x2) >= west
                                AND least(y1, y2) <= north AND greatest(y1, y2) >= south
    JOIN corners USING (area_id)
    GROUP BY area_id, tile_id, x1, y1, x2, y2
    HAVING abs(sum(sign((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)))) < count(*)
    UNION SELECT area_id, tile_id FROM {holds("tile", "tile_id", "corners")}),
counted AS (
    SELECT tile_id, count(*) AS towers_all, count_if(technology = 'LTE') AS towers_lte,
           count_if(technology = '5G') AS towers_5g
    FROM tile_towers GROUP BY tile_id),
features AS (
    SELECT area_id, unnest(['speed_tiles', 'towers_per_tile', 'towers_per_tile_lte', 'towers_per_tile_5g']) AS layer,
           unnest([NULL, coalesce(towers_all, 0), coalesce(towers_lte, 0), coalesce(towers_5g, 0)]) AS towers,
           unnest([NULL, NULL, lte_meters, nr_meters]) AS meters, avg_d_kbps AS kbps
    FROM members JOIN shaped_tiles USING (tile_id) LEFT JOIN counted USING (tile_id)
    LEFT JOIN {nearest("technology = 'LTE'", "lte_meters")} USING (tile_id)
    LEFT JOIN {nearest("technology = '5G'", "nr_meters")} USING (tile_id)
    UNION ALL
    SELECT area_id, 'towers_points', NULL, NULL, NULL
    FROM regions JOIN located_towers ON lon BETWEEN west AND east AND lat BETWEEN south AND north)
SELECT area_id, layer, count(features.layer) AS features, sum(towers)::BIGINT AS towers, avg(meters) AS mean_meters,
       avg(kbps) AS mean_kbps
FROM (SELECT area_id, unnest(['towers_points', 'speed_tiles', 'towers_per_tile', 'towers_per_tile_lte',
                              'towers_per_tile_5g']) AS layer FROM regions)
LEFT JOIN features USING (area_id, layer)
GROUP BY area_id, layer
"""
