"""Reference SQL for the contents of the exported layers."""

from mastgrid.sql_terms import (
    REGION_TILES_CTE,
    TILE_GEOMETRY_CTE,
    TILE_COORDINATES_CTE,
    map_tile_columns,
)

REGION_TILE_EXPORT = f"""
WITH {TILE_GEOMETRY_CTE}, {REGION_TILES_CTE}, {TILE_COORDINATES_CTE}
SELECT tile_id, 'Polygon' AS geometry_type, coordinates, avg_d_kbps, avg_u_kbps, tests
FROM region_tiles JOIN tile_coordinates USING (tile_id)"""

TOWER_POINTS_EXPORT = """
SELECT CASE WHEN finite THEN 'Point' END AS geometry_type, CASE WHEN finite THEN round(lon, 9) END AS lon,
       CASE WHEN finite THEN round(lat, 9) END AS lat, radio
FROM (SELECT *, isfinite(lat) AND isfinite(lon) AS finite FROM towers)"""

SHARD_BOUNDS = f"""
WITH {TILE_GEOMETRY_CTE}
SELECT {map_tile_columns(10)}, count(*) AS features, round(min(xmin), 9) AS xmin, round(min(ymin), 9) AS ymin,
       round(max(xmax), 9) AS xmax, round(max(ymax), 9) AS ymax
FROM shaped_tiles GROUP BY 1, 2"""
