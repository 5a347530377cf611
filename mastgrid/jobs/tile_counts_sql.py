"""Reference SQL that finds tiles with changed counts by fully recomputing them before and after the change feed."""

from mastgrid.sql_terms import CELL_COLS, TILE_GEOMETRY_CTE, VALID_UPDATES_CTE, holds

TILE_COUNTS_REFRESH = f"""
WITH {TILE_GEOMETRY_CTE}, {VALID_UPDATES_CTE},
    positions AS (
        SELECT lat, lon, 'before' AS moment FROM towers
        UNION ALL SELECT lat, lon, 'after' FROM towers ANTI JOIN last_updates USING ({CELL_COLS})
        UNION ALL SELECT lat, lon, 'after' FROM last_updates WHERE op = 'upsert')
SELECT tile_id, count(*) FILTER (WHERE moment = 'before') AS towers_before,
       count(*) FILTER (WHERE moment = 'after') AS towers_after
FROM {holds("tile", "tile_id", "positions")} GROUP BY tile_id HAVING towers_before != towers_after"""
