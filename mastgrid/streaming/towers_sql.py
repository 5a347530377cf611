"""Reference SQL for the final results of the tower streams after the entire feed is processed."""

from mastgrid.sql_terms import (
    CELL_COLS,
    TILE_GEOMETRY_CTE,
    VALID_UPDATES_CTE,
    holds,
    has_valid_position,
    meters,
    technology,
)

_LIVE_CELLS_CTE = f"""{VALID_UPDATES_CTE},
    live_cells AS (
        SELECT update_id, radio, {technology()} AS technology, lat, lon, range_m
        FROM last_updates WHERE op = 'upsert')"""

TOWER_STATE = f"""
WITH {_LIVE_CELLS_CTE}
SELECT {CELL_COLS}, update_id, observed_at, op = 'delete' AS deleted, live_cells.* EXCLUDE (update_id)
FROM last_updates LEFT JOIN live_cells USING (update_id)"""

LIVE_TILE_COUNTS = f"""
WITH {TILE_GEOMETRY_CTE}, {_LIVE_CELLS_CTE}
SELECT tile_id, count(*) AS cells_all, count(*) FILTER (WHERE technology = 'LTE') AS cells_lte,
       count(*) FILTER (WHERE technology = '5G') AS cells_5g
FROM {holds("tile", "tile_id", "live_cells")} GROUP BY tile_id"""

TOWER_MOVES = f"""
WITH {VALID_UPDATES_CTE},
    steps AS (
        SELECT *, lag(update_id) OVER (PARTITION BY {CELL_COLS} ORDER BY observed_at, update_id) AS previous_update_id
        FROM valid_updates WHERE op = 'upsert' AND {has_valid_position()})
SELECT b.update_id, b.previous_update_id, b.mcc, b.mnc, b.lac, b.cellid, b.observed_at,
       {meters("a.", "b.")} AS meters
FROM steps a JOIN steps b ON a.update_id = b.previous_update_id WHERE meters > 1000"""
