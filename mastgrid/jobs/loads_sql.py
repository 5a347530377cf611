"""Reference SQL for the tables written by the load jobs."""

from mastgrid.sql_terms import CELL_COLS, CLEAN_LINES_CTE, TILE_GEOMETRY_CTE, technology

TOWER_CSV_LOAD = """
SELECT * REPLACE (nullif(radio, '') AS radio),
       CASE WHEN lat IS NOT NULL THEN lon END AS geom_x, CASE WHEN lon IS NOT NULL THEN lat END AS geom_y,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 4326 END AS srid
FROM towers"""

IMPORTED_TILE_BOUNDS = f"""
WITH {TILE_GEOMETRY_CTE}
SELECT tile_id, t.quadkey, t.avg_d_kbps, t.avg_u_kbps, rings, xmin, ymin, xmax, ymax
FROM speed_tiles t LEFT JOIN shaped_tiles USING (tile_id)"""

TOWER_DUMP_INGEST = f"""
WITH {CLEAN_LINES_CTE}
SELECT {CELL_COLS}, lat, lon, radio, {technology()} AS technology, range_m, samples, created_at, updated_at,
       count(*) OVER (PARTITION BY {CELL_COLS}) AS listings
FROM clean_lines QUALIFY row_number() OVER (PARTITION BY {CELL_COLS} ORDER BY updated_at DESC, csv_line DESC) = 1"""
