"""Reference SQL queries for the harvest request grid and page plan."""

from mastgrid.sql_terms import has_valid_position

BOXES = """
    box_rows AS (
        SELECT *, unnest(range(ceil((lat_max - lat_min) * 100)::INT))::INT AS row_no FROM harvest_areas),
    boxes AS MATERIALIZED (
        SELECT area_id, radio, row_no, col_no, lat_min + row_no * 0.01 AS south, lon_min + col_no * 0.01 AS west,
               least(south + 0.01, lat_max) AS north, least(west + 0.01, lon_max) AS east,
               concat_ws(',', south, west, north, east) AS bbox
        FROM (SELECT *, unnest(range(ceil((lon_max - lon_min) * 100)::INT))::INT AS col_no FROM box_rows))"""

GRID_BOX_COUNTS = f"""
WITH {BOXES},
    counts AS (
        SELECT area_id, bbox, count(*) AS towers
        FROM boxes b JOIN towers t
          ON lat >= south::DOUBLE AND lat < north::DOUBLE AND lon >= west::DOUBLE AND lon < east::DOUBLE
        WHERE {has_valid_position()} AND (b.radio IS NULL OR b.radio = t.radio) GROUP BY ALL)
SELECT area_id, row_no, col_no, bbox, coalesce(towers, 0) AS towers FROM boxes LEFT JOIN counts USING (area_id, bbox)"""

HARVEST_PAGE_PLAN = f"""
SELECT area_id, bbox, page_offset, least(50, towers - page_offset)::INT AS expected_rows
FROM (SELECT *, unnest(range(0, towers, 50)) AS page_offset FROM ({GRID_BOX_COUNTS}))"""
