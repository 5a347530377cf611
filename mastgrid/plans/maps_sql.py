"""Reference SQL queries for the web map datasets."""

from mastgrid.sql_terms import (
    IS_VALID_QUADKEY,
    TILE_GEOMETRY_CTE,
    SQUARES_CTE,
    has_valid_position,
    map_tile_columns,
    lon_to_tile_x,
    lat_to_tile_y,
    weighted_mean,
)

_BOUND_OFFSETS = {
    "x_min": f"{lon_to_tile_x('xmin', 'zoom')} - x",
    "y_min": f"{lat_to_tile_y('ymax', 'zoom')} - y",
    "x_max": f"{lon_to_tile_x('xmax', 'zoom')} - x",
    "y_max": f"{lat_to_tile_y('ymin', 'zoom')} - y",
}
_CLIPPED_BOUNDS = ", ".join(
    f"round(least(greatest(({offset}) * 4096, -256), 4352))::INT AS {side}"
    for side, offset in _BOUND_OFFSETS.items()
)


def _gap_fill_round_cte(round_no: int) -> str:
    return f"""
    known_{round_no} AS MATERIALIZED (
        SELECT * FROM known_{round_no - 1}
        UNION ALL
        SELECT x, y, {round_no}, count(*)::INT, avg(estimated_kbps)
        FROM (SELECT ((x + dx + 65536) % 65536)::INT AS x, (y + dy)::INT AS y, estimated_kbps
              FROM known_{round_no - 1}, range(-1, 2) AS across(dx), range(-1, 2) AS down(dy))
        ANTI JOIN known_{round_no - 1} USING (x, y)
        WHERE y BETWEEN 0 AND 65535 GROUP BY x, y)"""


MAP_TILE_CLIP = f"""
WITH {TILE_GEOMETRY_CTE}
SELECT tile_id, {_CLIPPED_BOUNDS}, avg_d_kbps
FROM (SELECT *, 12 AS zoom, 1370 AS x, 1896 AS y FROM shaped_tiles)
WHERE is_rectangle AND x_min < x_max AND y_min < y_max"""

VECTOR_TILE_PYRAMID = f"""
WITH {TILE_GEOMETRY_CTE},
    zooms AS (SELECT *, unnest([6, 8, 10, 12, 14]) AS zoom FROM shaped_tiles),
    strips AS (
        SELECT *, unnest(range({lon_to_tile_x("xmin", "zoom")}::INT - 2, {lon_to_tile_x("xmax", "zoom")}::INT + 2))::INT AS x
        FROM zooms),
    candidates AS (
        SELECT *, unnest(range({lat_to_tile_y("ymax", "zoom")}::INT - 2, {lat_to_tile_y("ymin", "zoom")}::INT + 2))::INT AS y
        FROM strips)
SELECT zoom, x, y, tile_id, {_CLIPPED_BOUNDS}, avg_d_kbps FROM candidates
WHERE least(x, y) >= 0 AND greatest(x, y) < pow(2, zoom) AND x_min < x_max AND y_min < y_max"""

SPEED_ZOOM_ROLLUP = f"""
SELECT quadkey[:zoom] AS quadkey, zoom::INT AS zoom, count(*) AS tiles,
       coalesce(sum(tests) FILTER (WHERE tests > 0), 0)::BIGINT AS tests, {weighted_mean("avg_d_kbps")} AS download_kbps,
       {weighted_mean("avg_u_kbps")} AS upload_kbps, {weighted_mean("avg_lat_ms")} AS latency_ms
FROM speed_tiles, range(1, 16) AS zooms(zoom) WHERE {IS_VALID_QUADKEY} GROUP BY 1, 2"""

SPEED_COLOR_CLASSES = """
SELECT tile_id, iso_country, avg_d_kbps, slower / tiles AS slower_share, (1 + 6 * slower // tiles)::INT AS color_class
FROM (SELECT *, rank() OVER (PARTITION BY iso_country ORDER BY avg_d_kbps) - 1 AS slower,
             count(*) OVER (PARTITION BY iso_country) AS tiles
      FROM speed_tiles WHERE iso_country IS NOT NULL AND avg_d_kbps IS NOT NULL)"""

TOWER_DENSITY_SURFACE = f"""
SELECT ((x + dx + 65536) % 65536)::INT AS x, (y + dy)::INT AS y, count(*) FILTER (WHERE dx = 0 AND dy = 0) AS towers,
       sum([1, 4, 6, 4, 1][dx + 3] * [1, 4, 6, 4, 1][dy + 3]) / 256 AS density
FROM (SELECT {map_tile_columns(16)} FROM towers WHERE {has_valid_position()}) AS source,
     range(-2, 3) AS across(dx), range(-2, 3) AS down(dy)
WHERE source.y + dy BETWEEN 0 AND 65535 GROUP BY 1, 2"""

SPEED_GAP_FILL = f"""
WITH {SQUARES_CTE},
    known_0 AS (SELECT x, y, 0 AS round_no, 0 AS sources, kbps AS estimated_kbps FROM squares),
    {_gap_fill_round_cte(1)}, {_gap_fill_round_cte(2)}, {_gap_fill_round_cte(3)}
SELECT * FROM known_3 WHERE round_no > 0"""
