"""Reference SQL for tower counts per tile and nearest-tower distances."""

from mastgrid.sql_terms import (
    TILE_GEOMETRY_CTE,
    TILE_COORDINATES_CTE,
    TILE_TOWERS_CTE,
    nearest,
)

SPEED_COLUMNS = "avg_download_kbps, avg_upload_kbps"

COUNTED_TILES = f"""{TILE_TOWERS_CTE},
    counted_tiles AS (
        SELECT tile_id, count(w.lat) AS towers_all,
               count(*) FILTER (WHERE technology = 'LTE') AS towers_lte,
               count(*) FILTER (WHERE technology = '5G') AS towers_5g,
               count(*) FILTER (WHERE radio = 'LTE') AS labelled_lte,
               count(*) FILTER (WHERE radio = 'UMTS') AS labelled_umts,
               count(*) FILTER (WHERE radio = 'GSM') AS labelled_gsm,
               avg_d_kbps::DECIMAL(12, 2) AS avg_download_kbps, avg_u_kbps::DECIMAL(12, 2) AS avg_upload_kbps
        FROM shaped_tiles LEFT JOIN tile_towers w USING (tile_id) GROUP BY ALL),
    nearest_lte AS {nearest("technology = 'LTE'", "meters_to_nearest_lte")},
    nearest_labelled_lte AS {nearest("radio = 'LTE'", "meters_to_nearest_lte")},
    nearest_5g AS {nearest("technology = '5G'", "meters_to_nearest_5g")}"""

TOWERS_PER_TILE = f"WITH {COUNTED_TILES} SELECT tile_id, towers_all, {SPEED_COLUMNS} FROM counted_tiles"

TOWERS_PER_TILE_LTE = f"WITH {COUNTED_TILES} SELECT tile_id, towers_lte, {SPEED_COLUMNS} FROM counted_tiles"

TOWERS_PER_TILE_5G = f"WITH {COUNTED_TILES} SELECT tile_id, towers_5g, {SPEED_COLUMNS} FROM counted_tiles"

TOWERS_PER_TILE_BY_RADIO = f"""
WITH {COUNTED_TILES}
SELECT tile_id, labelled_lte AS towers_lte, labelled_umts AS towers_umts, labelled_gsm AS towers_gsm,
       towers_all, avg_download_kbps
FROM counted_tiles"""

TILE_CENTROIDS = f"WITH {TILE_GEOMETRY_CTE} SELECT tile_id, lon AS centroid_lon, lat AS centroid_lat FROM shaped_tiles"

NEAREST_LTE_DISTANCE = f"WITH {COUNTED_TILES} SELECT * FROM nearest_lte"

NEAREST_5G_DISTANCE = f"WITH {COUNTED_TILES} SELECT * FROM nearest_5g"

SPEED_VS_DISTANCE = f"""
WITH {COUNTED_TILES}
SELECT tile_id, meters_to_nearest_lte, avg_d_kbps FROM shaped_tiles LEFT JOIN nearest_labelled_lte USING (tile_id)"""

TILE_LTE_SUMMARY = f"""
WITH {COUNTED_TILES}
SELECT tile_id, towers_lte, {SPEED_COLUMNS}, meters_to_nearest_lte FROM counted_tiles NATURAL LEFT JOIN nearest_lte"""

TILE_5G_SUMMARY = f"""
WITH {COUNTED_TILES}
SELECT tile_id, towers_5g, {SPEED_COLUMNS}, meters_to_nearest_5g FROM counted_tiles NATURAL LEFT JOIN nearest_5g"""


def _layer_sql(measures_query: str) -> str:
    return f"""
WITH {TILE_GEOMETRY_CTE}, {TILE_COORDINATES_CTE}
SELECT coordinates, measures.* FROM tile_coordinates JOIN ({measures_query}) AS measures USING (tile_id)"""


LAYER_ALL_TOWERS = _layer_sql(TOWERS_PER_TILE)
LAYER_LTE = _layer_sql(TILE_LTE_SUMMARY)
LAYER_5G = _layer_sql(TILE_5G_SUMMARY)
