"""Reference SQL for the per-tile output of the three connectivity job variants."""

from mastgrid.plans.connectivity_sql import COUNTED_TILES, SPEED_COLUMNS
from mastgrid.sql_terms import REGION_TILES_CTE

_METRIC_COLUMNS = f"towers_all, towers_lte, towers_5g, {SPEED_COLUMNS}, meters_to_nearest_lte, meters_to_nearest_5g"
_TILE_METRICS_JOIN = (
    "counted_tiles NATURAL LEFT JOIN nearest_lte NATURAL LEFT JOIN nearest_5g"
)

CONNECTIVITY_ETL = f"""
WITH {COUNTED_TILES}, {REGION_TILES_CTE}
SELECT tile_id, {_METRIC_COLUMNS} FROM {_TILE_METRICS_JOIN} NATURAL JOIN region_tiles"""

CONNECTIVITY_ETL_RAW_LABELS = f"""
WITH {COUNTED_TILES}, {REGION_TILES_CTE}
SELECT tile_id, towers_all, labelled_lte AS towers_lte, {SPEED_COLUMNS}, meters_to_nearest_lte
FROM counted_tiles NATURAL LEFT JOIN nearest_labelled_lte NATURAL JOIN region_tiles"""

CONNECTIVITY_ETL_WORLDWIDE = f"""
WITH {COUNTED_TILES}
SELECT tile_id, lon AS centroid_lon, lat AS centroid_lat, {_METRIC_COLUMNS} FROM {_TILE_METRICS_JOIN} NATURAL JOIN shaped_tiles"""
