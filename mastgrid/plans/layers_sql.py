"""Reference SQL queries for GeoJSON layer validation and map display data."""

from mastgrid.functions.styles import LAYER_STYLES
from mastgrid.sql_terms import NUMBER_PATTERN


def _json_number_sql(path: str) -> str:
    return f"""CASE WHEN json_type(feature, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN (feature ->> ({path}))::DOUBLE END"""


def _display_value_sql(path: str, default: str = "\N{EM DASH}") -> str:
    return rf"""coalesce(regexp_replace(({_json_number_sql(path)})::VARCHAR, '\.0$', ''), feature ->> ({path}), '{default}')"""


FEATURES = """
    documents AS MATERIALIZED (
        SELECT file_id, layer, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM layer_files),
    collections AS MATERIALIZED (
        SELECT file_id, layer, document -> '$.features[*]' AS members FROM documents
        WHERE (document ->> 'type') = 'FeatureCollection'
          AND coalesce(json_type(document, '$.features'), 'NULL') IN ('ARRAY', 'NULL')
          AND len([kind FOR kind IN json_type(document, '$.features[*]') IF kind != 'OBJECT']) = 0),
    features AS (
        SELECT file_id, layer, generate_subscripts(members, 1)::INT AS feature_no, unnest(members) AS feature
        FROM collections)"""

_TILE_FEATURES = f"""{FEATURES},
    tile_features AS (
        SELECT *, CASE WHEN stated = floor(stated) THEN stated::BIGINT END AS towers
        FROM (SELECT *, {_json_number_sql("'$.properties.towers_' || layer")} AS stated
              FROM features WHERE layer IN ('all', 'lte', '5g')))"""

_STYLE_VALUES = ", ".join(
    str((name, list(style.breaks), list(style.colors)))
    for name, style in LAYER_STYLES.items()
)

LAYER_QA_REPORT = f"""
WITH {FEATURES}
SELECT file_id, layer, members IS NOT NULL AS readable, len(members) AS features,
       len([f FOR f IN members IF coalesce(json_type(f, '$.geometry'), 'NULL') = 'NULL']) AS null_geometry,
       len([f FOR f IN members IF (f ->> '$.geometry.type') = 'Point']) AS points,
       len([f FOR f IN members IF (f ->> '$.geometry.type') = 'Polygon']) AS polygons
FROM documents LEFT JOIN collections USING (file_id, layer)"""

LAYER_PREVIEW = f"""
WITH {_TILE_FEATURES}
SELECT file_id, feature_no, towers, {_json_number_sql("'$.properties.avg_download_kbps'")} AS avg_download_kbps,
       {_json_number_sql("'$.properties.avg_upload_kbps'")} AS avg_upload_kbps
FROM tile_features WHERE feature_no <= 3"""

LAYER_CHOROPLETH = f"""
WITH {_TILE_FEATURES}
SELECT file_id, feature_no, towers, color_class, colors[color_class] AS color
FROM (SELECT * REPLACE (coalesce(towers, 0) AS towers),
             1 + len([step FOR step IN breaks IF towers > step])::INT AS color_class
      FROM tile_features JOIN (VALUES {_STYLE_VALUES}) AS styles(layer, breaks, colors) USING (layer))"""

LAYER_POPUP_LABELS = f"""
WITH {_TILE_FEATURES}
SELECT file_id, feature_no, concat_ws(chr(10),
    'Tile: ' || {_display_value_sql("'$.properties.tile_id'")},
    if(layer = 'all', '', upper(layer) || ' ') || 'Towers: ' || {_display_value_sql("'$.properties.towers_' || layer", "0")},
    'Down (kbps): ' || {_display_value_sql("'$.properties.avg_download_kbps'")},
    'Up (kbps): ' || {_display_value_sql("'$.properties.avg_upload_kbps'")},
    'Nearest ' || upper(nullif(layer, 'all')) || ' (m): ' || {_display_value_sql("'$.properties.meters_to_nearest_' || layer")}
    ) AS label
FROM tile_features"""

LAYER_HEAT_POINTS = f"""
WITH {FEATURES}
SELECT file_id, feature_no, {_json_number_sql("'$.geometry.coordinates[1]'")} AS lat,
       {_json_number_sql("'$.geometry.coordinates[0]'")} AS lon,
       coalesce(nullif(TRY_CAST(
           regexp_extract(trim(feature ->> '$.properties.samples'), '^{NUMBER_PATTERN}$') AS DOUBLE), 0), 1) AS weight
FROM features WHERE (feature ->> '$.geometry.type') = 'Point' AND lat IS NOT NULL AND lon IS NOT NULL"""
