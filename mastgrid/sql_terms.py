"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are brute-force reference implementations of each analysis, with no grid, tree index or slicing,
so that tests can compare the Spark plans against an independent definition. They are suitable for small data only.
"""

NUMBER_PATTERN = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
CELL_COLS = "mcc, mnc, lac, cellid"
HAS_NETWORK_KEY = "mcc IS NOT NULL AND mnc IS NOT NULL"
HAS_CELL_KEY = f"{HAS_NETWORK_KEY} AND lac IS NOT NULL AND cellid IS NOT NULL"
IS_VALID_QUADKEY = "regexp_full_match(quadkey, '[0-3]{16}')"


def has_valid_position(prefix: str = "") -> str:
    """Return a predicate that checks that ``lat`` and ``lon`` are non-null and in range."""
    return f"coalesce({prefix}lat BETWEEN -90 AND 90 AND {prefix}lon BETWEEN -180 AND 180, false)"


def meters(a: str, b: str) -> str:
    """Return SQL for the haversine distance in meters between the ``lat``, ``lon`` columns prefixed ``a`` and ``b``."""
    return f"""(2 * 6371008.7714 * asin(sqrt(least(1, pow(sin(radians({a}lat - {b}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({a}lon - {b}lon) / 2), 2)))))"""


def technology(radio: str = "radio") -> str:
    """Return SQL that maps a radio label to its network technology."""
    label = f"upper({radio})"
    return f"""CASE
        WHEN regexp_matches(' ' || {label} || ' ', '[^A-Z]NR[^A-Z]|5G_NR|NR5G|NSA5G') OR {label} = '5G' THEN '5G'
        WHEN contains({label}, 'LTE') THEN 'LTE'
        WHEN {label} IN ('UMTS', 'WCDMA', 'HSPA', 'HSPA+', '3G') THEN '3G'
        WHEN {label} IN ('GSM', 'EDGE', '2G') THEN '2G'
        ELSE 'OTHER' END"""


def weighted_mean(value: str, condition: str = "true") -> str:
    """Return SQL for the mean of ``value`` weighted by test count."""
    filter_clause = f"FILTER (WHERE tests > 0 AND {value} IS NOT NULL AND {condition})"
    return f"sum({value}::DOUBLE * tests) {filter_clause} / sum(tests) {filter_clause}"


def lon_to_tile_x(lon: str, zoom: str | int) -> str:
    """Return SQL that converts a longitude to a fractional tile x coordinate at the given zoom."""
    return f"(({lon} + 180) / 360 * pow(2, {zoom}))"


def lat_to_tile_y(lat: str, zoom: str | int) -> str:
    """Return SQL that converts a latitude to a fractional tile y coordinate at the given zoom."""
    return f"((1 - asinh(tan(radians({lat}))) / pi()) / 2 * pow(2, {zoom}))"


def map_tile_columns(zoom: int) -> str:
    """Return SQL for the ``x`` and ``y`` columns of the map tile that contains ``lat``, ``lon``."""
    axes = {"x": lon_to_tile_x("lon", zoom), "y": lat_to_tile_y("lat", zoom)}
    return ", ".join(
        f"least(greatest(floor({expr}), 0), {2**zoom - 1})::INT AS {axis}"
        for axis, expr in axes.items()
    )


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields and unquotes them."""
    return f"""[CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def build_polygon_ctes(name: str, table: str, key: str, wkt: str) -> str:
    """Build the CTEs ``<name>_rings``, ``<name>_edges`` and ``shaped_<name>s`` (valid polygons, bounds, centroids)."""
    point_pattern = rf"\s*{NUMBER_PATTERN}\s+{NUMBER_PATTERN}\s*"
    ring_pattern = rf"\s*\({point_pattern}(,{point_pattern}){{3,}}\)\s*"
    return rf"""
    {name}_rings AS MATERIALIZED (
        SELECT {key}, ring_no,
               [regexp_extract_all(pair, '\S+')::DOUBLE[] FOR pair IN string_split(ring, ',')] AS ring
        FROM (SELECT {key}, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
              FROM (SELECT {key}, regexp_extract_all({wkt}, '\(([^()]+)\)', 1) AS rings FROM {table}
                    WHERE regexp_full_match({wkt}, 'POLYGON\({ring_pattern}(,{ring_pattern})*\)\s*')))),
    {name}_edges AS MATERIALIZED (
        SELECT {key}, ring_no, closed, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
               min(a[1]) OVER (PARTITION BY {key}) AS x0, min(a[2]) OVER (PARTITION BY {key}) AS y0
        FROM (SELECT {key}, ring_no, ring[1] = ring[-1] AS closed, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
              FROM {name}_rings)),
    shaped_{name}s AS MATERIALIZED (
        SELECT * FROM {table} JOIN (
            SELECT {key}, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax,
                   max(ring_no)::INT AS rings, sum(sense * wedge) / 2 AS area,
                   min(x0) + sum(sense * wedge * (x1 - x0 + (x2 - x0))) / (3 * sum(sense * wedge)) AS lon,
                   min(y0) + sum(sense * wedge * (y1 - y0 + (y2 - y0))) / (3 * sum(sense * wedge)) AS lat,
                   count(*) = 4 AND bool_and((x1 = x2) != (y1 = y2)) AS is_rectangle
            FROM (SELECT *, sign(sum(wedge) OVER (PARTITION BY {key}, ring_no)) * if(ring_no = 1, 1, -1) AS sense
                  FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS wedge FROM {name}_edges))
            GROUP BY {key} HAVING bool_and(closed) AND sum(sense * wedge) > 0) USING ({key}))"""


def holds(name: str, key: str, points: str) -> str:
    """Build a point-in-polygon join subquery that pairs each polygon's key with the rows of ``points`` it covers."""
    cross_product = "((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1))"
    return f"""(
        SELECT * FROM {points} JOIN (
            SELECT {key}, lat, lon
            FROM (SELECT {key}, p.lat, p.lon
                  FROM shaped_{name}s JOIN (SELECT DISTINCT lat, lon FROM {points} WHERE {has_valid_position()}) p
                    ON p.lon BETWEEN xmin AND xmax AND p.lat BETWEEN ymin AND ymax)
            JOIN {name}_edges USING ({key})
            GROUP BY ALL
            HAVING count_if((y1 > lat) != (y2 > lat) AND ({cross_product} > 0) = (y2 > y1)) % 2 = 1
                OR bool_or({cross_product} = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                                      AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))) USING (lat, lon))"""


def nearest(condition: str, alias: str) -> str:
    """Build a subquery of ``tile_id`` and the distance to the nearest geolocated tower that matches ``condition``."""
    return f"""(
        SELECT tile_id, min({meters("t.", "s.")}) AS {alias}
        FROM shaped_tiles t, (SELECT DISTINCT lat, lon FROM located_towers WHERE {condition}) s GROUP BY tile_id)"""


TILE_GEOMETRY_CTE = build_polygon_ctes("tile", "speed_tiles", "tile_id", "tile")
DISTRICT_GEOMETRY_CTE = build_polygon_ctes(
    "district", "districts", "district_id", "boundary"
)

LOCATED_TOWERS_CTE = f"located_towers AS (SELECT *, {technology()} AS technology FROM towers WHERE {has_valid_position()})"

TILE_TOWERS_CTE = f"{TILE_GEOMETRY_CTE}, {LOCATED_TOWERS_CTE}, tile_towers AS {holds('tile', 'tile_id', 'located_towers')}"

TILE_COORDINATES_CTE = """
    tile_coordinates AS (
        SELECT tile_id, list([[round(p[1], 9), round(p[2], 9)] FOR p IN ring] ORDER BY ring_no) AS coordinates
        FROM tile_rings GROUP BY tile_id)"""

# A tile intersects the home region if one of its edges does, or if it contains a corner of the region.
REGION_TILES_CTE = f"""
    region_corners AS (
        SELECT lat::DOUBLE AS lat, lon::DOUBLE AS lon
        FROM (VALUES (13.03, -59.95), (13.03, -59.35), (13.40, -59.95), (13.40, -59.35)) AS corner(lat, lon)),
    region_tiles AS (
        SELECT * FROM shaped_tiles WHERE tile_id IN (
            SELECT tile_id FROM tile_edges, region_corners GROUP BY tile_id, x1, y1, x2, y2
            HAVING least(x1, x2) <= max(lon) AND greatest(x1, x2) >= min(lon)
               AND least(y1, y2) <= max(lat) AND greatest(y1, y2) >= min(lat)
               AND abs(sum(sign((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)))) < count(*)
            UNION SELECT tile_id FROM {holds("tile", "tile_id", "region_corners")}))"""

LATEST_HISTORY_CTE = """
    standing AS (
        SELECT * FROM speed_history WHERE quadkey IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY quadkey, quarter_start ORDER BY released_at DESC, row_id DESC) = 1)"""

VALID_UPDATES_CTE = f"""
    valid_updates AS (SELECT DISTINCT * FROM tower_feed WHERE {HAS_CELL_KEY} AND op IN ('upsert', 'delete')),
    last_updates AS (
        SELECT * FROM valid_updates
        QUALIFY row_number() OVER (PARTITION BY {CELL_COLS} ORDER BY observed_at DESC, update_id DESC) = 1)"""

DISTINCT_TESTS_CTE = "distinct_tests AS (SELECT DISTINCT * FROM speed_tests)"

CLEAN_LINES_CTE = rf"""
    clean_lines AS (
        SELECT * FROM (
            SELECT csv_line, nullif(f[1], '') AS radio, TRY_CAST(f[2] AS INT) AS mcc, TRY_CAST(f[3] AS INT) AS mnc,
                   TRY_CAST(f[4] AS INT) AS lac, TRY_CAST(f[5] AS BIGINT) AS cellid,
                   TRY_CAST(f[7] AS DOUBLE) AS lon, TRY_CAST(f[8] AS DOUBLE) AS lat,
                   TRY_CAST(regexp_extract(f[9], '^[-+]?\d+$') AS INT) AS range_m,
                   TRY_CAST(regexp_extract(f[10], '^[-+]?\d+$') AS INT) AS samples,
                   make_timestamp(TRY_CAST(f[12] AS BIGINT) * 1000000) AS created_at,
                   make_timestamp(TRY_CAST(f[13] AS BIGINT) * 1000000) AS updated_at
            FROM (SELECT csv_line, {split_csv_fields("csv_line")} AS f FROM tower_dump)
            WHERE len(f) = 14 AND regexp_full_match(
                concat_ws(';', f[2], f[3], f[4], f[5], f[7], f[8], f[12], f[13]),
                '(\d{{1,9}};){{3}}\d{{1,18}};{NUMBER_PATTERN};{NUMBER_PATTERN};\d{{1,10}};\d{{1,10}}'))
        WHERE {has_valid_position()})"""

QUADKEY_EXPR = "array_to_string([((x >> bit) & 1) + 2 * ((y >> bit) & 1) FOR bit IN range(15, -1, -1)], '')"
QUADKEY_TO_XY = """
    list_sum([(quadkey[i]::INT % 2) << (16 - i) FOR i IN range(1, 17)])::INT AS x,
    list_sum([(quadkey[i]::INT // 2) << (16 - i) FOR i IN range(1, 17)])::INT AS y"""

SQUARES_CTE = f"""
    squares AS MATERIALIZED (
        SELECT quadkey, {QUADKEY_TO_XY}, avg(avg_d_kbps) AS kbps
        FROM speed_tiles WHERE {IS_VALID_QUADKEY} AND avg_d_kbps IS NOT NULL GROUP BY quadkey)"""
