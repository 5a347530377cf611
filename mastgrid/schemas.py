"""Table schemas and shared key columns."""

POSITION_COLS = ["lat", "lon"]
NETWORK_COLS = ["mcc", "mnc"]
CELL_COLS = ["mcc", "mnc", "lac", "cellid"]

# One row per radio cell record. Column order matches the tower CSV.
TOWER_COLUMN_TYPES = {
    "lat": "double",
    "lon": "double",
    "mcc": "int",
    "mnc": "int",
    "lac": "int",
    "cellid": "bigint",
    "averagesig": "int",
    "range_m": "int",
    "samples": "int",
    "changeable": "int",
    "radio": "string",
    "rnc": "int",
    "cid": "int",
    "tac": "int",
    "sid": "int",
    "nid": "int",
    "bid": "int",
}
TOWERS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TOWER_COLUMN_TYPES.items()
)

# Header lines of the tower CSV and of the worldwide bulk CSV.
TOWER_HEADER = "lat,lon,mcc,mnc,lac,cellid,averageSignalStrength,range,samples,changeable,radio,rnc,cid,tac,sid,nid,bid"
DUMP_HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"

_CELL_KEY_DDL = "mcc int, mnc int, lac int, cellid bigint"
_TILE_METRICS_DDL = "avg_d_kbps bigint, avg_u_kbps bigint, avg_lat_ms int, tests int, devices int, iso_country string"

SPEED_TILES_SCHEMA = f"tile_id bigint, quadkey string, tile string, {_TILE_METRICS_DDL}"
SPEED_HISTORY_SCHEMA = f"row_id bigint, quadkey string, quarter_start date, released_at timestamp_ntz, {_TILE_METRICS_DDL}"
TOWER_DUMP_SCHEMA = "line_id bigint, csv_line string"
TOWER_FEED_SCHEMA = (
    f"update_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, op string, {_CELL_KEY_DDL}, "
    "radio string, lat double, lon double, range_m int"
)
SPEED_TESTS_SCHEMA = (
    f"test_id bigint, tested_at timestamp_ntz, received_at timestamp_ntz, device_id bigint, {_CELL_KEY_DDL}, "
    "lat double, lon double, d_kbps bigint, u_kbps bigint, latency_ms int"
)
DISTRICTS_SCHEMA = (
    "district_id bigint, district_name string, iso_country string, boundary string"
)
CARRIERS_SCHEMA = (
    "carrier_id bigint, mcc int, mnc int, carrier_name string, iso_country string"
)
HARVEST_AREAS_SCHEMA = (
    "area_id bigint, lat_min decimal(8,5), lon_min decimal(8,5), lat_max decimal(8,5), "
    "lon_max decimal(8,5), radio string"
)
AREA_RESPONSES_SCHEMA = (
    "response_id bigint, area_id bigint, bbox string, kind string, page_offset int, attempt int, "
    "requested_at timestamp_ntz, http_status int, body string"
)
LAYER_FILES_SCHEMA = "file_id bigint, layer string, body string"

TABLE_SCHEMAS = {
    "towers": TOWERS_SCHEMA,
    "speed_tiles": SPEED_TILES_SCHEMA,
    "speed_history": SPEED_HISTORY_SCHEMA,
    "tower_dump": TOWER_DUMP_SCHEMA,
    "tower_feed": TOWER_FEED_SCHEMA,
    "speed_tests": SPEED_TESTS_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "carriers": CARRIERS_SCHEMA,
    "harvest_areas": HARVEST_AREAS_SCHEMA,
    "area_responses": AREA_RESPONSES_SCHEMA,
    "layer_files": LAYER_FILES_SCHEMA,
}
