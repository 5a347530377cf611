"""A small dataset of edge cases. All rows, including the malformed text, are synthetic test data."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from mastgrid.schemas import CELL_COLS, DUMP_HEADER, TOWER_HEADER
from tests.support import (
    box,
    quadkey,
    tile_xy_to_bounds,
    lat_lon_to_tile_xy,
    make_star_ring,
    wkt,
)

# At the default region's corner, in the default map tile, across the antimeridian, around (0, 0), and in the Arctic.
TOWNS = [
    (13.03, -59.35, "BB"),
    (13.2, -59.55, "BB"),
    (-16.8, 180.0, "FJ"),
    (0.0, 0.0, "XZ"),
    (78.2, 15.6, "SJ"),
]
RADIOS = (
    ["LTE"] * 6
    + ["NR"] * 3
    + [
        "UMTS",
        "GSM",
        "lte-a",
        "LTE/NR",
        "5G-SA",
        "5g",
        "NR\t",
        " UMTS",
        "évdo",
        "",
        None,
    ]
)
RADIOS += ['LTE "B3"', "UMTS,HSPA", "UNRATED", "back\\slash"]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 2.0),
    (3.0, math.inf),
    (90.5, 0.0),
    (0.0, -180.5),
]
EXTREME_POSITIONS = [
    (90.0, 0.0),
    (-90.0, 45.0),
    (0.0, 0.0),
    (-16.8, 180.0),
    (-16.801, -180.0),
    (86.0, 179.999),
]
START_TIME = datetime(2024, 3, 9, 20)

INVALID_POLYGONS = [
    None,
    "",
    "POLYGON EMPTY",
    "POLYGON ((0 0, 1 0, 1 1, 0 0))",
    "polygon((0 0, 1 0, 1 1, 0 0))",
]
INVALID_POLYGONS += ["MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))"]
EDGE_CASE_POLYGONS = [
    wkt(box(-61.0, 12.0, -58.0, 14.5)),
    wkt(box(-170.0, -89.0, 170.0, -88.999)),
    wkt([(-60.0, 12.9), (-59.9, 12.9), (-60.0, 13.1)]),
    wkt(box(-62.0, 11.0, -57.0, 15.0), box(-60.0, 13.0, -59.0, 13.5)),
    wkt([(-63.0, 12.0), (-56.0, 12.0), (-59.5, 16.0)]),
    wkt(box(-59.35, 13.4, -59.3, 13.45)),
    wkt(
        box(-0.015625, -0.015625, 0.015625, 0.015625)[::-1],
        box(-0.004, -0.004, 0.0, 0.0),
    ),
    "POLYGON((\n 1.56e1 +78.2 ,15.61 78.2,\t15.61 78.21 , 15.6 78.21, 15.60 78.20 ) ) ",
]


def make_tables():
    rng = random.Random(7)
    grid_tiles = [
        ((x + dx) % 65536, y + dy, country)
        for lat, lon, country in TOWNS
        for x, y in [lat_lon_to_tile_xy(lat, lon)]
        for dx in range(-3, 3)
        for dy in range(-3, 3)
        if rng.random() < 0.8
    ]
    return {
        "towers": _towers(rng, grid_tiles),
        "speed_tiles": _make_tiles(rng, grid_tiles),
        "speed_history": _make_history(rng, grid_tiles),
        "tower_dump": _make_dump(rng),
        "tower_feed": _feed(rng),
        "speed_tests": _tests(rng),
        "districts": _make_districts(rng),
        "carriers": _make_carriers(),
        "harvest_areas": _make_areas(),
        "area_responses": _make_responses(rng),
        "layer_files": _make_layer_files(),
    }


def _random_position(rng):
    if rng.random() < 0.08:
        lat, lon = rng.choice(INVALID_POSITIONS + EXTREME_POSITIONS)
    else:
        lat, lon, _ = rng.choice(TOWNS)
        digits = rng.choice([2, 3, 6])
        lat = round(rng.gauss(lat, 0.005), digits)
        lon = round((rng.gauss(lon, 0.006) + 180) % 360 - 180, digits)
    return {"lat": lat, "lon": lon}


def _cell(rng, num_cell_ids):
    codes = (
        rng.choice([342, 342, 542]),
        rng.choice([1, 2, 600]),
        rng.choice([10, 11]),
        rng.randrange(num_cell_ids),
    )
    if rng.random() < 0.3:
        codes = 342, 1, 10, 0
    return {
        name: None if rng.random() < 0.02 else code
        for name, code in zip(CELL_COLS, codes)
    }


def _random_metrics(rng, country):
    def random_metric(low, high):
        return (
            rng.choice([None, 0, low])
            if rng.random() < 0.15
            else rng.randrange(low, high)
        )

    return {
        "avg_d_kbps": (
            rng.choice([25_000, 100_000])
            if rng.random() < 0.1
            else random_metric(2_000, 40_000)
        ),
        "avg_u_kbps": random_metric(500, 9_000),
        "avg_lat_ms": random_metric(5, 200),
        "tests": random_metric(-1, 9),
        "devices": random_metric(1, 5),
        "iso_country": (
            rng.choice([None, country.lower(), country + " "])
            if rng.random() < 0.1
            else country
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _towers(rng, grid_tiles):
    corners = [
        tile_xy_to_bounds(x, y)[1::-1] for x, y, _ in rng.sample(grid_tiles, 20)
    ] + [(0.0, -0.002), (-0.002, -0.002)]
    positions = [_random_position(rng) for _ in range(500)] + [
        {"lat": lat, "lon": lon} for lat, lon in corners
    ]
    positions += [{"lat": 13.2, "lon": -59.55}] * 200
    ranges = [None, -1, 0, 1, 400, 700, 1_000, 1_000, 2_500, 35_001]
    rows = [
        {
            **position,
            **_cell(rng, 40),
            "radio": rng.choice(RADIOS),
            "range_m": 35_000 if rng.random() < 0.01 else rng.choice(ranges),
            "samples": rng.choice([None, 1, 2]),
        }
        for position in positions
    ]
    return _add_duplicates(rng, rows)


def _make_tiles(rng, grid_tiles):
    rows = [
        {
            "quadkey": quadkey(x, y),
            "tile": wkt(box(*tile_xy_to_bounds(x, y))),
            **_random_metrics(rng, country),
        }
        for x, y, country in [
            *grid_tiles,
            *grid_tiles[:1] * 30,
            (0, 0, "XN"),
            (65535, 65535, "XS"),
        ]
    ]
    invalid_quadkeys = [None, "012", "0123012301230124", "0123012301230123\n"]
    rows += [
        {
            "quadkey": rng.choice(invalid_quadkeys),
            "tile": text,
            **_random_metrics(rng, "BB"),
        }
        for text in INVALID_POLYGONS + EDGE_CASE_POLYGONS
    ]
    return [{"tile_id": 5_000_000_000 + index, **row} for index, row in enumerate(rows)]


def _make_history(rng, grid_tiles):
    rows = [
        {
            "quadkey": None if rng.random() < 0.02 else quadkey(x, y),
            "quarter_start": date(2022 + quarter // 4, 1 + quarter % 4 * 3, 1),
            "released_at": datetime(2024, 1, rng.choice([1, 2])),
            **_random_metrics(rng, country),
        }
        for x, y, country in grid_tiles
        for quarter in range(8)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 3]))
    ]
    rng.shuffle(rows)
    return [{"row_id": index, **row} for index, row in enumerate(rows)]


def _make_dump(rng):
    lines = []
    for _ in range(300):
        cell = _cell(rng, 60)
        position = _random_position(rng)
        radio = rng.choice(
            ["NR", "NR", "LTE", '"LTE ""B3"""', '"UMTS,HSPA"', "", " GSM"]
        )
        created = rng.randrange(1_650_000_000, 1_690_000_000)
        updated = rng.choice([1_700_000_000, 9_999_999_999])
        range_m = rng.choice(["1000", "-5", "", "2.5", "2147483648"])
        fields = [
            radio,
            *cell.values(),
            "",
            position["lon"],
            position["lat"],
            range_m,
            3,
            1,
            created,
            updated,
            0,
        ]
        lines.append(",".join("" if field is None else str(field) for field in fields))
    line_template = "LTE,{},1,10,7,,-59.55,13.2,1000,1,1,1656633599,1700000000,0"
    lines += [
        line_template.format(mcc)
        for mcc in ('"342"', "0342", " 342", "342.0", "3420000000")
    ]
    lines += [
        "",
        " ",
        DUMP_HEADER,
        "#" * 20_000,
        "," * 30_000,
        "GSM,342,1",
        line_template.format(342) + ",extra",
    ]
    lines += [
        line_template.format(342).replace("13.2", lat)
        for lat in ("13.2f", "NaN", '"13,2"', "1.32e1")
    ]
    return [
        {"line_id": index, "csv_line": line}
        for index, line in enumerate(_add_duplicates(rng, lines))
    ]


def _random_timestamps(rng, event_time_col):
    """Return event and arrival times. Event times tie often and span two days with a DST change; some arrive very late."""
    event_time = START_TIME + timedelta(
        minutes=20 * rng.randrange(144), microseconds=rng.choice([0, 0, 1, -1])
    )
    return {
        event_time_col: event_time,
        "received_at": event_time + timedelta(days=rng.choice([0] * 8 + [3, 40])),
    }


def _feed(rng):
    rows = [
        {
            "update_id": update_id,
            **_random_timestamps(rng, "observed_at"),
            "op": rng.choice(["upsert"] * 12 + ["delete"] * 3 + ["UPSERT", "ping"]),
            **_cell(rng, 4),
            **(
                {"lat": 13.2, "lon": -59.55}
                if rng.random() < 0.4
                else {**_random_position(rng), "radio": rng.choice(RADIOS)}
            ),
        }
        for update_id in range(400)
    ]
    return _add_duplicates(rng, rows)


def _tests(rng):
    rows = [
        {
            "test_id": test_id,
            **_random_timestamps(rng, "tested_at"),
            "device_id": rng.choice([None, 1, 1, rng.randrange(40)]),
            **_cell(rng, 5),
            **_random_position(rng),
            "d_kbps": rng.choice([None, 0, 900, 900, 25_000, 200_000]),
            "u_kbps": rng.choice([None, 700]),
            "latency_ms": rng.randrange(90),
        }
        for test_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def _make_districts(rng):
    enclave = make_star_ring(rng, -59.55, 13.2, 0.004, 7)
    parish = wkt(make_star_ring(rng, -59.55, 13.2, 0.03, 300), enclave)
    boundaries = [
        parish,
        parish,
        wkt(enclave),
        wkt(make_star_ring(rng, 0, 0, 40, 25)[::-1]),
        None,
        "POLYGON((0 0, 1 1))",
    ]
    boundaries += [
        wkt(box(179.99, -16.81, 180.0, -16.79)),
        wkt(make_star_ring(rng, 100, 50, 0.1, 9)),
        *EDGE_CASE_POLYGONS[2:4],
    ]
    return [
        {
            "district_id": index,
            "district_name": "Saint Éloi",
            "iso_country": "BB",
            "boundary": boundary,
        }
        for index, boundary in enumerate(boundaries)
    ]


def _make_carriers():
    carriers = [
        (342, 1, "Reef"),
        (342, 1, "Reef Mobile"),
        (342, 2, "Palm"),
        (542, 1, "Palm"),
    ]
    return [
        {
            "carrier_id": index,
            "mcc": mcc,
            "mnc": mnc,
            "carrier_name": name,
            "iso_country": "BB",
        }
        for index, (mcc, mnc, name) in enumerate(carriers)
    ]


def _make_areas():
    areas = [
        ("13.18", "-59.57", "13.22", "-59.53", None),
        ("13.195", "-59.555", "13.21234", "-59.54", "LTE"),
        ("-0.02", "-0.01", "0.01", "0.00001", None),
        ("-16.82", "179.98", "-16.79", "180", ""),
        ("2", "0", "1", "1", None),
        ("1", "1", "2", "1", None),
    ]
    bbox_cols = ("lat_min", "lon_min", "lat_max", "lon_max")
    return [
        {"area_id": index, **dict(zip(bbox_cols, map(Decimal, bounds))), "radio": radio}
        for index, (*bounds, radio) in enumerate(areas)
    ]


def _make_responses(rng):
    count_bodies = [
        '{"count":120}',
        '{ "count": "51" }',
        '{"count":50}',
        '{"count":0}',
        '{"count":-3}',
        '{"count":2.5}',
    ]
    count_bodies += [
        '{"count":true}',
        '[{"count":7}]',
        '{"count":7} and more',
        "<html>",
        None,
        '{"count":101}',
    ]

    def random_page_body():
        lines = [
            rng.choice(["", " ", "1,2,3", "?,0,342,1,10,0" + "," * 11, TOWER_HEADER])
            for _ in range(2)
        ]
        for _ in range(rng.randrange(5)):
            values = [*_random_position(rng).values(), *_cell(rng, 60).values()]
            radio = rng.choice(["LTE", "", '"UMTS,HSPA"', " GSM"])
            lines.append(",".join(map(str, values)) + f",,x,1,1,{radio},,,,,,")
        return rng.choice(
            [
                None,
                "",
                *[rng.choice(["\n", "\r\n", "\r"]).join(["", TOWER_HEADER, *lines])]
                * 8,
            ]
        )

    rows = []
    for grid_row in range(4):
        for grid_col in range(4):
            south = 13.18 + grid_row / 100
            west = -59.57 + grid_col / 100
            for offset in (None, 0, 50, 100, 150):
                for attempt in rng.choices([1, 1, 2, 3, 4], k=rng.randrange(5)):
                    response = {
                        "area_id": 0,
                        "bbox": f"{south:.5f},{west:.5f},{south + 0.01:.5f},{west + 0.01:.5f}",
                        "kind": "count" if offset is None else "page",
                        "page_offset": offset,
                        "attempt": attempt,
                        "requested_at": START_TIME + timedelta(hours=rng.randrange(3)),
                        "http_status": rng.choice([200, 200, 200, 503, None]),
                        "body": (
                            rng.choice(count_bodies)
                            if offset is None
                            else random_page_body()
                        ),
                    }
                    rows.append(response)
    rng.shuffle(rows)
    return [{"response_id": index, **row} for index, row in enumerate(rows)]


def _make_layer_files():
    def make_feature(geometry, value):
        property_names = [
            "tile_id",
            "towers_all",
            "towers_lte",
            "towers_5g",
            "avg_download_kbps",
            "meters_to_nearest_lte",
        ]
        return {
            "type": "Feature",
            "geometry": geometry,
            "properties": dict.fromkeys([*property_names, "samples"], value),
        }

    point = {"type": "Point", "coordinates": [-59.5, 13.1, 4]}
    geometries = [
        point,
        point,
        None,
        {"type": "Polygon", "coordinates": []},
        {"type": "point"},
        "text",
    ]
    geometries += [
        {"type": "Point", "coordinates": ["1", 2]},
        {"type": "Point", "coordinates": [1]},
    ]
    values = [
        0,
        2,
        5,
        6,
        25,
        40,
        41,
        7.0,
        12.5,
        -3,
        "7",
        " 4 ",
        "1e2",
        "x",
        "",
        True,
        None,
    ]
    features = [
        make_feature(geometry, value) for value in values for geometry in geometries
    ] + [{}, {"properties": None}]
    collection = json.dumps(
        {"features": features, "name": "é", "type": "FeatureCollection"}, indent=1
    )
    prefix = '{"type":"FeatureCollection"'
    bodies = [
        collection,
        collection[:-9],
        collection + collection,
        collection + " x",
        f"[{collection}]",
        "",
        "null",
    ]
    bodies += [
        prefix + suffix
        for suffix in ("}", ',"features":null}', ',"features":[]}', ',"features":{}}')
    ]
    bodies += [
        prefix + suffix
        for suffix in (
            ',"features":[{},null]}',
            ',"features":[1]}',
            ',"features":"[]"}',
        )
    ]
    bodies += ['{"type":"Feature","features":[]}', "{'type':'FeatureCollection'}"]
    bodies += [
        json.dumps(
            {"type": "FeatureCollection", "features": [make_feature(point, value)]}
        )
        for value in values
    ]
    rows = [
        {"layer": layer, "body": body}
        for body in bodies
        for layer in ("all", "lte", "5g", "points")
    ]
    return [{"file_id": index, **row} for index, row in enumerate(rows)]
