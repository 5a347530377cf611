"""Test helpers for building inputs, running reference SQL and comparing rows, plus brute-force reference geometry."""

import json
import math
import struct
import threading
from collections import defaultdict
from contextlib import contextmanager
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastgrid.schemas import TABLE_SCHEMAS

EARTH_RADIUS_M = 6_371_008.7714


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dictionaries using the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_dataset(data_dir, **tables):
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(frame, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns
    assert_same_rows(frame, expected)


def assert_same_rows(frame, expected):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (frame.collect(), expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages():
    """Record the DataFrames checkpointed or written in the block, keyed by thread ID.

    Materializing truncates lineage, so their plans do not appear in the final result's plan.
    """
    stages = defaultdict(list)
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget

    def record(frame):
        stages[threading.get_ident()].append(frame)
        return frame

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda frame: original_checkpoint(record(frame))
        )
        patch.setattr(
            DataFrame, "write", property(lambda frame: original_write(record(frame)))
        )
        yield stages


def sum_scan_metric(frame, metric):
    """Execute the DataFrame and sum a metric, such as ``numFiles`` or ``numOutputRows``, over its file scans."""

    def sum_metric(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_metric(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        return sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    frame.collect()
    return sum_metric(frame._jdf.queryExecution().executedPlan())


def collect_shuffle_stats(frame):
    """Execute the DataFrame and return the column names and row count of each shuffle in its plan."""

    def iter_shuffles(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from iter_shuffles(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        if node_type == "ShuffleExchangeExec":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    frame.collect()
    return list(iter_shuffles(frame._jdf.queryExecution().executedPlan()))


def list_visible_files(directory):
    """List the files under a directory recursively, skipping hidden files and directories."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return sorted(
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )


def read_feature_collections(directory):
    """Parse every visible file under a directory as strict JSON."""
    return [
        json.loads(path.read_text(), parse_constant=int)
        for path in list_visible_files(directory)
    ]


def read_features(directory):
    return [
        feature
        for collection in read_feature_collections(directory)
        for feature in collection["features"]
    ]


def point_wkb(x, y, byte_order="<", srid=None):
    header = (
        struct.pack(f"{byte_order}II", 0x20000001, srid)
        if srid
        else struct.pack(f"{byte_order}I", 1)
    )
    return bytes([byte_order == "<"]) + header + struct.pack(f"{byte_order}2d", x, y)


def wkt(*rings):
    closed_rings = (
        ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) for ring in rings
    )
    return "POLYGON(" + ", ".join(f"({ring})" for ring in closed_rings) + ")"


def box(xmin, ymin, xmax, ymax):
    return [(xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]


def make_star_ring(rng, x, y, radius, num_vertices):
    """Generate a random concave ring around a point, with no edge in the inner third of its radius."""
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * rng.uniform(0.5, 1) for _ in angles]
    return [
        (round(x + r * math.cos(a), 6), round(y + r * math.sin(a), 6))
        for a, r in zip(angles, radii)
    ]


def meters(a, b):
    """Return the great-circle distance in meters between two (lat, lon) pairs."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(haversine, 1)))


def holds(rings, x, y):
    """Run an exact point-in-polygon test on unclosed rings. Points on the boundary count as inside."""
    x, y, inside = Fraction(x), Fraction(y), False
    for ring in rings:
        for a, b in pairwise([*ring, ring[0]]):
            if min(a[1], b[1]) <= y <= max(a[1], b[1]):
                x1, y1, x2, y2 = map(Fraction, (*a, *b))
                cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if cross == 0 and min(x1, x2) <= x <= max(x1, x2):
                    return True
                inside ^= (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1)
    return inside


def signed_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise([*ring, *ring[:1]])) / 2


def clipped_area(rings, xmin, ymin, xmax, ymax):
    """Return the exact intersection area of a polygon and a box by clipping each unclosed ring (Sutherland-Hodgman)."""
    areas = []
    for ring in rings:
        ring = [tuple(map(Fraction, vertex)) for vertex in ring]
        for axis, bound, sign in (
            (0, xmin, 1),
            (0, xmax, -1),
            (1, ymin, 1),
            (1, ymax, -1),
        ):
            clipped = []
            for a, b in pairwise([*ring, *ring[:1]]):
                dist_a, dist_b = (
                    sign * (endpoint[axis] - Fraction(bound)) for endpoint in (a, b)
                )
                if dist_a >= 0:
                    clipped.append(a)
                if dist_a * dist_b < 0:
                    clipped.append(
                        tuple(
                            p + (q - p) * dist_a / (dist_a - dist_b)
                            for p, q in zip(a, b)
                        )
                    )
            ring = clipped
        areas.append(abs(signed_area(ring)))
    return float(areas[0] - sum(areas[1:]))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def quadkey(x, y):
    return "".join(
        str((x >> bit & 1) + 2 * (y >> bit & 1)) for bit in range(15, -1, -1)
    )


def lat_lon_to_tile_xy(lat, lon):
    y = (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
    return int((lon + 180) / 360 * 65536), int(y * 65536)


def tile_xy_to_bounds(x, y):
    south, north = (
        math.degrees(math.atan(math.sinh(math.pi * (1 - row / 32768))))
        for row in (y + 1, y)
    )
    return (
        x / 65536 * 360 - 180,
        round(south, 11),
        (x + 1) / 65536 * 360 - 180,
        round(north, 11),
    )


def _sort_key(row):
    def normalize(value):
        if isinstance(value, float):
            return "nan" if math.isnan(value) else repr(round(value, 4) + 0.0)
        return str(len(value)) if isinstance(value, list) else repr(value)

    non_float_keys = [normalize(value) for value in row if not isinstance(value, float)]
    return (
        non_float_keys,
        list(map(normalize, row)),
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
