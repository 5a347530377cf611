"""Rasterize the union of many discs on the sphere into a sparse bitmap, and polygonize that bitmap.

The global grid has rows about 145 m high and pixels at most 54 m wide, packed 64 pixels to a word.
Discs are merged with a bitwise OR, which Spark applies before the shuffle, so it does not matter how many of
them overlap. Outlines are accurate to half a row. These errors mostly cancel out in area calculations, except for a
disc centred on a pole, whose whole outline lies along one row.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, explode, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.sphere import EARTH_RADIUS_M
from mastgrid.operators.components import connected_components, find_component_roots
from mastgrid.operators.skew import repartition_fixed, repartition_fixed_by_range
from mastgrid.schemas import POSITION_COLS
from mastgrid.scratch import materialize

_ROWS_PER_DEGREE = 768
_PIXELS_PER_DEGREE = 2048
_WORDS_PER_DEGREE = _PIXELS_PER_DEGREE // 64

_ROW_LATITUDE_SQL = f"((row_no + 0.5D) / {_ROWS_PER_DEGREE} - 90)"
_EQUATOR_PIXEL_KM2 = (
    (np.pi / 180 * EARTH_RADIUS_M / 1000) ** 2 / _ROWS_PER_DEGREE / _PIXELS_PER_DEGREE
)

_PART_SCHEMA = "part_no int, area_km2 double, rings array<array<array<double>>>, contacts array<bigint>"
_DECIMALS = 6


def rasterize_discs(discs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a bitmap per key of the pixels whose centre is within ``range_m`` of any disc's ``lat``, ``lon``.

    The result has the key columns, ``row_no``, ``word`` and ``bits``.
    """
    largest_discs = discs.groupBy(*keys, *POSITION_COLS).agg(
        (F.max("range_m") / EARTH_RADIUS_M).alias("angle")
    )
    south_row, north_row = (
        f"int(least(greatest((lat {sign} degrees(angle) + 90) * {_ROWS_PER_DEGREE}, 0), {180 * _ROWS_PER_DEGREE - 1}))"
        for sign in "-+"
    )
    haversine = (
        f"(pow(sin(angle / 2), 2) - pow(sin(radians({_ROW_LATITUDE_SQL} - lat) / 2), 2))"
        f" / (cos(radians({_ROW_LATITUDE_SQL})) * cos(radians(lat)))"
    )
    half_width = expr(f"degrees(2 * asin(sqrt(least(greatest({haversine}, 0D), 1D))))")
    spans = (
        # Co-locate neighbouring discs first, so that partial aggregation merges most overlaps before the shuffle.
        repartition_fixed_by_range(largest_discs, *keys, *POSITION_COLS)
        .withColumn("row_no", expr(f"explode(sequence({south_row}, {north_row}))"))
        .withColumn("half_width", with_pushdown_barrier(half_width))
        .selectExpr(
            *keys,
            "row_no",
            f"int(ceil((lon - half_width + 180) * {_PIXELS_PER_DEGREE} - 0.5D)) AS first_pixel",
            f"int(ceil((lon + half_width + 180) * {_PIXELS_PER_DEGREE} - 0.5D)) - 1 AS last_pixel",
        )
        .where("first_pixel <= last_pixel")
    )
    words = spans.withColumn(
        "word",
        expr(
            "explode(sequence(shiftright(first_pixel, 6), shiftright(last_pixel, 6)))"
        ),
    )
    bits = expr(
        """shiftleft(-1L, greatest(first_pixel - word * 64, 0))
                   & shiftrightunsigned(-1L, greatest(word * 64 + 63 - last_pixel, 0))"""
    )
    wrapped_word = pmod("word", lit(360 * _WORDS_PER_DEGREE)).alias("word")
    return words.groupBy(*keys, "row_no", wrapped_word).agg(bit_or(bits).alias("bits"))


def covered_area_km2() -> Column:
    """Aggregate :func:`rasterize_discs` output to the covered area in square kilometres."""
    return expr(
        f"sum(bit_count(bits) * cos(radians({_ROW_LATITUDE_SQL}))) * {_EQUATOR_PIXEL_KM2}D"
    )


def polygonize_bitmap(bitmap: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert covered areas to valid GeoJSON polygons ``geom`` with holes, each with ``part_id`` and ``area_km2``.

    Each sheet (a one-degree grid square) is polygonized separately, which bounds task and polygon size. Parts
    that touch across a sheet border share an ``outline_id``.
    """
    sheet_keys = [*keys, "sheet_x", "sheet_y"]
    sheets = bitmap.selectExpr(
        "*",
        f"word DIV {_WORDS_PER_DEGREE} AS sheet_x",
        f"row_no DIV {_ROWS_PER_DEGREE} AS sheet_y",
    )
    part_schema = to_arrow_schema(StructType.fromDDL(_PART_SCHEMA))

    def polygonize_group(words: pa.Table) -> pa.Table:
        parts = pa.Table.from_pylist(list(_polygonize_sheet(words)), part_schema)
        for name in sheet_keys:
            parts = parts.append_column(name, pa.repeat(words[name][0], len(parts)))
        return parts

    output_schema = f"{_PART_SCHEMA}, {sheets.select(*sheet_keys).schema.toDDL()}"
    polygons = (
        repartition_fixed(sheets, *sheet_keys)
        .groupBy(*sheet_keys)
        .applyInArrow(polygonize_group, output_schema)
    )
    parts = materialize(
        polygons.withColumn("part_id", xxhash64(*sheet_keys, "part_no"))
    )
    adjacent_parts = (
        parts.withColumn("contact", explode("contacts"))
        .groupBy(*keys, "contact")
        .agg(F.min("part_id").alias("a"), F.max("part_id").alias("b"))
        .where("a != b")
    )
    outline_ids = connected_components(adjacent_parts.select("a", "b").distinct()).toDF(
        "part_id", "outline_id"
    )
    return parts.join(outline_ids, "part_id", "left").selectExpr(
        "named_struct('type', 'Polygon', 'coordinates', rings) AS geom",
        *keys,
        "coalesce(outline_id, part_id) AS outline_id",
        "part_id",
        "area_km2",
    )


def _polygonize_sheet(words: pa.Table) -> Iterator[dict]:
    row, start, end = _extract_pixel_runs(words)
    # Run i has two directed edges: 2i points down at its west end, and 2i + 1 points up at its east end.
    x = np.column_stack([start, end]).ravel()
    head_y = np.column_stack([row, row + 1]).ravel()
    successors, part_by_run = _link_edges(x, head_y)

    rings = {}
    lon = (x / _PIXELS_PER_DEGREE - 180).round(_DECIMALS).tolist()
    lat = (head_y / _ROWS_PER_DEGREE - 90).round(_DECIMALS).tolist()
    for cycle in _find_cycles(successors.tolist()):
        turns = [
            (edge, next_edge)
            for edge, next_edge in pairwise([*cycle, cycle[0]])
            if lon[edge] != lon[next_edge]
        ]
        ring = [[lon[edge], lat[turn[0]]] for turn in turns for edge in turn]
        # A part's first run is its southernmost, so its outer ring is found before its holes.
        rings.setdefault(part_by_run[cycle[0] // 2], []).append([*ring, ring[0]])

    latitude = np.radians((row + 0.5) / _ROWS_PER_DEGREE - 90)
    areas = (
        np.bincount(part_by_run, (end - start) * np.cos(latitude)) * _EQUATOR_PIXEL_KM2
    )
    contacts = {part: [] for part in rings}
    for run, contact_ids in _find_border_contacts(row, start, end):
        contacts[part_by_run[run]].extend(contact_ids)
    for part in rings:
        yield {
            "part_no": part,
            "area_km2": areas[part],
            "rings": rings[part],
            "contacts": contacts[part],
        }


def _extract_pixel_runs(words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and exclusive end of each run of set pixels, ordered from south-west to north-east."""
    row, word, bits = (
        np.asarray(words[name], dtype=np.int64) for name in ("row_no", "word", "bits")
    )
    order = np.lexsort((word, row))
    pixels = np.unpackbits(
        bits[order, None].astype("<i8").view(np.uint8), axis=1, bitorder="little"
    )
    word_idx, bit_idx = np.nonzero(
        np.diff(pixels, prepend=np.uint8(0), append=np.uint8(0))
    )
    row = row[order][word_idx]
    x = word[order][word_idx] * 64 + bit_idx
    # Merge runs that cross a word boundary, which appear as an end and a start at the same pixel.
    split_idx = np.flatnonzero((np.diff(row) == 0) & (np.diff(x) == 0))
    row, x = np.delete([row, x], np.append(split_idx, split_idx + 1), axis=1)
    return row[::2], x[::2], x[1::2]


def _link_edges(x: np.ndarray, head_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertical edge's successor along the outline, and the part that each run belongs to.

    Between two rows, edge endpoints alternately start and end a horizontal segment, so they pair up from west to east.
    """
    edge = np.tile(np.arange(len(x)), 2)
    is_head = np.arange(len(edge)) < len(x)
    is_west = edge % 2 == 0
    end_x = x[edge]
    end_y = np.where(is_head, head_y[edge], head_y[edge] + np.where(is_west, 1, -1))

    def get_successors(order: np.ndarray) -> np.ndarray:
        successors = np.empty(len(x), dtype=np.int64)
        successors[edge[order[is_head[order]]]] = edge[order[~is_head[order]]]
        return successors

    order = np.lexsort((is_west, end_x, end_y))
    part_by_run = find_component_roots(
        len(x) // 2, np.arange(len(x)) // 2, get_successors(order) // 2
    )
    # Where a part touches itself at a corner, swap the endpoints to avoid a self-intersecting ring.
    left = order[1:-1:2].copy()
    right = order[2::2].copy()
    is_self_touching = (end_x[left] == end_x[right]) & (end_y[left] == end_y[right])
    is_self_touching &= part_by_run[edge[left] // 2] == part_by_run[edge[right] // 2]
    order[1:-1:2], order[2::2] = np.where(is_self_touching, right, left), np.where(
        is_self_touching, left, right
    )
    return get_successors(order), part_by_run


def _find_cycles(successors: list[int]) -> Iterator[list[int]]:
    seen = [False] * len(successors)
    for edge in range(len(successors)):
        cycle = []
        while not seen[edge]:
            seen[edge] = True
            cycle.append(edge)
            edge = successors[edge]
        if cycle:
            yield cycle


def _find_border_contacts(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[tuple[int, Sequence[int]]]:
    """Yield each run on the sheet border with the contact ids it shares with touching pixels in the adjacent sheet."""
    width = 360 * _PIXELS_PER_DEGREE
    for x in (start, end):
        for run in np.flatnonzero(x % _PIXELS_PER_DEGREE == 0):
            yield run, [-1 - (row[run] * width + x[run] % width)]
    for y in (row, row + 1):
        for run in np.flatnonzero(y % _ROWS_PER_DEGREE == 0):
            yield run, range(y[run] * width + start[run], y[run] * width + end[run])
