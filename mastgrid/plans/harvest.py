"""Plan harvest requests to the tower service and parse its call log.

Coordinates are fixed-point integers in units of 0.00001 degrees, the precision of a request, so that
adjacent boxes align exactly and leave no sliver at an area's edge.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    when,
)

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.geometry import rectangle
from mastgrid.functions.json_values import (
    allow_duplicate_json_keys,
    json_to_double,
    get_json_field,
    parse_json_document,
)
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.text import parse_double, split_nonblank_lines
from mastgrid.operators.containment import join_points_in_shapes
from mastgrid.operators.skew import repartition_fixed
from mastgrid.schemas import POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_tables
from mastgrid.sources.tower_service import (
    KIND_COUNT,
    KIND_PAGE,
    PAGE_SIZE,
    REQUEST_COLS,
    filter_calls_for_requests,
    is_successful_call,
    get_request_key,
)

BOX_DEGREES = 0.01

_UNITS_PER_DEGREE = 100_000
_PAGES_PER_STRIDE = 10_000

# Page offsets are 32-bit integers.
_MAX_PAGEABLE_COUNT = 2**31

_BOX_KEYS = ["area_id", "row_no", "col_no"]


def split_areas_into_boxes(
    areas: DataFrame, lat_step: float = BOX_DEGREES, lon_step: float = BOX_DEGREES
) -> DataFrame:
    """Split each area into a grid of boxes from its south-west corner, clipping the last row and column.

    ``bbox`` uses the format that the service expects: ``south,west,north,east`` with five decimals. Areas with
    the same bounds and radio filter have the same ``extent``.
    """
    height = _degrees_to_units(lat_step)
    width = _degrees_to_units(lon_step)
    grid_rows = _bounds_in_units(areas).selectExpr(
        "*", f"explode(sequence(0, int((north - south - 1) DIV {height}))) AS row_no"
    )
    # Repartition by grid row so that a single task does not have to explode an entire large area.
    boxes = repartition_fixed(grid_rows, "area_id", "row_no").selectExpr(
        "*", f"explode(sequence(0, int((east - west - 1) DIV {width}))) AS col_no"
    )
    bound_exprs = (
        f"south + row_no * {height}",
        f"west + col_no * {width}",
        f"least(south + (row_no + 1) * {height}, north)",
        f"least(west + (col_no + 1) * {width}, east)",
    )
    formatted_bounds = (
        expr(f"string(decimal({bound}) * {1 / _UNITS_PER_DEGREE:.5f})")
        for bound in bound_exprs
    )
    return boxes.select(
        *_BOX_KEYS,
        concat_ws(",", *formatted_bounds).alias("bbox"),
        "radio",
        _extent_struct(),
    )


def count_towers_in_boxes(
    areas: DataFrame,
    towers: DataFrame,
    lat_step: float = BOX_DEGREES,
    lon_step: float = BOX_DEGREES,
) -> DataFrame:
    """Count the ``towers`` with valid coordinates in each box, applying the area's radio filter if set.

    Boxes are half-open (only the south and west edges are inclusive), so a tower is counted once per area.
    """
    bound_exprs = (
        f"{side} / {_UNITS_PER_DEGREE}D" for side in ("west", "south", "east", "north")
    )
    area_polygons = (
        _bounds_in_units(areas)
        .drop("area_id")
        .distinct()
        .withColumn("geom", rectangle(*bound_exprs))
    )
    site_counts = (
        towers.where(has_valid_coordinates())
        .groupBy(*POSITION_COLS, col("radio").alias("label"))
        .count()
    )
    box_counts = (
        join_points_in_shapes(area_polygons, site_counts)
        .withColumns({axis: _floor_to_units(axis) for axis in POSITION_COLS})
        .where("lat < north AND lon < east AND (radio IS NULL OR radio = label)")
        .groupBy(
            _extent_struct(),
            expr(f"int((lat - south) DIV {_degrees_to_units(lat_step)}) AS row_no"),
            expr(f"int((lon - west) DIV {_degrees_to_units(lon_step)}) AS col_no"),
        )
        .agg(F.sum("count").alias("towers"))
    )
    boxes = split_areas_into_boxes(areas, lat_step, lon_step).join(
        box_counts, ["extent", "row_no", "col_no"], "left"
    )
    return boxes.select(*_BOX_KEYS, "bbox", "towers").fillna(0, "towers")


def with_page_offsets(boxes: DataFrame, count_col: str) -> DataFrame:
    """Explode each box into one row per page needed to fetch ``count_col`` records, adding ``page_offset``."""
    # Explode in two stages so that a very large count never produces one huge array of offsets.
    stride = PAGE_SIZE * _PAGES_PER_STRIDE
    stride_starts = expr(
        f"explode(CASE WHEN {count_col} > 0 THEN sequence(0L, {count_col} - 1L, {stride}L) END)"
    )
    offsets = expr(
        f"explode(sequence(int(_stride), int(least(_stride + {stride}, {count_col}) - 1), {PAGE_SIZE}))"
    )
    return (
        boxes.withColumn("_stride", stride_starts)
        .withColumn("page_offset", offsets)
        .drop("_stride")
    )


def build_count_requests(areas: DataFrame) -> DataFrame:
    """Build one count request per box."""
    return split_areas_into_boxes(areas).selectExpr(
        "area_id",
        "bbox",
        f"'{KIND_COUNT}' AS kind",
        "int(NULL) AS page_offset",
        "radio",
    )


def parse_count_outcomes(requests: DataFrame, call_log: DataFrame) -> DataFrame:
    """Join count requests to their outcomes and parse each response's ``count`` into ``cells``.

    ``cells`` is 0 if the count is missing or not an integer.
    """
    allow_duplicate_json_keys(call_log.sparkSession)
    raw_count = with_pushdown_barrier(
        get_json_field(parse_json_document(col("answer.body")), "count")
    )
    number = json_to_double(col("stated"))
    text = col("stated").try_cast("string")
    cell_count = when((number % 1 == 0) | (number > _MAX_PAGEABLE_COUNT), number).when(
        text.rlike(r"^[-+]?\d+\z"), parse_double(text)
    )
    outcomes = with_outcomes(requests, call_log, KIND_COUNT).withColumn(
        "stated", raw_count
    )
    return outcomes.withColumn("cells", coalesce(cell_count, lit(0.0))).drop("stated")


def build_page_requests(count_outcomes: DataFrame) -> DataFrame:
    """Build page requests from the output of :func:`parse_count_outcomes`."""
    pageable = count_outcomes.where(col("cells").between(1, _MAX_PAGEABLE_COUNT))
    base_requests = pageable.withColumns(
        {"cells": col("cells").cast("bigint"), "kind": lit(KIND_PAGE)}
    )
    return with_page_offsets(base_requests, "cells").select(*REQUEST_COLS, "radio")


def summarize_calls(call_log: DataFrame) -> DataFrame:
    """Aggregate the call log to one row per request, with ``answer``, distinct ``attempts`` and ``last_status``.

    ``answer`` is the earliest successful attempt, as ``struct<attempt, response_id, requested_at, body>``,
    or null if none succeeded.
    """
    successful_response = when(
        is_successful_call(), struct("attempt", "response_id", "requested_at", "body")
    )
    return call_log.groupBy(*REQUEST_COLS).agg(
        F.min(successful_response).alias("answer"),
        count_distinct("attempt").cast("int").alias("attempts"),
        F.max(struct("attempt", "response_id", "http_status"))["http_status"].alias(
            "last_status"
        ),
    )


def with_outcomes(requests: DataFrame, call_log: DataFrame, kind: str) -> DataFrame:
    """Left join requests of the given kind to their call summaries from :func:`summarize_calls`."""
    join_keys = get_request_key(kind)
    call_summaries = summarize_calls(
        filter_calls_for_requests(requests, call_log, kind)
    ).select(*join_keys, "answer", "attempts", "last_status")
    return requests.join(call_summaries, join_keys, "left")


def find_incomplete_requests(
    count_outcomes: DataFrame, page_outcomes: DataFrame
) -> DataFrame:
    """Return incomplete requests, with a ``state`` of ``failed``, ``unasked`` or ``unpageable``.

    The first two have no successful response. An ``unpageable`` count exceeds the range of a page offset,
    so its box is reported for review rather than silently skipped.
    """
    outcomes = count_outcomes.unionByName(page_outcomes.withColumn("cells", lit(0.0)))
    return outcomes.where(
        isnull("answer") | (col("cells") > _MAX_PAGEABLE_COUNT)
    ).selectExpr(
        *REQUEST_COLS,
        "CASE WHEN answer IS NOT NULL THEN 'unpageable' WHEN attempts > 0 THEN 'failed' ELSE 'unasked' END AS state",
        "coalesce(attempts, 0) AS attempts",
        "last_status",
    )


def open_requests(areas: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the requests needed to harvest the areas that are still incomplete according to the call log."""
    count_outcomes = materialize(
        parse_count_outcomes(build_count_requests(areas), call_log)
    )
    return find_incomplete_requests(
        count_outcomes,
        with_outcomes(build_page_requests(count_outcomes), call_log, KIND_PAGE),
    )


def first_header() -> Column:
    """Aggregate page outcomes to the first non-empty CSV header, ordered by area, south, west and offset."""
    south, west = (
        split("bbox", ",")[index].cast("double").alias(f"side_{index}")
        for index in (0, 1)
    )
    header = regexp_extract(
        "answer.body", r"(?U)(?:\A|[\r\n])([^\S\r\n]*+\S[^\r\n]*+)", 1
    ).alias("header")
    return F.min(
        when(header != "", struct("area_id", south, west, "page_offset", header))
    )["header"]


def page_lines(outcomes: DataFrame) -> DataFrame:
    """Explode successful page responses into ``csv_line`` rows numbered from 1, skipping headers and blank lines."""
    pages = outcomes.select(*REQUEST_COLS, "answer.*")
    lines = pages.select(
        "*", posexplode(split_nonblank_lines(col("body"))).alias("line_no", "csv_line")
    )
    return lines.where("line_no > 0").drop("body")


def grid_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's request grid with the number of known towers per box."""
    return count_towers_in_boxes(
        *read_tables(spark, data_dir, "harvest_areas", "towers")
    )


def harvest_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the page requests needed for a new harvest, based on the existing tower table."""
    return with_page_offsets(grid_box_counts(spark, data_dir), "towers").selectExpr(
        "area_id",
        "bbox",
        "page_offset",
        f"int(least({PAGE_SIZE}, towers - page_offset)) AS expected_rows",
    )


def _degrees_to_units(degrees: float) -> int:
    units = round(degrees * _UNITS_PER_DEGREE)
    if units < 1:
        raise ValueError(
            f"A box must be at least {1 / _UNITS_PER_DEGREE} degrees wide and high"
        )
    return units


def _bounds_in_units(areas: DataFrame) -> DataFrame:
    source_cols = {
        "south": "lat_min",
        "west": "lon_min",
        "north": "lat_max",
        "east": "lon_max",
    }
    bound_exprs = (
        f"int(round({source_col} * {_UNITS_PER_DEGREE})) AS {side}"
        for side, source_col in source_cols.items()
    )
    return areas.selectExpr("area_id", "radio", *bound_exprs).where(
        "south < north AND west < east"
    )


def _extent_struct() -> Column:
    return struct("south", "west", "north", "east", "radio").alias("extent")


def _floor_to_units(degrees_col: str) -> Column:
    """Return the largest fixed-point value that, converted back to a double, does not exceed the coordinate.

    Flooring the scaled coordinate directly can be off by one because of floating-point rounding.
    """
    rounded = f"rint({degrees_col} * {_UNITS_PER_DEGREE})"
    return expr(
        f"int({rounded}) - int({rounded} / {_UNITS_PER_DEGREE} > {degrees_col})"
    )
