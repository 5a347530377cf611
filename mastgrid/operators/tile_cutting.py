"""Simplify arbitrary polygons for each zoom level and clip them into vector tile rings.

Rings are arrays of ``struct<x, y>`` without the closing vertex. All steps are array expressions. Each polygon is
split into tile columns and repartitioned across the cluster before it is clipped to individual map tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, struct, transform, when, xxhash64

from mastgrid.functions.binding import with_pushdown_barrier, let
from mastgrid.functions.geometry import build_rings
from mastgrid.functions.tile_units import (
    BUFFER,
    EXTENT,
    UNITS_PER_PIXEL,
    explode_tile_range,
)
from mastgrid.functions.webmap import clamp, mercator_x, mercator_y
from mastgrid.operators.skew import repartition_fixed

# A vertex is dropped if it is within this distance of the segment between its neighbours. Each round can halve a ring.
_SIMPLIFY_TOLERANCE = UNITS_PER_PIXEL / 4
_SIMPLIFY_ROUNDS = 12
_SMALL_RING_VERTICES = 6


def simplify_outlines_by_zoom(polygons: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Explode each polygon ``geom`` into one row per ``zoom``, with simplified ``rings`` in that zoom's world units.

    ``rings`` is null if the polygon covers less than one map pixel; the caller must then render it as a single pixel.
    """

    def project_vertex(vertex: Column) -> Column:
        coords = mercator_x(clamp(vertex["x"], -180, 180)), mercator_y(
            clamp(vertex["y"], -90, 90)
        )
        return struct(
            *(clamp(coord, 0, 1).alias(axis) for axis, coord in zip("xy", coords))
        )

    scaled = f"transform(ring, p -> {_vertex_sql(*(f'p.{axis} * shiftleft({EXTENT}L, zoom)' for axis in 'xy'))})"
    simplified = f"transform(rings, ring -> {_simplify_ring_sql(scaled)})"
    covers_pixel = (
        f"_area * pow(shiftleft({EXTENT}L, zoom), 2) >= {2 * UNITS_PER_PIXEL**2}"
    )
    visible_rings = let(
        "thinned",
        simplified,
        f"IF({_doubled_net_area_sql('thinned')} >= {2 * UNITS_PER_PIXEL**2}, thinned, NULL)",
    )
    return (
        polygons.withColumn(
            "rings",
            transform(
                build_rings("geom"), lambda ring: transform(ring, project_vertex)
            ),
        )
        .withColumn(
            "_area", with_pushdown_barrier(expr(_doubled_net_area_sql("rings")))
        )
        .drop("geom")
        .withColumn("zoom", explode(lit(list(zooms)).cast("array<int>")))
        .withColumn(
            "rings",
            with_pushdown_barrier(when(expr(covers_pixel), expr(visible_rings))),
        )
        .drop("_area")
    )


def clip_outlines_to_tiles(outlines: DataFrame) -> DataFrame:
    """Clip :func:`simplify_outlines_by_zoom` output to map tiles ``x``, ``y``, with ``rings`` in integer tile units.

    As the vector tile format requires, the outer ring comes first with a positive area, and holes have a negative area.
    """
    strips = _slice_along_axis(outlines.where("rings IS NOT NULL"), "x")
    clipped = _slice_along_axis(
        repartition_fixed(strips, "zoom", "x", xxhash64("rings")), "y"
    )

    rounded = f"transform(ring, p -> {_vertex_sql(*(f'floor(p.{axis} + 0.5D) - {axis} * {EXTENT}L' for axis in 'xy'))})"
    deduplicated = let(
        "whole",
        rounded,
        f"filter(whole, (p, i) -> p != {_adjacent_vertex_sql('whole', -1)})",
    )
    oriented = (
        f"IF(({_doubled_area_sql('ring')} > 0) = (ring_no = 0), ring, reverse(ring))"
    )
    non_degenerate = f"filter(rings, ring -> {_doubled_area_sql('ring')} != 0)"
    return (
        clipped.withColumn(
            "rings",
            with_pushdown_barrier(expr(f"transform(rings, ring -> {deduplicated})")),
        )
        .where(f"{_doubled_net_area_sql('rings')} > 0")
        .withColumn(
            "rings", expr(f"transform({non_degenerate}, (ring, ring_no) -> {oriented})")
        )
    )


def _vertex_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def _adjacent_vertex_sql(ring: str, offset: int) -> str:
    """Build SQL for the vertex ``offset`` positions from vertex ``i`` of a ring, wrapping around."""
    return f"{ring}[pmod(i + {offset}, size({ring}))]"


def _simplify_ring_sql(closed_ring: str) -> str:
    """Build SQL that drops nearly collinear vertices from a ring. Adjacent vertices are never dropped in one round."""
    projection = "try_divide((p.x - a.x) * (b.x - a.x) + (p.y - a.y) * (b.y - a.y), pow(b.x - a.x, 2) + pow(b.y - a.y, 2))"
    distance = "hypot(p.x - a.x - share * (b.x - a.x), p.y - a.y - share * (b.y - a.y))"
    segment_distance = let("share", f"least(greatest({projection}, 0D), 1D)", distance)
    exceeds_tolerance = let(
        "a",
        _adjacent_vertex_sql("kept", -1),
        let(
            "b",
            _adjacent_vertex_sql("kept", 1),
            f"{segment_distance} > {_SIMPLIFY_TOLERANCE}D",
        ),
    )
    simplify_once = f"filter(kept, (p, i) -> i = 0 OR (i + round_no) % 2 = 0 OR {exceeds_tolerance})"
    open_ring = let("closed", closed_ring, "slice(closed, 1, size(closed) - 1)")
    simplify_if_large = (
        f"IF(size(kept) > {_SMALL_RING_VERTICES}, {simplify_once}, kept)"
    )
    return f"aggregate(sequence(1, {_SIMPLIFY_ROUNDS}), {open_ring}, (kept, round_no) -> {simplify_if_large})"


def _slice_along_axis(outlines: DataFrame, axis: str) -> DataFrame:
    """Return one row per tile column (``x``) or tile row (``y``) that the rings span, clipped to its buffered bounds."""
    with_bounds = outlines.withColumns(
        {
            f"_{bound}": expr(f"array_{bound}(rings[0].{axis})")
            for bound in ("min", "max")
        }
    )
    lower = f"{axis} * {EXTENT}D - {BUFFER}"
    upper = f"({axis} + 1) * {EXTENT}D + {BUFFER}"
    clipped = let(
        "half",
        _clip_ring_sql("ring", axis, lower, ">="),
        _clip_ring_sql("half", axis, upper, "<="),
    )
    return (
        with_bounds.where("_min < _max")
        .withColumn(axis, explode_tile_range("_min", "_max"))
        .withColumn(
            "rings", with_pushdown_barrier(expr(f"transform(rings, ring -> {clipped})"))
        )
        .drop("_min", "_max")
    )


def _clip_ring_sql(ring: str, axis: str, bound: str, comparison: str) -> str:
    """Build SQL that clips a ring to an axis-aligned half-plane (Sutherland-Hodgman)."""
    p_inside, q_inside = (f"({vertex}.{axis} {comparison} {bound})" for vertex in "pq")
    fraction = f"({bound} - p.{axis}) / (q.{axis} - p.{axis})"
    intersection = _vertex_sql(
        *(f"p.{coord} + (q.{coord} - p.{coord}) * {fraction}" for coord in "xy")
    )
    edge_vertices = f"array(IF({p_inside}, p, NULL), IF({p_inside} != {q_inside}, {intersection}, NULL))"
    return f"array_compact(flatten(transform({ring}, (p, i) -> {let('q', _adjacent_vertex_sql(ring, 1), edge_vertices)})))"


def _doubled_area_sql(ring: str) -> str:
    shoelace_term = f"(p.x - {ring}[0].x) * ({_adjacent_vertex_sql(ring, 1)}.y - {_adjacent_vertex_sql(ring, -1)}.y)"
    return f"aggregate(transform({ring}, (p, i) -> {shoelace_term}), 0D, (total, wedge) -> total + wedge)"


def _doubled_net_area_sql(rings: str) -> str:
    signed_areas = f"transform({rings}, (part, part_no) -> IF(part_no = 0, 1, -1) * abs({_doubled_area_sql('part')}))"
    return f"aggregate({signed_areas}, 0D, (net, area) -> net + area)"
