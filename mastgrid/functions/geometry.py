"""Points and polygons as plain structs, using planar geometry in degrees.

A point is ``struct<x, y, srid>``. A polygon stores its bounds, area and centroid, so downstream steps do not
need to iterate over its vertices. Nearly all speed tiles are axis-aligned rectangles; their ``rings`` are null
and encoded in a compact ``corner_order`` instead, which halves storage and shuffle size. :func:`build_rings`
returns the rings of any polygon in their original vertex order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, when

from mastgrid.functions.binding import let
from mastgrid.functions.text import NUMBER
from mastgrid.regions import BBox

WGS84 = 4326
WKT_PREFIX = "POLYGON("
BOUNDS = ("xmin", "ymin", "xmax", "ymax")
RINGS = "array<array<struct<x: double, y: double>>>"

# Bit flags in a rectangle's corner_order: the starting corner, and whether the first edge runs along x.
_STARTS_EAST, _STARTS_NORTH, _X_FIRST = 1, 2, 4

# Tolerance in degrees. Floating-point rounding can make collinear vertices form a sliver, but never this thick.
_MIN_THICKNESS = 1e-13

# Possessive quantifiers prevent a stack overflow in Java's regex engine on rings with many vertices.
_WHITESPACE = r"[ \t\r\n]"
_COORD_PAIR = rf"{_WHITESPACE}*+{NUMBER}{_WHITESPACE}++{NUMBER}{_WHITESPACE}*+"
_RING = rf"{_WHITESPACE}*+\({_COORD_PAIR}(?:,{_COORD_PAIR}){{3,}}+\){_WHITESPACE}*+"
_POLYGON_PATTERN = rf"^POLYGON\({_RING}(?:,{_RING})*+\){_WHITESPACE}*+\z"

# The two common WKT forms of a rectangle, each fully determined by two opposite corners.
_DEGREES = r"(-?\d{1,3}+(?:\.\d++)?+)"
_BOX_X_FIRST = rf"^POLYGON\(\({_DEGREES} {_DEGREES}, ?{_DEGREES} \2, ?\3 {_DEGREES}, ?\1 \4, ?\1 \2\)\)\z"
_BOX_Y_FIRST = rf"^POLYGON\(\({_DEGREES} {_DEGREES}, ?\1 {_DEGREES}, ?{_DEGREES} \3, ?\4 \2, ?\1 \2\)\)\z"


def _vertex_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """Build a point struct, or null if either coordinate is null."""
    return when(
        x.isNotNull() & y.isNotNull(),
        struct(x.alias("x"), y.alias("y"), lit(srid).alias("srid")),
    )


def rectangle(x1: str, y1: str, x2: str, y2: str, x_first: str = "true") -> Column:
    """Build a rectangle from two opposite corners given as double columns, or null if its area is zero.

    The ring starts at the first corner and runs along x first, or along y when ``x_first`` is false.
    """
    return expr(
        f"CASE WHEN {x1} != {x2} AND {y1} != {y2} THEN {_rectangle_sql(x1, y1, x2, y2, x_first)} END"
    )


def build_rings(
    polygon: str, vertex_fn: Callable[[str, str], str] = _vertex_sql
) -> Column:
    """Return a polygon's closed rings, using ``vertex_fn`` to build the SQL for each vertex from its x and y."""
    x1, y1, x2, y2 = (
        f"IF({polygon}.corner_order & {flag} = 0, {polygon}.{axis}{default_bound}, {polygon}.{axis}{flipped_bound})"
        for default_bound, flipped_bound in (("min", "max"), ("max", "min"))
        for axis, flag in (("x", _STARTS_EAST), ("y", _STARTS_NORTH))
    )
    start = vertex_fn(x1, y1)
    along_x = vertex_fn(x2, y1)
    opposite = vertex_fn(x2, y2)
    along_y = vertex_fn(x1, y2)
    return expr(f"""
        CASE WHEN {polygon}.rings IS NOT NULL
             THEN transform({polygon}.rings, ring -> transform(ring, corner -> {vertex_fn("corner.x", "corner.y")}))
             WHEN {polygon}.corner_order & {_X_FIRST} = 0
             THEN array(array({start}, {along_y}, {opposite}, {along_x}, {start}))
             ELSE array(array({start}, {along_x}, {opposite}, {along_y}, {start}))
        END""")


def parse_rectangle_corners(wkt: str) -> Column:
    """Parse a rectangle in one of the common WKT forms into a struct of :func:`rectangle` arguments.

    This is a fast path that supports codegen. When it returns null, fall back to :func:`polygon_from_wkt`.
    """
    x1, y1 = _parse_coordinates_sql(
        f"substr(substring_index({wkt}, ',', 1), {len('POLYGON((') + 1})"
    )
    x2, y2 = _parse_coordinates_sql(
        f"ltrim(substring_index(substring_index({wkt}, ',', 3), ',', -1))"
    )
    corners = f"'x1', {x1}, 'y1', {y1}, 'x2', {x2}, 'y2', {y2}"
    return expr(f"""
        CASE WHEN {wkt} RLIKE r'{_BOX_X_FIRST}' THEN named_struct({corners}, 'x_first', true)
             WHEN {wkt} RLIKE r'{_BOX_Y_FIRST}' THEN named_struct({corners}, 'x_first', false)
        END""")


def polygon_from_wkt(wkt: str) -> Column:
    """Parse a WKT column into a polygon, or null if it is invalid.

    The text must start with exactly ``POLYGON(``, have closed rings of ``x y`` pairs and enclose a nonzero
    area. Rings may have either winding order, and those after the first are holes.
    """
    rings = rf"""
        transform(regexp_extract_all(translate({wkt}, '\t\r\n', '   '), r'\(([^()]++)\)'), ring_text ->
            transform(split(ring_text, ','), pair -> {_vertex_sql(*_parse_coordinates_sql("trim(pair)"))}))"""
    polygon = let("parsed", rings, polygon_from_rings_sql("parsed"))
    return expr(f"CASE WHEN {wkt} RLIKE r'{_POLYGON_PATTERN}' THEN {polygon} END")


def polygon_from_rings(rings: str) -> Column:
    """Apply :func:`polygon_from_rings_sql` to a column. Clearly non-degenerate rectangles take a codegen fast path."""
    first, second, opposite, last = (f"{rings}[0][{index}]" for index in (0, 1, 2, 4))
    side_checks = (
        f"abs({opposite}.{axis} - {first}.{axis}) BETWEEN {10 * _MIN_THICKNESS} AND 360"
        for axis in "xy"
    )
    box = _rectangle_sql(
        f"{first}.x",
        f"{first}.y",
        f"{opposite}.x",
        f"{opposite}.y",
        f"{first}.y = {second}.y",
    )
    return expr(f"""
        CASE WHEN {_is_axis_aligned_sql(rings)} AND {first} = {last} AND {" AND ".join(side_checks)} THEN {box}
             WHEN {rings} IS NOT NULL THEN {polygon_from_rings_sql(rings)}
        END""")


def polygon_from_rings_sql(rings: str) -> str:
    """Return SQL that builds a polygon from rings, yielding null unless they are closed and enclose a nonzero area."""
    shell = f"{rings}[0]"
    xs = f"flatten({rings}).x"
    ys = f"flatten({rings}).y"
    # Use fan triangulation from the first vertex; summing relative to the origin would lose precision on small tiles.
    x0, y0 = f"{shell}[0].x", f"{shell}[0].y"
    triangles = f"""
        transform({polygon_edges_sql(rings)}, e -> named_struct(
            'area', e.sense * {edge_orientation_sql(x0, y0)} / 2,
            'x', ((e.x1 - {x0}) + (e.x2 - {x0})) / 3, 'y', ((e.y1 - {y0}) + (e.y2 - {y0})) / 3))"""
    moments = f"""
        aggregate({triangles}, named_struct('area', 0D, 'x', 0D, 'y', 0D), (m, t) ->
            named_struct('area', m.area + t.area, 'x', m.x + t.area * t.x, 'y', m.y + t.area * t.y))"""
    extent = f"array_max({xs}) - array_min({xs}) + array_max({ys}) - array_min({ys})"
    a, b, c = (f"{shell}[{index}]" for index in range(3))
    polygon = f"""
        CASE WHEN exists({rings}, ring -> ring[0] != element_at(ring, -1))
               OR NOT (moments.area > {_MIN_THICKNESS} * ({extent}) AND moments.area < double('Infinity'))
             THEN NULL
             WHEN {_is_axis_aligned_sql(rings)}
             THEN {_rectangle_sql(f"{a}.x", f"{a}.y", f"{c}.x", f"{c}.y", f"{a}.y = {b}.y")}
             ELSE named_struct(
                'xmin', array_min({xs}), 'ymin', array_min({ys}),
                'xmax', array_max({xs}), 'ymax', array_max({ys}),
                'area', moments.area,
                'centroid_x', {x0} + moments.x / moments.area,
                'centroid_y', {y0} + moments.y / moments.area,
                'is_rectangle', false, 'corner_order', 0, 'rings', {rings}, 'srid', {WGS84})
        END"""
    return let("moments", moments, polygon)


def intersects_box(polygon: str, bbox: BBox | str) -> Column:
    """Check whether a polygon intersects a ``BBox`` or bounds column. Overlapping bounds alone are not sufficient."""
    bounds = (
        (f"{bbox}.{bound}" for bound in BOUNDS)
        if isinstance(bbox, str)
        else (f"{float(coord)!r}D" for coord in bbox)
    )
    xmin, ymin, xmax, ymax = bounds
    corner_orientations = ", ".join(
        edge_orientation_sql(x, y) for x in (xmin, xmax) for y in (ymin, ymax)
    )
    edge_intersects_box = f"""
        exists(outline, e -> e.y1 <= {ymax} AND e.y2 >= {ymin}
                         AND least(e.x1, e.x2) <= {xmax} AND greatest(e.x1, e.x2) >= {xmin}
                         AND least({corner_orientations}) <= 0 AND greatest({corner_orientations}) >= 0)"""
    contains_box = (
        f"size(filter(outline, e -> {ray_crosses_edge_sql(xmin, ymin)})) % 2 = 1"
    )
    exact_check = let(
        "outline",
        polygon_edges_sql(f"{polygon}.rings"),
        f"{edge_intersects_box} OR {contains_box}",
    )
    return expr(f"""
        {polygon}.xmin <= {xmax} AND {polygon}.xmax >= {xmin}
        AND {polygon}.ymin <= {ymax} AND {polygon}.ymax >= {ymin}
        AND ({polygon}.is_rectangle OR {exact_check})""")


def polygon_edges_sql(rings: str) -> str:
    """Return SQL for a polygon's edges, each a ``struct<x1, y1, x2, y2, sense>`` with ``y1 <= y2``.

    ``sense`` is 1 if the interior lies to the left of the edge from the first endpoint to the second, else -1.
    Polygons that share an edge list the same endpoints for it, so they classify nearby points consistently.
    """
    twice_signed_area = """
        aggregate(sequence(1, size(ring) - 1), 0D, (total, i) -> total
            + (ring[i - 1].x - ring[0].x) * (ring[i].y - ring[0].y)
            - (ring[i].x - ring[0].x) * (ring[i - 1].y - ring[0].y))"""
    edges = """
        zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) ->
            IF(a.y <= b.y, named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y, 'sense', turn),
                           named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y, 'sense', -turn)))"""
    winding_sign = f"IF(({twice_signed_area} > 0) = (ring_no = 0), 1, -1)"
    return f"flatten(transform({rings}, (ring, ring_no) -> {let('turn', winding_sign, edges)}))"


def edge_orientation_sql(x: str, y: str) -> str:
    """Return SQL for the cross product that is positive if the point is left of edge ``e``, and zero if collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def ray_crosses_edge_sql(x: str, y: str) -> str:
    """Return a SQL predicate for whether a ray cast east from the point crosses edge ``e``."""
    return f"(e.y1 <= {y} AND {y} < e.y2 AND {edge_orientation_sql(x, y)} > 0)"


def _parse_coordinates_sql(pair: str) -> tuple[str, str]:
    return (
        f"double(substring_index({pair}, ' ', 1))",
        f"double(substring_index({pair}, ' ', -1))",
    )


def _is_axis_aligned_sql(rings: str) -> str:
    """Return a SQL predicate for a single ring of four edges that alternate between horizontal and vertical."""
    a, b, c, d = (f"{rings}[0][{index}]" for index in range(4))
    return f"""size({rings}) = 1 AND size({rings}[0]) = 5
        AND ({a}.y = {b}.y AND {b}.x = {c}.x AND {c}.y = {d}.y AND {d}.x = {a}.x
          OR {a}.x = {b}.x AND {b}.y = {c}.y AND {c}.x = {d}.x AND {d}.y = {a}.y)"""


def _rectangle_sql(x1: str, y1: str, x2: str, y2: str, x_first: str) -> str:
    return f"""named_struct(
        'xmin', least({x1}, {x2}), 'ymin', least({y1}, {y2}),
        'xmax', greatest({x1}, {x2}), 'ymax', greatest({y1}, {y2}),
        'area', abs(({x2} - {x1}) * ({y2} - {y1})),
        'centroid_x', ({x1} + {x2}) / 2, 'centroid_y', ({y1} + {y2}) / 2,
        'is_rectangle', true,
        'corner_order', IF({x1} > {x2}, {_STARTS_EAST}, 0) + IF({y1} > {y2}, {_STARTS_NORTH}, 0)
                        + IF({x_first}, {_X_FIRST}, 0),
        'rings', CAST(NULL AS {RINGS}),
        'srid', {WGS84})"""
