"""Spatial joins between polygons and points or rectangles, implemented as equi-joins on grid cells.

Each polygon is split into *pieces*, one per grid cell it intersects. A piece stores only the edges near
its cell and a ``winding`` number that summarizes the rest, so a point inside a polygon with thousands
of vertices usually needs no edge tests. There are three grid resolutions. Each polygon uses the finest
one on which its extent is at most 64 cells per side, which bounds its number of pieces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from mastgrid.functions.binding import with_pushdown_barrier, let
from mastgrid.functions.geometry import (
    BOUNDS,
    RINGS,
    polygon_edges_sql,
    intersects_box,
    ray_crosses_edge_sql,
    build_rings,
    edge_orientation_sql,
)
from mastgrid.operators.skew import sketch_hot_keys, salted_join, join_group_summary
from mastgrid.scratch import materialize_with_metrics, materialize_as_parquet

# Cell sizes in degrees. Powers of two make every cell boundary exact in floating point.
_GRID_CELL_SIZES = (1 / 64, 1.0, 64.0)
_MAX_CELLS_PER_SIDE = 64
_GRID_LIMIT_DEGREES = 360

# Overlaps below this fraction of a rectangle's area are rounding error and are treated as zero.
_NEGLIGIBLE_AREA_RATIO = 1e-12

_SHAPE_ID_COLUMNS = ["_rings_hash", "_bounds_hash"]

_POINT_IN_BOUNDS_SQL = "lon >= _xmin AND lon <= _xmax AND lat >= _ymin AND lat <= _ymax"
_POINT_IN_POLYGON_SQL = f"""
    _edges IS NULL
    OR aggregate(_edges, _winding, (winding, e) -> winding + e.sense * (
           int({ray_crosses_edge_sql("lon", "lat")})
           + int(e.x1 >= _east AND e.y1 > lat) - int(e.x2 >= _east AND e.y2 > lat))) % 2 != 0
    OR exists(_edges, e -> {edge_orientation_sql("lon", "lat")} = 0 AND lat >= e.y1 AND lat <= e.y2
                       AND lon >= least(e.x1, e.x2) AND lon <= greatest(e.x1, e.x2))"""


def join_points_in_shapes(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """Join each polygon ``geom`` to the points with valid ``lat``, ``lon`` inside it or on its boundary.

    The result has the columns of both inputs except ``geom``. A point falls in one cell per grid, so there are
    no duplicate pairs. A point on a shared edge matches every polygon that shares it.
    """
    shapes, cell_sizes = materialize_with_metrics(shapes, _collect_cell_sizes())
    matches = _join_pieces_to_points(
        _prevent_broadcast(_split_shapes_by_grid(shapes)), points, cell_sizes
    )
    return matches.select(*_attribute_columns(shapes), *points.columns)


def aggregate_points_in_shapes(
    shapes: DataFrame,
    points: DataFrame,
    aggregates: Sequence[Column],
    group_cols: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Aggregate the points contained in each shape, returning one row per shape and value of ``group_cols``.

    Polygons are deduplicated before the join, so the cost grows with duplicates plus points, not their
    product. With ``how="left"``, shapes with no points or a null ``geom`` are kept with null aggregates.
    """
    return PreparedShapes(shapes, keep_pieces=False).aggregate(
        points, aggregates, group_cols, how
    )


def deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Return one row per distinct polygon, keeping only the ``geom`` fields that this module's joins need."""
    return _deduplicate_by_shape_id(_with_shape_id(shapes))


class PreparedShapes:
    """Polygons split by grid cell and materialized once, for reuse across multiple batches of points."""

    def __init__(self, shapes: DataFrame, keep_pieces: bool = True):
        metrics = _collect_cell_sizes(), sketch_hot_keys(_SHAPE_ID_COLUMNS)
        self._shapes, self._sides, self._much_copied = materialize_with_metrics(
            _with_shape_id(shapes), *metrics
        )
        pieces = _split_shapes_by_grid(_deduplicate_by_shape_id(self._shapes))
        self._pieces = (
            materialize_as_parquet(pieces)
            if keep_pieces
            else _prevent_broadcast(pieces)
        )

    def aggregate(
        self,
        points: DataFrame,
        aggregates: Sequence[Column],
        group_cols: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Aggregate the points contained in each prepared shape. See :func:`aggregate_points_in_shapes`."""
        aggregated = (
            _join_pieces_to_points(self._pieces, points, self._sides)
            .groupBy(*_SHAPE_ID_COLUMNS, *group_cols)
            .agg(*aggregates)
        )
        return salted_join(
            self._shapes, aggregated, _SHAPE_ID_COLUMNS, self._much_copied, how
        ).drop(*_SHAPE_ID_COLUMNS)


def aggregate_overlaps(
    shapes: DataFrame, boxes: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Add aggregates over each shape's :func:`compute_overlap_areas` rows, or nulls if it has no overlaps.

    Polygons are deduplicated before the join.
    """

    def aggregate_by_shape_id(materialized_shapes: DataFrame) -> DataFrame:
        unique_shapes = materialized_shapes.groupBy(*_SHAPE_ID_COLUMNS).agg(
            first("geom").alias("geom")
        )
        return (
            compute_overlap_areas(unique_shapes, boxes)
            .groupBy(*_SHAPE_ID_COLUMNS)
            .agg(*aggregates)
        )

    return join_group_summary(
        _with_shape_id(shapes), _SHAPE_ID_COLUMNS, aggregate_by_shape_id, "left"
    ).drop(*_SHAPE_ID_COLUMNS)


def compute_overlap_areas(shapes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute the intersection area of each polygon in ``shapes`` with the bounding box of each row in ``boxes``.

    The result has the columns of both inputs except ``geom``, plus ``overlap`` in square degrees. A pair's
    area may be split across several rows. Pairs that only touch produce no rows.
    """
    shapes, shape_cell_sizes = materialize_with_metrics(shapes, _collect_cell_sizes())
    boxes, box_cell_sizes = materialize_with_metrics(boxes, _collect_cell_sizes())
    cell_sizes = sorted({*shape_cell_sizes, *box_cell_sizes})

    def split_into_pieces(df: DataFrame, native_grid_col: str) -> DataFrame:
        exploded = _explode_cell_sizes(df, cell_sizes).where(
            col("_side") >= _choose_cell_size()
        )
        return _pieces(
            exploded.withColumn(native_grid_col, col("_side") == _choose_cell_size())
        )

    polygons = shapes.withColumn(
        "geom", col("geom").withField("rings", build_rings("geom"))
    )
    pieces = split_into_pieces(polygons, "_shape_grid")
    rectangles = boxes.withColumn(
        "geom", col("geom").withField("rings", lit(None).cast(RINGS))
    )
    clipped = split_into_pieces(rectangles, "_box_grid").selectExpr(
        *_attribute_columns(boxes),
        "_cell",
        "_box_grid",
        "greatest(_xmin, _east - _side) AS _left",
        "greatest(_ymin, _north - _side) AS _bottom",
        "least(_xmax, _east) - _left AS _width",
        "least(_ymax, _north) - _bottom AS _height",
    )
    # Match each pair only on the grid of its larger geometry to avoid double counting.
    pairs = (
        _prevent_broadcast(pieces)
        .join(clipped, "_cell")
        .where("_shape_grid OR _box_grid")
    )
    overlap_sql = f"filter(array({_overlap_area_sql()}), area -> area > {_NEGLIGIBLE_AREA_RATIO} * _width * _height)"
    return pairs.select(
        *_attribute_columns(shapes),
        *_attribute_columns(boxes),
        explode(expr(overlap_sql)).alias("overlap"),
    )


def join_shapes_to_boxes(shapes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each unclipped polygon to the ``geom`` rectangles in ``boxes`` that it touches or overlaps.

    The result has all shape columns and the box attribute columns. To avoid duplicates, each pair is matched only on
    the grid of its larger geometry, in the cell containing the south-west corner of their bounding box intersection.
    """
    shapes, shape_cell_sizes = materialize_with_metrics(shapes, _collect_cell_sizes())
    boxes, box_cell_sizes = materialize_with_metrics(boxes, _collect_cell_sizes())

    def explode_to_cells(df: DataFrame, native_grid_col: str) -> DataFrame:
        with_bounds = df.withColumns(
            {
                "_own": _choose_cell_size(),
                **{f"_{bound}": col(f"geom.{bound}") for bound in BOUNDS},
            }
        )
        exploded = _explode_cell_sizes(
            with_bounds, sorted({*shape_cell_sizes, *box_cell_sizes})
        ).where("_side >= _own")
        cells = exploded.withColumn("_column", _explode_cell_indexes("x")).withColumn(
            "_row", _explode_cell_indexes("y")
        )
        return cells.withColumns(
            {"_cell": _cell("_column", "_row"), native_grid_col: expr("_side = _own")}
        )

    box = struct(*(col(f"_{bound}").alias(bound) for bound in BOUNDS)).alias("_box")
    rectangles = explode_to_cells(boxes, "_box_grid").select(
        *_attribute_columns(boxes), box, "_cell", "_box_grid"
    )
    corner = (
        f"floor(greatest(_{axis}min, _box.{axis}min, -{_GRID_LIMIT_DEGREES}) / _side)"
        for axis in "xy"
    )
    return (
        _prevent_broadcast(explode_to_cells(shapes, "_shape_grid"))
        .join(rectangles, "_cell")
        .where(
            expr("_shape_grid OR _box_grid")
            & (col("_cell") == _cell(*corner))
            & intersects_box("geom", "_box")
        )
        .select(*shapes.columns, *_attribute_columns(boxes))
    )


def _join_pieces_to_points(
    pieces: DataFrame, points: DataFrame, cell_sizes: list[float]
) -> DataFrame:
    point_cells = _explode_cell_sizes(points, cell_sizes).select(
        *points.columns, _cell("floor(lon / _side)", "floor(lat / _side)")
    )
    candidates = pieces.join(point_cells, "_cell").where(_POINT_IN_BOUNDS_SQL)
    # Keep the point-in-polygon test out of the join condition, where it would disable codegen for the join.
    return candidates.withColumn("_edges", with_pushdown_barrier("_edges")).where(
        _POINT_IN_POLYGON_SQL
    )


def _prevent_broadcast(pieces: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates the pieces' size from the unsplit shapes and might broadcast them."""
    return pieces.hint("merge")


def _deduplicate_by_shape_id(shapes: DataFrame) -> DataFrame:
    geom_fields = [*BOUNDS, "rings"]
    unique_shapes = (
        shapes.where(isnotnull("geom"))
        .select(*_SHAPE_ID_COLUMNS, *(f"geom.{field}" for field in geom_fields))
        .distinct()
    )
    return unique_shapes.select(*_SHAPE_ID_COLUMNS, struct(*geom_fields).alias("geom"))


def _with_shape_id(shapes: DataFrame) -> DataFrame:
    """Add a 128-bit geometry fingerprint as two hash columns. Duplicate polygons get the same values."""
    hashes = xxhash64("geom.rings"), xxhash64(*(f"geom.{bound}" for bound in BOUNDS))
    return shapes.withColumns(dict(zip(_SHAPE_ID_COLUMNS, hashes)))


def _attribute_columns(shapes: DataFrame) -> list[str]:
    return [name for name in shapes.columns if name != "geom"]


def _choose_cell_size() -> Column:
    extent = "greatest(geom.xmax - geom.xmin, geom.ymax - geom.ymin)"
    when_clauses = " ".join(
        f"WHEN {extent} <= {size * _MAX_CELLS_PER_SIDE}D THEN {size}D"
        for size in _GRID_CELL_SIZES[:-1]
    )
    return expr(f"CASE {when_clauses} ELSE {_GRID_CELL_SIZES[-1]}D END")


def _collect_cell_sizes() -> Column:
    """Return an aggregate of the distinct cell sizes the shapes use. Points only need indexing on those grids."""
    return collect_set(when(isnotnull("geom"), _choose_cell_size()))


def _explode_cell_sizes(df: DataFrame, cell_sizes: list[float]) -> DataFrame:
    return df.withColumn("_side", explode(lit(cell_sizes).cast("array<double>")))


def _split_shapes_by_grid(shapes: DataFrame) -> DataFrame:
    return _pieces(shapes.withColumn("_side", _choose_cell_size()))


def _cell(column: str, row: str) -> Column:
    return expr(
        f"shiftleft(bigint(_side), 40) + shiftleft({column}, 20) + {row}"
    ).alias("_cell")


def _explode_cell_indexes(axis: str) -> Column:
    low, high = (
        f"floor(least(greatest(_{axis}{end}, -{_GRID_LIMIT_DEGREES}), {_GRID_LIMIT_DEGREES}) / _side)"
        for end in ("min", "max")
    )
    return expr(f"explode(sequence({low}, {high}))")


def _pieces(shapes: DataFrame) -> DataFrame:
    """Split each polygon on the grid with cell size ``_side``. ``_edges`` is null for the pieces of a rectangle.

    For a chain of edges east of a cell, the net crossings of an eastward ray depend only on its two endpoints.
    Those endpoints belong to edges in the cell's own grid column. Edges near the cell are kept, edges south of it
    never contribute, and edges north of it contribute a constant for the whole cell, stored as ``_winding``.
    """
    polygon_edges = shapes.selectExpr(
        *_attribute_columns(shapes),
        *(f"geom.{bound} AS _{bound}" for bound in BOUNDS),
        f"{polygon_edges_sql('geom.rings')} AS _edges",
    )
    passthrough_cols = [name for name in polygon_edges.columns if name != "_edges"]
    strips = polygon_edges.withColumn("_column", _explode_cell_indexes("x")).selectExpr(
        *passthrough_cols,
        "_column",
        """filter(_edges, e -> least(e.x1, e.x2) < (_column + 1) * _side
                           AND greatest(e.x1, e.x2) >= _column * _side) AS _edges""",
    )
    cells = strips.withColumn("_row", _explode_cell_indexes("y")).selectExpr(
        *passthrough_cols,
        "_column",
        "_row",
        "(_column + 1) * _side AS _east",
        "(_row + 1) * _side AS _north",
        """aggregate(filter(_edges, e -> e.y1 >= (_row + 1) * _side), 0, (winding, e) -> winding + e.sense
               * (int(e.x1 >= (_column + 1) * _side) - int(e.x2 >= (_column + 1) * _side))) AS _winding""",
        "filter(_edges, e -> e.y1 < (_row + 1) * _side AND e.y2 >= _row * _side) AS _edges",
    )
    nonempty_cells = cells.where("_edges IS NULL OR size(_edges) > 0 OR _winding != 0")
    return nonempty_cells.select(
        *passthrough_cols,
        "_east",
        "_north",
        "_winding",
        "_edges",
        _cell("_column", "_row"),
    )


def _overlap_area_sql() -> str:
    """Build SQL for the intersection area of a piece and a rectangle in its cell, using Green's theorem.

    Each edge adds or subtracts the area of the rectangle that lies west of it.
    """
    x_low, x_high = (
        f"e.x1 - _left + (e.x2 - e.x1) * (rise[{end}] - (e.y1 - _bottom)) / (e.y2 - e.y1)"
        for end in (0, 1)
    )
    clamped_min, clamped_max = (
        f"least(greatest(span[{end}], 0D), _width)" for end in (0, 1)
    )
    mean_width = let(
        "span",
        f"sort_array(array({x_low}, {x_high}))",
        f"""IF({clamped_min} = {clamped_max}, {clamped_min},
               (({clamped_max} - {clamped_min}) * ({clamped_max} + {clamped_min}) / 2 + _width * (span[1] - {clamped_max})) / (span[1] - span[0]))""",
    )
    area_west_of_edge = let(
        "rise",
        "array(least(greatest(e.y1 - _bottom, 0D), _height), least(greatest(e.y2 - _bottom, 0D), _height))",
        f"""IF(rise[1] > rise[0], (rise[1] - rise[0]) * {mean_width}, 0D)
            + _width * (rise[0] * int(e.x1 >= _east) - rise[1] * int(e.x2 >= _east))""",
    )
    edge_filter = """e.y2 > _bottom AND (e.x1 > _left OR e.x2 > _left)
                 AND (e.y1 - _bottom < _height OR e.x1 >= _east OR e.x2 >= _east)"""
    return f"""aggregate(filter(_edges, e -> {edge_filter}), _winding * _width * _height,
                         (area, e) -> area + e.sense * {area_west_of_edge})"""
