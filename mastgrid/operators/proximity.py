"""Distance join: find all site-point pairs that are at most a given number of metres apart."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    radians,
    sequence,
    sqrt,
    when,
)

from mastgrid.functions.sphere import EARTH_RADIUS_M, to_ecef, haversine_meters
from mastgrid.operators.skew import sketch_hot_keys, salted_join
from mastgrid.scratch import materialize_with_metrics

_AXES = ("x", "y", "z")
_ROUNDING_TOLERANCE_M = 0.001

# At this cube size or larger, cube indexes fit in the 18 bits that the join key allocates to each axis.
_MIN_CUBE_SIZE_M = 100.0
_CUBE_SIZE_PER_RADIUS = 3

# Each grid replicates every point, and each cube boundary replicates the sites near it. Filtering out a pair is far
# cheaper than shuffling a row, and a cube of this size still holds at most a few hundred speed tiles.
_MIN_VARIABLE_CUBE_SIZE_M = 9_000.0
_GRID_GROWTH_FACTOR = 3


def with_site_coordinates(rows: DataFrame) -> DataFrame:
    """Rename ``lat`` and ``lon`` to ``site_lat`` and ``site_lon``."""
    return rows.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def join_within_distance(
    sites: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Join sites (``site_lat``, ``site_lon``) to the points (``lat``, ``lon``) within ``radius_m`` metres of them.

    The result has the columns of both sides and the distance as ``meters``. Each pair appears only once.
    """
    return _join_on_cubes(
        sites,
        points,
        lit(float(radius_m)),
        [max(_CUBE_SIZE_PER_RADIUS * radius_m, _MIN_CUBE_SIZE_M)],
    )


def join_within_site_radius(
    sites: DataFrame, points: DataFrame, radius_col: str, max_radius_m: float
) -> DataFrame:
    """Like :func:`join_within_distance`, but with a per-site radius from the column ``radius_col``.

    Sites are assigned to grids of increasing cube size, so a few large radii do not coarsen the whole join.
    ``max_radius_m`` only sizes the coarsest grid; sites with a larger radius still get all their matches.
    """
    cube_sizes = [_MIN_VARIABLE_CUBE_SIZE_M]
    while cube_sizes[-1] < 2 * max_radius_m:
        cube_sizes.append(cube_sizes[-1] * _GRID_GROWTH_FACTOR)
    return _join_on_cubes(sites, points, col(radius_col).cast("double"), cube_sizes)


def _join_on_cubes(
    sites: DataFrame, points: DataFrame, radius: Column, cube_sizes: list[float]
) -> DataFrame:
    """Join on grid cubes, assigning each point to one cube per grid and each site to up to eight its disc can overlap.

    The cube key is the only column added to the shuffled rows.
    """
    cube_size = get(lit([float(size) for size in cube_sizes]), "_grid")
    fitting_grids = [
        when(radius * 2 <= size, grid) for grid, size in enumerate(cube_sizes[:-1])
    ]
    site_cubes = sites.withColumn(
        "_grid", coalesce(*fitting_grids, lit(len(cube_sizes) - 1))
    ).withColumn("_side", cube_size)
    for axis, centre in zip(_AXES, to_ecef("site_lat", "site_lon")):
        site_cubes = site_cubes.withColumn(
            f"_cube_{axis}", explode(_cube_indexes_for_axis(centre, radius))
        )
    site_cubes = site_cubes.select(
        *sites.columns, _cube_key(*(f"_cube_{axis}" for axis in _AXES)).alias("_cube")
    )

    point_cubes = (
        points.withColumns({f"_{axis}": value for axis, value in zip(_AXES, to_ecef())})
        .withColumn("_grid", explode(lit(list(range(len(cube_sizes))))))
        .withColumn("_side", cube_size)
        .select(
            *points.columns,
            _cube_key(*(f"floor(_{axis} / _side)" for axis in _AXES)).alias("_cube"),
        )
    )
    point_cubes, hot_key_sketch = materialize_with_metrics(
        point_cubes, sketch_hot_keys(["_cube"])
    )
    # Spark underestimates the size of both sides; the merge hint prevents it from broadcasting either.
    candidate_pairs = salted_join(
        point_cubes, site_cubes.hint("merge"), ["_cube"], hot_key_sketch
    )
    distance_m = haversine_meters("lat", "lon", "site_lat", "site_lon")
    matched_pairs = candidate_pairs.where(
        _distance_prefilter(radius) & (distance_m <= radius)
    )
    return matched_pairs.select(
        *points.columns, *sites.columns, distance_m.alias("meters")
    )


def _cube_indexes_for_axis(centre: Column, radius: Column) -> Column:
    """Return the indexes along one axis of the cubes that a disc on the Earth's surface can overlap.

    A disc is nearly flat, so its extent along an axis is its radius times its tilt, plus a curvature correction.
    """
    tilt = sqrt(1 - F.pow(centre / EARTH_RADIUS_M, 2))
    extent = (
        least(radius, radius * tilt + radius * radius / (2 * EARTH_RADIUS_M))
        + _ROUNDING_TOLERANCE_M
    )
    return sequence(
        floor((centre - extent) / col("_side")), floor((centre + extent) / col("_side"))
    )


def _distance_prefilter(radius: Column) -> Column:
    """Reject most distant pairs with a cheap bounding-box check in degrees. Out-of-range latitudes always pass."""
    radius_deg = (radius + _ROUNDING_TOLERANCE_M) * math.degrees(1 / EARTH_RADIUS_M)
    lat_diff = expr("abs(lat - site_lat)")
    lon_diff = expr("greatest(180 - abs(180 - abs(lon - site_lon)), 0)")
    # Scale longitude at the disc's poleward edge, where the meridians are closest together.
    lon_scale = cos(radians(F.abs("site_lat") + radius_deg))
    in_bbox = (lat_diff <= radius_deg) & (lon_diff * lon_scale <= radius_deg)
    return in_bbox | expr("abs(lat) > 90 OR abs(site_lat) > 90")


def _cube_key(x: str, y: str, z: str) -> Column:
    return expr(
        f"shiftleft(bigint(_grid), 54) + shiftleft({x}, 36) + shiftleft({y}, 18) + {z}"
    )
