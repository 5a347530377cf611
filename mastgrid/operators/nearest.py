"""Exact nearest-neighbour join on the sphere, with no maximum distance.

Sites are deduplicated by position and counted. If there are at most ``broadcast_limit``, they are broadcast to every
task and the points are not shuffled. Otherwise, a bounded sample of the sites drives a spatially
partitioned join:

1. The sample partitions the sites into compact blocks of similar size, even when their density is skewed.
2. Each point is shuffled once, to its home block (the one that contains it). Most points are resolved there,
   because their nearest sites are closer than any other block's bounding box.
3. Unresolved points also query nearby blocks, which return only the sites that can improve the result.
4. Each block is searched in its own task. A block with many points is salted across several tasks.

Unlike an expanding-radius search, neither strategy compares a remote point with every site in a dense cluster.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastgrid.functions.sphere import EARTH_RADIUS_M, to_ecef
from mastgrid.operators.box_tree import BoxTree
from mastgrid.schemas import POSITION_COLS
from mastgrid.scratch import materialize, materialize_with_count

BROADCAST_LIMIT = 400_000

_FOUND = "array<struct<lat: double, lon: double, meters: double>>"
_MILLIMETRE = 0.001

# Searches run on the unit sphere, where the maximum chord length is 2. Groups are spaced farther apart than that
# along a fourth axis, so they never match each other.
_LONGEST_CHORD = 2.5
_GROUP_SPACING = 4.0


def with_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    name: str,
    count: int = 1,
    group: str | None = None,
    ties_m: float = _MILLIMETRE,
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Add the array column ``name`` with each point's ``count`` nearest sites, as ``struct<lat, lon, meters>``.

    Both sides need non-null ``lat`` and ``lon``. Distances are rounded to ``ties_m`` metres for comparison, or
    compared exactly if it is 0. Ties are broken by lower latitude, then longitude. The array is shorter if there
    are too few sites. ``group`` names an integer column with values below 2**50 on both sides; if it is set, a
    point only matches sites in the same group.
    """
    keys = [*POSITION_COLS, group] if group else POSITION_COLS
    ranking = _RankingSpec(count, ties_m)
    sites, site_count = materialize_with_count(sites.select(*keys).distinct())
    if site_count == 0:
        return points.withColumn(name, array().cast(_FOUND))
    if site_count > broadcast_limit:
        matched = _search_in_blocks(points, sites, site_count, ranking, broadcast_limit)
        return matched.withColumn(name, col("_found")).drop("_found")

    index = _SiteIndex(sites.toArrow().columns, ranking)

    @arrow_udf(_FOUND)
    def nearest_sites(*position: pa.Array) -> pa.Array:
        return index.search(position)

    return points.withColumn(name, nearest_sites(*keys))


def with_nearest_distance(
    points: DataFrame, sites: DataFrame, name: str, group: str | None = None
) -> DataFrame:
    """Add the distance in metres from each point to its nearest site, or null if there is no site."""
    matched = with_nearest_sites(points, sites, name, group=group, ties_m=0)
    return matched.withColumn(name, get(name, 0)["meters"])


class _RankingSpec(NamedTuple):
    """The number of sites to return per point, and the precision in metres for comparing distances."""

    sites: int
    ties_m: float

    @property
    def slack(self) -> float:
        """The maximum difference between two chord lengths that can still tie, including rounding error."""
        return (self.ties_m + _MILLIMETRE) / EARTH_RADIUS_M

    def keys(self, meters: np.ndarray) -> np.ndarray:
        """Return the sort keys for the distances."""
        return np.floor(meters / self.ties_m + 0.5) if self.ties_m else meters

    def radius(
        self, points: int, point_idx: np.ndarray, chord: np.ndarray
    ) -> np.ndarray:
        """Return each point's search radius: the chord length beyond which no site can displace a current match."""
        is_last_rank = _index_within_run(point_idx) == self.sites - 1
        radius = np.full(points, _LONGEST_CHORD)
        radius[point_idx[is_last_rank]] = chord[is_last_rank] + self.slack
        return radius

    def best_of(self, candidates: Column) -> Column:
        """Return the top-ranked sites from an array of candidates, in rank order."""

        def with_sort_key(site: Column) -> Column:
            key = (
                floor(site["meters"] / self.ties_m + 0.5)
                if self.ties_m
                else site["meters"]
            )
            return struct(key, site.alias("site"))

        return F.slice(sort_array(transform(candidates, with_sort_key)), 1, self.sites)[
            "site"
        ]


class _SiteIndex:
    """In-memory spatial index over a bounded set of sites, given as latitude, longitude and optional group columns."""

    def __init__(self, columns: Sequence[pa.Array], ranking: _RankingSpec):
        self.lat = np.asarray(columns[0])
        self.lon = np.asarray(columns[1])
        self.ranking = ranking
        coords = _to_cartesian(columns)
        self.tree = BoxTree(coords, coords, ranking.sites)

    def ranked(
        self, coords: np.ndarray, radius: float | np.ndarray = _LONGEST_CHORD
    ) -> list[np.ndarray]:
        """Return point indexes, site indexes and chords for the nearest sites in range, sorted by point and rank."""
        batches = []
        for point_idx, site_idx, chord in self.tree.nearest(
            coords, self.ranking.sites, radius, self.ranking.slack
        ):
            order = np.lexsort(
                (
                    self.lon[site_idx],
                    self.lat[site_idx],
                    self.ranking.keys(_meters(chord)),
                    point_idx,
                )
            )
            top_k = order[_index_within_run(point_idx) < self.ranking.sites]
            batches.append((point_idx[top_k], site_idx[top_k], chord[top_k]))
        return [np.concatenate(arrays) for arrays in zip(*batches)]

    def search(self, columns: Sequence[pa.Array]) -> pa.Array:
        """Return the list of nearest sites for each point."""
        return self.listed(len(columns[0]), *self.ranked(_to_cartesian(columns)))

    def listed(
        self,
        points: int,
        point_idx: np.ndarray,
        site_idx: np.ndarray,
        chord: np.ndarray,
    ) -> pa.Array:
        """Convert the output of :meth:`ranked` to a list array of length ``points``, with one list per point."""
        matches = pa.StructArray.from_arrays(
            [self.lat[site_idx], self.lon[site_idx], _meters(chord)],
            [*POSITION_COLS, "meters"],
        )
        return _to_list_array(point_idx, points, matches)


def _search_in_blocks(
    points: DataFrame,
    sites: DataFrame,
    site_count: int,
    ranking: _RankingSpec,
    limit: int,
) -> DataFrame:
    """Add each point's nearest sites as ``_found``, holding at most about ``limit`` rows per task."""
    keys = sites.columns
    # Always include one site so that the sample is never empty.
    sample = (
        sites.sample(fraction=limit / 4 / site_count, seed=0)
        .union(sites.limit(1))
        .distinct()
    )
    sample_index = _SiteIndex(sample.toArrow().columns, ranking)
    block_count = min(
        sample_index.tree.leaves, 2 ** math.ceil(math.log2(8 * site_count / limit))
    )

    def locate_block(position: Sequence[pa.Array]) -> np.ndarray:
        return (
            sample_index.tree.nearby_leaf(_to_cartesian(position))
            * block_count
            // sample_index.tree.leaves
        )

    @arrow_udf("bigint")
    def assign_site_block(*position: pa.Array) -> pa.Array:
        return pa.array(locate_block(position))

    sites_with_block = materialize(sites.withColumn("_block", assign_site_block(*keys)))
    block_ids, block_tree = _build_block_tree(sites_with_block, keys)
    non_empty_blocks = np.sort(block_ids)

    @arrow_udf("bigint")
    def assign_home_block(*position: pa.Array) -> pa.Array:
        # Points in a block with no sites are assigned to the next non-empty block.
        return pa.array(
            non_empty_blocks.take(
                np.searchsorted(non_empty_blocks, locate_block(position)), mode="clip"
            )
        )

    def search_home_block(queries: pa.Table, index: _SiteIndex) -> pa.Table:
        """Add ``_found`` and the remaining search ``_radius``, which is null if no other block is within it."""
        coords = _to_cartesian(queries.select(keys).columns)
        point_idx, site_idx, chord = index.ranked(coords)
        radius = ranking.radius(len(queries), point_idx, chord)
        is_resolved = np.ones(len(queries), bool)
        is_resolved[find_nearby_blocks(coords, radius, queries["_block"])[0]] = False
        with_matches = queries.append_column(
            "_found", index.listed(len(queries), point_idx, site_idx, chord)
        )
        return with_matches.append_column("_radius", pa.array(radius, mask=is_resolved))

    def find_nearby_blocks(
        coords: np.ndarray, radius: np.ndarray, home_block: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        point_idx, box_idx, _ = (
            np.concatenate(arrays) for arrays in zip(*block_tree.within(coords, radius))
        )
        is_other_block = block_ids[box_idx] != np.asarray(home_block)[point_idx]
        return point_idx[is_other_block], block_ids[box_idx[is_other_block]]

    @arrow_udf("array<bigint>")
    def list_blocks_to_search(
        home_block: pa.Array, radius: pa.Array, *position: pa.Array
    ) -> pa.Array:
        coords = _to_cartesian(position)
        point_idx, _, chord = sample_index.ranked(coords, np.asarray(radius))
        point_idx, block = find_nearby_blocks(
            coords,
            np.minimum(radius, ranking.radius(len(home_block), point_idx, chord)),
            home_block,
        )
        return _to_list_array(point_idx, len(home_block), pa.array(block))

    def search_nearby_block(queries: pa.Table, index: _SiteIndex) -> pa.Table:
        point_idx, site_idx, chord = index.ranked(
            _to_cartesian(queries.select(keys).columns), np.asarray(queries["_radius"])
        )
        return queries.append_column(
            "_rivals", index.listed(len(queries), point_idx, site_idx, chord)
        ).take(np.unique(point_idx))

    home_queries = points.withColumn("_block", assign_home_block(*keys))
    home_schema = StructType(
        [*home_queries.schema, *StructType.fromDDL(f"_found {_FOUND}, _radius double")]
    )
    home_results = _search_blocks(
        home_queries, sites_with_block, ranking, limit, search_home_block, home_schema
    )
    home_results = materialize(
        home_results.withColumn("_point", monotonically_increasing_id())
    )

    unresolved = home_results.where(isnotnull("_radius"))
    nearby_block = explode(list_blocks_to_search("_block", "_radius", *keys)).alias(
        "_block"
    )
    nearby_queries = unresolved.select("_point", "_radius", *keys, nearby_block)
    nearby_schema = StructType.fromDDL(f"_point bigint, _rivals {_FOUND}")
    nearby_results = _search_blocks(
        nearby_queries,
        sites_with_block,
        ranking,
        limit,
        search_nearby_block,
        nearby_schema,
    )
    candidates = nearby_results.groupBy("_point").agg(
        flatten(collect_list("_rivals")).alias("_rivals")
    )
    top_k = coalesce(ranking.best_of(concat("_found", "_rivals")), "_found")
    merged = (
        unresolved.join(candidates, "_point", "left")
        .withColumn("_found", top_k)
        .drop("_rivals")
    )
    return (
        home_results.where(isnull("_radius"))
        .unionByName(merged)
        .drop("_block", "_point", "_radius")
    )


def _search_blocks(
    points: DataFrame,
    sites: DataFrame,
    ranking: _RankingSpec,
    limit: int,
    search_fn: Callable[[pa.Table, _SiteIndex], pa.Table],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``search_fn`` to bounded batches of each ``_block``'s points and all its sites, returning ``output_schema``."""
    keys = sites.drop("_block").columns
    points = materialize(points)
    arrow_schema = to_arrow_schema(output_schema)
    # Safe to broadcast: one row per block, and there are fewer blocks than sampled sites.
    salt_counts = broadcast(
        points.groupBy("_block").agg(ceil(F.count("*") / (limit / 4)).alias("_shares"))
    )
    # Salt by row position in the checkpoint, so that duplicate points are also spread across tasks.
    hashed_points = points.withColumn(
        "_share", xxhash64(monotonically_increasing_id())
    ).join(salt_counts, "_block")
    salted_points = hashed_points.withColumn("_share", pmod("_share", "_shares")).drop(
        "_shares"
    )
    replicated_sites = sites.join(salt_counts, "_block").selectExpr(
        *keys, "_block", "explode(sequence(0, _shares - 1)) AS _share"
    )

    def search_block(block_points: pa.Table, block_sites: pa.Table) -> pa.Table:
        index = _SiteIndex(block_sites.select(keys).columns, ranking)
        return (
            search_fn(block_points, index).select(arrow_schema.names).cast(arrow_schema)
        )

    return (
        salted_points.groupBy("_block", "_share")
        .cogroup(replicated_sites.groupBy("_block", "_share"))
        .applyInArrow(search_block, output_schema)
    )


def _build_block_tree(
    sites_with_block: DataFrame, keys: list[str]
) -> tuple[np.ndarray, BoxTree]:
    """Return the block ids and a tree of their bounding boxes."""
    axes = [axis / EARTH_RADIUS_M for axis in to_ecef()] + [
        col(key) * _GROUP_SPACING for key in keys[2:]
    ]
    ids, *bounds = (
        sites_with_block.groupBy("_block")
        .agg(*map(F.min, axes), *map(F.max, axes))
        .toArrow()
        .columns
    )
    corners = np.array([np.asarray(bound) for bound in bounds])
    return np.asarray(ids), BoxTree(corners[: len(axes)], corners[len(axes) :])


def _to_cartesian(columns: Sequence[pa.Array]) -> np.ndarray:
    lat = np.radians(np.asarray(columns[0]))
    lon = np.radians(np.asarray(columns[1]))
    groups = [np.asarray(group) * _GROUP_SPACING for group in columns[2:]]
    return np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat), *groups]
    )


def _meters(chord: np.ndarray) -> np.ndarray:
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / 2, 1))


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _to_list_array(
    parent_idx: np.ndarray, list_count: int, values: pa.Array
) -> pa.Array:
    """Group ``values`` into ``list_count`` lists by ``parent_idx``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(list_count + 1)).astype(np.int32), values
    )
