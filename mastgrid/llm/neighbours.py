"""Approximate nearest neighbours by stable projections and a k-d tree (Sun, Wang, Qin, Zhang and Lin, PVLDB 2014).

Unit vectors are projected onto a few Gaussian directions. The ratio of two vectors' squared projected distance to
their true squared distance follows a chi-square distribution. A query reads candidates from the tree in order of
projected distance and verifies them. It terminates early once that distribution makes it unlikely that any remaining
vector is nearer than its current k-th neighbour.

The top of the tree is fitted on a sample, and its leaves are the cells used as Spark's shuffle key. Each task builds a
subtree over its own rows. A query first searches its own cell, and then only the cells within its search radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, desc, lit, row_number

from mastgrid.llm.arrays import sizes_to_offsets
from mastgrid.llm.vectors import (
    MAX_CELLS,
    split_by_dimension,
    to_scaled_vectors,
    meet_in_tiles,
    deduplicate_embeddings,
    slice_batches,
    sample_unit_vectors,
    to_unit_vectors,
)
from mastgrid.scratch import Materializer, stored, workspace
from mastgrid.sources.tables import create_local_df

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_LEAF_ROWS = 256

# Allows for floating-point error in matrix products, which only select the candidates that are then scored exactly.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Settings for index construction and early termination."""

    projections: int = 8  # Number of projection directions. Must be even.
    confidence: float = 0.98  # Minimum probability of finding each true neighbour.
    sample_rows: int = (
        32_768  # Maximum sample size for fitting the top of the tree. All vectors are indexed.
    )
    cell_rows: int = 16_384  # Approximate maximum number of vectors per tile.
    query_rows: int = 1024  # Approximate maximum number of queries per tile.
    seed: int = 0


@dataclass(frozen=True)
class KdTree:
    """A balanced k-d tree: each level's split axes and values, and the bounding box of each leaf."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Split at the median of the highest-variance axis until there are at least ``min_leaves`` leaves."""
        tree = cls(
            [],
            np.full((1, points.shape[1]), -np.inf),
            np.full((1, points.shape[1]), np.inf),
        )
        while len(tree.low) < min_leaves:
            nodes = np.arange(len(tree.low))
            axes = np.zeros(len(nodes), int)
            values = np.clip(0, tree.low[:, 0], tree.high[:, 0])
            for node, members in enumerate(tree.members(points)):
                if len(members):
                    axes[node] = points[members].var(axis=0).argmax()
                    values[node] = np.median(points[members, axes[node]])
            low = tree.low.repeat(2, axis=0)
            high = tree.high.repeat(2, axis=0)
            high[2 * nodes, axes] = low[2 * nodes + 1, axes] = values
            tree = cls([*tree.levels, (axes, values)], low, high)
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.int64)
        for axes, values in self.levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] > values[node]
            )
        return node

    def members(self, points: np.ndarray) -> list[np.ndarray]:
        """Return the indices of the points in each leaf."""
        leaf = self.leaf_of(points)
        return np.split(
            np.argsort(leaf, kind="stable"),
            sizes_to_offsets(np.bincount(leaf, minlength=len(self.low)))[1:-1],
        )

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the bounding box of each leaf."""
        axes = zip(points.T[:, :, None], self.low.T, self.high.T)
        return sum(
            (values - np.clip(values, low, high)) ** 2 for values, low, high in axes
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine similarity: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, ties
    are broken by the smaller id, and scores are exact cosine similarities in double precision. Null ids are dropped,
    as are vectors that are null, zero or contain a null or non-finite component. Rows are deduplicated by id. Only
    vectors of the same dimension are compared, and a query with fewer than ``k`` candidates returns all of them.
    """
    spark = embeddings.sparkSession
    with workspace(spark) as materialize:
        queries_df = materialize(deduplicate_embeddings(queries))
        candidates_df = materialize(
            select_candidate_vectors(deduplicate_embeddings(embeddings), k)
        )
        match_dfs = [
            _search(vectors, count, queries_df, k, settings, materialize)
            for vectors, count in split_by_dimension(candidates_df)
        ]
        ranked_df = _rank_top_k(
            reduce(
                DataFrame.union, match_dfs, create_local_df(spark, [], _MATCH_SCHEMA)
            ),
            k,
        )
        return stored(ranked_df.select("query_id", "rank", "vec_id", "score"))


def select_candidate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each distinct non-null vector.

    Identical vectors tie and ties are broken by the smaller id, so only the first ``k`` ids can be returned, plus one
    in case the query itself is among them. Results are unchanged, but a query is not compared with every duplicate.
    Spark applies the limit within each task before the shuffle, so heavily duplicated vectors do not cause skew.
    """
    window = Window.partitionBy("embedding").orderBy("vec_id")
    numbered_df = vectors.where("embedding IS NOT NULL").withColumn(
        "copy", row_number().over(window)
    )
    return numbered_df.where(col("copy") <= k + 1).drop("copy")


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection, for an even number of degrees of freedom."""
    if degrees < 2 or degrees % 2 or not 0 < probability < 1:
        raise ValueError(
            "The projections must be an even number and the confidence between 0 and 1"
        )
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if tail > 1 - probability else (low, 2 * half_mid)
        )
    return high


def _search(
    vectors: DataFrame,
    vector_count: int,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
    materialize: Materializer,
) -> DataFrame:
    sample = sample_unit_vectors(vectors, vector_count, settings.sample_rows)
    directions = np.random.default_rng(settings.seed).standard_normal(
        (sample.shape[1], settings.projections)
    )
    tree = KdTree.fit(
        sample @ directions, min(vector_count / settings.cell_rows, MAX_CELLS)
    )
    radius_scale = chi_square_quantile(settings.confidence, settings.projections)

    def route_batches(
        own_cell: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            points = to_unit_vectors(batch["embedding"]) @ directions
            row = np.arange(len(batch))
            cell = tree.leaf_of(points)
            if not own_cell:
                in_radius = (
                    tree.gaps(points)
                    <= _squared_search_radius(batch["floor"].to_numpy(), radius_scale)[
                        :, None
                    ]
                )
                in_radius[row, cell] = False
                row, cell = np.nonzero(in_radius)
            yield batch.take(row).append_column("cell", pa.array(cell))

    def assign_cells(df: DataFrame, own_cell: bool) -> DataFrame:
        return df.mapInArrow(
            partial(route_batches, own_cell), f"{df.schema.toDDL()}, cell long"
        )

    indexed_df = materialize(assign_cells(vectors, own_cell=True))
    search = partial(
        meet_in_tiles,
        indexed_df,
        block_rows=(settings.cell_rows, settings.query_rows),
        compare=lambda candidates, tile_queries: _search_tile(
            candidates, tile_queries, k, directions, radius_scale
        ),
        schema=_MATCH_SCHEMA,
    )
    queries = queries.where(array_size("embedding") == sample.shape[1])
    own_cell_matches_df = materialize(
        _rank_top_k(
            search(
                assign_cells(queries.withColumn("floor", lit(-math.inf)), own_cell=True)
            ),
            k,
        )
    )
    min_scores_df = own_cell_matches_df.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    other_cell_matches_df = search(
        assign_cells(
            queries.join(min_scores_df, "vec_id", "left").fillna({"floor": -math.inf}),
            own_cell=False,
        )
    )
    return own_cell_matches_df.drop("rank").union(other_cell_matches_df)


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )


def _squared_search_radius(min_scores: np.ndarray, radius_scale: float) -> np.ndarray:
    """Return the squared projected distance at which each query stops, given its k-th best cosine similarity."""
    return radius_scale * (2 - 2 * min_scores) + _ROUNDING_TOLERANCE


def _search_tile(
    candidates: pa.Table,
    queries: pa.Table,
    k: int,
    directions: np.ndarray,
    radius_scale: float,
) -> pa.Table:
    """Return each query's top ``k`` candidates among those that reach its minimum score, the ``floor`` column."""
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    (vectors, norms), (query_vectors, query_norms) = to_scaled_vectors(
        candidates["embedding"]
    ), to_scaled_vectors(queries["embedding"])
    points = vectors @ directions / norms[:, None]
    query_points = query_vectors @ directions / query_norms[:, None]
    tree = KdTree.fit(points, len(ids) / _LEAF_ROWS)
    leaves = tree.members(points)
    leaf_distances = tree.gaps(query_points)
    min_scores = queries["floor"].to_numpy().copy()
    best_ids = np.zeros((len(query_ids), k), np.int64)
    best_scores = np.full((len(query_ids), k), -np.inf)

    def update_top_k(active: np.ndarray, members: np.ndarray) -> None:
        active_points = query_points[active]
        leaf_points = points[members]
        distances = (
            (active_points**2).sum(axis=1)[:, None]
            + (leaf_points**2).sum(axis=1)
            - 2 * active_points @ leaf_points.T
        )
        eligible = (
            distances
            <= _squared_search_radius(min_scores[active], radius_scale)[:, None]
        ) & (query_ids[active, None] != ids[members])
        approx_scores = (
            query_vectors[active]
            @ vectors[members].T
            / np.outer(query_norms[active], norms[members])
        )
        approx_scores[~eligible] = -np.inf
        cutoff = (
            np.maximum(
                min_scores[active],
                np.sort(approx_scores, axis=1)[:, -min(k, len(members))],
            )
            - _ROUNDING_TOLERANCE
        )
        for i in np.flatnonzero(
            (shortlist := eligible & (approx_scores >= cutoff[:, None])).any(axis=1)
        ):
            query, hits = active[i], members[shortlist[i]]
            exact_scores = (vectors[hits] * query_vectors[query]).sum(axis=1) / (
                norms[hits] * query_norms[query]
            )
            merged_scores = np.append(best_scores[query], exact_scores)
            merged_ids = np.append(best_ids[query], ids[hits])
            top_k = np.lexsort((merged_ids, -merged_scores))[:k]
            best_scores[query], best_ids[query] = (
                merged_scores[top_k],
                merged_ids[top_k],
            )
        min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])

    # Each query visits leaves nearest first, in rounds of doubling size, so that one leaf scan serves many queries.
    visit_rounds = np.ceil(np.log2(leaf_distances.argsort(axis=1).argsort(axis=1) + 1))
    for visit_round in np.unique(visit_rounds):
        for leaf, members in enumerate(leaves):
            active = np.flatnonzero(
                (visit_rounds[:, leaf] == visit_round)
                & (
                    leaf_distances[:, leaf]
                    <= _squared_search_radius(min_scores, radius_scale)
                )
            )
            if len(active) and len(members):
                update_top_k(active, members)
    matches = pa.table(
        {
            "query_id": query_ids.repeat(k),
            "vec_id": best_ids.ravel(),
            "score": best_scores.ravel(),
        }
    )
    return matches.filter(np.isfinite(best_scores.ravel()))
