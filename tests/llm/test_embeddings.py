import math
from collections import Counter

import numpy as np
import pytest

from mastgrid.llm import queries
from mastgrid.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from mastgrid.llm.neighbours import (
    KdTree,
    SearchSettings,
    chi_square_quantile,
    find_nearest_neighbours,
    select_candidate_vectors,
)
from mastgrid.llm.product_quantiser import ProductQuantiser
from tests.llm.corpus import connected_components, table, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarity_matrix(vectors):
    matrix = unit(vectors) @ unit(vectors).T
    np.fill_diagonal(matrix, -2)
    return matrix


def make_edge_case_df(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0, 0.0, 0.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    return table(
        spark,
        [(*row, "c", 0) for row in rows],
        f"{VECTORS_SCHEMA}, cell string, copies int",
    )


def assert_recall(actual, vectors, query_ids):
    similarities = cosine_similarity_matrix(vectors)
    expected_pairs = {
        (query, neighbour)
        for query in query_ids
        for neighbour in np.argsort(-similarities[query])[:5]
    }
    assert [row[:2] for row in actual] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(similarities[query, neighbour], abs=1e-12)
        for query, _, neighbour, score in actual
    )
    assert len(expected_pairs & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
        expected_pairs
    )


def test_chi_square_quantile_matches_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)


def test_kd_tree_leaf_box_distance_is_lower_bound_on_point_distance():
    points = np.random.default_rng(0).standard_normal((400, 3)).round(1)
    tree = KdTree.fit(points[:20], 32)
    lower_bounds = tree.gaps(points)[:, tree.leaf_of(points)]
    assert (
        lower_bounds <= ((points[:, None] - points) ** 2).sum(axis=2) + 1e-12
    ).all() and (lower_bounds > 0).mean() > 0.8


@pytest.mark.parametrize("clustering", [0, 4])
def test_nearest_neighbours_meet_recall_target_across_many_cells(spark, clustering):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 48)) + clustering * rng.standard_normal(
        (40, 48)
    ).repeat(100, axis=0)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = SearchSettings(sample_rows=300, cell_rows=600, query_rows=70)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 5, settings
    )
    assert_recall(collect_sorted(neighbours_df), vectors, range(0, 4000, 20))


def test_embedding_neighbours_query_meets_recall_target(spark, medium_data):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(queries.read(spark, medium_data, "embeddings"))
        ]
    )
    assert_recall(
        collect_sorted(queries.embedding_neighbours(spark, medium_data)),
        vectors,
        range(0, len(vectors), 50),
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 33))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id IN (3, 600)"),
        3,
        SearchSettings(cell_rows=64),
    )
    assert [row[2] for row in collect_sorted(neighbours_df)] == [0, 6, 9, 0, 3, 6]


def test_duplicate_vectors_are_pruned_before_shuffle(spark):
    vectors_df = spark.range(0, 3000, 1, 4).selectExpr(
        "id AS vec_id", "array(1D, IF(id % 3 = 0, 0, id)) AS embedding"
    )
    candidates_df = select_candidate_vectors(vectors_df, 2)
    assert sorted(row.vec_id for row in candidates_df.collect()) == [
        n for n in range(3000) if n % 3 or n <= 6
    ]
    assert (
        "row_number(), 3, Partial"
        in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    vectors_df = make_edge_case_df(spark)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3, 5) OR vec_id IS NULL")
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 0.0),
        (4, 1, 5, 1.0),
    ]


def test_asymmetric_distances_are_within_quantisation_error():
    vectors = unit(np.random.default_rng(3).standard_normal((1500, 20)))
    quantiser = ProductQuantiser.fit(vectors, 4, np.random.default_rng(0))
    codes, error = quantiser.encode(vectors, np.full(len(vectors), 2))
    approx_distances = np.sqrt(quantiser.asymmetric_distances(codes, 2, vectors[:50]))
    assert (
        abs(approx_distances - np.linalg.norm(vectors[:, None] - vectors[:50], axis=2))
        <= error[:, None] + 1e-4
    ).all()
    assert error.mean() < 0.7


@pytest.mark.parametrize("list_rows, recall", [(60, 0.97), (10_000, 1.0)])
def test_near_duplicates_have_no_false_positives_and_meet_recall_target(
    spark, list_rows, recall
):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((700, 64))
    dense_cluster = base[0] + 0.05 * rng.standard_normal((500, 64))
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                base + 0.46 * rng.standard_normal(base.shape),
                dense_cluster,
                base[[1] * 200],
            ]
        )
    )
    edges = np.argwhere(cosine_similarity_matrix(vectors) >= 0.9).tolist()
    component = connected_components(range(len(vectors)), edges)
    degree = Counter(edge[0] for edge in edges)

    settings = IndexSettings(sample_rows=1000, list_rows=list_rows, block_rows=300)
    actual = collect_sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.9, settings
        )
    )
    assert [row[0] for row in actual] == list(range(len(vectors)))
    assert all(
        n_links <= degree[vec_id] and component[group_id] == component[vec_id]
        for vec_id, n_links, group_id, _ in actual
    )
    is_correct = [
        row == (row[0], degree[row[0]], component[row[0]], component[row[0]] == row[0])
        for row in actual
    ]
    assert (
        np.mean([is_correct[vec_id] for vec_id in degree if degree[vec_id] == 1])
        >= recall
        and np.mean(is_correct) >= recall
    )


def test_finds_pairs_near_threshold_with_eight_sample_rows_per_list(spark):
    base, orthogonal = map(
        unit, np.random.default_rng(5).standard_normal((2, 6144, 64))
    )
    orthogonal = unit(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    vectors = np.vstack([base, 0.901 * base + math.sqrt(1 - 0.901**2) * orthogonal])
    degree = np.concatenate(
        [(batch @ vectors.T >= 0.9).sum(axis=1) - 1 for batch in np.split(vectors, 12)]
    )

    settings = IndexSettings(sample_rows=8 * 256, list_rows=len(vectors) // 256)
    actual = collect_sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.9, settings
        )
    )
    n_links = np.array([row[1] for row in actual])
    assert (n_links <= degree).all()
    assert n_links.sum() / degree.sum() >= 0.98


def test_near_duplicate_grouping_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    invalid_rows = [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(INVALID_VECTORS))
    ]
    assert (
        collect_sorted(find_near_duplicate_vectors(make_edge_case_df(spark)))
        == valid_rows + invalid_rows
    )
