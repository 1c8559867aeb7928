"""Tests for nearest-neighbour search against brute-force pairwise inner products."""

import numpy as np
import pytest

from delaylab.llm.kd_tree import KdTree
from delaylab.llm.neighbours import (
    ProjectedSearchConfig,
    chi_square_quantile,
    nearest_neighbours,
    neighbour_recall,
)
from tests.llm.corpora import embeddings, is_valid_vector, make_invalid_vectors

EMBEDDING_DIM = 24


def make_random_vectors():
    """Return rows of vectors with varying norms, a third of them identical, plus invalid ones."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, EMBEDDING_DIM)) * rng.uniform(
        0.7, 1.3, (1500, 1)
    )
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(vectors.astype(np.float32).tolist())
    ]
    return rows + make_invalid_vectors(2000, EMBEDDING_DIM)


def brute_force_neighbours(rows, k):
    valid_vectors = {
        vec_id: np.array(vector)
        for vec_id, vector, _ in rows
        if is_valid_vector(vector)
    }
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        scores = sorted(
            (-(valid_vectors[query_id] * v).sum(), vec_id)
            for vec_id, v in valid_vectors.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scores[:k], 1):
            yield (query_id, rank, vec_id), -neg_score


def test_full_confidence_search_is_exact_across_cells(spark):
    embeddings_df = embeddings(spark, make_random_vectors())
    config = ProjectedSearchConfig(confidence=1.0, cell_vectors=130)
    actual = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 7, config
    ).collect()
    expected = dict(brute_force_neighbours(make_random_vectors(), 7))
    assert {tuple(row[:3]): row.score for row in actual} == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("cell_vectors", [8192, 100])
def test_early_termination_maintains_recall(spark, cell_vectors):
    embeddings_df = embeddings(spark, make_random_vectors())
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result = nearest_neighbours(
        embeddings_df, queries_df, 20, ProjectedSearchConfig(cell_vectors=cell_vectors)
    )
    expected = {
        (query_id, vec_id)
        for (query_id, _, vec_id), _ in brute_force_neighbours(
            make_random_vectors(), 20
        )
    }
    actual = {(row.query_id, row.vec_id) for row in result.collect()}
    assert len(actual) == len(expected)
    assert (
        neighbour_recall(embeddings_df, queries_df, result, 20)
        == len(actual & expected) / len(expected)
        >= 0.95
    )


def test_returns_each_candidate_once_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0]), (1, [-2.0]), (1, [-2.0]), (2, [0.0, 3.0]), (None, [1.0])]
    embeddings_df = embeddings(spark, [(*row, 0) for row in rows])
    actual = (
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id = 0"))
        .orderBy("rank")
        .collect()
    )
    assert actual == [(0, 1, 2, 0.0), (0, 2, 1, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )


@pytest.mark.parametrize(
    "degrees, tabled", [(1, 3.841), (2, 5.991), (7, 14.067), (12, 21.026)]
)
def test_quantiles_match_chi_square_table(degrees, tabled):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabled, abs=1e-3)


def test_kd_tree_leaf_distance_is_lower_bound_on_point_distance():
    points, queries = np.random.default_rng(2).standard_normal((2, 400, 3))
    tree = KdTree.fit(points, 5)
    lower_bounds = tree.squared_gaps(queries)
    squared_distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    assert (lower_bounds[:, tree.leaves_of(points)] <= squared_distances + 1e-12).all()
    assert (lower_bounds.argmin(axis=1) == tree.leaves_of(queries)).all()
    assert np.bincount(tree.leaves_of(points)).max() <= 13
