"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from delaylab.llm.embedding_dedup import GraphSearchConfig, embedding_groups
from delaylab.llm.proximity_graph import build_pruned_edges
from tests.llm.corpora import (
    embeddings,
    is_valid_vector,
    find_connected_components,
    sort_rows,
    make_invalid_vectors,
)

EMBEDDING_DIM = 32


def make_near_duplicate_vectors():
    """Build random vectors with near-threshold pairs, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((900, EMBEDDING_DIM))
    perturbed = base_vectors[:200] + rng.uniform(
        0.1, 0.5, (200, 1)
    ) * rng.standard_normal((200, EMBEDDING_DIM))
    chain = base_vectors[300] + np.cumsum(
        0.25 * rng.standard_normal((20, EMBEDDING_DIM)), axis=0
    )
    cluster = 3 * (base_vectors[400] + 0.05 * rng.standard_normal((250, EMBEDDING_DIM)))
    vectors = np.vstack(
        (base_vectors, perturbed, chain, cluster, base_vectors[[0, 0, 0, 500]])
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, v, 0)
        for vec_id, v in zip(ids, vectors.astype(np.float32).tolist(), strict=True)
    ]
    return rows + [
        (5000 + i, rows[0][1], label) for i, label in enumerate((1, 2, 2, None, None))
    ]


def brute_force_embedding_dedup(rows, threshold):
    valid_rows = [
        row for row in rows if is_valid_vector(row[1]) and None not in (row[0], row[2])
    ]
    ids, vectors, labels = map(np.array, zip(*valid_rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_edge = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels), 1
    )
    edges = ids[np.argwhere(is_edge)].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id, _, _ in rows
    ]


def test_degrees_and_components_match_brute_force(spark):
    rows = (
        make_near_duplicate_vectors()
        + make_invalid_vectors(6000, EMBEDDING_DIM)
        + [(None, [1.0] * EMBEDDING_DIM, 0)]
    )
    result = embedding_groups(embeddings(spark, rows)).collect()
    assert sort_rows(row[:4] for row in result) == sort_rows(
        brute_force_embedding_dedup(rows, 0.93)
    )
    assert {row.audited_recall for row in result} == {1.0}


@pytest.mark.parametrize(
    "search",
    [
        GraphSearchConfig(shard_nodes=128),
        GraphSearchConfig(shard_nodes=64, max_centres=8),
        GraphSearchConfig(
            shard_nodes=64,
            degree=2,
            probes=2,
            beam=1,
            audit_nodes=2000,
            min_recall=0.97,
        ),
    ],
    ids=["small shards", "two levels", "widened by the audit"],
)
def test_sharded_search_has_high_recall_and_no_false_positives(spark, search):
    rows = make_near_duplicate_vectors()
    result = embedding_groups(embeddings(spark, rows), 0.93, search)
    actual = {row.vec_id: row for row in result.collect()}
    expected = {row[0]: row for row in brute_force_embedding_dedup(rows, 0.93)}
    assert all(actual[vec_id].n_links <= row[1] for vec_id, row in expected.items())
    assert all(
        expected[actual[vec_id].component_id][2] == row[2]
        for vec_id, row in expected.items()
    )
    assert (
        np.mean(
            [
                actual[vec_id].n_links / row[1]
                for vec_id, row in expected.items()
                if row[1]
            ]
        )
        >= 0.97
    )


def test_duplicate_rows_are_connected_and_short_vectors_are_padded(spark):
    rows = [
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (2, [5.0], 1),
        (9, [0.0, 0.0, 1.0], 1),
    ]
    result = embedding_groups(embeddings(spark, rows)).collect()
    assert sort_rows(row[:3] for row in result) == [
        (2, 2, 2),
        (4, 2, 2),
        (4, 2, 2),
        (9, 0, 9),
    ]


def test_vectors_with_same_id_share_component_but_count_edges_separately(spark):
    unit_x = [1.0, 0.0, 0.0]
    unit_y = [0.0, 1.0, 0.0]
    unit_z = [0.0, 0.0, 1.0]
    vectors = [
        (1, unit_x),
        (3, unit_x),
        (3, unit_y),
        (5, unit_y),
        (6, [0.1, 1.0, 0.0]),
        (3, unit_z),
    ]
    vectors += [(8, [-1.0, 0.0, 0.0]), (8, [-1.0, 0.1, 0.0])]
    result = embedding_groups(
        embeddings(spark, [(*row, 0) for row in vectors])
    ).collect()
    expected = [
        (1, 1, 1),
        (3, 1, 1),
        (3, 2, 1),
        (5, 2, 1),
        (6, 2, 1),
        (3, 0, 1),
        *[(8, 1, 8)] * 2,
    ]
    assert sort_rows(row[:3] for row in result) == sort_rows(expected)


def test_cosine_similarity_threshold_is_inclusive(spark):
    # The second vector has a norm of exactly 100, and the third a slightly larger one.
    vectors = [[3.0, 0, 0, 0, 0], [93.0, 35, 11, 2, 1], [93.0, -35, -11, -2, -1.001]]
    result = embedding_groups(
        embeddings(spark, [(vec_id, v, 0) for vec_id, v in enumerate(vectors)])
    )
    assert sort_rows(row[:3] for row in result.collect()) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]


def test_pruning_drops_occluded_neighbours():
    angles = np.array([0.0, 0.1, 0.2, 0.3, -0.5, 0.4])
    sources, targets = build_pruned_edges(
        np.column_stack((np.cos(angles), np.sin(angles))), 4, 1.2
    )
    assert targets[sources == 0].tolist() == [1, 4]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(embeddings(spark, [])).collect() == []
